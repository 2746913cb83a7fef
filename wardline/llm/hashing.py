"""Hashes of words and word runs for whole Arrow batches of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(7)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]          # A-Z count as a-z
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
PLACES = _random.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 4_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``most`` bytes; a
    longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z lower-cased, and for each text the
    number of words before it (one more entry than texts). Null is empty.
    ``gaps`` tells for each byte value whether it parts words."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]] if raw else np.zeros(0, np.uint8)
    bounds = ends - ends[0]
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    words_before = np.searchsorted(starts, bounds, "left")
    if not len(starts):
        return np.zeros(0, np.uint64), words_before
    first = (np.cumsum(inside) - 1)[starts]             # of each word among the bytes kept
    kept = data[inside]
    lengths = np.diff(np.append(first, len(kept)))
    powers = np.cumprod(np.full(lengths.max(), STEP, np.uint64))
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(BYTE_CODES[kept] * powers[place], first)), words_before


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` words from each word on. The last ones reach past
    the end; those that reach into the next text are the caller's to leave out."""
    places = mixed(np.arange(1, width + 1, dtype=np.uint64) * STEP) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        total += padded[k:k + len(words)] * places[k]
    return mixed(total)


def run_hashes(texts: pa.Array, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``run`` words of each text, and the number of runs
    before each text. A shorter text with words is one run."""
    words, before = word_hashes(texts)
    counts = np.diff(before)
    runs = np.where(counts >= run, counts - run + 1, np.minimum(counts, 1))
    runs_before = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(runs_before[-1]) - np.repeat(runs_before[:-1] - before[:-1], runs)
    width = np.repeat(np.minimum(counts, run), runs)
    total = width.astype(np.uint64) * STEP
    padded = np.concatenate([words, np.zeros(run, np.uint64)])
    for k in range(run):
        total += np.where(k < width, padded[at + k] * PLACES[k], np.uint64(0))
    return mixed(total), runs_before
