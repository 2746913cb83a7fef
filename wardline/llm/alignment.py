"""Alignment of the tokens that two tokenizers make of the same text.

Both rows of tokens are described by the byte offsets at which tokens end.
Where both have an end, the text is cut into groups. Most groups hold one token
of each side and follow one another at a fixed shift between the two rows. Such
a stretch is skipped by comparing ever longer pieces of the rows; a group of
another form is stepped through and changes the shift.

Tokens of the same group are linked. How many documents link two token ids
tells which ids of the vocabularies stand for the same text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.columns import saved
from wardline.llm.hashing import text_slices
from wardline.llm.tokens import encode_text, load_encoding, tokenizer_file
from wardline.sources.tables import read_table

HELD_PAIRS = 1_000_000      # pairs of ids that a task holds at a time
SLICE_BYTES = 1_000_000     # text that is aligned at a time
LARGE_GROUP = 256           # links beyond which a group is reduced to distinct ids first
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, groups string, "
           "pairs array<long>, times array<int>")


class TokenPair:
    """Tokens of two vocabularies, given by the files of a byte-level one (a) and
    of a sentencepiece model (b)."""

    def __init__(self, byte_level: str, pieces: str):
        self.byte_level = byte_level
        encoding = load_encoding(byte_level)
        self.a_sizes = [len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)]
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        texts = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.b_bytes = [bytes([int(text[1:-1], 16)]) if self.model.is_byte(i) else text.replace("▁", " ").encode()
                        for i, text in enumerate(texts)]
        self.b_sizes = [len(b) for b in self.b_bytes]
        self.a_text = [f"{i}|" for i in range(encoding.n_vocab)]
        self.b_text = [f"{i};" for i in range(len(texts))]

    def align(self, text: str) -> tuple[list[int], list[int], list[tuple[int, int, int, int]]]:
        """Both rows of tokens of a space and the text, and their odd groups;
        empty if b's spell something else."""
        b = self.model.encode(text) if text else []
        if not text or b"".join([self.b_bytes[i] for i in b]) != f" {text}".encode():
            return [], [], []
        a = encode_text(self.byte_level, f" {text}", markers=False)
        return a, b, odd_groups(list(accumulate([self.a_sizes[i] for i in a])),
                                list(accumulate([self.b_sizes[i] for i in b])))

    def spell(self, a: list[int], b: list[int], odd: list[tuple[int, int, int, int]]) -> str:
        """All groups of ids in the form ``a1,a2|b1;a3|b2,b3``."""
        a_text, b_text = [self.a_text[i] for i in a], [self.b_text[i] for i in b]
        parts: list[str] = []
        i = j = 0
        for start, end, b_start, b_end in [*odd, (len(a), len(a), len(b), len(b))]:
            pairs = [""] * (2 * (start - i))
            pairs[::2], pairs[1::2] = a_text[i:start], b_text[j:b_start]
            parts += pairs
            if end > start:
                parts.append(f"{','.join(map(str, a[start:end]))}|{','.join(map(str, b[b_start:b_end]))};")
            i, j = end, b_end
        return "".join(parts)[:-1]


@lru_cache(maxsize=1)
def load_pair(byte_level: str, pieces: str) -> TokenPair:
    return TokenPair(byte_level, pieces)


def odd_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Cut two rising rows of ends where both have one, and give the groups that
    aren't one entry of each: start and end in ``a``, start and end in ``b``. All
    others follow one to one. The rows must be equal in their last entry."""
    found = []
    i, shift = 0, 0
    while True:
        step = 1
        while i < len(a) and a[i:i + step] == b[i + shift:i + shift + step]:    # one to one: look twice as far
            i += step
            step *= 2
        if i >= len(a):
            return found
        while step > 1:                             # the stretch ends within the last piece
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        start, j = i, i + shift
        x, y = a[i], b[j]
        while x != y:                               # step through the odd group
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        found.append((start, i + 1, start + shift, j + 1))
        i, shift = i + 1, j - i


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in one row, and where each list begins."""
    begins = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int64, begins[-1]), begins


def _inside(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of some separate ranges."""
    change = np.zeros(n + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def _links(aligned: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct linked pairs of some aligned documents: where those of each
    document begin, the pairs (a's id in the upper half) and how often each is
    linked."""
    (a, a_at), (b, b_at) = _flat([r[0] for r in aligned]), _flat([r[1] for r in aligned])
    odd_doc = np.repeat(np.arange(len(aligned)), [len(r[2]) for r in aligned])
    odd = np.array([group for r in aligned for group in r[2]], np.int64).reshape(-1, 4)
    start, end = (odd[:, :2] + a_at[odd_doc][:, None]).T
    b_start, b_end = (odd[:, 2:] + b_at[odd_doc][:, None]).T
    single = ~_inside(start, end, len(a))
    docs = [np.repeat(np.arange(len(aligned)), np.diff(a_at))[single]]
    pairs = [a[single] << 32 | b[~_inside(b_start, b_end, len(b))]]

    width = b_end - b_start
    links = (end - start) * width
    small = links <= LARGE_GROUP
    count = links[small]
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    of_a, of_b = np.divmod(place, np.repeat(width[small], count))
    docs.append(np.repeat(odd_doc[small], count))
    pairs.append(a[np.repeat(start[small], count) + of_a] << 32 | b[np.repeat(b_start[small], count) + of_b])
    times = [np.ones(len(pairs[0]) + len(place), np.int64)]
    for g in np.flatnonzero(~small):
        ids_a, times_a = np.unique(a[start[g]:end[g]], return_counts=True)
        ids_b, times_b = np.unique(b[b_start[g]:b_end[g]], return_counts=True)
        pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
        times.append(np.outer(times_a, times_b).ravel())
        docs.append(np.full(len(pairs[-1]), odd_doc[g]))
    row, pair, often = np.concatenate(docs), np.concatenate(pairs), np.concatenate(times)
    order = np.lexsort((pair, row))
    row, pair, often = row[order], pair[order], often[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (pair[1:] != pair[:-1]))[:len(row)])
    return (np.searchsorted(row[first], np.arange(len(aligned) + 1)), pair[first],
            np.add.reduceat(often, first) if len(first) else often)


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokenise every whole text of ``docs`` (doc_id, text) twice and align it.

    ``byte_level`` and ``pieces`` are the files of a byte-level vocabulary (a)
    and of a sentencepiece model (b). Both see the text with a space before it;
    markers in it are plain text. Gives doc_id, the numbers of tokens and groups,
    the groups of ids as text (``a1,a2|b1;a3|b2,b3``), and the distinct linked ``pairs`` of
    ids (a's in the upper 32 bits) with the ``times`` each is linked. Null and
    empty texts, and those whose pieces spell something else than the text, have
    no tokens. Repeated rows each give a row.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load_pair(byte_level, pieces)
        lists = lambda begins, flat, kind: pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(flat, kind))
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                rows = [both.align(text.as_py() or "") for text in part["text"]]
                begins, pairs, times = _links(rows)
                n_groups = [len(a) - sum(g[1] - g[0] - 1 for g in odd) for a, _, odd in rows]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *[pa.array([len(row[k]) for row in rows], pa.int64()) for k in range(2)],
                     pa.array(n_groups, pa.int64()), pa.array([both.spell(*row) for row in rows], pa.string()),
                     lists(begins, pairs, pa.int64()), lists(begins, times, pa.int32())],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def count_pairs(links: DataFrame) -> DataFrame:
    """In how many rows of ``links`` each of the ``pairs`` is: pair, docs and
    best, which marks the pairs of highest count of their a."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])
        for batch in batches:
            new, n = np.unique(batch["pairs"].flatten().to_numpy(), return_counts=True)
            both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            pairs, docs = both, np.bincount(place, np.concatenate([docs, n]), len(both)).astype(np.int64)
            if len(pairs) > HELD_PAIRS:
                yield out()
                pairs, docs = pairs[:0], docs[:0]
        yield out()
    counts = links.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(
        F.sum("docs").alias("docs")).withColumn("of_a", F.shiftright("pair", 32))
    counts = saved(counts, "linked_pairs")
    highest = counts.groupBy("of_a").agg(F.max("docs").alias("highest"))        # a row per id of a at most
    return counts.join(highest, "of_a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))


def score_links(links: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Judge the links of each document by those of all.

    ``links`` is a saved table of a unique ``row``, ``pairs`` and ``times``.
    Gives row, n_links, n_best (links that are best for their a) and count_sum
    (over all links, in how many documents their pair is linked). Every task
    holds the ``held_pairs`` most frequent pairs; links of other pairs are joined
    with their counts.
    """
    counts = saved(count_pairs(links), "pair_counts")
    n_pairs = counts.count()
    held = counts if n_pairs <= held_pairs else saved(
        counts.orderBy(F.desc("docs"), "pair").limit(held_pairs), "frequent_pairs")
    rows = held.orderBy("pair").toArrow()
    shared = links.sparkSession.sparkContext.broadcast(tuple(
        rows[name].to_numpy().astype(np.int64) for name in ("pair", "docs", "best")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = shared.value
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), batch["pairs"].value_lengths().to_numpy())
            pair = batch["pairs"].flatten().to_numpy()
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            place = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
            hit = known[place] == pair if len(known) else np.zeros(len(pair), bool)
            total = lambda values, on: pa.array(np.bincount(row[on], values, batch.num_rows).astype(np.int64))
            at = place[hit]
            missing = np.append(0, np.cumsum(np.bincount(row[~hit], minlength=batch.num_rows)))
            rest = pa.StructArray.from_arrays([pa.array(pair[~hit]), pa.array(times[~hit])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], total(times, slice(None)), total(times[hit] * best[at], hit),
                 total(times[hit] * docs[at], hit), pa.ListArray.from_arrays(pa.array(missing, pa.int32()), rest)],
                ["row", "n_links", "n_best", "count_sum", "rest"])
    scored = links.select("row", "pairs", "times").mapInArrow(
        score, "row long, n_links long, n_best long, count_sum long, rest array<struct<pair: long, times: long>>")
    if n_pairs > held_pairs:
        scored = saved(scored, "link_scores")
        others = counts.join(held.select("pair"), "pair", "left_anti")
        rare = scored.select("row", F.explode("rest").alias("x")).select("row", "x.*").join(others, "pair").groupBy(
            "row").agg(F.sum(F.col("times") * F.col("docs")).alias("more"),
                       F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
        scored = scored.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))})
    return scored.select("row", "n_links", "n_best", "count_sum")


def align_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two vocabularies over all ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_documents(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    aligned = saved(aligned.withColumns({
        "row": F.monotonically_increasing_id(),
        "groups_sha256": F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")}).drop("groups"), "aligned_tokens")
    return aligned.drop("pairs", "times").join(score_links(aligned), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
