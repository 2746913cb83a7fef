"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit weighs the
letter n-grams of a text: its log-odds say how much likelier they are in the
languages whose bit is set than in the others. Decoding sums over the bits
the loss of each codeword against those margins, weighted by how well the bit
separates the languages, and picks the codeword of least loss. Wrong bits are
outvoted by the others, and a small lead over the second language marks an
ambiguous text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.hashing import text_slices
from wardline.sources.tables import read_table

ORDERS = (2, 3, 4)
BUCKETS = 1 << 15
PART_BYTES = 1 << 18    # text whose n-grams are held at a time
TRAIN_DOCS = 2000       # most training documents per language
PARTS = 64              # tasks that choose them, per language
MOST_ODDS = 1.5         # bound on one n-gram's log-odds, so that a foreign passage
                        # with telling letters doesn't outweigh a longer text around it
EVIDENCE = 15           # a long text counts as so many independent n-grams
CLEAR_SCORE = 0.8       # a lower score marks an ambiguous text
UNKNOWN = "und"

# ASCII characters that are no letters count as blanks; other bytes stay.
LETTERS = np.arange(256, dtype=np.uint64)
LETTERS[:128] = [b if chr(b).isalpha() else 32 for b in range(128)]


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray       # languages x bits, +1 or -1
    weights: np.ndarray     # bits x (buckets + 1), log-odds; the last is 0
    trust: np.ndarray       # weight of each bit, mean 1


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` languages: all ways to split few languages in two, or
    for more than seven the random code, of 50, with the most distance."""
    if n < 2:
        return np.zeros((n, 0), np.float32)
    if n <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1)]
        return np.array([s for s in splits if -1 in s], np.float32).T
    rng, bits = np.random.default_rng(3), int(np.ceil(10 * np.log2(n)))
    codes = [rng.choice(np.array([1, -1], np.float32), (n, bits)) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(n)))


def ngrams(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Hashed n-grams at every byte of all lower-cased texts.

    They come in parts of ``PART_BYTES`` bytes, so that a long text takes no
    more memory than a short one: one array per order, and where in the part
    each text begins and the last ends. Texts outside of the part are empty
    there. N-grams that would cross the end of a text fall in the extra bucket
    ``BUCKETS``.
    """
    low = pa.concat_arrays([pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))])
    ends = np.frombuffer(low.buffers()[1], np.int64)[low.offset:low.offset + len(low) + 1]
    raw = np.frombuffer(low.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    bounds = ends - ends[0]
    filled = bounds[1:] > bounds[:-1]
    for start in range(0, len(raw), PART_BYTES):
        size = min(PART_BYTES, len(raw) - start)
        data = LETTERS[raw[start:start + size + max(ORDERS) - 1]]
        found, grams = [], data.copy()
        for order in range(2, max(ORDERS) + 1):
            rest = data[order - 1:]
            grams[:len(rest)] |= rest << np.uint64(8 * (order - 1))
            if order in ORDERS:
                hashed = (grams[:size] ^ np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)
                hashed = hashed.astype(np.int32)
                for back in range(1, order):
                    across = np.maximum(bounds[1:] - back, bounds[:-1])[filled] - start
                    hashed[across[(across >= 0) & (across < size)]] = BUCKETS
                found.append(hashed)
        yield found, np.clip(bounds - start, 0, size)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for whole in batches:
        for batch in text_slices(whole, "text"):
            langs = np.array(batch["lang"].to_pylist(), object)
            for grams, bounds in ngrams(batch["text"]):
                owner = np.repeat(langs, np.diff(bounds))
                for lang in set(langs[np.diff(bounds) > 0]):
                    mine = owner == lang
                    counts = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    for g in grams:
                        counts += np.bincount(g[mine], minlength=BUCKETS + 1)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts[:BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])],
            ["lang", "bucket", "n"])


def train(docs: DataFrame, most: int = TRAIN_DOCS) -> Model:
    """Fit the binary classifiers on at most ``most`` documents per language.

    ``docs`` has doc_id, text and lang. The sample takes the documents of
    least hash, so it is the same in every run. Executors count n-grams; the
    driver gets one count per language and bucket.
    """
    chosen = docs.where("lang is not null and text is not null").select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("rank")).withColumn("part", F.col("rank") % PARTS)
    # A language may hold most documents: choose within parts of it first.
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("rank", "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= most)
    chosen = chosen.select("doc_id").distinct()
    # Broadcast: at most ``most`` ids per language.
    sample = docs.where("lang is not null and text is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = (sample.select("text", "lang").mapInArrow(_count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    for k, lang in enumerate(languages):
        mine = rows[rows["lang"] == lang]
        counts[k, mine["bucket"]] += mine["n"]
    share = counts / counts.sum(axis=1, keepdims=True) if languages else counts
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], BUCKETS + 1), np.float32)
    trust = np.ones(codes.shape[1])
    for bit in range(codes.shape[1]):
        yes, no = share[codes[:, bit] > 0].mean(axis=0), share[codes[:, bit] < 0].mean(axis=0)
        odds = np.clip(np.log(yes / no), -MOST_ODDS, MOST_ODDS)
        weights[bit, :BUCKETS] = odds
        trust[bit] = ((yes - no) * odds).sum()
    return Model(languages, codes, weights, trust / trust.mean() if len(trust) else trust)


def _decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language and its score per row of ``margins`` (texts x bits)."""
    loss = np.stack([(np.logaddexp(0, -margins * code) * model.trust).sum(axis=1) for code in model.codes], axis=1)
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / chance.sum(axis=1)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to ``docs``, reading only the
    column text, whole. Texts that are null or have no letter are ``und`` with
    score 0, and so is every text when no language was learned."""
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    fields = docs.select(*columns, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(False).alias("ambiguous")).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                margins, sizes = np.zeros((batch.num_rows, len(model.weights))), np.zeros(batch.num_rows)
                for grams, bounds in ngrams(batch["text"]):
                    inside = np.diff(bounds)
                    some = np.flatnonzero(inside)
                    sizes += inside
                    for bit, weights in enumerate(model.weights):
                        total = sum(weights[g] for g in grams)
                        margins[some, bit] += np.add.reduceat(total, bounds[some], dtype=np.float64)
                # Overlapping n-grams repeat the same evidence.
                margins /= np.maximum(sizes / EVIDENCE, len(ORDERS))[:, None]
                known = np.array(batch["_letters"].to_pylist(), bool) & bool(model.languages)
                best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
                if known.any():
                    found, chance = _decode(model, margins[known])
                    best[known], score[known] = found, chance
                yield pa.RecordBatch.from_arrays(
                    [*[batch[c] for c in columns], pa.array(names[best], pa.string()), pa.array(score),
                     pa.array(score < CLEAR_SCORE)], [*columns, "lang_pred", "score", "ambiguous"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*columns, letters.alias("_letters")).mapInArrow(label, fields)


def held_out() -> Column:
    """True for the third of the documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents``, having learned from those
    that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    out = F.coalesce(held_out(), F.lit(False))
    model = train(docs.where(~out))
    return predict(docs.select("doc_id", "text", out.alias("held_out")), model).drop("text")
