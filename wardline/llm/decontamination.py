"""Removal of benchmark passages from training text.

The benchmark's word windows form a hash set that every task holds. Tasks read
the windows of each document against it, compare the words behind every hit,
and give the passages found. Documents can then lose these passages or go as a
whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.columns import saved
from wardline.llm.hashing import text_slices, window_hashes, word_hashes
from wardline.sources.tables import read_table

WINDOW = 10                         # words
SET_BYTES = 32 << 20                # windows that a task holds at a time

# Words are runs of ASCII letters and digits and of all other characters
# beyond ASCII; case counts only beyond A-Z.
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FOUND = "doc_id long, mark long, n_words long, spans array<struct<first: long, end: long>>, items array<string>"


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows (words, item_id) of the items. An item of fewer
    words is one window; an item without words or text has none."""
    words = F.expr(f"regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), r'{WORDS}', 0)")
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - window, F.lit(0)))
    return items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("_words")).where(
        F.size("_words") > 0).select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(
            F.slice("_words", i + 1, window), " "))).alias("words")).distinct()


class WindowSet:
    """A set of windows to look up the windows of whole batches in.

    A bit per hash rules most windows out; the words of the others decide.
    """

    def __init__(self, rows: list[tuple[str, str | None]]):
        self.items: dict[str, list[str]] = defaultdict(list)
        for words, item in rows:
            self.items[words] += [] if item is None else [item]
        by_width = defaultdict(list)
        for words in self.items:
            by_width[words.count(" ") + 1].append(words)
        self.hashes = {}
        for width, windows in by_width.items():
            hashes, before = word_hashes(pa.array(windows, pa.large_string()), GAPS)
            self.hashes[width] = np.unique(window_hashes(hashes, width)[before[:-1]])
        self.seen = {width: np.zeros(1 << 20, bool) for width in self.hashes}
        for width, hashes in self.hashes.items():
            self.seen[width][hashes >> np.uint64(44)] = True

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each width the words at which a window of the set may begin."""
        for width, known in self.hashes.items():
            hashes = window_hashes(words, width)
            at = np.flatnonzero(self.seen[width][hashes >> np.uint64(44)])
            yield width, at[np.isin(hashes[at], known)]


def _matches(text: str, places: list[tuple[int, int]], known: WindowSet) -> tuple[list[dict], list[str]]:
    """The passages (first word, word after the last) covered by windows that
    begin at ``places`` (word, width), and the items they are from."""
    words = re.findall(WORDS, text.translate(str.maketrans(UPPER, LOWER)))
    spans, items = [], set()
    for first, width in sorted(places):
        window = " ".join(words[first:first + width])
        if window not in known.items:
            continue
        items.update(known.items[window])
        if spans and first <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], first + width)
        else:
            spans.append({"first": first, "end": first + width})
    return spans, sorted(items)


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Read all documents against one set of windows."""
    rows = [tuple(r) for r in windows.select("words", "item_id").collect()]      # SET_BYTES at most
    shared = docs.sparkSession.sparkContext.broadcast(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WindowSet(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, before = word_hashes(part["text"], GAPS)
                places = defaultdict(list)
                for width, at in known.candidates(words):
                    doc = np.searchsorted(before, at, "right") - 1
                    for i, first in zip(doc.tolist(), (at - before[doc]).tolist()):
                        places[i].append((first, width))
                found = [([], [])] * part.num_rows
                for i, begun in places.items():
                    found[i] = _matches(part["text"][i].as_py(), begun, known)
                spans = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["mark"], pa.array(np.diff(before), pa.int64()),
                     pa.array([f[0] for f in found], spans), pa.array([f[1] for f in found], pa.list_(pa.string()))],
                    ["doc_id", "mark", "n_words", "spans", "items"])
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text").mapInArrow(scan, FOUND)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, set_bytes: int = SET_BYTES) -> DataFrame:
    """Find the passages of each document (doc_id, text) that share a window of
    words with an item (item_id, text).

    Gives one row per document: doc_id, mark (a hash of the text), n_words,
    spans (first word and word after the last, from 0, in order) and items.
    A null text has no words. Items without an id mark passages but are not
    listed. A benchmark whose windows exceed ``set_bytes`` is read in several
    parts, each against all documents.
    """
    windows = saved(item_windows(items, window), "benchmark_windows")
    size = windows.agg(F.sum(F.octet_length("words") + F.coalesce(F.octet_length("item_id"), F.lit(0)))).first()[0]
    parts = max(1, -(-(size or 0) // set_bytes))
    part = F.pmod(F.xxhash64("words", "item_id"), F.lit(parts))
    scans = [_scan(docs, windows.where(part == i)) for i in range(parts)]
    if parts == 1:
        return scans[0]
    hits = reduce(DataFrame.unionAll, [s.where(F.size("spans") > 0) for s in scans])
    merged = hits.groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).agg(
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))
    return scans[0].select("doc_id", "mark", "n_words").join(merged, same, "left").select(
        "doc_id", "mark", "n_words", *[F.coalesce(c, F.array().cast(t)).alias(c) for c, t in (
            ("spans", "array<struct<first: long, end: long>>"), ("items", "array<string>"))])


def words_in(spans: str) -> Column:
    """The number of words in a sorted list of spans, which may overlap."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, zero, lambda sum_, x: F.struct(
        (sum_.n + F.greatest(F.lit(0), x.end - F.greatest(x["first"], sum_.end))).alias("n"),
        F.greatest(sum_.end, x.end).alias("end")), lambda sum_: sum_.n)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in re.finditer(WORDS, text)]
    kept, end = [], 0
    for first, after in sorted(spans):
        kept.append(text[end:max(end, places[first][0])])
        end = max(end, places[after - 1][1])
    return "".join([*kept, text[end:]])


def remove_benchmark(docs: DataFrame, items: DataFrame, whole: bool = False, window: int = WINDOW) -> DataFrame:
    """The documents without passages of the benchmark, or with ``whole``
    without the documents that hold one. Columns stay as they are."""
    hits = find_passages(docs.select("doc_id", "text"), items, window).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "spans").dropDuplicates(["_id", "_mark"])
    packed = docs.select(F.struct(*docs.columns).alias("_doc"))
    same = (F.col("_doc.doc_id").cast("long").eqNullSafe(F.col("_id"))
            & (F.xxhash64("_doc.text") == F.col("_mark")))
    if whole:
        return packed.join(hits, same, "left_anti").select("_doc.*")

    @F.udf("string", useArrow=True)
    def cut(text, spans):
        return None if text is None else cut_words(text, [(s.first, s.end) for s in spans])
    # Only texts with a hit go through Python.
    text = F.when(F.col("spans").isNull(), F.col("_doc.text")).otherwise(
        cut(F.when(F.col("spans").isNotNull(), F.col("_doc.text")), "spans"))
    return packed.join(hits, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"_doc.`{c}`") for c in docs.columns])


def find_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of ``benchmark`` in all ``documents``."""
    found = find_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                          read_table(spark, folder, "benchmark"))
    hit = words_in("spans")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
