"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its runs of five words. Its signature has 80 parts
of 16 bits, each taken from the smallest value of the set under one hash
function; two documents differ in a part with the chance that their sets
differ. Signatures are cut into 16 chunks of 5 parts. If two signatures
differ in at most 31 parts, some chunk differs in at most one, so both
documents meet under a key made of that chunk without that part; most pairs
that differ in a few more parts meet as well. Signatures only bring pairs
together: every candidate is confirmed on the full sets.

Many candidates fall just short. To tell them apart before their sets are
read, each set also has a parity sketch: 1024 bits, each flipped once for every
member that hashes to it. Members that two sets share cancel out in the XOR of
their sketches, so its ones never outnumber the members that only one of them
has. Pairs with too many ones are no near copies, whatever their sets hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.columns import saved
from wardline.llm.components import connected_components
from wardline.llm.hashing import mixed, run_hashes, text_slices
from wardline.sources.tables import read_table

RUN = 5
CHUNKS = 16
CHUNK_PARTS = 5
PARTS = CHUNKS * CHUNK_PARTS
PARITY_LONGS = 16
SLICE_BYTES = 1_000_000     # text whose hashes are held at a time

_random = np.random.default_rng(11)
SHIFTS = _random.integers(0, 2**63, PARTS, dtype=np.uint64)
FACTORS = _random.integers(0, 2**63, PARTS, dtype=np.uint64) | np.uint64(1)


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct run hashes of each text in order, and their counts."""
    hashes, before = run_hashes(texts, RUN)
    sets = [np.unique(hashes[a:b]) for a, b in zip(before[:-1], before[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text", SLICE_BYTES):
            values, sizes = _distinct(batch["text"])
            some = np.flatnonzero(sizes)
            first = (np.cumsum(sizes) - sizes)[some]
            marks = np.zeros((2, len(sizes)), np.uint64)
            parts = np.zeros((len(sizes), PARTS), np.uint64)
            parity = np.zeros((len(sizes), PARITY_LONGS), np.uint64)
            if len(some):
                marks[0, some] = np.add.reduceat(values, first)
                marks[1, some] = np.add.reduceat(mixed(values), first)
                for k in range(PARTS):
                    parts[some, k] = np.minimum.reduceat((values ^ SHIFTS[k]) * FACTORS[k], first)
                bit = np.uint64(1) << (values & np.uint64(63))
                place = (values >> np.uint64(6)) % np.uint64(PARITY_LONGS)
                for k in range(PARITY_LONGS):
                    parity[some, k] = np.bitwise_xor.reduceat(np.where(place == k, bit, np.uint64(0)), first)
            short = (mixed(parts) & np.uint64(0xFFFF)).astype(np.uint16).astype(np.int16)
            signature, sketch = (pa.ListArray.from_arrays(
                pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel()))
                for x in (short, parity.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(marks[0].view(np.int64)),
                 pa.array(marks[1].view(np.int64)), signature, sketch],
                ["doc_id", "n_shingles", "mark1", "mark2", "signature", "parity"])


def describe_documents(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, a 128-bit mark that equal sets share,
    its signature and its parity sketch. Texts are read whole; null texts have empty sets."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _describe, "doc_id long, n_shingles long, mark1 long, mark2 long, signature array<short>, parity array<long>")


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text", SLICE_BYTES):
            values, sizes = _distinct(batch["text"])
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))],
                ["doc_id", "shingles"])


def _keys(signature: Column) -> Column:
    """One key per chunk and left-out part."""
    def key(i: Column) -> Column:
        chunk, out = F.floor(i / CHUNK_PARTS) * CHUNK_PARTS, i % CHUNK_PARTS
        rest = [F.get(signature, (chunk + (out + k) % CHUNK_PARTS).cast("int")) for k in range(1, CHUNK_PARTS)]
        return F.xxhash64(i, *rest)
    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), key)


def _may_link(n_a: Column, n_b: Column, parity_a: Column, parity_b: Column) -> Column:
    """Whether the sketches allow a similarity of 0.75: then at most a seventh
    of both sizes together are members of one set only."""
    ones = sum((F.bit_count(parity_a[i].bitwiseXOR(parity_b[i])) for i in range(PARITY_LONGS)), F.lit(0))
    return ones * 7 <= n_a + n_b


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with similarity 0.75 or more, decided on full sets.
    Pairs whose sizes or sketches rule that out are left out before."""
    near = pairs
    for side in "ab":
        near = near.join(classes.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                        F.col("parity").alias(f"p_{side}")), side)
    near = near.where((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * 75)
                      & _may_link(*map(F.col, ("n_a", "n_b", "p_a", "p_b")))).drop("p_a", "p_b")
    for side in "ab":
        near = near.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"s_{side}")), side)
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return near.where(shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * 75).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document (doc_id): n_shingles, component_id (the smallest doc_id that
    links reach from it) and kept (it is that document).

    Documents with equal sets form a class and take part as one. Every class is
    first compared with one pivot of each bucket it lies in; that ties large
    groups together with work in proportion to their size. What is left are
    pairs of one bucket in different components. Of these, a pair is compared
    only if enough of its shingles occur in other such documents at all and
    the parity sketches allow a link.

    Documents without words link with nothing. Rows that repeat a doc_id count
    as one document. Rows without doc_id come back with their own set size,
    a null component and kept.
    """
    described = saved(describe_documents(docs), "near_described")
    same = ["n_shingles", "mark1", "mark2"]
    classes = saved(described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min(F.struct("doc_id", "signature", "parity")).alias("first")).select("first.*", *same), "near_classes")

    keyed = classes.select("doc_id", F.explode(_keys(F.col("signature"))).alias("key")).repartition("key")
    pivots = keyed.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("doc_id", "key").alias("rank"), "doc_id"))["doc_id"].alias("pivot"),
        F.count(F.lit(1)).alias("members")).where("members > 1").drop("members")
    buckets = saved(keyed.join(pivots, "key"), "near_buckets")
    members = buckets.select("doc_id").distinct()
    sets = saved(docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id", "left_semi").mapInArrow(
        _list_sets, "doc_id long, shingles array<long>"), "near_sets")

    pairs = buckets.where("doc_id <> pivot").select(
        F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
    links = saved(_confirmed(pairs, classes, sets), "near_links")
    more = _links_between(buckets, connected_components(links), classes, sets)
    found = connected_components(links.union(more))

    named = classes.select("doc_id", *same).join(found, F.col("doc_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("class_component"))
    # A document whose rows differ lies in several classes.
    return described.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("class_component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def _in_mixed_buckets(placed: DataFrame) -> DataFrame:
    """The rows (key, component) of the keys under which components differ."""
    mixed_keys = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return placed.join(mixed_keys, "key", "left_semi")


def _links_between(buckets: DataFrame, components: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents of one bucket that lie in different components."""
    placed = buckets.select("key", "doc_id").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    open_rows = saved(_in_mixed_buckets(placed), "near_open")
    open_sets = sets.join(open_rows.select("doc_id").distinct(), "doc_id", "left_semi")
    listed = open_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    # A shingle that no other open document has cannot be shared. min and max
    # of the owners tell that, and name the owner of such a shingle.
    alone = (listed.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
             .where("doc_id = last").groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone")))
    able = classes.select("doc_id", "n_shingles", "parity").join(alone, "doc_id", "left").select(
        "doc_id", "n_shingles", "parity", (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("common")).where(
        "common * 100 >= n_shingles * 75")
    able = saved(able, "near_able")
    rows = _in_mixed_buckets(open_rows.join(able.select("doc_id"), "doc_id", "left_semi")).join(able, "doc_id")
    a, b = rows.alias("a"), rows.alias("b")
    most = F.least("a.common", "b.common")
    return _confirmed(
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.doc_id") < F.col("b.doc_id"))
               & (F.col("a.component") != F.col("b.component"))
               & (most * 100 >= (F.col("a.n_shingles") + F.col("b.n_shingles") - most) * 75)
               & _may_link(*map(F.col, ("a.n_shingles", "b.n_shingles", "a.parity", "b.parity"))))
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct(), classes, sets)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the groups of near copies among all ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
