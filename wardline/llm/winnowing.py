"""Document fingerprints by winnowing.

The hashes of all runs of K words are read through a window of W consecutive
runs, and the smallest hash of each window is kept with its position; of equal
hashes the rightmost counts. Two texts that share K + W - 1 words in a row
always share a fingerprint, wherever the passage stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.ranking import with_next
from wardline.llm.columns import words_of
from wardline.sources.tables import read_table

RUN = 4
WINDOW = 8
# A run's hash (36 bits) and its position counted from the far end (27 bits)
# share one long, so the least value is the smallest hash, rightmost on ties.
POSITION_BITS = 27
LAST_POSITION = (1 << POSITION_BITS) - 1
HASH_MASK = (1 << 36) - 1
NO_ID = -(2 ** 63)      # stands for a null doc_id while texts are dealt out


def _pair(values: str, step: int):
    return lambda x, i: F.xxhash64(x, F.get(F.col(values), i + step))


def _least(values: str, step: int):
    return lambda x, i: F.least(x, F.get(F.col(values), i + step))


def winnow(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the fingerprint of column ``text`` as an array of
    (hash, position), in text order; positions count words from 0.

    Hashes of runs and minima of windows are built by doubling, so each word
    costs a few operations whatever the window. A text shorter than a full
    window keeps its one smallest hash; a text without words has none.
    """
    runs = F.size("_words") - (RUN - 1)
    step = df.withColumn("_words", words_of(text))
    step = step.withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w)))
    step = step.withColumn("_h2", F.transform("_h", _pair("_h", 1)))
    step = step.withColumn("_value", F.transform("_h2", lambda x, i: F.shiftleft(
        F.xxhash64(x, F.get(F.col("_h2"), i + 2)).bitwiseAND(HASH_MASK), POSITION_BITS).bitwiseOR(
            (F.lit(LAST_POSITION) - i).cast("long"))))
    step = step.withColumn("_value", F.when(F.size("_words") > 0, F.slice(
        "_value", 1, F.greatest(runs, F.lit(1)))).otherwise(F.col("_value")))
    for width in (1, 2, 4):
        step = step.withColumn(f"_m{width}", F.transform(
            "_value" if width == 1 else f"_m{width // 2}",
            _least("_value" if width == 1 else f"_m{width // 2}", width)))
    windows = F.greatest(F.size("_value") - (WINDOW - 1), F.lit(1))
    return (step
            .withColumn("_kept", F.array_distinct(F.slice("_m4", 1, windows)))
            .withColumn(name, F.transform("_kept", lambda v: F.struct(
                F.shiftright(v, POSITION_BITS).alias("hash"),
                (F.lit(LAST_POSITION) - v.bitwiseAND(LAST_POSITION)).cast("int").alias("position"))))
            .drop("_words", "_h", "_h2", "_value", "_m1", "_m2", "_m4", "_kept"))


def likeness(left: Column, right: Column) -> Column:
    """Share of the hashes in either of two lists that both have, 0 to 1. Two
    empty lists are alike."""
    every = F.size(F.array_union(left, right))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / every)


def digest(fingerprint: str) -> Column:
    """A 128-bit name of a fingerprint, for storage and comparison."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col(fingerprint))), 16, "0")
                              for seed in (1, 2)]))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, as a running check
    of how well fingerprints tell edits from other texts.

    The edit replaces the last quarter of a text by as many characters from
    the start of the next document in ascending ``doc_id``; after the last
    comes the first. Null texts count as empty. Rows that repeat a ``doc_id``
    are all kept and share the next document, of which the smallest text
    counts. Rows without ``doc_id`` come before all others.
    """
    # Both sides of the join below read the texts from one exchange. That takes
    # equal columns and a key that needs no filter for nulls.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ids = texts.groupBy("key").agg(F.max(F.floor(F.length("text") / 4)).alias("wanted"))
    first = ids.agg(F.min("key")).first()[0]
    ring = with_next(ids, [], ["key"], ["key"]).select(
        F.coalesce("next_key", F.lit(first or 0)).alias("key"), F.col("key").alias("previous"), "wanted")
    dealt = texts.repartition("key")
    marked = winnow(dealt.join(ring, "key"), "text", "marks")
    gifts = marked.groupBy("previous").agg(F.min(F.struct(
        F.expr("left(text, int(wanted))").alias("start"), F.col("marks.hash").alias("hashes"))).alias("gift"))
    both = dealt.join(gifts, F.col("key") == F.col("previous"), "left").select(
        F.nullif("key", F.lit(NO_ID)).alias("doc_id"), "text",
        F.length("text").cast("long").alias("n_chars"), F.col("gift.start").alias("start"),
        F.col("gift.hashes").alias("next_hashes"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = both.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")),
        F.substring("start", F.lit(1), quarter))).drop("start")
    return winnow(winnow(edited, "text", "fingerprint"), "edited", "edited_fingerprint")


def fingerprint_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all ``documents`` and their edited versions, and compare
    each text with its edit and with the next document."""
    marked = fingerprint_edits(read_table(spark, folder, "documents"))
    return marked.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        digest("fingerprint").alias("fingerprint"),
        digest("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint.hash"), F.col("edited_fingerprint.hash")).alias("near_edited"),
        likeness(F.col("fingerprint.hash"), F.col("next_hashes")).alias("near_next"))
