"""Assignment of rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. With one
more shard, a row either stays or moves into the new one, so growing a data
set rewrites only the rows that move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.columns import saved, with_offset
from wardline.sources.tables import read_table

# A key lands on about ln(shards) shards on its way to the last; 64 landings
# are never needed for any count of shards that fits an int.
MOST_LANDINGS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``.

    The key's own pseudorandom numbers decide at which shard counts it would
    move: from landing ``b`` the next landing is floor((b + 1) / r) with r
    uniform in (0, 1]. The last landing below ``shards`` is its place. Null
    keys share one shard.
    """
    def step(state: Column, i: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1).cast("double") / F.lit(2.0 ** 31)
        onward = F.floor((state["next"] + 1) / draw).cast("long")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), onward.alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    landings = F.sequence(F.lit(1), F.lit(min(shards, MOST_LANDINGS)))
    return F.aggregate(landings, start, step, lambda s: s["at"]).cast("int")


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, its value with one more shard as ``grown_shard``, and
    ``slot``, the row's gapless number from 0 inside its shard.

    Slots number the rows of a shard in hash order of all columns; equal rows
    take neighbouring slots. ``df`` should hold small columns only, for it is
    written once so that every reader sees the same slots.
    """
    placed = saved(df.withColumns({"shard": jump_shard(F.col(key), shards),
                                   "grown_shard": jump_shard(F.col(key), shards + 1)}), "shard_rows")
    return with_offset(placed, ["shard"], df.columns, F.lit(1), "slot")


def shard_documents_job(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Place all ``documents`` in 40 shards by their id.

    ``size`` is the text's length in bytes plus 16 for the row's frame.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return shard_rows(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
