"""Shards depend on key and count alone and move only into a new shard."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents
from wardline.llm import sharding


def test_growth_moves_rows_only_into_the_new_shard(spark):
    keys = spark.range(20000)
    for shards in (1, 2, 7, 40):
        got = keys.select(sharding.jump_shard(F.col("id"), shards).alias("a"),
                          sharding.jump_shard(F.col("id"), shards + 1).alias("b")).collect()
        assert {r.a for r in got} == set(range(shards))
        assert all(r.a == r.b or r.b == shards for r in got)
        moved = sum(r.a != r.b for r in got) / len(got)
        assert abs(moved - 1 / (shards + 1)) < 0.02
        assert min(Counter(r.a for r in got).values()) > 0.8 * len(got) / shards


def test_slots_have_no_gaps_with_odd_rows(spark):
    rows = documents() + documents()[:5] + [(None, None, None, None, None)] * 3
    df = spark.createDataFrame(rows, SCHEMA).select("doc_id", "source")
    got = sharding.shard_rows(df, "doc_id", 5).collect()
    assert len(got) == len(rows)
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_rows(df.limit(0), "doc_id", 5).count() == 0
