"""Time-range and as-of lookups between anchor rows and fact rows.

Both lookups keep the group key (a patient) as an equality and avoid
per-group windows and pairwise joins, so a patient with a huge history costs
no more than the same rows spread over many patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.ranking import running_sum_within, sequence_within


def _seconds(value: float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(value)))


def count_in_window(anchors: DataFrame, facts: DataFrame, by: Sequence[str],
                    anchor_time: str, fact_time: str, name: str,
                    back_seconds: float = 0, ahead_seconds: float = 0) -> DataFrame:
    """Count facts of the same group with time in
    ``[anchor - back_seconds, anchor + ahead_seconds]`` (both ends inclusive).

    Every anchor row is returned with its count (0 when nothing matches).
    Facts are first reduced to counts per (group, time), then bucketed by UTC
    day; each distinct anchor visits only the day buckets its window touches,
    so the join is an equi-join on (group, day) and never pairs all rows of a
    group with each other.
    """
    by = list(by)
    per_time = (facts.where(F.col(fact_time).isNotNull())
                .groupBy(*by, F.col(fact_time).alias("_ft"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_day", F.to_date("_ft")))
    lower = F.col(anchor_time) - _seconds(back_seconds)
    upper = F.col(anchor_time) + _seconds(ahead_seconds)
    probes = (anchors.select(*by, anchor_time).where(F.col(anchor_time).isNotNull())
              .distinct()
              .withColumn("_day", F.explode(F.sequence(F.to_date(lower),
                                                       F.to_date(upper)))))
    hits = (probes.join(per_time, on=[*by, "_day"], how="inner")
            .where((F.col("_ft") >= lower) & (F.col("_ft") <= upper))
            .groupBy(*by, anchor_time).agg(F.sum("_n").alias(name)))
    return (anchors.join(hits, on=[*by, anchor_time], how="left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def count_in_lookback(anchors: DataFrame, facts: DataFrame, by: Sequence[str],
                      anchor_time: str, fact_time: str, lookback_days: int,
                      name: str) -> DataFrame:
    """Count facts with ``anchor - lookback_days <= fact <= anchor``."""
    return count_in_window(anchors, facts, by, anchor_time, fact_time, name,
                           back_seconds=lookback_days * 86400)


def facts_before(queries: DataFrame, facts: DataFrame, by: Sequence[str],
                 query_time: str, fact_time: str, query_id: str,
                 include_equal: bool = True, name: str = "_before") -> DataFrame:
    """For each query row, count the facts of its group ordered before it.

    A fact is before a query when its time is earlier, or equal and
    ``include_equal``. ``query_id`` must be unique over ``queries``. Returns
    ``queries`` with ``name`` added. Combined with :func:`number_facts` this
    turns an as-of lookup into an equi-join: the latest fact at or before a
    query is the fact numbered ``name``, and the first fact after it is the
    fact numbered ``name + 1``.
    """
    by = list(by)
    fact_kind, query_kind = (0, 1) if include_equal else (1, 0)
    q = queries.select(*by, F.col(query_time).alias("_t"),
                       F.lit(query_kind).alias("_k"),
                       F.col(query_id).cast("string").alias("_qid"),
                       F.lit(0).alias("_w"))
    f = facts.select(*by, F.col(fact_time).alias("_t"), F.lit(fact_kind).alias("_k"),
                     F.lit(None).cast("string").alias("_qid"), F.lit(1).alias("_w"))
    counted = running_sum_within(q.unionByName(f), by, ["_t", "_k", "_qid"], "_w",
                                 name="_cnt")
    counted = counted.where(F.col("_k") == query_kind).select(
        F.col("_qid"), F.col("_cnt").cast("bigint").alias(name))
    return (queries.join(counted, F.col(query_id).cast("string") == F.col("_qid"), "left")
            .drop("_qid"))


def number_facts(facts: DataFrame, by: Sequence[str], fact_time: str,
                 fact_order: Sequence[str | Column] = (), name: str = "_fact_no") -> DataFrame:
    """Number facts 1.. inside their group by ``fact_time`` then ``fact_order``."""
    return sequence_within(facts, by, [fact_time, *fact_order], name=name)
