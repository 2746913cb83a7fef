"""Care pathways: each patient's encounter classes read as a state history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.columns import days_between, norm_lower
from wardline.functions.ranking import with_neighbours
from wardline.sources.tables import read_table

DEFAULT_END = "2026-12-01 00:00:00"
# The care-pathway states a deployment declares; the encounter classes plus
# two post-acute settings.
DECLARED_STATES = ("wellness", "ambulatory", "outpatient", "emergency", "urgentcare",
                   "inpatient", "home", "virtual", "hospice", "snf")


def state_history(encounters: DataFrame) -> DataFrame:
    """Per patient, encounters ordered by start then id: ``state`` (class
    lower-cased and trimmed), ``entered`` and ``exited`` (the next start)."""
    h = encounters.select("Id", "PATIENT", "START", norm_lower("ENCOUNTERCLASS").alias("state"))
    nb = with_neighbours(h, ["PATIENT"], ["START", "Id"], next_=["START", "state"])
    return nb.select("PATIENT", "Id", "state", F.col("START").alias("entered"),
                     F.col("next_START").alias("exited"), F.col("next_state").alias("next_state"))


def pathway_metrics(history: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    """Entries, distinct patients, current occupants and mean dwell days per state."""
    until = F.coalesce(F.col("exited"), F.lit(end).cast("timestamp"))
    return history.groupBy("state").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("PATIENT").alias("patients"),
        F.count_if(F.col("exited").isNull()).alias("current"),
        F.avg(days_between("entered", until)).alias("mean_dwell_days"))


_HISTORY_SQL = """
SELECT PATIENT, lower(trim(ENCOUNTERCLASS)) AS state, START AS entered,
       lead(START) OVER w AS exited, lead(lower(trim(ENCOUNTERCLASS))) OVER w AS next_state
FROM encounters WINDOW w AS (PARTITION BY PATIENT ORDER BY START, Id)
"""

PATHWAY_METRICS_SQL = f"""
WITH h AS ({_HISTORY_SQL})
SELECT state, count(*) AS entries, count(DISTINCT PATIENT) AS patients,
       count(*) FILTER (WHERE exited IS NULL) AS current,
       avg((epoch_us(coalesce(exited, TIMESTAMPTZ '2026-12-01 00:00:00+00')) - epoch_us(entered))
           / 86400000000.0) AS mean_dwell_days
FROM h GROUP BY state
"""


def transition_counts(history: DataFrame) -> DataFrame:
    """Counts of consecutive state pairs and their share of exits from the source."""
    pairs = (history.where(F.col("exited").isNotNull())
             .groupBy(F.col("state").alias("from_state"), F.col("next_state").alias("to_state"))
             .agg(F.count(F.lit(1)).alias("transitions")))
    # One row per state pair: a small table, so the per-state total is a window.
    total = F.sum("transitions").over(Window.partitionBy("from_state"))
    return pairs.withColumn("share", F.col("transitions") / total)


TRANSITION_COUNTS_SQL = f"""
WITH h AS ({_HISTORY_SQL}),
p AS (SELECT state AS from_state, next_state AS to_state, count(*) AS transitions
      FROM h WHERE exited IS NOT NULL GROUP BY 1, 2)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_state) AS share FROM p
"""


def unreached_states(encounters: DataFrame,
                     declared: Sequence[str] = DECLARED_STATES) -> DataFrame:
    """Declared states that no encounter ever entered."""
    spark = encounters.sparkSession
    visited = encounters.select(norm_lower("ENCOUNTERCLASS").alias("state")).distinct()
    states = spark.createDataFrame([(s,) for s in declared], "state string")
    return states.join(visited, "state", "left_anti")


UNREACHED_STATES_SQL = """
SELECT state FROM (VALUES ('wellness'), ('ambulatory'), ('outpatient'), ('emergency'),
  ('urgentcare'), ('inpatient'), ('home'), ('virtual'), ('hospice'), ('snf')) t(state)
WHERE state NOT IN (SELECT DISTINCT lower(trim(ENCOUNTERCLASS)) FROM encounters
                    WHERE ENCOUNTERCLASS IS NOT NULL)
"""


def pathway_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return pathway_metrics(state_history(read_table(spark, folder, "encounters")))


def transition_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return transition_counts(state_history(read_table(spark, folder, "encounters")))


def unreached_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return unreached_states(read_table(spark, folder, "encounters"))
