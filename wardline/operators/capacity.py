"""Occupied hospital beds per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.columns import norm_lower
from wardline.sources.tables import read_table

AS_OF = "2026-12-01 00:00:00"
GROUP = ["ORGANIZATION", "class", "day"]


def bed_census(encounters: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per hospital, class (inpatient or emergency) and UTC day: admissions, the
    most beds occupied at one moment, and the hours that beds were occupied.

    A stay counts on each of its days; open stays last until ``as_of``. Bed
    changes are summed per moment first, so the window over a hospital's day
    holds one row per moment at most.
    """
    stays = encounters.select(
        "ORGANIZATION", norm_lower("ENCOUNTERCLASS").alias("class"), F.col("START").alias("_from"),
        F.coalesce("STOP", F.lit(as_of).cast("timestamp")).alias("_to")).where(
        F.col("class").isin("inpatient", "emergency") & (F.col("_to") > F.col("_from")))
    days = stays.withColumn("day", F.explode(F.sequence(
        F.to_date("_from"), F.to_date(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND")))))
    start, end = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    parts = days.select(*GROUP, (F.to_date("_from") == F.col("day")).alias("_new"),
                        F.greatest("_from", start).alias("_from"), F.least("_to", end).alias("_to"))
    totals = parts.groupBy(*GROUP).agg(
        F.count_if("_new").alias("admissions"),
        (F.sum(F.unix_micros("_to") - F.unix_micros("_from")) / F.lit(3.6e9)).alias("bed_hours"))
    changes = parts.select(*GROUP, F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("beds")),
        F.struct(F.col("_to").alias("at"), F.lit(-1).alias("beds")))).alias("_c")).groupBy(
        *GROUP, F.col("_c.at").alias("_at")).agg(F.sum("_c.beds").alias("_beds"))
    so_far = Window.partitionBy(*GROUP).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = changes.withColumn("_occupied", F.sum("_beds").over(so_far)).groupBy(*GROUP).agg(
        F.max("_occupied").alias("peak"))
    same = [totals[c].eqNullSafe(peaks[c]) for c in GROUP]
    return totals.join(peaks, same).select(*[totals[c] for c in GROUP], "admissions", "peak", "bed_hours")


def bed_census_job(spark: SparkSession, folder: str) -> DataFrame:
    return bed_census(read_table(spark, folder, "encounters"))


BED_CENSUS_SQL = """
WITH s AS (SELECT ORGANIZATION, lower(trim(ENCOUNTERCLASS)) AS class, START AS f,
                  coalesce(STOP, TIMESTAMPTZ '2026-12-01 00:00:00+00') AS t FROM encounters),
d AS (SELECT ORGANIZATION, class, f, t,
             unnest(generate_series(date_trunc('day', f), t - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM s WHERE class IN ('inpatient', 'emergency') AND t > f),
p AS (SELECT ORGANIZATION, class, day, CAST(f >= day AS INTEGER) AS fresh, greatest(f, day) AS f,
             least(t, day + INTERVAL 1 DAY) AS t FROM d),
peaks AS (SELECT a.ORGANIZATION, a.class, a.day, a.f AS at, count(*) AS beds
          FROM (SELECT DISTINCT ORGANIZATION, class, day, f FROM p) a
          JOIN p b ON b.ORGANIZATION = a.ORGANIZATION AND b.class = a.class AND b.day = a.day AND b.f <= a.f AND b.t > a.f
          GROUP BY ALL),
m AS (SELECT ORGANIZATION, class, day, max(beds) AS peak FROM peaks GROUP BY ALL)
SELECT p.ORGANIZATION, p.class, CAST(p.day AS DATE) AS day, CAST(sum(fresh) AS BIGINT) AS admissions, any_value(peak) AS peak,
       sum(epoch_us(t) - epoch_us(f)) / 3600000000.0 AS bed_hours
FROM p JOIN m ON m.ORGANIZATION = p.ORGANIZATION AND m.class = p.class AND m.day = p.day
GROUP BY p.ORGANIZATION, p.class, p.day
"""
