"""Vaccination coverage of young children, and whom to recall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import new_run_dir
from wardline.sources.snapshots import publish_snapshot
from wardline.sources.tables import read_tables

AS_OF = "2026-12-01"
BORN_FROM = "2012-01-01"        # doses aren't recorded before
# Doses needed before the second birthday, by vaccine code (CVX).
DOSES_NEEDED = {"08": 3, "20": 4, "10": 3, "03": 1}


def doses_by_two(patients: DataFrame, registry: DataFrame, needed: dict[str, int] = DOSES_NEEDED,
                 as_of: str = AS_OF, born_from: str = BORN_FROM) -> DataFrame:
    """One row per child who reached the second birthday by ``as_of``, and
    vaccine: birth_year, region, doses ``given`` before that birthday (one a
    day at most) and doses ``needed``."""
    second = F.add_months("BIRTHDATE", 24)
    children = patients.where(
        (F.col("BIRTHDATE") >= F.lit(born_from).cast("date")) & (second <= F.lit(as_of).cast("date"))
        & (F.col("DEATHDATE").isNull() | (F.col("DEATHDATE") >= second))).select(
        F.col("Id").alias("patient"), "BIRTHDATE", second.alias("_second"), F.col("REGION").alias("region"))
    given = registry.where(F.col("IMMUNIZATION.CODE").isin(*needed)).select(
        F.col("PATIENT").alias("patient"), F.col("IMMUNIZATION.CODE").alias("vaccine"),
        F.to_date("IMMUNIZATION.DATE").alias("_date"))
    counted = given.join(children, "patient").where(
        (F.col("_date") >= F.col("BIRTHDATE")) & (F.col("_date") < F.col("_second"))).groupBy("patient", "vaccine").agg(
        F.countDistinct("_date").alias("given"))
    wanted = F.explode(F.array(*[F.struct(F.lit(code).alias("vaccine"), F.lit(n).alias("needed"))
                                 for code, n in needed.items()]))
    return children.withColumn("_w", wanted).select("patient", F.year("BIRTHDATE").alias("birth_year"), "region", "_w.*").join(
        counted, ["patient", "vaccine"], "left").fillna(0, ["given"])


def vaccination_coverage(doses: DataFrame) -> DataFrame:
    """Children and complete ones per birth year, region (null: all together) and
    vaccine; ``all`` counts those complete in every vaccine."""
    each = doses.select("patient", "birth_year", "region", "vaccine", (F.col("given") >= F.col("needed")).alias("_done"))
    every = each.groupBy("patient", "birth_year", "region").agg(F.min("_done").alias("_done")).withColumn("vaccine", F.lit("all"))
    regions = F.explode(F.array_distinct(F.array("region", F.lit(None).cast("string"))))
    counts = each.unionByName(every).withColumn("region", regions).groupBy("birth_year", "region", "vaccine").agg(
        F.count(F.lit(1)).alias("children"), F.count_if("_done").alias("complete"))
    return counts.withColumn("share", F.col("complete") / F.col("children"))


def vaccination_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report the coverage, and write ``recall_list``: a line per child and
    vaccine with missing doses."""
    root = new_run_dir(spark, "vaccination")
    doses = publish_snapshot(doses_by_two(*read_tables(spark, folder, "patients", "registry")), root, "doses")
    publish_snapshot(doses.where("given < needed").select("patient", "vaccine", "given", "needed"), root, "recall_list")
    return vaccination_coverage(doses)


VACCINATION_COVERAGE_SQL = """
WITH needed(vaccine, n) AS (VALUES ('08', 3), ('20', 4), ('10', 3), ('03', 1)),
kids AS (SELECT Id, BIRTHDATE b, CAST(BIRTHDATE + INTERVAL 2 YEAR AS DATE) s, REGION FROM patients
         WHERE BIRTHDATE >= DATE '2012-01-01' AND CAST(BIRTHDATE + INTERVAL 2 YEAR AS DATE) <= DATE '2026-12-01'
           AND (DEATHDATE IS NULL OR DEATHDATE >= CAST(BIRTHDATE + INTERVAL 2 YEAR AS DATE))),
given AS (SELECT k.Id, r.IMMUNIZATION.CODE vaccine, count(DISTINCT CAST(r.IMMUNIZATION.DATE AS DATE)) n
          FROM kids k JOIN registry r ON r.PATIENT = k.Id
          WHERE CAST(r.IMMUNIZATION.DATE AS DATE) >= k.b AND CAST(r.IMMUNIZATION.DATE AS DATE) < k.s GROUP BY 1, 2),
each_ AS (SELECT k.Id, year(k.b) y, k.REGION, d.vaccine, coalesce(g.n, 0) >= d.n AS done
          FROM kids k CROSS JOIN needed d LEFT JOIN given g ON g.Id = k.Id AND g.vaccine = d.vaccine),
both_ AS (SELECT * FROM each_ UNION ALL SELECT Id, y, REGION, 'all', bool_and(done) FROM each_ GROUP BY 1, 2, 3)
SELECT CAST(y AS INTEGER) AS birth_year, REGION AS region, vaccine, count(*) AS children, count(*) FILTER (done) AS complete,
       count(*) FILTER (done) / count(*) AS share
FROM both_ GROUP BY GROUPING SETS ((y, REGION, vaccine), (y, vaccine))
"""
