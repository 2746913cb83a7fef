"""Checks and inventories of the relational export before analysts use it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.selections import DEATH_CERTIFICATION_CODE
from wardline.session import new_run_dir
from wardline.sources.snapshots import publish_snapshot
from wardline.sources.tables import read_tables

AUDITED = ("encounters", "observations", "procedures", "conditions", "medications")


def _checks(table: str) -> list[str]:
    without = {"encounters": "no_encounter", "observations": "stop_before_start"}.get(table)
    every = ["repeat", "no_patient", "no_encounter", "stop_before_start", "after_death"]
    return [c for c in every if c != without]


def failing_rows(name: str, table: DataFrame, patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """The rows of one table that fail a check: ``table_name``, ``check``,
    ``times`` (how many equal rows fail it) and the row as JSON.

    Equal rows are counted first, so a row that is repeated very often costs
    one row in the joins.
    """
    counted = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    people = patients.groupBy(F.col("Id").alias("_person")).agg(F.max("DEATHDATE").alias("_death"))
    x = counted.join(people, F.col("PATIENT") == F.col("_person"), "left")
    certifies = F.coalesce(F.col("CODE") == DEATH_CERTIFICATION_CODE, F.lit(False))
    if name == "encounters":
        x = x.withColumn("_certifies", certifies)
    else:
        visits = encounters.groupBy(F.col("Id").alias("_visit")).agg(F.bool_or(certifies).alias("_certifies"))
        x = x.join(visits, F.col("ENCOUNTER") == F.col("_visit"), "left")
    start = "DATE" if name == "observations" else "START"
    fails = {
        "repeat": F.col("_n") > 1,
        "no_patient": F.col("_person").isNull(),
        "after_death": (F.to_date(start) > F.col("_death")) & ~F.coalesce("_certifies", F.lit(False)),
    }
    if name != "encounters":
        fails["no_encounter"] = F.col("ENCOUNTER").isNotNull() & F.col("_visit").isNull()
    if name != "observations":
        fails["stop_before_start"] = F.col("STOP") < F.col("START")
    found = F.array(*[F.when(failed, F.struct(
        F.lit(check).alias("check"), (F.col("_n") - int(check == "repeat")).alias("times")))
        for check, failed in fails.items()])
    return x.select(F.to_json(F.struct(*table.columns)).alias("row"),
                    F.explode(F.filter(found, lambda f: f.isNotNull())).alias("_f")).select(
        F.lit(name).alias("table_name"), "_f.check", "_f.times", "row")


def warehouse_audit(tables: dict[str, DataFrame], patients: DataFrame, quarantine: str) -> DataFrame:
    """Check every table for repeats, broken references, impossible spans and
    entries after death. Failing rows are published under ``quarantine``; the
    result counts them per table and check, also where nothing fails."""
    failing = reduce(DataFrame.unionByName, [
        failing_rows(name, table, patients, tables["encounters"]) for name, table in tables.items()])
    failed = publish_snapshot(failing, quarantine, "failing_rows").groupBy("table_name", "check").agg(
        F.sum("times").alias("failed"))
    checked = reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.explode(F.array(*map(F.lit, _checks(name)))).alias("check"), "rows")
        for name, table in tables.items()])
    return checked.join(failed, ["table_name", "check"], "left").select(
        "table_name", "check", "rows", F.coalesce("failed", F.lit(0)).alias("failed"))


def concept_rollup(conditions: DataFrame, procedures: DataFrame, medications: DataFrame,
                   observations: DataFrame) -> DataFrame:
    """Entries and distinct patients per code and year, per code, per kind of
    entry and overall. Repeated rows count once."""
    def entries(kind: str, table: DataFrame, time: str = "START") -> DataFrame:
        return table.distinct().select(F.lit(kind).alias("kind"), F.col("CODE").alias("code"),
                                       F.year(time).alias("year"), "PATIENT")
    every = (entries("condition", conditions).unionByName(entries("procedure", procedures))
             .unionByName(entries("medication", medications))
             .unionByName(entries("observation", observations, "DATE")))
    # One row per patient before the levels multiply the rows.
    per_patient = every.groupBy("kind", "code", "year", "PATIENT").agg(F.count(F.lit(1)).alias("_n"))
    level = F.element_at(F.array(*map(F.lit, ["year", "code", "", "kind", "", "", "", "all"])),
                         (F.grouping_id() + 1).cast("int"))
    return per_patient.rollup("kind", "code", "year").agg(
        level.alias("level"), F.sum("_n").alias("entries"), F.countDistinct("PATIENT").alias("patients")).select(
        "level", "kind", "code", "year", "entries", "patients")


CONCEPT_ROLLUP_SQL = """
WITH entries AS (
  SELECT 'condition' AS kind, CODE AS code, year(START) AS year, PATIENT FROM (SELECT DISTINCT * FROM conditions)
  UNION ALL SELECT 'procedure', CODE, year(START), PATIENT FROM (SELECT DISTINCT * FROM procedures)
  UNION ALL SELECT 'medication', CODE, year(START), PATIENT FROM (SELECT DISTINCT * FROM medications)
  UNION ALL SELECT 'observation', CODE, year(DATE), PATIENT FROM (SELECT DISTINCT * FROM observations))
SELECT CASE grouping(kind, code, year) WHEN 0 THEN 'year' WHEN 1 THEN 'code' WHEN 3 THEN 'kind' ELSE 'all' END AS level,
       kind, code, CAST(year AS INTEGER) AS year, count(*) AS entries, count(DISTINCT PATIENT) AS patients
FROM entries GROUP BY ROLLUP (kind, code, year)
"""


# Jobs over a folder of tables --------------------------------------------

def warehouse_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = dict(zip(AUDITED, read_tables(spark, folder, *AUDITED)))
    return warehouse_audit(tables, *read_tables(spark, folder, "patients"), new_run_dir(spark, "audit"))


def concept_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return concept_rollup(*read_tables(spark, folder, "conditions", "procedures", "medications", "observations"))
