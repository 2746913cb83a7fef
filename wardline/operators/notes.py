"""Clinical notes: what was known, found and done at each visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years
from wardline.operators.claims import NO_INSURANCE, attach_coverage, coverage_periods
from wardline.operators.visits import active_entries
from wardline.sources.tables import read_tables


def _listed(title: str, items: str) -> Column:
    return F.when(F.size(items) > 0, F.concat(F.lit(f"{title}: "), F.array_join(items, "; "), F.lit(".")))


def visit_notes(encounters: DataFrame, patients: DataFrame, conditions: DataFrame, medications: DataFrame,
                procedures: DataFrame, coverage: DataFrame, payers: DataFrame) -> DataFrame:
    """A note per encounter with the patient's age and insurance, the problems
    and drugs active at its start, and the diagnoses, procedures and
    prescriptions made at the visit. Repeated rows change nothing."""
    births = patients.select(F.col("Id").alias("PATIENT"), "BIRTHDATE")
    names = F.broadcast(payers.select(F.col("payer_id").alias("payer"), F.col("name").alias("_name")))
    insured = coverage.select("Id", "payer").join(names, "payer", "left").select("Id", F.when(
        F.col("payer") == NO_INSURANCE, NO_INSURANCE).otherwise(F.col("_name")).alias("insurance"))
    notes = (encounters.select("Id", "PATIENT", "START").join(births, "PATIENT", "left").join(insured, "Id", "left")
             .join(active_entries(encounters, conditions, medications, "DESCRIPTION"), "Id", "left"))
    for facts, name in ((conditions, "new_conditions"), (procedures, "procedures"), (medications, "prescriptions")):
        made = facts.groupBy(F.col("ENCOUNTER").alias("Id")).agg(F.array_sort(F.collect_set("DESCRIPTION")).alias(name))
        notes = notes.join(made, "Id", "left")
    lists = ["active_conditions", "active_medications", "new_conditions", "procedures", "prescriptions"]
    notes = notes.select("Id", "PATIENT", "START", completed_years("BIRTHDATE", "START").alias("age"), "insurance",
                         *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in lists])
    note = F.concat_ws(
        "\n", F.concat(F.lit("Visit on "), F.date_format("START", "yyyy-MM-dd"), F.lit(".")),
        F.when(F.col("age").isNotNull(), F.concat(F.lit("Patient aged "), F.col("age"), F.lit(" years."))),
        F.when(F.col("insurance").isNotNull(), F.concat(F.lit("Insurance: "), F.col("insurance"), F.lit("."))),
        _listed("Active problems", "active_conditions"), _listed("Current drugs", "active_medications"),
        _listed("Diagnosed today", "new_conditions"), _listed("Done today", "procedures"),
        _listed("Prescribed today", "prescriptions"))
    return notes.select("Id", "PATIENT", "age", "insurance", *lists, note.alias("note"))


def visit_notes_job(spark: SparkSession, folder: str) -> DataFrame:
    enc, pat, cond, med, proc, enr, pay = read_tables(
        spark, folder, "encounters", "patients", "conditions", "medications", "procedures", "enrolments", "payers")
    return visit_notes(enc, pat, cond, med, proc, attach_coverage(enc, coverage_periods(enr, pat)), pay)


VISIT_NOTES_SQL = """
WITH c AS (SELECT DISTINCT PATIENT, DESCRIPTION, CAST(START AS TIMESTAMPTZ) s, CAST(STOP AS TIMESTAMPTZ) e FROM conditions),
ac AS (SELECT en.Id, list_sort(list_distinct(list(c.DESCRIPTION))) l FROM encounters en
       JOIN c ON c.PATIENT = en.PATIENT AND c.s <= en.START AND (c.e IS NULL OR c.e > en.START) GROUP BY en.Id),
am AS (SELECT en.Id, list_sort(list_distinct(list(m.DESCRIPTION))) l FROM encounters en
       JOIN medications m ON m.PATIENT = en.PATIENT AND m.START <= en.START AND (m.STOP IS NULL OR m.STOP > en.START)
       GROUP BY en.Id),
nc AS (SELECT ENCOUNTER Id, list_sort(list_distinct(list(DESCRIPTION))) l FROM conditions GROUP BY 1),
np AS (SELECT ENCOUNTER Id, list_sort(list_distinct(list(DESCRIPTION))) l FROM procedures GROUP BY 1),
nm AS (SELECT ENCOUNTER Id, list_sort(list_distinct(list(DESCRIPTION))) l FROM medications GROUP BY 1)
SELECT en.Id, en.PATIENT,
       CAST(date_sub('year', p.BIRTHDATE, CAST(en.START AS DATE)) AS INTEGER) AS age,
       coalesce(ac.l, []) AS active_conditions, coalesce(am.l, []) AS active_medications,
       coalesce(nc.l, []) AS new_conditions, coalesce(np.l, []) AS procedures, coalesce(nm.l, []) AS prescriptions
FROM encounters en LEFT JOIN patients p ON p.Id = en.PATIENT
LEFT JOIN ac ON ac.Id = en.Id LEFT JOIN am ON am.Id = en.Id LEFT JOIN nc ON nc.Id = en.Id
LEFT JOIN np ON np.Id = en.Id LEFT JOIN nm ON nm.Id = en.Id
"""
