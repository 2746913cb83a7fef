"""Symptom readings: the care a patient needs and the course of each condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years, midnight_utc, norm_lower
from wardline.sources.tables import read_table, read_tables

AS_OF = "2026-12-01 00:00:00"
# Care by total severity, most urgent first; symptoms from 20 on are listed.
CARE_ABOVE = ((500, "emergency"), (350, "urgent"), (300, "outpatient"))
LISTED_FROM = 20


def symptom_burden(symptoms: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per patient the summed severity of what is unresolved at ``as_of``.

    A symptom counts with its greatest unresolved severity, whatever causes
    it. Patients whose symptoms are all resolved have a total of 0.
    """
    t = F.lit(as_of).cast("timestamp")
    unresolved = (F.col("ONSET") <= t) & (F.col("RESOLVED").isNull() | (F.col("RESOLVED") > t))
    worst = symptoms.groupBy("PATIENT", norm_lower("SYMPTOM").alias("symptom")).agg(
        F.max(F.when(unresolved, F.col("SEVERITY"))).alias("severity"))
    care = F.lit("none")
    for bound, name in reversed(CARE_ABOVE):
        care = F.when(F.col("total") > bound, name).otherwise(care)
    return worst.groupBy("PATIENT").agg(
        F.coalesce(F.sum("severity"), F.lit(0)).alias("total"),
        F.array_sort(F.collect_list(F.when(F.col("severity") >= LISTED_FROM, F.col("symptom"))))
        .alias("active_symptoms")).withColumn("care", care)


SYMPTOM_BURDEN_SQL = """
WITH worst AS (
  SELECT PATIENT, lower(trim(SYMPTOM)) AS symptom,
         max(SEVERITY) FILTER (WHERE ONSET <= TIMESTAMP '2026-12-01'
                               AND (RESOLVED IS NULL OR RESOLVED > TIMESTAMP '2026-12-01')) AS severity
  FROM symptoms GROUP BY ALL),
totals AS (
  SELECT PATIENT, CAST(coalesce(sum(severity), 0) AS BIGINT) AS total,
         coalesce(list(symptom ORDER BY symptom) FILTER (WHERE severity >= 20), []) AS active_symptoms
  FROM worst GROUP BY PATIENT)
SELECT *, CASE WHEN total > 500 THEN 'emergency' WHEN total > 350 THEN 'urgent'
               WHEN total > 300 THEN 'outpatient' ELSE 'none' END AS care
FROM totals
"""


def condition_symptoms(conditions: DataFrame, symptoms: DataFrame, patients: DataFrame) -> DataFrame:
    """Per span of a condition the readings it caused, symptom by symptom.

    Readings without a severity and repeated rows do not count. ``symptoms``
    has one element per symptom, with its severities in time order; a span
    without readings has an empty array.
    """
    span = ["PATIENT", "CODE", "START", "STOP"]
    readings = symptoms.distinct().where("SEVERITY is not null").select(
        F.col("PATIENT").alias("_patient"), F.col("CONDITION").alias("_cause"),
        norm_lower("SYMPTOM").alias("symptom"), "SEVERITY", "ONSET")
    during = ((F.col("PATIENT") == F.col("_patient")) & (F.col("CODE") == F.col("_cause"))
              & (F.col("ONSET") >= midnight_utc("START"))
              & (F.col("STOP").isNull() | (F.col("ONSET") <= midnight_utc("STOP"))))
    course = (conditions.select(*span).distinct().join(readings, during, "left")
              .groupBy(*span, "symptom").agg(
                  F.array_sort(F.collect_list(F.struct("ONSET", "SEVERITY")))["SEVERITY"].alias("severities")))
    births = patients.select(F.col("Id").alias("PATIENT"), "BIRTHDATE").distinct()
    return (course.groupBy(*span).agg(F.array_sort(F.collect_list(
                F.when(F.col("symptom").isNotNull(), F.struct("symptom", "severities")))).alias("symptoms"))
            .join(births, "PATIENT", "left")
            .select(*span, completed_years("BIRTHDATE", "START").alias("age_start"),
                    completed_years("BIRTHDATE", "STOP").alias("age_end"),
                    F.size("symptoms").alias("symptom_count"), "symptoms"))


# Jobs over a folder of tables --------------------------------------------

def symptom_burden_job(spark: SparkSession, folder: str) -> DataFrame:
    return symptom_burden(read_table(spark, folder, "symptoms"))


def condition_symptoms_job(spark: SparkSession, folder: str) -> DataFrame:
    return condition_symptoms(*read_tables(spark, folder, "conditions", "symptoms", "patients"))
