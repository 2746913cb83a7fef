"""Emergency visits followed into primary care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import days_between
from wardline.functions.temporal import facts_before, number_facts
from wardline.operators.selections import ed_encounters, primary_care_encounters
from wardline.sources.tables import read_table

WITHIN_DAYS = 30


def ed_referrals(encounters: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Per emergency visit the patient's first primary care encounter from its
    end on, at most ``within_days`` later, and who took the patient over.

    Visits that count as primary care themselves are left out. Visits and
    encounters are matched by their place in the patient's sequence, so the
    work does not grow with the pairs of a busy patient.
    """
    primary = primary_care_encounters(encounters)
    visits = (ed_encounters(encounters).join(primary.select("Id"), "Id", "left_anti")
              .select("Id", "PATIENT", F.coalesce("STOP", "START").alias("end_ts"),
                      F.col("PROVIDER").alias("from_provider")))
    counted = facts_before(visits, primary, ["PATIENT"], "end_ts", "START", "Id", include_equal=False)
    following = number_facts(primary, ["PATIENT"], "START", ["Id"]).select(
        "PATIENT", (F.col("_fact_no") - 1).alias("_before"), F.col("Id").alias("referral_id"),
        F.col("PROVIDER").alias("to_provider"), F.col("START").alias("_start"))
    days = days_between("end_ts", "_start")
    soon = days <= within_days
    return counted.join(following, ["PATIENT", "_before"], "left").select(
        "Id", "PATIENT", "end_ts", "from_provider", F.when(soon, F.col("referral_id")).alias("referral_id"),
        F.when(soon, F.col("to_provider")).alias("to_provider"), F.when(soon, days).alias("days_to_care"))


ED_REFERRALS_SQL = """
WITH marked AS (
  SELECT *, coalesce(contains(lower(DESCRIPTION), 'primary') OR contains(lower(DESCRIPTION), 'clinic'), false) AS is_primary
  FROM encounters),
visits AS (
  SELECT Id, PATIENT, coalesce(STOP, START) AS end_ts, PROVIDER AS from_provider FROM marked
  WHERE NOT is_primary AND (lower(ENCOUNTERCLASS) = 'emergency' OR contains(lower(DESCRIPTION), 'emergency'))),
handoffs AS (
  SELECT v.Id, p.Id AS referral_id, p.PROVIDER AS to_provider, p.START,
         row_number() OVER (PARTITION BY v.Id ORDER BY p.START, p.Id) AS place
  FROM visits v JOIN marked p ON p.PATIENT = v.PATIENT AND p.is_primary AND p.START >= v.end_ts
   AND p.START <= v.end_ts + INTERVAL 30 DAY)
SELECT v.*, h.referral_id, h.to_provider, (epoch_us(h.START) - epoch_us(v.end_ts)) / 8.64e10 AS days_to_care
FROM visits v LEFT JOIN handoffs h ON h.Id = v.Id AND h.place = 1
"""


def ed_referrals_job(spark: SparkSession, folder: str) -> DataFrame:
    return ed_referrals(read_table(spark, folder, "encounters"))
