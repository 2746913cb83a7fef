"""Payer extract files about people: members, coverages, hospitals, practitioners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.claims import coverage_periods
from wardline.plans.warehouse import write_csv_tables
from wardline.session import new_run_dir
from wardline.sources.tables import read_tables

AS_OF = "2026-12-01 00:00:00"


def _plain(text: str | Column) -> Column:
    """Text fit for a comma-separated line."""
    return F.trim(F.regexp_replace(text, r"[,\r\n]", " "))


def members(patients: DataFrame) -> DataFrame:
    """One line per person of the member file."""
    return patients.select(
        F.col("Id").alias("member_id"), F.col("BIRTHDATE").alias("birth_date"), F.col("DEATHDATE").alias("death_date"),
        _plain("REGION").alias("state"), _plain("ZIP").alias("zip"), _plain("RACE").alias("race"),
        _plain("GENDER").alias("gender"), _plain(F.concat("FIRST", F.lit(" "), "LAST")).alias("name"))


def coverages(periods: DataFrame, payers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One line per coverage period of the coverage file."""
    t = F.lit(as_of).cast("timestamp")
    names = payers.select(F.col("payer_id").alias("PAYER"), F.col("name").alias("payer_name"))
    running = (F.col("START") <= t) & (t < F.col("STOP"))
    return periods.join(names, "PAYER", "left").select(
        F.col("PATIENT").alias("member_id"), F.col("enrol_id").alias("coverage_id"),
        F.to_date("START").alias("start_date"), F.to_date("STOP").alias("end_date"),
        F.when(running, "active").otherwise("inactive").alias("status"), F.col("PAYER").alias("payer_id"),
        "payer_name", F.lower("ownership").alias("relationship"))


def practitioners(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Everyone who treated a member, with one name and kind per organization:
    those of its practitioner with the smallest id."""
    treated = encounters.groupBy(F.col("PROVIDER").alias("provider_id")).agg(F.count(F.lit(1)).alias("encounters"))
    listed = providers.join(treated, "provider_id")
    organizations = listed.groupBy("organization_id").agg(
        F.min_by(F.struct("organization_name", "kind"), "provider_id").alias("_o"))
    return listed.select("provider_id", "name", "speciality", "organization_id", "encounters").join(
        organizations, "organization_id", "left").select(
        "provider_id", "name", F.col("speciality").alias("specialty"), "organization_id",
        F.col("_o.organization_name").alias("organization_name"), F.col("_o.kind").alias("organization_kind"),
        "encounters")


PRACTITIONERS_SQL = """
WITH listed AS (
  SELECT p.*, t.encounters FROM providers p
  JOIN (SELECT PROVIDER, count(*) AS encounters FROM encounters GROUP BY PROVIDER) t ON t.PROVIDER = p.provider_id)
SELECT provider_id, name, speciality AS specialty, organization_id,
       first_value(organization_name) OVER o AS organization_name, first_value(kind) OVER o AS organization_kind,
       encounters
FROM listed WINDOW o AS (PARTITION BY organization_id ORDER BY provider_id)
"""


# Jobs over a folder of tables --------------------------------------------

def payer_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the member and the coverage file; returns every member with each
    of their coverages, and members without one once."""
    patients, enrolments, payers = read_tables(spark, folder, "patients", "enrolments", "payers")
    people, covers = members(patients), coverages(coverage_periods(enrolments, patients), payers)
    write_csv_tables({"members": people, "coverages": covers}, new_run_dir(spark, "payer_members"))
    return people.join(covers, "member_id", "full")


def payer_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hospital and the practitioner file; returns the practitioners."""
    found = practitioners(*read_tables(spark, folder, "encounters", "providers"))
    hospitals = found.select("organization_id", "organization_name", "organization_kind").distinct()
    write_csv_tables({"hospitals": hospitals, "practitioners": found}, new_run_dir(spark, "payer_network"))
    return found
