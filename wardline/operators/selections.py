"""Row selections and keyed lookups over the relational export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years, parse_number
from wardline.sources.tables import read_table

DEATH_CERTIFICATION_CODE = "308646001"


def ed_encounters(encounters: DataFrame) -> DataFrame:
    """Emergency visits: class ``emergency`` (any case, untrimmed) or a
    description mentioning ``emergency`` (any case)."""
    cls = F.lower(F.col("ENCOUNTERCLASS")) == "emergency"
    desc = F.lower(F.col("DESCRIPTION")).contains("emergency")
    return encounters.where(F.coalesce(cls, F.lit(False)) | F.coalesce(desc, F.lit(False)))


ED_ENCOUNTERS_SQL = """
SELECT * FROM encounters
WHERE lower(ENCOUNTERCLASS) = 'emergency' OR contains(lower(DESCRIPTION), 'emergency')
"""


def primary_care_encounters(encounters: DataFrame) -> DataFrame:
    """Visits whose description mentions ``primary`` or ``clinic`` (any case)."""
    d = F.lower(F.col("DESCRIPTION"))
    return (encounters.where(d.contains("primary") | d.contains("clinic"))
            .select("Id", "START", "PATIENT", "PROVIDER", "ENCOUNTERCLASS", "DESCRIPTION"))


PRIMARY_CARE_ENCOUNTERS_SQL = """
SELECT Id, START, PATIENT, PROVIDER, ENCOUNTERCLASS, DESCRIPTION FROM encounters
WHERE contains(lower(DESCRIPTION), 'primary') OR contains(lower(DESCRIPTION), 'clinic')
"""


def lab_observations(observations: DataFrame) -> DataFrame:
    """Observations in category exactly ``laboratory`` with a numeric value column."""
    value = F.when(F.col("TYPE") == "numeric", parse_number("VALUE"))
    return (observations.where(F.col("CATEGORY") == "laboratory")
            .select("DATE", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION", "VALUE",
                    "UNITS", value.alias("value_num")))


LAB_OBSERVATIONS_SQL = r"""
SELECT DATE, PATIENT, ENCOUNTER, CODE, DESCRIPTION, VALUE, UNITS,
       CASE WHEN TYPE = 'numeric'
             AND regexp_matches(trim(VALUE), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(VALUE) AS DOUBLE) END AS value_num
FROM observations WHERE CATEGORY = 'laboratory'
"""


def dim_patient(patients: DataFrame) -> DataFrame:
    """Patient dimension keyed by a 64-bit hash of ``Id`` instead of ``Id``."""
    others = [c for c in patients.columns if c != "Id"]
    return patients.select(F.xxhash64("Id").alias("patient_sk"), *others)


def drop_after_death(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounters minus those starting (UTC date) after the patient's death,
    keeping death certification visits."""
    deaths = patients.where(F.col("DEATHDATE").isNotNull()).select(
        F.col("Id").alias("_pid"), F.col("DEATHDATE").alias("_death"))
    joined = encounters.join(deaths, encounters["PATIENT"] == deaths["_pid"], "left")
    after = F.to_date("START") > F.col("_death")
    keep = (~F.coalesce(after, F.lit(False))) | (F.col("CODE") == DEATH_CERTIFICATION_CODE)
    return joined.where(keep).drop("_pid", "_death")


DROP_AFTER_DEATH_SQL = """
SELECT e.Id, e.PATIENT, e.START, e.CODE, e.DESCRIPTION
FROM encounters e LEFT JOIN patients p ON p.Id = e.PATIENT
WHERE p.DEATHDATE IS NULL OR CAST(e.START AS DATE) <= p.DEATHDATE OR e.CODE = '308646001'
"""


def encounter_observation_context(observations: DataFrame, encounters: DataFrame,
                                  patients: DataFrame) -> DataFrame:
    """Every observation with its encounter's class, start and provider and its
    patient's sex, birth date and age at the observation."""
    enc = encounters.select(F.col("Id").alias("_eid"),
                            F.col("ENCOUNTERCLASS").alias("encounter_class"),
                            F.col("START").alias("encounter_start"),
                            F.col("PROVIDER").alias("provider"))
    pat = patients.select(F.col("Id").alias("_pid"), F.col("GENDER").alias("gender"),
                          F.col("BIRTHDATE").alias("birthdate"))
    return (observations
            .join(enc, observations["ENCOUNTER"] == enc["_eid"], "left")
            .join(pat, observations["PATIENT"] == pat["_pid"], "left")
            .select("DATE", "PATIENT", "ENCOUNTER", "CODE", "VALUE", "encounter_class",
                    "encounter_start", "provider", "gender", "birthdate",
                    completed_years("birthdate", "DATE").alias("age_years")))


ENCOUNTER_OBSERVATION_CONTEXT_SQL = """
SELECT o.DATE, o.PATIENT, o.ENCOUNTER, o.CODE, o.VALUE, e.ENCOUNTERCLASS AS encounter_class,
       e.START AS encounter_start, e.PROVIDER AS provider, p.GENDER AS gender,
       p.BIRTHDATE AS birthdate,
       CAST(year(CAST(o.DATE AS DATE)) - year(p.BIRTHDATE)
         - CASE WHEN month(CAST(o.DATE AS DATE)) < month(p.BIRTHDATE)
                  OR (month(CAST(o.DATE AS DATE)) = month(p.BIRTHDATE)
                      AND day(CAST(o.DATE AS DATE)) < day(p.BIRTHDATE)) THEN 1 ELSE 0 END AS INTEGER)
         AS age_years
FROM observations o LEFT JOIN encounters e ON e.Id = o.ENCOUNTER
LEFT JOIN patients p ON p.Id = o.PATIENT
"""


# Jobs over a folder of tables --------------------------------------------

def ed_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    return ed_encounters(read_table(spark, folder, "encounters"))


def primary_care_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    return primary_care_encounters(read_table(spark, folder, "encounters"))


def lab_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    return lab_observations(read_table(spark, folder, "observations"))


def dim_patient_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_patient(read_table(spark, folder, "patients"))


def drop_after_death_job(spark: SparkSession, folder: str) -> DataFrame:
    kept = drop_after_death(read_table(spark, folder, "encounters"),
                            read_table(spark, folder, "patients"))
    return kept.select("Id", "PATIENT", "START", "CODE", "DESCRIPTION")


def encounter_observation_context_job(spark: SparkSession, folder: str) -> DataFrame:
    return encounter_observation_context(read_table(spark, folder, "observations"),
                                         read_table(spark, folder, "encounters"),
                                         read_table(spark, folder, "patients"))
