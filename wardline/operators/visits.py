"""Visit-anchored features: look-back counts, as-of values, active entries,
return visits, timelines and stay statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import days_between, hours_between, midnight_utc, norm_lower, parse_number
from wardline.functions.intervals import spans_at
from wardline.functions.ranking import running_sum_within, sequence_within
from wardline.functions.temporal import count_in_lookback, count_in_window, facts_before, number_facts
from wardline.operators.selections import ed_encounters
from wardline.sources.tables import read_table, read_tables


def ed_visit_features(encounters: DataFrame, observations: DataFrame,
                      procedures: DataFrame, patients: DataFrame) -> DataFrame:
    """Per distinct (patient, emergency visit start): laboratory results in the
    7 days before and procedures in the 30 days before (inclusive), each
    counted on its own, with the patient's sex and birth date."""
    anchors = (ed_encounters(encounters)
               .select("PATIENT", F.col("START").alias("ed_start")).distinct())
    labs = observations.where(F.col("CATEGORY") == "laboratory").select("PATIENT", "DATE")
    procs = procedures.select("PATIENT", "START")
    feats = count_in_lookback(anchors, labs, ["PATIENT"], "ed_start", "DATE", 7,
                              "labs_last_7d")
    feats = count_in_lookback(feats, procs, ["PATIENT"], "ed_start", "START", 30,
                              "procedures_last_30d")
    demo = patients.select(F.col("Id").alias("PATIENT"), F.col("GENDER").alias("gender"),
                           F.col("BIRTHDATE").alias("birthdate"))
    return (feats.join(demo, "PATIENT", "left")
            .select("PATIENT", "ed_start", "labs_last_7d", "procedures_last_30d",
                    "gender", "birthdate"))


ED_VISIT_FEATURES_SQL = """
WITH ed AS (
  SELECT DISTINCT PATIENT, START FROM encounters
  WHERE lower(ENCOUNTERCLASS) = 'emergency' OR contains(lower(DESCRIPTION), 'emergency')),
labs AS (
  SELECT ed.PATIENT, ed.START, count(o.PATIENT) AS n FROM ed
  LEFT JOIN observations o ON o.PATIENT = ed.PATIENT AND o.CATEGORY = 'laboratory'
   AND o.DATE BETWEEN ed.START - INTERVAL 7 DAY AND ed.START
  GROUP BY ed.PATIENT, ed.START),
procs AS (
  SELECT ed.PATIENT, ed.START, count(p.PATIENT) AS n FROM ed
  LEFT JOIN procedures p ON p.PATIENT = ed.PATIENT
   AND p.START BETWEEN ed.START - INTERVAL 30 DAY AND ed.START
  GROUP BY ed.PATIENT, ed.START)
SELECT ed.PATIENT, ed.START AS ed_start, labs.n AS labs_last_7d,
       procs.n AS procedures_last_30d, pt.GENDER AS gender, pt.BIRTHDATE AS birthdate
FROM ed JOIN labs USING (PATIENT, START) JOIN procs USING (PATIENT, START)
LEFT JOIN patients pt ON pt.Id = ed.PATIENT
"""

LATEST_OBSERVATION_CODES = ("39156-5", "29463-7")  # BMI, then body weight


def latest_observation(encounters: DataFrame, observations: DataFrame,
                       codes: Sequence[str] = LATEST_OBSERVATION_CODES) -> DataFrame:
    """Per encounter, the patient's latest numeric value at or before the visit
    start of the first code in ``codes`` that has one (ties by greater value)."""
    anchors = encounters.select("Id", "PATIENT", "START")
    probes = anchors.select(
        "Id", "PATIENT", "START",
        F.posexplode(F.array(*[F.lit(c) for c in codes])).alias("_priority", "_code"))
    probes = probes.withColumn("_probe", F.concat_ws("|", "Id", "_code"))
    cands = (observations
             .where(F.col("CODE").isin(list(codes)) & (F.col("TYPE") == "numeric"))
             .select("PATIENT", F.col("CODE").alias("_code"), "DATE",
                     parse_number("VALUE").alias("_value"))
             .where(F.col("_value").isNotNull() & F.col("DATE").isNotNull()))
    counted = facts_before(probes, cands, ["PATIENT", "_code"], "START", "DATE", "_probe",
                           include_equal=True)
    numbered = (number_facts(cands, ["PATIENT", "_code"], "DATE", ["_value"])
                .select("PATIENT", "_code", F.col("_fact_no").alias("_before"),
                        F.col("_value").alias("value"), F.col("DATE").alias("observed_at")))
    found = (counted.join(numbered, on=["PATIENT", "_code", "_before"], how="inner")
             .select("Id", "_priority", F.col("_code").alias("code"), "value", "observed_at"))
    best = found.groupBy("Id").agg(F.min_by(F.struct("code", "value", "observed_at"),
                                            "_priority").alias("_best"))
    return (anchors.join(best, "Id", "left")
            .select("Id", "PATIENT", F.col("_best.code").alias("code"),
                    F.col("_best.value").alias("value"),
                    F.col("_best.observed_at").alias("observed_at")))


LATEST_OBSERVATION_SQL = r"""
WITH cands AS (
  SELECT PATIENT, CODE, DATE, CAST(trim(VALUE) AS DOUBLE) AS v,
         CASE CODE WHEN '39156-5' THEN 0 ELSE 1 END AS pr
  FROM observations
  WHERE CODE IN ('39156-5', '29463-7') AND TYPE = 'numeric' AND DATE IS NOT NULL
    AND regexp_matches(trim(VALUE), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
best AS (
  SELECT e.Id, c.CODE, c.v, c.DATE, c.pr,
         row_number() OVER (PARTITION BY e.Id ORDER BY c.pr, c.DATE DESC, c.v DESC) AS rn
  FROM encounters e JOIN cands c ON c.PATIENT = e.PATIENT AND c.DATE <= e.START)
SELECT e.Id, e.PATIENT, b.CODE AS code, b.v AS value, b.DATE AS observed_at
FROM encounters e LEFT JOIN best b ON b.Id = e.Id AND b.rn = 1
"""


def active_entries(encounters: DataFrame, conditions: DataFrame, medications: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` of the conditions and of the medications
    active at each encounter's start (``start <= t`` and no stop or ``stop > t``);
    null where there are none."""
    starts = encounters.select("Id", "PATIENT", "START")

    def active(facts: DataFrame, start: Column, stop: Column, name: str) -> DataFrame:
        spans = facts.select("PATIENT", column, start.alias("_s"), stop.alias("_e")).distinct()
        return spans_at(starts, spans, ["PATIENT"], "START", "_s", "_e").groupBy("Id").agg(
            F.array_sort(F.collect_set(column)).alias(name))
    conds = active(conditions, midnight_utc("START"), midnight_utc("STOP"), "active_conditions")
    meds = active(medications, F.col("START"), F.col("STOP"), "active_medications")
    return conds.join(meds, "Id", "full")


def active_at_encounter(encounters: DataFrame, conditions: DataFrame,
                        medications: DataFrame) -> DataFrame:
    """Codes of conditions and medications active at each encounter's start."""
    active = active_entries(encounters, conditions, medications, "CODE")
    empty = F.array().cast("array<string>")
    return (encounters.select("Id", "PATIENT").join(active, "Id", "left")
            .select("Id", "PATIENT",
                    F.coalesce("active_conditions", empty).alias("active_conditions"),
                    F.coalesce("active_medications", empty).alias("active_medications"))
            .withColumn("n_conditions", F.size("active_conditions"))
            .withColumn("n_medications", F.size("active_medications")))


ACTIVE_AT_ENCOUNTER_SQL = """
WITH c AS (SELECT DISTINCT PATIENT, CODE, CAST(START AS TIMESTAMPTZ) s, CAST(STOP AS TIMESTAMPTZ) e FROM conditions),
m AS (SELECT DISTINCT PATIENT, CODE, START s, STOP e FROM medications),
ac AS (SELECT en.Id, list_sort(list_distinct(list(c.CODE))) codes FROM encounters en
       JOIN c ON c.PATIENT = en.PATIENT AND c.s <= en.START AND (c.e IS NULL OR c.e > en.START)
       GROUP BY en.Id),
am AS (SELECT en.Id, list_sort(list_distinct(list(m.CODE))) codes FROM encounters en
       JOIN m ON m.PATIENT = en.PATIENT AND m.s <= en.START AND (m.e IS NULL OR m.e > en.START)
       GROUP BY en.Id)
SELECT en.Id, en.PATIENT, coalesce(ac.codes, []::VARCHAR[]) AS active_conditions,
       coalesce(am.codes, []::VARCHAR[]) AS active_medications,
       CAST(len(coalesce(ac.codes, []::VARCHAR[])) AS INTEGER) AS n_conditions,
       CAST(len(coalesce(am.codes, []::VARCHAR[])) AS INTEGER) AS n_medications
FROM encounters en LEFT JOIN ac ON ac.Id = en.Id LEFT JOIN am ON am.Id = en.Id
"""


def return_visits(encounters: DataFrame) -> DataFrame:
    """Emergency visits with another emergency visit within 7 days of their end,
    and inpatient stays with a readmission within 30 days."""
    ed = ed_encounters(encounters).withColumn("kind", F.lit("ed"))
    inpatient = (encounters.where(F.lower("ENCOUNTERCLASS") == "inpatient")
                 .withColumn("kind", F.lit("inpatient")))
    visits = (ed.unionByName(inpatient)
              .select("Id", "PATIENT", "kind", "START",
                      F.coalesce("STOP", "START").alias("end_ts"))
              .withColumn("_probe", F.concat_ws("|", "Id", "kind")))
    counted = facts_before(visits, visits.select("PATIENT", "kind", "START", "Id"),
                           ["PATIENT", "kind"], "end_ts", "START", "_probe",
                           include_equal=True)
    numbered = number_facts(visits.select("PATIENT", "kind", "START", "Id"),
                            ["PATIENT", "kind"], "START", ["Id"])
    nxt = numbered.select("PATIENT", "kind", (F.col("_fact_no") - 1).alias("_before"),
                          F.col("Id").alias("next_id"), F.col("START").alias("_next_start"))
    window_days = F.when(F.col("kind") == "ed", 7).otherwise(30)
    return (counted.join(nxt, ["PATIENT", "kind", "_before"], "left")
            .select("Id", "PATIENT", "kind", "end_ts", "next_id",
                    days_between("end_ts", "_next_start").alias("days_to_next"),
                    (F.col("next_id").isNotNull()
                     & (F.col("_next_start") <= F.col("end_ts")
                        + F.make_dt_interval(window_days))).alias("returned")))


RETURN_VISITS_SQL = """
WITH v AS (
  SELECT Id, PATIENT, 'ed' AS kind, START, coalesce(STOP, START) AS end_ts FROM encounters
  WHERE lower(ENCOUNTERCLASS) = 'emergency' OR contains(lower(DESCRIPTION), 'emergency')
  UNION ALL
  SELECT Id, PATIENT, 'inpatient', START, coalesce(STOP, START) FROM encounters
  WHERE lower(ENCOUNTERCLASS) = 'inpatient'),
nx AS (
  SELECT a.Id, a.kind, b.Id AS next_id, b.START AS ns,
         row_number() OVER (PARTITION BY a.Id, a.kind ORDER BY b.START, b.Id) AS rn
  FROM v a JOIN v b ON b.PATIENT = a.PATIENT AND b.kind = a.kind AND b.START > a.end_ts)
SELECT v.Id, v.PATIENT, v.kind, v.end_ts, nx.next_id,
       (epoch_us(nx.ns) - epoch_us(v.end_ts)) / 86400000000.0 AS days_to_next,
       coalesce(nx.ns <= v.end_ts + CASE WHEN v.kind = 'ed' THEN INTERVAL 7 DAY
                                         ELSE INTERVAL 30 DAY END, false) AS returned
FROM v LEFT JOIN nx ON nx.Id = v.Id AND nx.kind = v.kind AND nx.rn = 1
"""


def patient_timeline(encounters: DataFrame, conditions: DataFrame, procedures: DataFrame,
                     medications: DataFrame, observations: DataFrame) -> DataFrame:
    """All entry kinds of a patient in one sequence ordered by time, kind, code,
    description and encounter."""
    parts = [
        encounters.select("PATIENT", F.col("START").alias("time"),
                          F.lit("encounter").alias("kind"), F.col("CODE").alias("code"),
                          F.col("DESCRIPTION").alias("description"),
                          F.col("Id").alias("encounter")),
        conditions.select("PATIENT", midnight_utc("START").alias("time"),
                          F.lit("condition").alias("kind"), "CODE", "DESCRIPTION", "ENCOUNTER"),
        procedures.select("PATIENT", "START", F.lit("procedure"), "CODE", "DESCRIPTION",
                          "ENCOUNTER"),
        medications.select("PATIENT", "START", F.lit("medication"), "CODE", "DESCRIPTION",
                           "ENCOUNTER"),
        observations.select("PATIENT", "DATE", F.lit("observation"), "CODE", "DESCRIPTION",
                            "ENCOUNTER"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.union(p)
    seq = sequence_within(rows, ["PATIENT"],
                          ["time", "kind", "code", "description", "encounter"])
    return seq.select("PATIENT", "seq", "time", "kind", "code", "description", "encounter")


PATIENT_TIMELINE_SQL = """
WITH r AS (
  SELECT PATIENT, START AS time, 'encounter' AS kind, CODE AS code, DESCRIPTION AS description,
         Id AS encounter FROM encounters
  UNION ALL SELECT PATIENT, CAST(START AS TIMESTAMPTZ), 'condition', CODE, DESCRIPTION, ENCOUNTER FROM conditions
  UNION ALL SELECT PATIENT, START, 'procedure', CODE, DESCRIPTION, ENCOUNTER FROM procedures
  UNION ALL SELECT PATIENT, START, 'medication', CODE, DESCRIPTION, ENCOUNTER FROM medications
  UNION ALL SELECT PATIENT, DATE, 'observation', CODE, DESCRIPTION, ENCOUNTER FROM observations)
SELECT PATIENT, row_number() OVER (PARTITION BY PATIENT ORDER BY time, kind, code, description,
       encounter) AS seq, time, kind, code, description, encounter FROM r
"""


def _interpolated_percentiles(values: DataFrame, by: Sequence[str], value: str,
                              fractions: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    Equal values are counted first, however many there are, and a running count
    over the distinct values tells which of them hold the two order statistics
    around each target. No group is ever collected into one task.
    """
    by = list(by)
    counts = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_k"))
    upto = running_sum_within(counts, by, [value], "_k", name="_upto")
    sizes = values.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    found = []
    for name, f in fractions.items():
        place = F.lit(1.0) + (F.col("_n") - 1) * F.lit(f)
        holds = lambda rank: F.max(F.when((rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_k")), F.col(value)))
        low, high = holds(F.floor(place)), holds(F.ceil(place))
        found.append((low + F.max(place - F.floor(place)) * (high - low)).alias(name))
    return upto.join(sizes, by).groupBy(*by).agg(*found)


def length_of_stay(encounters: DataFrame) -> DataFrame:
    """Visits, closed visits, stay percentiles (hours), busiest day and the
    emergency-to-inpatient admission rate per encounter class and year."""
    enc = encounters.select("Id", "PATIENT", "START", "STOP",
                            norm_lower("ENCOUNTERCLASS").alias("class"),
                            F.year("START").alias("year"))
    base = enc.groupBy("class", "year").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("STOP").alias("closed"))
    stays = (enc.where(F.col("STOP").isNotNull())
             .select("class", "year", hours_between("START", "STOP").alias("_h")))
    pct = _interpolated_percentiles(stays, ["class", "year"], "_h",
                                    {"los_p50_h": 0.5, "los_p90_h": 0.9})
    busiest = (enc.groupBy("class", "year", F.to_date("START").alias("_d")).count()
               .groupBy("class", "year").agg(F.max("count").alias("busiest_day_visits")))
    emergency = (enc.where(F.col("class") == "emergency")
                 .withColumn("_end", F.coalesce("STOP", "START")))
    inpatient = enc.where(F.col("class") == "inpatient").select("PATIENT", "START")
    admitted = count_in_window(emergency, inpatient, ["PATIENT"], "_end", "START",
                               "_admits", ahead_seconds=24 * 3600)
    rate = (admitted.groupBy("class", "year")
            .agg(F.avg(F.when(F.col("_admits") > 0, 1.0).otherwise(0.0)).alias("admit_rate")))
    return (base.join(pct, ["class", "year"], "left")
            .join(busiest, ["class", "year"], "left")
            .join(rate, ["class", "year"], "left")
            .select("class", "year", "visits", "closed", "los_p50_h", "los_p90_h",
                    "busiest_day_visits", "admit_rate"))


LENGTH_OF_STAY_SQL = """
WITH e AS (SELECT Id, PATIENT, START, STOP, lower(trim(ENCOUNTERCLASS)) AS class,
                  CAST(year(START) AS INTEGER) AS year FROM encounters),
base AS (SELECT class, year, count(*) AS visits, count(STOP) AS closed,
         quantile_cont((epoch_us(STOP) - epoch_us(START)) / 3600000000.0, 0.5) AS los_p50_h,
         quantile_cont((epoch_us(STOP) - epoch_us(START)) / 3600000000.0, 0.9) AS los_p90_h
         FROM e GROUP BY class, year),
days AS (SELECT class, year, max(n) AS busiest_day_visits FROM
         (SELECT class, year, CAST(START AS DATE) d, count(*) n FROM e GROUP BY 1, 2, 3)
         GROUP BY 1, 2),
adm AS (SELECT x.class, x.year, avg(CASE WHEN EXISTS (
          SELECT 1 FROM e i WHERE i.class = 'inpatient' AND i.PATIENT = x.PATIENT
            AND i.START >= coalesce(x.STOP, x.START)
            AND i.START <= coalesce(x.STOP, x.START) + INTERVAL 24 HOUR) THEN 1.0 ELSE 0.0 END)
          AS admit_rate
        FROM e x WHERE x.class = 'emergency' GROUP BY 1, 2)
SELECT b.class, b.year, b.visits, b.closed, b.los_p50_h, b.los_p90_h, d.busiest_day_visits,
       a.admit_rate
FROM base b JOIN days d USING (class, year) LEFT JOIN adm a USING (class, year)
"""


# Jobs over a folder of tables --------------------------------------------

def ed_visit_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return ed_visit_features(*read_tables(spark, folder, "encounters", "observations",
                                          "procedures", "patients"))


def latest_observation_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_observation(read_table(spark, folder, "encounters"),
                              read_table(spark, folder, "observations"))


def active_at_encounter_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_at_encounter(read_table(spark, folder, "encounters"),
                               read_table(spark, folder, "conditions"),
                               read_table(spark, folder, "medications"))


def return_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    return return_visits(read_table(spark, folder, "encounters"))


def patient_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return patient_timeline(*read_tables(spark, folder, "encounters", "conditions",
                                         "procedures", "medications", "observations"))


def length_of_stay_job(spark: SparkSession, folder: str) -> DataFrame:
    return length_of_stay(read_table(spark, folder, "encounters"))
