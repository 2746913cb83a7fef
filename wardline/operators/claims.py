"""Claims: medication dispenses, claim lines, coverage periods, the payment
waterfall with a running deductible, claim headers and patient and payer
totals.

Money stays DECIMAL(18,2) throughout; shares are rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years, norm_lower
from wardline.functions.ranking import running_sum_within, sequence_within, with_neighbours
from wardline.functions.temporal import facts_before
from wardline.operators.selections import drop_after_death
from wardline.session import new_run_dir
from wardline.sources.snapshots import one_release, saved_for_run
from wardline.sources.tables import read_table, read_tables

MONEY = "decimal(18,2)"
DEFAULT_END = "2026-12-01 00:00:00"
DAY_MICROS = 86_400_000_000
NO_INSURANCE = "NO_INSURANCE"


def _ts(text: str):
    return F.lit(text).cast("timestamp")


def medication_costs(medications: DataFrame, end: str = DEFAULT_END) -> DataFrame:
    """Dispenses and total cost per medication order.

    Dispenses are the refills when known, else the order's duration (to
    ``end`` when still open) divided by the supply days, else by 30 days,
    with integer division truncating toward zero; anything below 1 becomes 1.
    """
    staged = medications.withColumn(
        "_dur", F.unix_micros(F.coalesce(F.col("STOP"), _ts(end))) - F.unix_micros("START")
    ).withColumn("_supply", F.col("SUPPLY_DAYS").cast("long") * F.lit(DAY_MICROS))
    by_supply = F.when(F.col("_supply") != 0, F.expr("_dur div _supply"))
    by_month = F.expr(f"_dur div {30 * DAY_MICROS}L")
    dispenses = F.greatest(
        F.coalesce(F.col("REFILLS").cast("long"), by_supply, by_month), F.lit(1).cast("long"))
    return staged.select(
        "PATIENT", "ENCOUNTER", "CODE", "START", "BASE_COST",
        dispenses.alias("dispenses"),
        (F.col("BASE_COST") * dispenses).cast(MONEY).alias("total_cost"))


MEDICATION_COSTS_SQL = """
WITH m AS (
  SELECT *, epoch_us(coalesce(STOP, TIMESTAMPTZ '2026-12-01 00:00:00+00')) - epoch_us(START) AS dur
  FROM medications),
d AS (
  SELECT *, greatest(coalesce(CAST(REFILLS AS BIGINT),
            CASE WHEN SUPPLY_DAYS IS NOT NULL AND SUPPLY_DAYS <> 0
                 THEN CAST(trunc(dur / (SUPPLY_DAYS * 86400000000.0)) AS BIGINT) END,
            CAST(trunc(dur / (30 * 86400000000.0)) AS BIGINT)), 1) AS dispenses
  FROM m)
SELECT PATIENT, ENCOUNTER, CODE, START, BASE_COST, dispenses,
       CAST(BASE_COST * dispenses AS DECIMAL(18,2)) AS total_cost
FROM d
"""


def build_claim_lines(encounters: DataFrame, procedures: DataFrame,
                      medications: DataFrame) -> DataFrame:
    """One claim per encounter: line 0 is the visit, then its procedures and
    medications numbered by kind (procedures first), time, code and cost."""
    enc = encounters.select(F.col("Id").alias("claim_id"), "PATIENT",
                            norm_lower("ENCOUNTERCLASS").alias("service"),
                            F.col("CODE").alias("code"), F.col("START").alias("time"),
                            F.col("BASE_ENCOUNTER_COST").alias("cost"))
    visit = enc.select("claim_id", F.lit(0).alias("line_no"), "PATIENT",
                       F.lit("encounter").alias("kind"), "service", "code", "time", "cost")
    owners = enc.select("claim_id", "PATIENT")
    items = (procedures.select(F.col("ENCOUNTER").alias("claim_id"), F.lit("procedure").alias("kind"),
                               F.col("CODE").alias("code"), F.col("START").alias("time"),
                               F.col("BASE_COST").alias("cost"), F.lit(0).alias("_kind_rank"))
             .unionByName(medications.select(
                 F.col("ENCOUNTER").alias("claim_id"), F.lit("medication").alias("kind"),
                 F.col("CODE").alias("code"), F.col("START").alias("time"),
                 F.col("BASE_COST").alias("cost"), F.lit(1).alias("_kind_rank")))
             .join(owners, "claim_id", "inner"))
    numbered = sequence_within(items, ["claim_id"], ["_kind_rank", "time", "code", "cost"],
                               name="_n")
    lines = numbered.select("claim_id", F.col("_n").cast("int").alias("line_no"), "PATIENT",
                            "kind", F.col("kind").alias("service"), "code", "time", "cost")
    return visit.withColumn("line_no", F.col("line_no").cast("int")).unionByName(lines)


BUILD_CLAIM_LINES_SQL = """
WITH items AS (
  SELECT ENCOUNTER AS claim_id, 'procedure' AS kind, 0 AS kr, CODE AS code, START AS time,
         BASE_COST AS cost FROM procedures
  UNION ALL
  SELECT ENCOUNTER, 'medication', 1, CODE, START, BASE_COST FROM medications)
SELECT e.Id AS claim_id, 0 AS line_no, e.PATIENT, 'encounter' AS kind,
       lower(trim(e.ENCOUNTERCLASS)) AS service, e.CODE AS code, e.START AS time,
       e.BASE_ENCOUNTER_COST AS cost
FROM encounters e
UNION ALL
SELECT i.claim_id, CAST(row_number() OVER (PARTITION BY i.claim_id ORDER BY i.kr, i.time, i.code, i.cost)
         AS INTEGER), e.PATIENT, i.kind, i.kind, i.code, i.time, i.cost
FROM items i JOIN encounters e ON e.Id = i.claim_id
"""


def coverage_periods(enrolments: DataFrame, patients: DataFrame) -> DataFrame:
    """Enrolment events as coverage periods.

    A period ends where the patient's next one starts, the last after 365
    days. Member id and ownership carry over within a run of the same payer;
    a run restarts at the first enrolment on or after the 18th birthday.
    """
    enr = enrolments.dropDuplicates(["enrol_id"])
    births = patients.select(F.col("Id").alias("PATIENT"),
                             F.add_months("BIRTHDATE", 18 * 12).cast("timestamp").alias("_adult"))
    enr = enr.join(births, "PATIENT", "left")
    nb = with_neighbours(enr, ["PATIENT"], ["START", "enrol_id"],
                         prev=["PAYER", "START"], next_=["START"], seq_name="seq")
    adult_now = F.col("_adult").isNotNull() & (F.col("START") >= F.col("_adult"))
    adult_before = F.col("_adult").isNotNull() & (F.col("prev_START") >= F.col("_adult"))
    run_start = ((F.col("seq") == 1) | (F.col("PAYER") != F.col("prev_PAYER"))
                 | (adult_now & ~adult_before))
    flagged = nb.withColumn("_start_run", F.when(run_start, 1).otherwise(0))
    runs = running_sum_within(flagged, ["PATIENT"], ["seq"], "_start_run", name="_run")
    heads = runs.where(F.col("_start_run") == 1).select(
        "PATIENT", "_run", F.col("MEMBERID").alias("_member"),
        F.col("OWNERSHIP").alias("_owner"))
    stop = F.coalesce(F.col("next_START"), F.col("START") + F.make_dt_interval(F.lit(365)))
    return (runs.join(heads, ["PATIENT", "_run"], "left")
            .select("enrol_id", "PATIENT", "PAYER", "SECONDARY_PAYER", "START",
                    stop.alias("STOP"), F.col("_member").alias("member_id"),
                    F.col("_owner").alias("ownership"),
                    F.col("seq").cast("int").alias("seq")))


COVERAGE_PERIODS_SQL = """
WITH e AS (SELECT DISTINCT ON (enrol_id) * FROM enrolments ORDER BY enrol_id),
o AS (
  SELECT e.*, CAST(p.BIRTHDATE + INTERVAL 18 YEAR AS TIMESTAMPTZ) AS adult,
         row_number() OVER w AS seq, lag(PAYER) OVER w AS prev_payer,
         lag(START) OVER w AS prev_start, lead(START) OVER w AS next_start
  FROM e LEFT JOIN patients p ON p.Id = e.PATIENT
  WINDOW w AS (PARTITION BY e.PATIENT ORDER BY e.START, e.enrol_id)),
f AS (
  SELECT *, CASE WHEN seq = 1 OR PAYER <> prev_payer
                   OR (adult IS NOT NULL AND START >= adult AND NOT (prev_start >= adult))
                 THEN 1 ELSE 0 END AS rs FROM o),
r AS (SELECT *, sum(rs) OVER (PARTITION BY PATIENT ORDER BY seq) AS run FROM f)
SELECT r.enrol_id, r.PATIENT, r.PAYER, r.SECONDARY_PAYER, r.START,
       coalesce(r.next_start, r.START + INTERVAL 365 DAY) AS STOP,
       h.MEMBERID AS member_id, h.OWNERSHIP AS ownership, CAST(r.seq AS INTEGER) AS seq
FROM r JOIN r h ON h.PATIENT = r.PATIENT AND h.run = r.run AND h.rs = 1
"""


def attach_coverage(encounters: DataFrame, periods: DataFrame) -> DataFrame:
    """The plan in force at each encounter's start, else the patient's latest
    plan, else no insurance (``basis`` says which)."""
    enc = encounters.select("Id", "PATIENT", "START")
    plans = periods.select("PATIENT", "enrol_id", "PAYER", "SECONDARY_PAYER", "START", "STOP", "seq")
    counted = facts_before(enc, plans, ["PATIENT"], "START", "START", "Id", include_equal=True)
    at = plans.select("PATIENT", F.col("seq").cast("long").alias("_before"),
                      F.col("enrol_id").alias("_p_id"), F.col("PAYER").alias("_p_payer"),
                      F.col("SECONDARY_PAYER").alias("_p_sec"), F.col("STOP").alias("_p_stop"))
    latest = plans.groupBy("PATIENT").agg(F.max_by(
        F.struct("enrol_id", "PAYER", "SECONDARY_PAYER"), "seq").alias("_l"))
    joined = (counted.join(at, ["PATIENT", "_before"], "left")
              .join(latest, "PATIENT", "left"))
    in_period = F.col("_p_id").isNotNull() & (F.col("START") < F.col("_p_stop"))
    has_plan = F.col("_l").isNotNull()
    basis = F.when(in_period, "period").when(has_plan, "latest").otherwise("none")
    return joined.select(
        "Id", "PATIENT",
        F.when(in_period, F.col("_p_id")).otherwise(F.col("_l.enrol_id")).alias("enrol_id"),
        F.when(in_period, F.col("_p_payer")).when(has_plan, F.col("_l.PAYER"))
        .otherwise(F.lit(NO_INSURANCE)).alias("payer"),
        F.when(in_period, F.col("_p_sec")).otherwise(F.col("_l.SECONDARY_PAYER"))
        .alias("secondary_payer"),
        basis.alias("basis"))


ATTACH_COVERAGE_SQL_TEMPLATE = """
WITH cp AS ({periods}),
hit AS (SELECT e.Id, cp.enrol_id, cp.PAYER, cp.SECONDARY_PAYER,
               row_number() OVER (PARTITION BY e.Id ORDER BY cp.seq DESC) rn
        FROM encounters e JOIN cp ON cp.PATIENT = e.PATIENT AND cp.START <= e.START AND e.START < cp.STOP),
lat AS (SELECT PATIENT, enrol_id, PAYER, SECONDARY_PAYER,
               row_number() OVER (PARTITION BY PATIENT ORDER BY seq DESC) rn FROM cp)
SELECT e.Id, e.PATIENT,
       CASE WHEN h.Id IS NOT NULL THEN h.enrol_id ELSE l.enrol_id END AS enrol_id,
       CASE WHEN h.Id IS NOT NULL THEN h.PAYER WHEN l.PATIENT IS NOT NULL THEN l.PAYER
            ELSE 'NO_INSURANCE' END AS payer,
       CASE WHEN h.Id IS NOT NULL THEN h.SECONDARY_PAYER ELSE l.SECONDARY_PAYER END AS secondary_payer,
       CASE WHEN h.Id IS NOT NULL THEN 'period' WHEN l.PATIENT IS NOT NULL THEN 'latest'
            ELSE 'none' END AS basis
FROM encounters e LEFT JOIN hit h ON h.Id = e.Id AND h.rn = 1
LEFT JOIN lat l ON l.PATIENT = e.PATIENT AND l.rn = 1
"""
ATTACH_COVERAGE_SQL = ATTACH_COVERAGE_SQL_TEMPLATE.format(periods=COVERAGE_PERIODS_SQL)


ADJUDICATED = ("claim_id", "line_no", "enrol_id", "covered", "cost", "copay", "deductible", "payer_paid",
               "secondary_paid", "pocket")


def adjudicate_claims(lines: DataFrame, coverage: DataFrame, payers: DataFrame) -> DataFrame:
    """Split each line's cost into copay, deductible, payer, secondary payer
    and patient (``pocket``) shares."""
    return settle_lines(lines, coverage, payers).select(*ADJUDICATED)


def settle_lines(lines: DataFrame, coverage: DataFrame, payers: DataFrame) -> DataFrame:
    """The adjudicated lines with their ``PATIENT``, ``kind`` and ``payer``, so that
    totals need not look these up again.

    The deductible still open for a line is the plan's deductible minus what
    earlier covered lines of the same plan (by time, claim, line) put toward
    it; that prefix sum is a skew-safe running sum rather than a loop.
    """
    terms = F.broadcast(payers.select(
        F.col("payer_id").alias("payer"), F.col("deductible").alias("_D"),
        F.col("default_copay").alias("_copay"), F.col("default_coinsurance").alias("_rate"),
        F.col("services_covered").alias("_services")))
    cov = coverage.select(F.col("Id").alias("claim_id"), "enrol_id", "payer",
                          "secondary_payer", "basis")
    x = lines.join(cov, "claim_id", "left").join(terms, "payer", "left")
    covered = (F.coalesce(F.col("basis"), F.lit("none")) != "none") & F.coalesce(
        F.array_contains("_services", "*") | F.array_contains("_services", F.col("service")),
        F.lit(False))
    zero = F.lit(0).cast(MONEY)
    copay_applies = F.col("kind").isin("encounter", "medication") & ~(
        (F.col("kind") == "encounter") & (F.col("service") == "wellness"))
    copay = F.when(covered & copay_applies, F.least(F.col("_copay"), F.col("cost"))).otherwise(zero)
    x = (x.withColumn("covered", covered).withColumn("copay", copay.cast(MONEY))
         .withColumn("_e", F.when(F.col("covered"), F.col("cost") - F.col("copay"))
                     .otherwise(zero).cast(MONEY))
         .drop("service", "code", "basis", "_services", "_copay"))
    ran = running_sum_within(x, ["enrol_id"], ["time", "claim_id", "line_no"],
                             F.when(F.col("covered"), F.col("_e")).otherwise(zero),
                             name="_upto")
    earlier = F.col("_upto") - F.col("_e")
    deductible = F.when(F.col("covered"), F.least(
        F.col("_e"), F.greatest(F.col("_D") - earlier, zero))).otherwise(zero).cast(MONEY)
    ran = ran.withColumn("deductible", deductible)
    r = (F.col("_e") - F.col("deductible")).cast(MONEY)
    paid = F.when(F.col("_rate") == 0, r).otherwise(
        F.round(r * F.col("_rate").cast("decimal(12,6)"), 2)).cast(MONEY)
    ran = ran.withColumn("payer_paid", F.when(F.col("covered"), paid).otherwise(zero))
    rest = (F.col("_e") - F.col("deductible") - F.col("payer_paid")).cast(MONEY)
    has_second = F.col("secondary_payer").isNotNull()
    return ran.select(
        "claim_id", "line_no", "PATIENT", "kind", "payer", "enrol_id", "covered", "cost", "copay", "deductible",
        "payer_paid", F.when(F.col("covered") & has_second, rest).otherwise(zero).alias("secondary_paid"),
        F.when(~F.col("covered"), F.col("cost")).when(has_second, zero).otherwise(rest)
        .cast(MONEY).alias("pocket"))


ADJUDICATE_CLAIMS_SQL = """
WITH lines AS ({lines}), cov AS ({coverage}),
x AS (
  SELECT l.claim_id, l.line_no, l.kind, l.service, l.time, l.cost, c.enrol_id, c.secondary_payer,
         p.deductible AS D, p.default_copay AS cp, p.default_coinsurance AS rate,
         coalesce(c.basis <> 'none' AND (list_contains(p.services_covered, '*')
                  OR list_contains(p.services_covered, l.service)), false) AS covered
  FROM lines l LEFT JOIN cov c ON c.Id = l.claim_id LEFT JOIN payers p ON p.payer_id = c.payer),
y AS (
  SELECT *, CASE WHEN covered AND kind IN ('encounter', 'medication')
                  AND NOT (kind = 'encounter' AND service = 'wellness')
                 THEN least(cp, cost) ELSE 0 END AS copay FROM x),
z AS (
  SELECT *, CASE WHEN covered THEN cost - copay ELSE 0 END AS e FROM y),
w AS (
  SELECT *, coalesce(sum(CASE WHEN covered THEN e ELSE 0 END) OVER (
              PARTITION BY enrol_id ORDER BY time, claim_id, line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM z),
d AS (
  SELECT *, CASE WHEN covered THEN least(e, greatest(D - before, 0)) ELSE 0 END AS deductible FROM w),
p AS (
  SELECT *, CASE WHEN NOT covered THEN 0 WHEN rate = 0 THEN e - deductible
                 ELSE round((e - deductible) * CAST(rate AS DECIMAL(12,6)), 2) END AS payer_paid FROM d)
SELECT claim_id, line_no, enrol_id, covered, cost, CAST(copay AS DECIMAL(18,2)) AS copay,
       CAST(deductible AS DECIMAL(18,2)) AS deductible, CAST(payer_paid AS DECIMAL(18,2)) AS payer_paid,
       CAST(CASE WHEN covered AND secondary_payer IS NOT NULL THEN e - deductible - payer_paid ELSE 0 END
            AS DECIMAL(18,2)) AS secondary_paid,
       CAST(CASE WHEN NOT covered THEN cost WHEN secondary_payer IS NOT NULL THEN 0
                 ELSE e - deductible - payer_paid END AS DECIMAL(18,2)) AS pocket
FROM p
""".format(lines=BUILD_CLAIM_LINES_SQL, coverage=ATTACH_COVERAGE_SQL)


def claim_headers(adjudicated: DataFrame, encounters: DataFrame, conditions: DataFrame,
                  patients: DataFrame) -> DataFrame:
    """One header per claim: totals, up to eight diagnoses (the visit reason,
    then the visit's conditions by onset and code, else the visit code),
    earliest onset among them, and the department."""
    money = adjudicated.groupBy("claim_id").agg(
        F.sum("cost").cast(MONEY).alias("total_cost"),
        F.sum(F.col("copay") + F.col("deductible") + F.col("pocket")).cast(MONEY)
        .alias("patient_owed"))
    first_seen = (conditions.groupBy(F.col("ENCOUNTER").alias("claim_id"), "CODE")
                  .agg(F.min("START").alias("_onset")))
    # Keep at most nine codes per claim before collecting: eight are shown
    # and one may repeat the visit reason.
    ranked = sequence_within(first_seen, ["claim_id"], ["_onset", "CODE"], name="_k")
    cond_codes = (ranked.where(F.col("_k") <= 9)
                  .groupBy("claim_id")
                  .agg(F.sort_array(F.collect_list(F.struct("_k", "CODE"))).alias("_c"))
                  .select("claim_id", F.transform("_c", lambda s: s["CODE"]).alias("_codes")))
    enc = encounters.select(F.col("Id").alias("claim_id"), "PATIENT",
                            F.col("PROVIDER").alias("provider"),
                            F.col("START").alias("service_date"), "REASONCODE", "CODE",
                            norm_lower("ENCOUNTERCLASS").alias("_class"))
    reason = F.when(F.col("REASONCODE").isNotNull(), F.array("REASONCODE")).otherwise(
        F.array().cast("array<string>"))
    listed = F.slice(F.array_distinct(F.concat(
        reason, F.coalesce("_codes", F.array().cast("array<string>")))), 1, 8)
    h = (enc.join(cond_codes, "claim_id", "left")
         .withColumn("diagnoses", F.when(F.size(listed) > 0, listed).otherwise(F.array("CODE"))))
    onsets = conditions.groupBy("PATIENT", "CODE").agg(F.min("START").alias("_first"))
    illness = (h.select("claim_id", "PATIENT", F.explode("diagnoses").alias("CODE"))
               .join(onsets, ["PATIENT", "CODE"], "inner")
               .groupBy("claim_id").agg(F.min("_first").alias("current_illness_date")))
    births = patients.select(F.col("Id").alias("PATIENT"), "BIRTHDATE")
    young = completed_years("BIRTHDATE", "service_date") < 18
    return (h.join(money, "claim_id", "left").join(illness, "claim_id", "left")
            .join(births, "PATIENT", "left")
            .select("claim_id", "PATIENT", "provider", "service_date", "total_cost",
                    "patient_owed", "diagnoses", "current_illness_date",
                    F.when((F.col("_class") == "wellness") & F.coalesce(young, F.lit(False)), 10)
                    .otherwise(20).alias("department_id")))


CLAIM_HEADERS_SQL = """
WITH adj AS ({adjudicated}),
money AS (SELECT claim_id, CAST(sum(cost) AS DECIMAL(18,2)) AS total_cost,
                 CAST(sum(copay + deductible + pocket) AS DECIMAL(18,2)) AS patient_owed
          FROM adj GROUP BY claim_id),
fs AS (SELECT ENCOUNTER, CODE, min(START) AS onset FROM conditions GROUP BY 1, 2),
cc AS (SELECT ENCOUNTER, list(CODE ORDER BY onset, CODE) AS codes FROM fs GROUP BY 1),
h0 AS (
  SELECT e.Id AS claim_id, e.PATIENT, e.PROVIDER AS provider, e.START AS service_date,
         e.ENCOUNTERCLASS, e.CODE,
         list_concat(CASE WHEN e.REASONCODE IS NOT NULL THEN [e.REASONCODE] ELSE []::VARCHAR[] END,
                     coalesce(cc.codes, []::VARCHAR[])) AS allc
  FROM encounters e LEFT JOIN cc ON cc.ENCOUNTER = e.Id),
h AS (SELECT *, list_filter(allc, lambda x, i: list_position(allc, x) = i)[1:8] AS dx FROM h0),
h2 AS (SELECT *, CASE WHEN len(dx) > 0 THEN dx ELSE [CODE] END AS diagnoses FROM h),
ill AS (SELECT h2.claim_id, min(c.START) AS d FROM h2, unnest(h2.diagnoses) AS u(code)
        JOIN conditions c ON c.PATIENT = h2.PATIENT AND c.CODE = u.code GROUP BY 1)
SELECT h2.claim_id, h2.PATIENT, h2.provider, h2.service_date, m.total_cost, m.patient_owed,
       h2.diagnoses, ill.d AS current_illness_date,
       CASE WHEN lower(trim(h2.ENCOUNTERCLASS)) = 'wellness' AND p.BIRTHDATE IS NOT NULL
             AND (year(CAST(h2.service_date AS DATE)) - year(p.BIRTHDATE)
                  - CASE WHEN month(CAST(h2.service_date AS DATE)) < month(p.BIRTHDATE)
                           OR (month(CAST(h2.service_date AS DATE)) = month(p.BIRTHDATE)
                               AND day(CAST(h2.service_date AS DATE)) < day(p.BIRTHDATE))
                         THEN 1 ELSE 0 END) < 18
            THEN 10 ELSE 20 END AS department_id
FROM h2 LEFT JOIN money m USING (claim_id) LEFT JOIN ill USING (claim_id)
LEFT JOIN patients p ON p.Id = h2.PATIENT
""".format(adjudicated=ADJUDICATE_CLAIMS_SQL)


def plan_premiums(periods: DataFrame, payers: DataFrame) -> DataFrame:
    """Premium and member months of each coverage period.

    Premium = monthly premium x 12 x period days / 365, half up to cents.
    """
    terms = F.broadcast(payers.select(F.col("payer_id").alias("PAYER"), "monthly_premium"))
    micros = (F.unix_micros("STOP") - F.unix_micros("START")).cast("decimal(20,0)")
    premium = F.round(F.col("monthly_premium").cast("decimal(20,2)") * F.lit(12) * micros
                      / F.lit(365 * DAY_MICROS).cast("decimal(20,0)"), 2).cast(MONEY)
    months = F.lit(12.0) * (F.unix_micros("STOP") - F.unix_micros("START")) / F.lit(365.0 * DAY_MICROS)
    return (periods.join(terms, "PAYER", "left")
            .select("enrol_id", "PATIENT", "PAYER",
                    F.coalesce(premium, F.lit(0).cast(MONEY)).alias("premium"),
                    months.alias("member_months")))


def patient_financials(settled: DataFrame, periods: DataFrame, payers: DataFrame) -> DataFrame:
    """Per patient: expenses (copay, deductible, pocket and premiums), coverage
    (payer and secondary payer), claims and lines."""
    spend = (settled.groupBy("PATIENT").agg(
                 F.sum(F.col("copay") + F.col("deductible") + F.col("pocket")).alias("_out"),
                 F.sum(F.col("payer_paid") + F.col("secondary_paid")).alias("_cov"),
                 F.countDistinct("claim_id").alias("claims"),
                 F.count(F.lit(1)).alias("lines")))
    prem = plan_premiums(periods, payers).groupBy("PATIENT").agg(F.sum("premium").alias("_prem"))
    zero = F.lit(0).cast(MONEY)
    return (spend.join(prem, "PATIENT", "full_outer")
            .select("PATIENT",
                    (F.coalesce("_out", zero) + F.coalesce("_prem", zero)).cast(MONEY).alias("expenses"),
                    F.coalesce("_cov", zero).cast(MONEY).alias("coverage"),
                    F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


PREMIUMS_SQL = """
SELECT cp.enrol_id, cp.PATIENT, cp.PAYER,
       coalesce(CAST(round(CAST(p.monthly_premium AS DECIMAL(20,2)) * 12
              * CAST(epoch_us(cp.STOP) - epoch_us(cp.START) AS DECIMAL(20,0))
              / CAST(31536000000000 AS DECIMAL(20,0)), 2) AS DECIMAL(18,2)), 0) AS premium,
       12.0 * (epoch_us(cp.STOP) - epoch_us(cp.START)) / 31536000000000.0 AS member_months
FROM ({periods}) cp LEFT JOIN payers p ON p.payer_id = cp.PAYER
""".format(periods=COVERAGE_PERIODS_SQL)

PATIENT_FINANCIALS_SQL = """
WITH adj AS ({adjudicated}), lines AS ({lines}), prem AS ({premiums}),
s AS (SELECT l.PATIENT, sum(a.copay + a.deductible + a.pocket) AS o,
             sum(a.payer_paid + a.secondary_paid) AS c, count(DISTINCT a.claim_id) AS claims,
             count(*) AS lines
      FROM adj a JOIN lines l USING (claim_id, line_no) GROUP BY 1),
pr AS (SELECT PATIENT, sum(premium) AS p FROM prem GROUP BY 1)
SELECT coalesce(s.PATIENT, pr.PATIENT) AS PATIENT,
       CAST(coalesce(s.o, 0) + coalesce(pr.p, 0) AS DECIMAL(18,2)) AS expenses,
       CAST(coalesce(s.c, 0) AS DECIMAL(18,2)) AS coverage,
       coalesce(s.claims, 0) AS claims, coalesce(s.lines, 0) AS lines
FROM s FULL OUTER JOIN pr ON pr.PATIENT = s.PATIENT
""".format(adjudicated=ADJUDICATE_CLAIMS_SQL, lines=BUILD_CLAIM_LINES_SQL, premiums=PREMIUMS_SQL)


def payer_summary(settled: DataFrame, periods: DataFrame, payers: DataFrame) -> DataFrame:
    """Per payer: covered and uncovered amounts and line counts by kind,
    premium revenue, distinct customers and member months."""
    def n(k: str, cov: bool):
        return F.count_if((F.col("kind") == k) & (F.col("covered") == F.lit(cov)))

    acts = settled.groupBy(F.col("payer").alias("payer_id")).agg(
        F.sum("payer_paid").alias("_covered"),
        F.sum(F.col("cost") - F.col("payer_paid")).alias("_uncovered"),
        n("encounter", True).alias("covered_encounters"),
        n("encounter", False).alias("uncovered_encounters"),
        n("medication", True).alias("covered_medications"),
        n("medication", False).alias("uncovered_medications"),
        n("procedure", True).alias("covered_procedures"),
        n("procedure", False).alias("uncovered_procedures"))
    plans = (plan_premiums(periods, payers).groupBy(F.col("PAYER").alias("payer_id"))
             .agg(F.sum("premium").alias("_rev"),
                  F.countDistinct("PATIENT").alias("unique_customers"),
                  F.sum("member_months").alias("member_months")))
    zero = F.lit(0).cast(MONEY)
    counts = ["covered_encounters", "uncovered_encounters", "covered_medications",
              "uncovered_medications", "covered_procedures", "uncovered_procedures"]
    return (payers.select("payer_id", "name")
            .join(acts, "payer_id", "left").join(plans, "payer_id", "left")
            .select("payer_id", "name",
                    F.coalesce("_covered", zero).cast(MONEY).alias("amount_covered"),
                    F.coalesce("_uncovered", zero).cast(MONEY).alias("amount_uncovered"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce("_rev", zero).cast(MONEY).alias("revenue"),
                    F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
                    F.coalesce("member_months", F.lit(0.0)).alias("member_months")))


PAYER_SUMMARY_SQL = """
WITH adj AS ({adjudicated}), lines AS ({lines}), cov AS ({coverage}), prem AS ({premiums}),
x AS (SELECT a.*, l.kind, c.payer FROM adj a JOIN lines l USING (claim_id, line_no)
      LEFT JOIN cov c ON c.Id = a.claim_id),
acts AS (SELECT payer AS payer_id, sum(payer_paid) AS cv, sum(cost - payer_paid) AS uc,
   count(*) FILTER (WHERE kind = 'encounter' AND covered) AS covered_encounters,
   count(*) FILTER (WHERE kind = 'encounter' AND NOT covered) AS uncovered_encounters,
   count(*) FILTER (WHERE kind = 'medication' AND covered) AS covered_medications,
   count(*) FILTER (WHERE kind = 'medication' AND NOT covered) AS uncovered_medications,
   count(*) FILTER (WHERE kind = 'procedure' AND covered) AS covered_procedures,
   count(*) FILTER (WHERE kind = 'procedure' AND NOT covered) AS uncovered_procedures
   FROM x GROUP BY 1),
pl AS (SELECT PAYER AS payer_id, sum(premium) AS rev, count(DISTINCT PATIENT) AS uc2,
              sum(member_months) AS mm FROM prem GROUP BY 1)
SELECT p.payer_id, p.name, CAST(coalesce(a.cv, 0) AS DECIMAL(18,2)) AS amount_covered,
       CAST(coalesce(a.uc, 0) AS DECIMAL(18,2)) AS amount_uncovered,
       coalesce(a.covered_encounters, 0) AS covered_encounters,
       coalesce(a.uncovered_encounters, 0) AS uncovered_encounters,
       coalesce(a.covered_medications, 0) AS covered_medications,
       coalesce(a.uncovered_medications, 0) AS uncovered_medications,
       coalesce(a.covered_procedures, 0) AS covered_procedures,
       coalesce(a.uncovered_procedures, 0) AS uncovered_procedures,
       CAST(coalesce(pl.rev, 0) AS DECIMAL(18,2)) AS revenue,
       coalesce(pl.uc2, 0) AS unique_customers, coalesce(pl.mm, 0.0) AS member_months
FROM payers p LEFT JOIN acts a USING (payer_id) LEFT JOIN pl USING (payer_id)
""".format(adjudicated=ADJUDICATE_CLAIMS_SQL, lines=BUILD_CLAIM_LINES_SQL,
           coverage=ATTACH_COVERAGE_SQL, premiums=PREMIUMS_SQL)


class ClaimsRun:
    """The claims pipeline over one set of tables, each step built once."""

    def __init__(self, encounters: DataFrame, procedures: DataFrame, medications: DataFrame,
                 conditions: DataFrame, enrolments: DataFrame, payers: DataFrame,
                 patients: DataFrame):
        self.encounters = encounters
        self.conditions = conditions
        self.payers = payers
        self.patients = patients
        self.lines = build_claim_lines(encounters, procedures, medications)
        self.periods = coverage_periods(enrolments, patients)
        self.coverage = attach_coverage(encounters, self.periods)
        self.settled = settle_lines(self.lines, self.coverage, payers)
        self.adjudicated = self.settled.select(*ADJUDICATED)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str,
                    encounters: DataFrame | None = None) -> "ClaimsRun":
        t = dict(zip(["encounters", "procedures", "medications", "conditions", "enrolments",
                      "payers", "patients"],
                     read_tables(spark, folder, "encounters", "procedures", "medications",
                                 "conditions", "enrolments", "payers", "patients")))
        if encounters is not None:
            t["encounters"] = encounters
        return cls(**t)

    def save(self) -> None:
        """Write the settled lines once, for all tables that are made of them."""
        self.settled = saved_for_run(self.settled, "settled_lines")
        self.adjudicated = self.settled.select(*ADJUDICATED)

    def headers(self) -> DataFrame:
        return claim_headers(self.adjudicated, self.encounters, self.conditions, self.patients)

    def patient_totals(self) -> DataFrame:
        return patient_financials(self.settled, self.periods, self.payers)

    def payer_totals(self) -> DataFrame:
        return payer_summary(self.settled, self.periods, self.payers)

    def settled_lines(self) -> DataFrame:
        return self.settled.select("claim_id", "line_no", "PATIENT", "kind", "cost", "payer", "copay", "deductible",
                                   "payer_paid", "secondary_paid", "pocket")


def claims_settlement(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Batch job: drop visits after death, price and adjudicate every claim
    line, and publish claim headers, claim lines, patient financials and the
    payer summary under ``out_dir``. Returns the published lines.

    All four tables are written to a new folder and made current together by
    replacing one small pointer file (``settlement``), so readers never see
    tables of different runs and a rerun replaces the outputs as a whole.
    """
    encounters = read_table(spark, folder, "encounters")
    patients = read_table(spark, folder, "patients")
    kept = drop_after_death(encounters, patients)
    run = ClaimsRun.from_folder(spark, folder, encounters=kept)
    run.save()
    with one_release(spark, out_dir, "settlement") as target:
        run.settled_lines().write.parquet(f"{target}/claim_lines")
        run.headers().write.parquet(f"{target}/claim_headers")
        run.patient_totals().write.parquet(f"{target}/patient_financials")
        run.payer_totals().write.parquet(f"{target}/payer_summary")
    return spark.read.parquet(f"{target}/claim_lines")


# Jobs over a folder of tables --------------------------------------------

def medication_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    return medication_costs(read_table(spark, folder, "medications"))


def build_claim_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_claim_lines(*read_tables(spark, folder, "encounters", "procedures", "medications"))


def coverage_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_periods(*read_tables(spark, folder, "enrolments", "patients"))


def attach_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    enc, enr, pat = read_tables(spark, folder, "encounters", "enrolments", "patients")
    return attach_coverage(enc, coverage_periods(enr, pat))


def adjudicate_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsRun.from_folder(spark, folder).adjudicated


def claim_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsRun.from_folder(spark, folder).headers()


def patient_financials_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsRun.from_folder(spark, folder).patient_totals()


def payer_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsRun.from_folder(spark, folder).payer_totals()


def claims_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    return claims_settlement(spark, folder, new_run_dir(spark, "claims_settlement"))
