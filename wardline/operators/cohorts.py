"""Cohorts and risk scores evaluated at one point in time.

Inputs are assembled per patient with aggregates that reduce each fact
table to one row per patient (latest value, active flag), so a patient with
a huge history costs one partial aggregate, not a per-patient sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years, midnight_utc, parse_number
from wardline.sources.tables import read_tables

AS_OF = "2026-12-01 00:00:00"

HYPERTENSION = "59621000"
DIABETES = "44054006"
ATRIAL_FIBRILLATION = "49436004"
SYSTOLIC = "8480-6"
BMI = "39156-5"
# Antihypertensive medication codes that count as treatment.
BP_TREATMENT = ("4001001", "4001002")

# Atrial fibrillation points by five-year age band from 45 (band 8 is 85+).
AF_POINTS_MALE = (1, 2, 3, 4, 5, 6, 7, 7, 8)
AF_POINTS_OTHER = (-3, -2, 0, 1, 3, 4, 6, 7, 8)
# Ten-year risk by total score 0..10.
AF_RISK = (0.01, 0.02, 0.02, 0.03, 0.04, 0.06, 0.08, 0.12, 0.16, 0.22, 0.30)


def _as_of(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp")


def living_at(patients: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Patients alive at ``as_of`` with their completed age."""
    t = _as_of(as_of)
    alive = F.col("DEATHDATE").isNull() | (F.col("DEATHDATE") > F.to_date(t))
    return patients.where(alive).withColumn("age", completed_years("BIRTHDATE", t))


def conditions_active(conditions: DataFrame, codes: Sequence[str], as_of: str = AS_OF) -> DataFrame:
    """Patients with a condition of each code active at ``as_of``: one boolean
    column per code named ``active_<code>``."""
    t = _as_of(as_of)
    active = (midnight_utc("START") <= t) & (F.col("STOP").isNull() | (midnight_utc("STOP") > t))
    rows = conditions.where(F.col("CODE").isin(list(codes)) & active)
    return rows.groupBy("PATIENT").agg(
        *[F.max(F.col("CODE") == c).alias(f"active_{c}") for c in codes])


def medications_active(medications: DataFrame, codes: Sequence[str], as_of: str = AS_OF) -> DataFrame:
    """Patients with a medication of one of ``codes`` active at ``as_of``."""
    t = _as_of(as_of)
    active = (F.col("START") <= t) & (F.col("STOP").isNull() | (F.col("STOP") > t))
    return (medications.where(F.col("CODE").isin(list(codes)) & active)
            .select("PATIENT").distinct().withColumn("treated", F.lit(True)))


def latest_values(observations: DataFrame, codes: Sequence[str], as_of: str = AS_OF) -> DataFrame:
    """Per patient, the latest numeric value of each code at or before
    ``as_of`` (ties by greater value): ``v_<code>`` and ``at_<code>``."""
    t = _as_of(as_of)
    rows = (observations.where(F.col("CODE").isin(list(codes)) & (F.col("TYPE") == "numeric")
                               & (F.col("DATE") <= t))
            .withColumn("_v", parse_number("VALUE")).where(F.col("_v").isNotNull()))
    aggs = []
    for c in codes:
        pick = F.max_by(F.when(F.col("CODE") == c, F.struct(F.col("_v").alias("v"),
                                                               F.col("DATE").alias("at"))),
                        F.when(F.col("CODE") == c, F.struct("DATE", "_v")))
        aggs.append(pick.alias(f"_l_{c}"))
    latest = rows.groupBy("PATIENT").agg(*aggs)
    cols = ["PATIENT"]
    for c in codes:
        cols += [F.col(f"_l_{c}.v").alias(f"v_{c}"), F.col(f"_l_{c}.at").alias(f"at_{c}")]
    return latest.select(*cols)


def uncontrolled_hypertension_cohort(patients: DataFrame, conditions: DataFrame,
                                     observations: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Living adults with active hypertension whose latest systolic pressure
    is at least 140 mmHg."""
    people = living_at(patients, as_of).where(F.col("age") >= 18).select("Id", "age")
    conds = conditions_active(conditions, [HYPERTENSION, DIABETES], as_of)
    bp = latest_values(observations, [SYSTOLIC], as_of)
    return (people
            .join(conds.withColumnRenamed("PATIENT", "Id"), "Id", "inner")
            .join(bp.withColumnRenamed("PATIENT", "Id"), "Id", "inner")
            .where(F.col(f"active_{HYPERTENSION}") & (F.col(f"v_{SYSTOLIC}") >= 140))
            .select("Id", "age", F.coalesce(F.col(f"active_{DIABETES}"), F.lit(False)).alias("has_diabetes"),
                    F.col(f"v_{SYSTOLIC}").alias("last_systolic"),
                    F.col(f"at_{SYSTOLIC}").alias("last_systolic_at")))


_NUM = r"regexp_matches(trim(VALUE), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
_AGE = """(year(DATE '2026-12-01') - year(p.BIRTHDATE)
           - CASE WHEN 12 < month(p.BIRTHDATE) OR (12 = month(p.BIRTHDATE) AND 1 < day(p.BIRTHDATE))
                  THEN 1 ELSE 0 END)"""
_LATEST = rf"""
SELECT PATIENT, CODE, v, DATE FROM (
  SELECT PATIENT, CODE, CAST(trim(VALUE) AS DOUBLE) v, DATE,
         row_number() OVER (PARTITION BY PATIENT, CODE ORDER BY DATE DESC, CAST(trim(VALUE) AS DOUBLE) DESC) rn
  FROM observations WHERE TYPE = 'numeric' AND DATE <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND {_NUM})
WHERE rn = 1
"""
_ACTIVE = """SELECT DISTINCT PATIENT, CODE FROM conditions
  WHERE CAST(START AS TIMESTAMPTZ) <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND (STOP IS NULL OR CAST(STOP AS TIMESTAMPTZ) > TIMESTAMPTZ '2026-12-01 00:00:00+00')"""

UNCONTROLLED_HYPERTENSION_COHORT_SQL = f"""
WITH l AS ({_LATEST}), a AS ({_ACTIVE})
SELECT p.Id, CAST({_AGE} AS INTEGER) AS age,
       EXISTS (SELECT 1 FROM a WHERE a.PATIENT = p.Id AND a.CODE = '44054006') AS has_diabetes,
       l.v AS last_systolic, l.DATE AS last_systolic_at
FROM patients p JOIN l ON l.PATIENT = p.Id AND l.CODE = '8480-6'
WHERE (p.DEATHDATE IS NULL OR p.DEATHDATE > DATE '2026-12-01') AND {_AGE} >= 18
  AND EXISTS (SELECT 1 FROM a WHERE a.PATIENT = p.Id AND a.CODE = '59621000') AND l.v >= 140
"""


def af_risk(patients: DataFrame, conditions: DataFrame, observations: DataFrame,
            medications: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Ten-year atrial fibrillation risk for living patients aged 45 or more
    without the condition: age-band points by sex, plus one each for BMI of
    30 or more, systolic pressure of 160 or more and blood-pressure treatment."""
    people = (living_at(patients, as_of)
              .where(F.col("GENDER").isNotNull() & (F.col("age") >= 45))
              .select("Id", "age", "GENDER"))
    has_af = conditions_active(conditions, [ATRIAL_FIBRILLATION], as_of).withColumnRenamed("PATIENT", "Id")
    vals = latest_values(observations, [BMI, SYSTOLIC], as_of).withColumnRenamed("PATIENT", "Id")
    treated = medications_active(medications, BP_TREATMENT, as_of).withColumnRenamed("PATIENT", "Id")
    x = (people.join(has_af, "Id", "left_anti").join(vals, "Id", "inner")
         .where(F.col(f"v_{BMI}").isNotNull() & F.col(f"v_{SYSTOLIC}").isNotNull())
         .join(treated, "Id", "left")
         .withColumn("treated", F.coalesce("treated", F.lit(False))))
    band = F.least(F.floor((F.col("age") - 45) / 5), F.lit(8)).cast("int")
    male = F.array(*[F.lit(p) for p in AF_POINTS_MALE])
    other = F.array(*[F.lit(p) for p in AF_POINTS_OTHER])
    age_pts = F.when(F.col("GENDER") == "M", F.element_at(male, band + 1)).otherwise(
        F.element_at(other, band + 1))
    points = (age_pts + F.when(F.col(f"v_{BMI}") >= 30, 1).otherwise(0)
              + F.when(F.col(f"v_{SYSTOLIC}") >= 160, 1).otherwise(0)
              + F.when(F.col("treated"), 1).otherwise(0))
    score = F.least(F.greatest(points, F.lit(0)), F.lit(10)).cast("int")
    risk = F.array(*[F.lit(r) for r in AF_RISK])
    return x.select("Id", "age", F.col(f"v_{BMI}").alias("bmi"),
                    F.col(f"v_{SYSTOLIC}").alias("systolic"), "treated",
                    score.alias("score"), F.element_at(risk, score + 1).alias("risk_10y"))


AF_RISK_SQL = f"""
WITH l AS ({_LATEST}), a AS ({_ACTIVE}),
t AS (SELECT DISTINCT PATIENT FROM medications WHERE CODE IN ('4001001', '4001002')
        AND START <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
        AND (STOP IS NULL OR STOP > TIMESTAMPTZ '2026-12-01 00:00:00+00')),
x AS (
  SELECT p.Id, CAST({_AGE} AS INTEGER) AS age, p.GENDER, b.v AS bmi, s.v AS systolic,
         t.PATIENT IS NOT NULL AS treated
  FROM patients p JOIN l b ON b.PATIENT = p.Id AND b.CODE = '39156-5'
  JOIN l s ON s.PATIENT = p.Id AND s.CODE = '8480-6' LEFT JOIN t ON t.PATIENT = p.Id
  WHERE (p.DEATHDATE IS NULL OR p.DEATHDATE > DATE '2026-12-01') AND p.GENDER IS NOT NULL
    AND {_AGE} >= 45
    AND NOT EXISTS (SELECT 1 FROM a WHERE a.PATIENT = p.Id AND a.CODE = '49436004')),
y AS (
  SELECT *, least(greatest(
      CASE WHEN GENDER = 'M' THEN [1,2,3,4,5,6,7,7,8][least((age - 45) // 5, 8) + 1]
           ELSE [-3,-2,0,1,3,4,6,7,8][least((age - 45) // 5, 8) + 1] END
      + CASE WHEN bmi >= 30 THEN 1 ELSE 0 END + CASE WHEN systolic >= 160 THEN 1 ELSE 0 END
      + CASE WHEN treated THEN 1 ELSE 0 END, 0), 10) AS score FROM x)
SELECT Id, age, bmi, systolic, treated, CAST(score AS INTEGER) AS score,
       [0.01, 0.02, 0.02, 0.03, 0.04, 0.06, 0.08, 0.12, 0.16, 0.22, 0.30][score + 1] AS risk_10y
FROM y
"""


def uncontrolled_hypertension_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    return uncontrolled_hypertension_cohort(*read_tables(spark, folder, "patients", "conditions",
                                                         "observations"))


def af_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    return af_risk(*read_tables(spark, folder, "patients", "conditions", "observations",
                                "medications"))


# Composable cohort criteria -------------------------------------------------
#
# A criterion is a small tree. Leaves name the per-patient facts they need
# (a latest value, an active code set, a visited encounter class); the
# evaluator builds one row per patient holding exactly those facts, with one
# aggregate per fact table, then evaluates the tree as a single boolean
# column. Missing data makes a leaf false, never null, so Not(leaf) is true
# when the fact is unknown only if the caller writes it that way.

_OPS = {"<": lambda a, b: a < b, "<=": lambda a, b: a <= b, "==": lambda a, b: a == b,
        ">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "!=": lambda a, b: a != b}


def _compare(value: Column, op: str, target) -> Column:
    if op == "is nil":
        return value.isNull()
    if op == "is not nil":
        return value.isNotNull()
    return F.coalesce(_OPS[op](value, F.lit(target)), F.lit(False))


class Criterion:
    def needs(self) -> list[tuple]:
        return []

    def column(self) -> Column:
        raise NotImplementedError

    def __and__(self, other):
        return And(self, other)

    def __or__(self, other):
        return Or(self, other)

    def __invert__(self):
        return Not(self)


class Gender(Criterion):
    def __init__(self, gender: str):
        self.gender = gender

    def column(self):
        return F.coalesce(F.upper(F.col("GENDER")) == self.gender.upper(), F.lit(False))


class Race(Criterion):
    def __init__(self, race: str):
        self.race = race

    def column(self):
        return F.coalesce(F.lower(F.trim(F.col("RACE"))) == self.race.lower(), F.lit(False))


class Age(Criterion):
    def __init__(self, op: str, quantity: float, unit: str = "years"):
        self.op, self.quantity, self.unit = op, quantity, unit

    def column(self):
        return _compare(F.col("age" if self.unit == "years" else "age_months"), self.op, self.quantity)


class Date(Criterion):
    """Compare the evaluation time: by ``year``, ``month`` or full instant."""
    def __init__(self, op: str, value, unit: str = "year"):
        self.op, self.value, self.unit = op, value, unit

    def column(self):
        t = F.col("_as_of")
        part = F.year(t) if self.unit == "year" else F.month(t) if self.unit == "month" else t
        target = self.value if self.unit in ("year", "month") else F.lit(self.value).cast("timestamp")
        return F.coalesce(_OPS[self.op](part, target), F.lit(False))


class Attribute(Criterion):
    """Compare a column of the patients table."""
    def __init__(self, column: str, op: str, value=None):
        self.name, self.op, self.value = column, op, value

    def column(self):
        return _compare(F.col(self.name), self.op, self.value)


class Observation(Criterion):
    """Compare the patient's latest numeric value of ``code``."""
    def __init__(self, code: str, op: str, value=None):
        self.code, self.op, self.value = code, op, value

    def needs(self):
        return [("latest", self.code)]

    def column(self):
        return _compare(F.col(f"v_{self.code}"), self.op, self.value)


VitalSign = Observation


class ActiveCondition(Criterion):
    def __init__(self, *codes: str):
        self.codes = tuple(codes)

    def needs(self):
        return [("condition", c) for c in self.codes]

    def column(self):
        cols = [F.coalesce(F.col(f"active_{c}"), F.lit(False)) for c in self.codes]
        out = cols[0]
        for c in cols[1:]:
            out = out | c
        return out


class ActiveMedication(Criterion):
    def __init__(self, *codes: str):
        self.codes = tuple(codes)

    def needs(self):
        return [("medication", c) for c in self.codes]

    def column(self):
        cols = [F.coalesce(F.col(f"med_{c}"), F.lit(False)) for c in self.codes]
        out = cols[0]
        for c in cols[1:]:
            out = out | c
        return out


class PriorState(Criterion):
    """The patient had an encounter of class ``state`` before the evaluation
    time, optionally within the last ``within_days``."""
    def __init__(self, state: str, within_days: int | None = None):
        self.state, self.within = state.lower(), within_days

    def _name(self):
        return f"prior_{self.state}_{self.within or 'ever'}"

    def needs(self):
        return [("prior", self.state, self.within)]

    def column(self):
        return F.coalesce(F.col(self._name()), F.lit(False))


class And(Criterion):
    def __init__(self, *parts: Criterion):
        self.parts = parts

    def needs(self):
        return [n for p in self.parts for n in p.needs()]

    def column(self):
        out = F.lit(True)
        for p in self.parts:
            out = out & p.column()
        return out


class Or(And):
    def column(self):
        out = F.lit(False)
        for p in self.parts:
            out = out | p.column()
        return out


class Not(Criterion):
    def __init__(self, part: Criterion):
        self.part = part

    def needs(self):
        return self.part.needs()

    def column(self):
        return ~self.part.column()


class AtLeast(And):
    def __init__(self, n: int, *parts: Criterion):
        super().__init__(*parts)
        self.n = n

    def _count(self):
        out = F.lit(0)
        for p in self.parts:
            out = out + F.when(p.column(), 1).otherwise(0)
        return out

    def column(self):
        return self._count() >= self.n


class AtMost(AtLeast):
    def column(self):
        return self._count() <= self.n


class TrueCriterion(Criterion):
    def column(self):
        return F.lit(True)


class FalseCriterion(Criterion):
    def column(self):
        return F.lit(False)


def select_cohort(patients: DataFrame, criterion: Criterion, as_of: str = AS_OF,
                  observations: DataFrame | None = None, conditions: DataFrame | None = None,
                  medications: DataFrame | None = None, encounters: DataFrame | None = None,
                  vital: str | None = "alive") -> DataFrame:
    """Patients matching ``criterion`` at ``as_of``; ``vital`` keeps only the
    ``alive``, only the ``dead``, or (None) everyone."""
    t = F.lit(as_of).cast("timestamp")
    alive = F.col("DEATHDATE").isNull() | (F.col("DEATHDATE") > F.to_date(t))
    base = patients.withColumn("_as_of", t).withColumn("age", completed_years("BIRTHDATE", t)).withColumn(
        "age_months", F.expr(f"timestampdiff(MONTH, BIRTHDATE, timestamp'{as_of}')"))
    if vital == "alive":
        base = base.where(alive)
    elif vital == "dead":
        base = base.where(~alive)
    needs = criterion.needs()
    latest = sorted({n[1] for n in needs if n[0] == "latest"})
    conds = sorted({n[1] for n in needs if n[0] == "condition"})
    meds = sorted({n[1] for n in needs if n[0] == "medication"})
    priors = sorted({(n[1], n[2] or 0) for n in needs if n[0] == "prior"})
    facts = []
    if latest:
        facts.append(latest_values(observations, latest, as_of))
    if conds:
        facts.append(conditions_active(conditions, conds, as_of))
    if meds:
        active = (F.col("START") <= t) & (F.col("STOP").isNull() | (F.col("STOP") > t))
        facts.append(medications.where(F.col("CODE").isin(*meds) & active).groupBy("PATIENT").agg(
            *[F.max(F.col("CODE") == c).alias(f"med_{c}") for c in meds]))
    if priors:
        cls = F.lower(F.trim(F.col("ENCOUNTERCLASS")))
        e = encounters.where(F.col("START") <= t)
        facts.append(e.groupBy("PATIENT").agg(*[
            F.max((cls == s) & ((F.lit(w) == 0) | (F.col("START") >= t - F.make_dt_interval(F.lit(w)))))
            .alias(f"prior_{s}_{w or 'ever'}") for s, w in priors]))
    x = base
    for f in facts:
        x = x.join(f.withColumnRenamed("PATIENT", "Id"), "Id", "left")
    return x.where(criterion.column()).select("Id", "GENDER", "age", "BIRTHDATE", "DEATHDATE")


def example_cohort() -> Criterion:
    """Women over 50 with diabetes, or anyone meeting two of: BMI of 30 or
    more, systolic pressure of 140 or more, blood-pressure treatment, a recent
    emergency visit."""
    return Or(And(Gender("F"), Age(">", 50), ActiveCondition(DIABETES)),
              AtLeast(2, Observation(BMI, ">=", 30), Observation(SYSTOLIC, ">=", 140),
                      ActiveMedication(*BP_TREATMENT), PriorState("emergency", within_days=365)))


def select_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    pat, obs, cond, med, enc = read_tables(spark, folder, "patients", "observations", "conditions",
                                           "medications", "encounters")
    return select_cohort(pat, example_cohort(), observations=obs, conditions=cond, medications=med,
                         encounters=enc)
