"""Record-level jobs re-aimed at tables: record splitting, lookup-table
assignment, measurement-error injection and immunizations due."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years, parse_number
from wardline.functions.ranking import sequence_within, with_neighbours
from wardline.operators.billing import uniform
from wardline.operators.fhir import file_resources, flatten_clinical
from wardline.sources.tables import read_table, read_tables

AS_OF = "2026-12-01 00:00:00"


def split_records(encounters: DataFrame, patients: DataFrame,
                  identities: DataFrame | None = None) -> DataFrame:
    """One record per patient and provider, numbered by first visit.

    Record ``i`` takes linked identity ``i``, or the patient's last identity
    when there are fewer; without an identity table the patient row is the
    only identity. A blank gender becomes ``UNK``; the group's first valid
    birth date and city fill gaps.
    """
    recs = encounters.groupBy("PATIENT", "PROVIDER").agg(
        F.count(F.lit(1)).alias("encounters"), F.min("START").alias("first_visit"),
        F.max("START").alias("last_visit"))
    recs = sequence_within(recs, ["PATIENT"], ["first_visit", "PROVIDER"], name="record_no")
    if identities is None:
        identities = patients.select(F.col("Id").alias("PATIENT"), F.lit(1).alias("identity_no"),
                                     "FIRST", "LAST", "GENDER", "BIRTHDATE", "CITY")
    counts = identities.groupBy("PATIENT").agg(
        F.max("identity_no").alias("_last"),
        F.min_by("BIRTHDATE", F.struct(F.col("BIRTHDATE").isNull(), "identity_no")).alias("_birth"),
        F.min_by("CITY", F.struct(F.trim(F.coalesce("CITY", F.lit(""))) == "", "identity_no")).alias("_city"))
    recs = recs.join(counts, "PATIENT", "left").withColumn(
        "identity_no", F.least(F.col("record_no"), F.col("_last")).cast("int"))
    ident = identities.select("PATIENT", "identity_no", "FIRST", "LAST", "GENDER", "BIRTHDATE", "CITY")
    gender = F.when(F.trim(F.coalesce("GENDER", F.lit(""))) == "", "UNK").otherwise(F.upper(F.trim("GENDER")))
    return (recs.join(ident, ["PATIENT", "identity_no"], "left")
            .select(F.concat_ws("-", "PATIENT", F.col("record_no").cast("string")).alias("record_id"),
                    "PATIENT", "record_no", "PROVIDER", "encounters", "first_visit", "last_visit",
                    "identity_no", "FIRST", "LAST", gender.alias("gender"),
                    F.coalesce("BIRTHDATE", "_birth").alias("birthdate"),
                    F.when(F.trim(F.coalesce("CITY", F.lit(""))) == "", F.col("_city")).otherwise(F.col("CITY"))
                    .alias("city")))


def assign_by_lookup(df: DataFrame, table: DataFrame, id_col: str, keys: Sequence[str], age_col: str,
                     seed: int = 42) -> DataFrame:
    """Assign an ``outcome`` per row from a weighted lookup table.

    ``table`` has the ``keys`` columns (``*`` matches anything), inclusive
    ``age_low``/``age_high``, ``option`` (order), ``outcome`` and ``weight``.
    Rows match on every key and the age range; among matching options a
    reproducible uniform draw picks by cumulative weight (the last option when
    rounding leaves none). Rows with no matching entry get no outcome.
    """
    probes = df.select(id_col, age_col, *[F.explode(F.array(F.col(k).cast("string"), F.lit("*"))).alias(f"_k{i}")
                                          if i == 0 else F.col(k).cast("string").alias(f"_v{i}")
                                          for i, k in enumerate(keys)])
    for i in range(1, len(keys)):
        probes = probes.withColumn(f"_k{i}", F.explode(F.array(F.col(f"_v{i}"), F.lit("*")))).drop(f"_v{i}")
    lut = table.select(*[F.col(k).cast("string").alias(f"_k{i}") for i, k in enumerate(keys)],
                       "age_low", "age_high", "option", "outcome", "weight")
    # The lookup table is configuration of bounded size, so it is broadcast.
    hits = (probes.join(lut, [f"_k{i}" for i in range(len(keys))])
            .where((F.col(age_col) >= F.col("age_low")) & (F.col(age_col) <= F.col("age_high"))))
    opts = hits.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("option", "outcome", "weight")))
                                    .alias("_o"))
    total = F.aggregate("_o", F.lit(0.0), lambda acc, o: acc + o["weight"])
    u = uniform(seed, id_col) * total
    cum = F.transform("_o", lambda o, i: F.struct(
        o["outcome"].alias("outcome"),
        F.aggregate(F.slice("_o", 1, i + 1), F.lit(0.0), lambda acc, x: acc + x["weight"]).alias("upto")))
    chosen = F.coalesce(F.get(F.filter(cum, lambda c: c["upto"] > u), 0)["outcome"],
                        F.element_at("_o", -1)["outcome"])
    return df.join(opts.select(id_col, chosen.alias("outcome")), id_col, "left")


# An example table: how patients reach the emergency department, by sex and
# age band (weights in percent).
ARRIVAL_MODES = (
    ("*", 0, 17, 1, "ambulance", 10.0), ("*", 0, 17, 2, "private", 80.0), ("*", 0, 17, 3, "walk-in", 10.0),
    ("*", 18, 64, 1, "ambulance", 15.0), ("*", 18, 64, 2, "private", 55.0), ("*", 18, 64, 3, "walk-in", 30.0),
    ("*", 65, 200, 1, "ambulance", 45.0), ("*", 65, 200, 2, "private", 45.0), ("*", 65, 200, 3, "walk-in", 10.0),
)


# Example shares of readings with each kind of error. Pass the shares that the
# cleaning rules under test should face.
EXAMPLE_ERROR_RATES = {
    "weight": {"unit": 0.01, "transpose": 0.01, "switch": 0.01, "extreme": 0.01, "duplicate": 0.1, "carried_forward": 0.1},
    "height": {"unit": 0.01, "transpose": 0.01, "switch": 0.01, "extreme": 0.01, "absolute": 0.02, "duplicate": 0.1,
               "carried_forward": 0.1},
}
HEIGHT, WEIGHT, BMI = "8302-2", "29463-7", "39156-5"


def _pick_error(u: Column, rates: dict[str, float]) -> Column:
    out, upto = None, 0.0
    for kind, r in rates.items():
        upto += r
        out = F.when(u < upto, kind) if out is None else out.when(u < upto, kind)
    return out


def _transpose(v: Column) -> Column:
    """Swap the last two digits before the decimal point (12.3 -> 21.3)."""
    whole = F.floor(v).cast("long")
    frac = v - whole
    tens, ones = F.floor(whole / 10) % 10, whole % 10
    return F.when(whole >= 10, whole - tens * 10 - ones + ones * 10 + tens + frac).otherwise(v)


def inject_measurement_errors(observations: DataFrame, patients: DataFrame, rates=EXAMPLE_ERROR_RATES,
                              max_age: int = 20, seed: int = 7) -> DataFrame:
    """Children's height and weight readings with realistic recording errors
    injected, one at most per reading, for testing cleaning rules.

    Errors: unit (pounds or inches recorded), transposed digits, height and
    weight switched, extreme (x10), height 3 to 6 cm low, duplicate readings
    (+-0.5), and the previous reading carried forward. BMI is recomputed
    from the corrupted values. Draws are reproducible hashes of the reading.
    """
    births = patients.select(F.col("Id").alias("PATIENT"), "BIRTHDATE")
    r = (observations.where(F.col("CODE").isin(HEIGHT, WEIGHT) & (F.col("TYPE") == "numeric"))
         .select("PATIENT", "DATE", "CODE", parse_number("VALUE").alias("v"))
         .where(F.col("v").isNotNull()).join(births, "PATIENT")
         .where(completed_years("BIRTHDATE", "DATE") <= max_age))
    wide = r.groupBy("PATIENT", "DATE").agg(F.max(F.when(F.col("CODE") == HEIGHT, F.col("v"))).alias("h"),
                                            F.max(F.when(F.col("CODE") == WEIGHT, F.col("v"))).alias("w"))
    wide = with_neighbours(wide, ["PATIENT"], ["DATE"], prev=["h", "w"], seq_name="_seq")
    eh = _pick_error(uniform(seed, "PATIENT", "DATE", F.lit("h")), rates["height"])
    ew = _pick_error(uniform(seed, "PATIENT", "DATE", F.lit("w")), rates["weight"])
    wide = wide.withColumn("eh", F.when(F.col("h").isNotNull(), eh)).withColumn(
        "ew", F.when(F.col("w").isNotNull(), ew))
    switched = (F.col("eh") == "switch") | (F.col("ew") == "switch")
    small = uniform(seed, "PATIENT", "DATE", F.lit("a"))

    def corrupt(col: str, err: str, other: str, unit: float, prev: str) -> Column:
        v, e = F.col(col), F.col(err)
        return (F.when(switched & F.col(other).isNotNull(), F.col(other))
                .when(e == "unit", v * unit).when(e == "transpose", _transpose(v))
                .when(e == "extreme", v * 10)
                .when(e == "absolute", v - (3 + 3 * small))
                .when((e == "carried_forward") & F.col(prev).isNotNull(), F.col(prev)).otherwise(v))
    out = wide.select("PATIENT", "DATE", "h", "w", "eh", "ew",
                      corrupt("h", "eh", "w", 0.394, "prev_h").alias("h2"),
                      corrupt("w", "ew", "h", 2.205, "prev_w").alias("w2"))
    rows = out.select("PATIENT", "DATE", F.explode(F.array(
        F.struct(F.lit(HEIGHT).alias("CODE"), F.col("h").alias("original"), F.col("h2").alias("value"),
                 F.col("eh").alias("error")),
        F.struct(F.lit(WEIGHT).alias("CODE"), F.col("w").alias("original"), F.col("w2").alias("value"),
                 F.col("ew").alias("error")),
        F.struct(F.lit(BMI).alias("CODE"), (F.col("w") / F.pow(F.col("h") / 100, 2)).alias("original"),
                 (F.col("w2") / F.pow(F.col("h2") / 100, 2)).alias("value"),
                 F.when(F.col("eh").isNotNull() | F.col("ew").isNotNull(), "recomputed").alias("error")))
    ).alias("r")).select("PATIENT", "DATE", "r.*").where(F.col("original").isNotNull())
    dup = (rows.where(F.col("error") == "duplicate")
           .withColumn("value", F.col("value") + F.when(uniform(seed, "PATIENT", "DATE", "CODE") < 0.5, -0.5)
                       .otherwise(0.5)).withColumn("error", F.lit("duplicate_copy")))
    return rows.unionByName(dup)


# An example schedule after the public routine recommendations for the United
# States: vaccine, CVX codes of the products that count, doses at these ages in
# months. Pass another where other recommendations hold.
ROUTINE_SCHEDULE = (
    ("hepatitis B", ("08", "43", "45"), (0, 1, 6)),
    ("rotavirus", ("116", "119", "122"), (2, 4)),
    ("diphtheria, tetanus, pertussis", ("20", "106", "107"), (2, 4, 6, 15, 48)),
    ("Haemophilus influenzae b", ("17", "48", "49"), (2, 4, 12)),
    ("polio", ("10", "89"), (2, 4, 6, 48)),
    ("pneumococcal, child", ("133", "152", "215", "216"), (2, 4, 6, 12)),
    ("influenza", ("88", "140", "141", "150", "158"), tuple(range(6, 1200, 12))),
    ("measles, mumps, rubella", ("03",), (12, 48)),
    ("varicella", ("21",), (12, 48)),
    ("hepatitis A", ("52", "83", "85"), (12, 18)),
    ("tetanus booster", ("09", "113", "115", "139"), tuple(range(132, 1200, 120))),
    ("papillomavirus", ("62", "137", "165"), (132, 138)),
    ("meningococcal", ("114", "136", "203"), (132, 192)),
    ("zoster", ("121", "187"), (600, 602)),
    ("pneumococcal, adult", ("33",), (780,)),
)
OVERDUE_MONTHS = 48     # a dose is given up when so many months late


def immunizations_due(patients: DataFrame, given: DataFrame, schedule: DataFrame,
                      as_of: str = AS_OF) -> DataFrame:
    """Vaccine doses due per living patient at ``as_of``.

    ``schedule`` has one row per vaccine: ``vaccine``, ``codes`` (of the
    products that count) and ``at_months`` (the ages of its doses). Doses 48 or
    more months overdue are dropped; past doses (``given``: ``PATIENT``,
    ``code``, ``start``; repeated rows count once) use up the remaining ones in
    order when given 0-47 months after the due age; a dose is due when the
    patient has reached the next age. ``series`` is the number given plus one.
    """
    t = F.lit(as_of).cast("timestamp")
    alive = F.col("DEATHDATE").isNull() | (F.col("DEATHDATE") > F.to_date(t))
    people = patients.where(alive & F.col("BIRTHDATE").isNotNull()).select(
        F.col("Id").alias("PATIENT"), "BIRTHDATE",
        F.expr(f"timestampdiff(MONTH, BIRTHDATE, timestamp'{as_of}')").alias("age_months"))
    products = schedule.select("vaccine", F.explode("codes").alias("code"))
    history = (given.where(F.col("start") <= t).join(products, "code").select("PATIENT", "vaccine", "start").distinct()
               .join(people.select("PATIENT", "BIRTHDATE"), "PATIENT").groupBy("PATIENT", "vaccine")
               .agg(F.sort_array(F.collect_list(F.expr("timestampdiff(MONTH, BIRTHDATE, start)"))).alias("ages")))
    # A dose can only be due to patients who have reached the vaccine's first age.
    x = (people.join(schedule, F.col("age_months") >= F.array_min("at_months"))
         .join(history, ["PATIENT", "vaccine"], "left")
         .withColumn("ages", F.coalesce("ages", F.array().cast("array<int>"))))
    open_doses = F.filter("at_months", lambda m: F.col("age_months") - m < OVERDUE_MONTHS)
    left = F.aggregate("ages", open_doses, lambda doses, age: F.when(
        (F.size(doses) > 0) & age.between(F.get(doses, F.lit(0)), F.get(doses, F.lit(0)) + OVERDUE_MONTHS - 1),
        F.slice(doses, F.lit(2), F.size(doses))).otherwise(doses))
    x = x.withColumn("due_at_months", F.get(left, F.lit(0)))
    return x.where((F.col("age_months") >= F.col("due_at_months")) & (F.size("ages") < F.size("at_months"))).select(
        F.col("PATIENT").alias("Id"), "vaccine", "age_months", (F.size("ages") + 1).alias("series"), "due_at_months")


def routine_schedule(spark: SparkSession) -> DataFrame:
    """The example schedule as a table."""
    return spark.createDataFrame([(v, list(codes), list(months)) for v, codes, months in ROUTINE_SCHEDULE],
                                 "vaccine string, codes array<string>, at_months array<int>")


# Jobs over a folder of tables --------------------------------------------

def split_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_records(*read_tables(spark, folder, "encounters", "patients"))


def assign_by_lookup_table_job(spark: SparkSession, folder: str) -> DataFrame:
    pats = read_table(spark, folder, "patients").withColumn(
        "age", completed_years("BIRTHDATE", F.lit(AS_OF).cast("timestamp")))
    table = spark.createDataFrame(list(ARRIVAL_MODES),
                                  "GENDER string, age_low int, age_high int, option int, outcome string, weight double")
    return assign_by_lookup(pats.select("Id", "GENDER", "age"), table, "Id", ["GENDER"], "age")


def inject_measurement_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    return inject_measurement_errors(*read_tables(spark, folder, "observations", "patients"))


def immunizations_due_job(spark: SparkSession, folder: str) -> DataFrame:
    given = (flatten_clinical(file_resources(read_table(spark, folder, "raw_files")))
             .where(F.col("resource_type") == "Immunization")
             .select(F.col("patient").alias("PATIENT"), "code", "start"))
    return immunizations_due(read_table(spark, folder, "patients"), given, routine_schedule(spark))


# Value sets ------------------------------------------------------------------

def resolve_value_sets(entries: DataFrame, members: DataFrame, seed: int = 42) -> DataFrame:
    """Replace each entry's value-set reference (``entry_id``, ``value_set``)
    by one member code (``value_set``, ``code``, ``display``), chosen by a
    hash of the entry so reruns pick the same code. Unknown sets keep a null
    code."""
    numbered = sequence_within(members, ["value_set"], ["code"], name="_k")
    sizes = members.groupBy("value_set").agg(F.count(F.lit(1)).alias("_size"))
    pick = (entries.join(sizes, "value_set", "left")
            .withColumn("_k", F.pmod(F.xxhash64(F.lit(seed), F.col("entry_id")), F.col("_size")) + 1))
    return pick.join(numbered.select("value_set", "_k", "code", "display"), ["value_set", "_k"], "left") \
        .drop("_k", "_size")
