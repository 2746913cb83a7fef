import datetime as dt

from pyspark.sql import functions as F

from wardline.operators import records as rc


def test_split_records(spark, sf_dir):
    df = rc.split_records_job(spark, sf_dir)
    enc = spark.read.parquet(f"{sf_dir}/encounters.parquet")
    assert df.count() == enc.select("PATIENT", "PROVIDER").distinct().count()
    assert df.agg(F.sum("encounters")).first()[0] == enc.count()


def test_lookup_assignment(spark, sf_dir):
    df = rc.assign_by_lookup_table_job(spark, sf_dir).cache()
    assert df.where(F.col("outcome").isNull() & F.col("age").isNotNull()).count() == 0
    old = df.where(F.col("age") >= 65).groupBy("outcome").count().collect()
    assert {r.outcome for r in old} <= {"ambulance", "private", "walk-in"}


def test_measurement_errors(spark, sf_dir):
    df = rc.inject_measurement_errors_job(spark, sf_dir).cache()
    errs = {r.error for r in df.select("error").distinct().collect()}
    assert "duplicate" in errs or "carried_forward" in errs
    untouched = df.where(F.col("error").isNull() & (F.col("CODE") != rc.BMI))
    assert untouched.where(F.col("value") != F.col("original")).count() == 0


def test_immunizations_due_hand_worked(spark):
    pats = spark.createDataFrame([("kid", dt.date(2026, 4, 1), None)], "Id string, BIRTHDATE date, DEATHDATE date")
    # Made-up history: first two hepatitis B doses given on time, one recorded twice.
    given = spark.createDataFrame([("kid", "08", dt.datetime(2026, 4, 1)), ("kid", "08", dt.datetime(2026, 5, 2)),
                                   ("kid", "08", dt.datetime(2026, 5, 2))],
                                  "PATIENT string, code string, start timestamp")
    due = {r.vaccine: r for r in rc.immunizations_due(pats, given, rc.routine_schedule(spark)).collect()}
    assert due["hepatitis B"].series == 3 and due["hepatitis B"].due_at_months == 6
    assert due["polio"].series == 1 and due["influenza"].series == 1
    assert "varicella" not in due


def test_immunizations_job(spark, sf_dir):
    assert rc.immunizations_due_job(spark, sf_dir).count() > 0


def test_resolve_value_sets(spark):
    members = spark.createDataFrame([("vs1", "a", "A"), ("vs1", "b", "B"), ("vs2", "c", "C")],
                                    "value_set string, code string, display string")
    entries = spark.createDataFrame([(f"e{i}", "vs1") for i in range(20)] + [("x", "vs2"), ("y", "none")],
                                    "entry_id string, value_set string")
    got = {r.entry_id: r.code for r in rc.resolve_value_sets(entries, members).collect()}
    assert set(got[f"e{i}"] for i in range(20)) == {"a", "b"}
    assert got["x"] == "c" and got["y"] is None
    again = {r.entry_id: r.code for r in rc.resolve_value_sets(entries, members).collect()}
    assert got == again
