import datetime as dt

from pyspark.sql import functions as F

from wardline.operators import billing as bl
from wardline.operators import models as md


def test_ledger_ends_at_zero(spark, sf_dir):
    led = bl.claim_transactions_job(spark, sf_dir)
    last = led.groupBy("claim_id", "line_no").agg(F.max_by("balance", "seq").alias("b"))
    assert last.where(F.col("b") != 0).count() == 0
    assert led.where(F.col("type") == "CHARGE").count() > 0


def test_ledger_of_single_lines(spark):
    # Made-up claim lines for the test.
    lines = spark.createDataFrame(
        [("a", 0, True, 100.0, 10.0, 20.0, 50.03, 0.0, 19.97), ("b", 0, True, 100.0, 0.0, 0.0, 80.0, 20.0, 0.0),
         ("c", 0, False, 30.0, 0.0, 0.0, 0.0, 0.0, 30.0)],
        "claim_id string, line_no int, covered boolean, cost double, copay double, deductible double, payer_paid double, "
        "secondary_paid double, pocket double")
    money = [F.col(c).cast("decimal(18,2)").alias(c) for c in lines.columns[3:]]
    coverage = spark.createDataFrame([("a", "state", None, "current"), ("b", "mutual", "other", "current"), ("c", None, None, "none")],
                                     "Id string, payer string, secondary_payer string, basis string")
    payers = spark.createDataFrame([("state", "Government"), ("mutual", "Private")], "payer_id string, ownership string")
    ledger = {}
    for r in bl.claim_transactions(lines.select("claim_id", "line_no", "covered", *money), coverage, payers,
                                   {"Government": 0.1}).orderBy("claim_id", "seq").collect():
        ledger.setdefault(r.claim_id, []).append((r.type, float(r.amount), r.party, float(r.balance)))
    assert ledger == {
        "a": [("CHARGE", 100, "provider", 100), ("PAYMENT", 10, "patient", 90), ("ADJUSTMENT", 5, "state", 85),
              ("PAYMENT", 45.03, "state", 39.97), ("TRANSFEROUT", 39.97, "state", 39.97),
              ("TRANSFERIN", 39.97, "patient", 39.97), ("PAYMENT", 39.97, "patient", 0)],
        "b": [("CHARGE", 100, "provider", 100), ("PAYMENT", 80, "mutual", 20), ("TRANSFEROUT", 20, "mutual", 20),
              ("TRANSFERIN", 20, "other", 20), ("PAYMENT", 20, "other", 0)],
        "c": [("CHARGE", 30, "provider", 30), ("PAYMENT", 30, "patient", 0)]}


def test_price_entries(spark, sf_dir):
    df = bl.price_entries_job(spark, sf_dir).cache()
    assert df.where(F.col("price").isNull()).count() == 0
    again = bl.price_entries_job(spark, sf_dir)
    assert sorted(df.select("kind", "entry_id", "price").collect()) == sorted(
        again.select("kind", "entry_id", "price").collect())


def test_prices_follow_ranges_and_regions(spark):
    entries = spark.createDataFrame(
        [("procedure", "a", "p", "fixed", 1.0, "north"), ("procedure", "b", "p", "fixed", 1.0, "elsewhere"),
         ("procedure", "c", "p", "unlisted", 1.0, "north")],
        "kind string, entry_id string, PATIENT string, code string, base_cost double, region string")
    ranges = spark.createDataFrame([("fixed", "procedure", 80.0, 80.0, 80.0)],
                                   "code string, kind string, low double, mode double, high double")
    factors = spark.createDataFrame([("north", 1.5)], "region string, factor double")
    got = {r.entry_id: float(r.price) for r in bl.price_entries(entries, ranges, factors).collect()}
    assert got == {"a": 120.0, "b": 80.0, "c": 750.0}


def test_triangular_bounds(spark):
    x = spark.range(1000).select(bl.uniform(1, F.col("id")).alias("u"))
    t = x.select(bl.triangular(F.col("u"), F.lit(10.0), F.lit(20.0), F.lit(40.0)).alias("v"))
    lo, hi = t.agg(F.min("v"), F.max("v")).first()
    assert 10 <= lo and hi <= 40


def test_assign_payer(spark, sf_dir):
    df = bl.assign_payer_job(spark, sf_dir)
    assert df.where(F.col("payer_id").isNull()).count() == 0
    assert df.select("rule").distinct().count() >= 3


def test_trim_history(spark, sf_dir):
    counts = {r.table: r.kept for r in bl.trim_history_job(spark, sf_dir).collect()}
    assert counts["encounters"] > 0


def test_trimmed_records_keep_deaths_and_reopen_stops(spark):
    # Made-up records for the test: all starts lie before the last ten years.
    old, later = dt.datetime(2010, 1, 1), dt.datetime(2027, 6, 1)
    visits = spark.createDataFrame(
        [("death", old, old, "308646001"), ("gone", old, old, "1"), ("long", old, later, "1")],
        "Id string, START timestamp, STOP timestamp, CODE string")
    spans = "ENCOUNTER string, START timestamp, STOP timestamp"
    got = bl.trim_history({
        "encounters": visits,
        "conditions": spark.createDataFrame([("long", old.date(), later.date()), ("gone", old.date(), old.date())],
                                            "ENCOUNTER string, START date, STOP date"),
        "medications": spark.createDataFrame([("long", old, later)], spans),
        "procedures": spark.createDataFrame([("gone", old, None)], spans),
        "observations": spark.createDataFrame([("death", old), ("gone", old)], "ENCOUNTER string, DATE timestamp")})
    assert {(r.Id, r.STOP) for r in got["encounters"].collect()} == {("death", old), ("long", None)}
    for name in ("conditions", "medications"):
        assert [(r.ENCOUNTER, r.STOP) for r in got[name].collect()] == [("long", None)]
    assert [r.ENCOUNTER for r in got["observations"].collect()] == ["death"]
    assert got["procedures"].isEmpty()


def test_return_model_laws(spark, sf_dir):
    enc = spark.read.parquet(f"{sf_dir}/encounters.parquet")
    obs = spark.read.parquet(f"{sf_dir}/observations.parquet")
    proc = spark.read.parquet(f"{sf_dir}/procedures.parquet")
    pat = spark.read.parquet(f"{sf_dir}/patients.parquet")
    from wardline.session import new_run_dir
    out = md.ed_return_risk_model(spark, enc, obs, proc, pat, new_run_dir(spark, "test_model"))
    train = out.where(~F.col("in_holdout")).agg(F.avg("probability"), F.avg("label")).first()
    assert abs(train[0] - train[1]) <= 0.05
    again = md.ed_return_risk_model(spark, enc, obs, proc, pat, new_run_dir(spark, "test_model"))
    a = {(r.PATIENT, r.ed_start): r.probability for r in out.collect()}
    b = {(r.PATIENT, r.ed_start): r.probability for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_forecast_follows_trend_and_weekdays(spark):
    # Made-up series of 20 weeks: slow growth, and six more arrivals on Mondays.
    start = dt.date(2026, 1, 5)
    series = [(start + dt.timedelta(i), 10 + i // 14 + 6 * (i % 7 == 0)) for i in range(154)]
    known = spark.createDataFrame(series[:140], "day date, arrivals long")
    got = {r.day: r.forecast for r in md.daily_forecast(known).collect()}
    assert len(got) == 14
    assert all(abs(got[day] - arrivals) < 1 for day, arrivals in series[140:])


def test_forecast_and_anomalies(spark, sf_dir):
    fc = md.ed_arrival_forecast_job(spark, sf_dir).collect()
    assert len(fc) == 14 and all(r.forecast >= 0 for r in fc)
    an = md.vital_anomaly_detection_job(spark, sf_dir)
    assert an.count() > 0
