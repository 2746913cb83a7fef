from pyspark.sql import functions as F

from wardline.operators import claims as cl

from tests.compare import assert_same_rows


def test_medication_costs(spark, sf_dir, duck):
    assert_same_rows(cl.medication_costs_job(spark, sf_dir), duck.sql(cl.MEDICATION_COSTS_SQL))


def test_build_claim_lines(spark, sf_dir, duck):
    cols = ["claim_id", "line_no", "PATIENT", "kind", "service", "code", "time", "cost"]
    assert_same_rows(cl.build_claim_lines_job(spark, sf_dir), duck.sql(cl.BUILD_CLAIM_LINES_SQL), cols)


def test_coverage_periods(spark, sf_dir, duck):
    assert_same_rows(cl.coverage_periods_job(spark, sf_dir), duck.sql(cl.COVERAGE_PERIODS_SQL))


def test_attach_coverage(spark, sf_dir, duck):
    assert_same_rows(cl.attach_coverage_job(spark, sf_dir), duck.sql(cl.ATTACH_COVERAGE_SQL))


def test_adjudicate_claims(spark, sf_dir, duck):
    df = cl.adjudicate_claims_job(spark, sf_dir).cache()
    assert_same_rows(df, duck.sql(cl.ADJUDICATE_CLAIMS_SQL))
    parts = (F.col("copay") + F.col("deductible") + F.col("payer_paid")
             + F.col("secondary_paid") + F.col("pocket"))
    assert df.where(parts != F.col("cost")).count() == 0


def test_adjudication_worked_example(spark):
    # Made-up claim lines and plan terms for the worked example.
    lines = spark.createDataFrame(
        [("c1", 0, "p", "encounter", "ambulatory", "x", "2020-01-01 00:00:00", 70.0),
         ("c2", 0, "p", "encounter", "ambulatory", "x", "2020-02-01 00:00:00", 170.0)],
        "claim_id string, line_no int, PATIENT string, kind string, service string, code string, "
        "time string, cost double").select(
        "claim_id", "line_no", "PATIENT", "kind", "service", "code",
        F.col("time").cast("timestamp").alias("time"), F.col("cost").cast("decimal(18,2)").alias("cost"))
    cov = spark.createDataFrame([("c1", 1, "pay", None, "period"), ("c2", 1, "pay", None, "period")],
                                "Id string, enrol_id bigint, payer string, secondary_payer string, basis string")
    payers = spark.createDataFrame(
        [("pay", 100.0, 20.0, 0.8, ["*"])],
        "payer_id string, deductible double, default_copay double, default_coinsurance double, "
        "services_covered array<string>").select(
        "payer_id", F.col("deductible").cast("decimal(18,2)").alias("deductible"),
        F.col("default_copay").cast("decimal(18,2)").alias("default_copay"), "default_coinsurance",
        "services_covered")
    got = {r.claim_id: r for r in cl.adjudicate_claims(lines, cov, payers).collect()}
    assert (float(got["c1"].copay), float(got["c1"].deductible)) == (20.0, 50.0)
    c2 = got["c2"]
    assert [float(c2.copay), float(c2.deductible), float(c2.payer_paid), float(c2.pocket)] == [20, 50, 80, 20]


def test_claim_headers(spark, sf_dir, duck):
    assert_same_rows(cl.claim_headers_job(spark, sf_dir), duck.sql(cl.CLAIM_HEADERS_SQL))


def test_patient_financials(spark, sf_dir, duck):
    assert_same_rows(cl.patient_financials_job(spark, sf_dir), duck.sql(cl.PATIENT_FINANCIALS_SQL))


def test_payer_summary(spark, sf_dir, duck):
    assert_same_rows(cl.payer_summary_job(spark, sf_dir), duck.sql(cl.PAYER_SUMMARY_SQL))


def test_totals_are_made_of_one_copy_of_the_settled_lines(spark, small_dir):
    run = cl.ClaimsRun.from_folder(spark, small_dir)
    before = [sorted(map(str, df.collect())) for df in (run.settled_lines(), run.patient_totals(), run.payer_totals())]
    run.save()
    after = [sorted(map(str, df.collect())) for df in (run.settled_lines(), run.patient_totals(), run.payer_totals())]
    assert before == after
    assert "Join" not in run.settled_lines()._jdf.queryExecution().optimizedPlan().toString()


def test_claims_settlement_publishes_consistent_tables(spark, sf_dir):
    from wardline.session import new_run_dir
    from wardline.sources.snapshots import current_version

    out = new_run_dir(spark, "test_settlement")
    first = cl.claims_settlement(spark, sf_dir, out)
    rows = sorted(first.collect())
    again = sorted(cl.claims_settlement(spark, sf_dir, out).collect())
    assert rows == again
    payer = spark.read.parquet(current_version(spark, out, "settlement") + "/payer_summary")
    by_payer = {r.payer: r.s for r in first.groupBy("payer").agg(F.sum("payer_paid").alias("s")).collect()}
    for r in payer.collect():
        assert float(r.amount_covered) == float(by_payer.get(r.payer_id, 0) or 0)
