import json
import math
from datetime import datetime

from pyspark.sql import functions as F

from wardline.operators import cohorts, pathways, places, providers

from tests.compare import assert_same_rows


def test_pathway_metrics(spark, sf_dir, duck):
    assert_same_rows(pathways.pathway_metrics_job(spark, sf_dir), duck.sql(pathways.PATHWAY_METRICS_SQL))


def test_transition_counts(spark, sf_dir, duck):
    df = pathways.transition_counts_job(spark, sf_dir)
    assert_same_rows(df, duck.sql(pathways.TRANSITION_COUNTS_SQL))
    sums = df.groupBy("from_state").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_unreached_states(spark, sf_dir, duck):
    assert_same_rows(pathways.unreached_states_job(spark, sf_dir), duck.sql(pathways.UNREACHED_STATES_SQL))


def test_places_by_cycle(spark, sf_dir, duck):
    assert_same_rows(places.assign_places_by_cycle_job(spark, sf_dir),
                     duck.sql(places.ASSIGN_PLACES_BY_CYCLE_SQL))


def test_places_by_quota(spark, sf_dir, duck):
    assert_same_rows(places.assign_places_by_quota_job(spark, sf_dir),
                     duck.sql(places.ASSIGN_PLACES_BY_QUOTA_SQL))


def test_quota_example(spark):
    # Ten made-up patient ids.
    pts = spark.createDataFrame([(f"id{i:02d}",) for i in range(10)], "Id string")
    counts = {r.place: r["count"] for r in places.assign_places_by_quota(pts).groupBy("place").count().collect()}
    assert counts == {"A": 5, "B": 3, "C": 2}


def test_uncontrolled_hypertension(spark, sf_dir, duck):
    assert_same_rows(cohorts.uncontrolled_hypertension_cohort_job(spark, sf_dir),
                     duck.sql(cohorts.UNCONTROLLED_HYPERTENSION_COHORT_SQL))


def test_af_risk(spark, sf_dir, duck):
    assert_same_rows(cohorts.af_risk_job(spark, sf_dir), duck.sql(cohorts.AF_RISK_SQL))


def test_nearest_provider(spark, sf_dir, duck):
    assert_same_rows(providers.assign_nearest_provider_job(spark, sf_dir),
                     duck.sql(providers.ASSIGN_NEAREST_PROVIDER_SQL))
