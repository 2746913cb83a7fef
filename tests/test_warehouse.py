import datetime as dt

from pyspark.sql import functions as F

from wardline.plans import warehouse as wh
from wardline.session import new_run_dir
from wardline.sources.tables import read_table


def test_layout_round_trip_and_pruning(spark, sf_dir):
    obs = read_table(spark, sf_dir, "observations")
    out = wh.write_observation_layout(obs, new_run_dir(spark, "test_layout"))
    assert out.count() == obs.count()
    cols = list(wh.OBSERVATION_COLUMNS)
    assert out.select(*cols).exceptAll(obs.select(*cols)).count() == 0
    assert obs.select(*cols).exceptAll(out.select(*cols)).count() == 0
    day = dt.date(2020, 1, 5)
    a = out.where(F.col("obs_date") == day).count()
    b = obs.where(F.to_date("DATE") == day).count()
    assert a == b
    plan = out.where(F.col("obs_date") == day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "obs_date" in plan


def test_csv_include_exclude(spark, sf_dir):
    tables = {t: read_table(spark, sf_dir, t) for t in ("payers", "providers")}
    root = new_run_dir(spark, "test_csv")
    assert set(wh.write_csv_tables(tables, root, include=["payers"], run_folder="a")) == {"payers"}
    assert set(wh.write_csv_tables(tables, root, include=["payers"], exclude=["payers"],
                                   run_folder="b")) == {"payers", "providers"}


def test_recent_patients_order(spark):
    # Made-up patients rows.
    df = spark.createDataFrame(
        [("b", "f", "2000", None), ("a", "m", "1990", dt.datetime(2026, 1, 1)),
         ("c", "m", "1980", dt.datetime(2026, 1, 1)), ("d", None, None, dt.datetime(2026, 2, 1))],
        "patient_id string, gender string, birth_date string, ingestion_ts timestamp")
    rows = wh.recent_patients(df, k=3).collect()
    assert [r.patient_id for r in rows] == ["d", "a", "c"]
    assert [r.rank_no for r in rows] == [1, 2, 3]


def test_write_csv_tables_job(spark, sf_dir):
    rows = {r.table: r.rows for r in wh.write_csv_tables_job(spark, sf_dir).collect()}
    assert rows["encounters"] == read_table(spark, sf_dir, "encounters").count()
