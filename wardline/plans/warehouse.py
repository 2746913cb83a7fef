"""Warehouse layouts and relational exports.

The observations fact table is written partitioned by event date and sorted
by patient and code inside each file, so date filters prune folders and
patient or code filters skip row groups by their min/max statistics. The
relational tables can be exported as CSV runs and loaded back with fixed
schemas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import new_run_dir
from wardline.sources.snapshots import publish_snapshot
from wardline.sources.tables import SCHEMAS, read_table

OBSERVATION_COLUMNS = ("DATE", "PATIENT", "ENCOUNTER", "CATEGORY", "CODE", "DESCRIPTION", "VALUE",
                       "UNITS", "TYPE")


def write_observation_layout(observations: DataFrame, root: str, name: str = "observations",
                             files_per_run: int | None = None) -> DataFrame:
    """Publish observations partitioned by ``obs_date`` (UTC date of DATE,
    null dates in the null partition) and sorted by patient and code within
    each file; returns the table read back.

    Rows are range-partitioned on (date, patient, code) before writing, so
    each task writes few date folders with contiguous patients, and a busy
    patient spreads over several files instead of one.
    """
    spark = observations.sparkSession
    n = files_per_run or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (observations.select(*OBSERVATION_COLUMNS).withColumn("obs_date", F.to_date("DATE"))
            .repartitionByRange(n, "obs_date", "PATIENT", "CODE"))
    return publish_snapshot(laid, root, name, partition_by=["obs_date"],
                            sort_within=["obs_date", "PATIENT", "CODE"])


def write_csv_tables(tables: dict[str, DataFrame], folder: str, include: Iterable[str] | None = None,
                     exclude: Iterable[str] | None = None, mode: str = "append",
                     run_folder: str | None = None) -> dict[str, str]:
    """Write relational tables as CSV with a header, one folder per table.

    ``include`` keeps only the named tables and ``exclude`` drops them; when
    both are given neither applies. ``mode`` is ``append`` or ``overwrite``.
    With ``run_folder`` the tables go into that subfolder, one per run.
    Returns the folder written for each table.
    """
    inc, exc = set(include or ()), set(exclude or ())
    if inc and exc:
        inc, exc = set(), set()
    base = f"{folder}/{run_folder}" if run_folder else folder
    written = {}
    for name, df in tables.items():
        if (inc and name not in inc) or name in exc:
            continue
        flat = df
        for c, t in df.dtypes:
            if t.startswith("array"):
                flat = flat.withColumn(c, F.to_json(c))
        flat.write.mode(mode).option("header", "true").csv(f"{base}/{name}")
        written[name] = f"{base}/{name}"
    return written


def load_csv_tables(spark: SparkSession, folders: Iterable[str],
                    names: Iterable[str]) -> dict[str, DataFrame]:
    """Load CSV export runs (each a folder of per-table folders) into typed
    tables with the fixed schemas; shards of all runs are read together."""
    out = {}
    for name in names:
        paths = [f"{f.rstrip('/')}/{name}" for f in folders]
        out[name] = (spark.read.schema(SCHEMAS[name]).option("header", "true")
                     .option("mode", "FAILFAST").csv(paths))
    return out


def recent_patients(patients: DataFrame, k: int = 5, time_col: str = "ingestion_ts") -> DataFrame:
    """The ``k`` most recent rows of the patients table by ``time_col``
    (newest first, nulls last, then id) with their rank."""
    order = [F.col(time_col).desc_nulls_last(), F.col("patient_id").asc()]
    top = patients.orderBy(*order).limit(k)
    return top.select("patient_id", "gender", "birth_date", time_col,
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"))


# Jobs over a folder of tables --------------------------------------------

RELATIONAL_TABLES = ("patients", "encounters", "observations", "procedures", "conditions", "medications")


def write_csv_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the relational tables as CSV into a new run folder and report
    the rows each written table holds when read back."""
    root = new_run_dir(spark, "csv")
    tables = {t: read_table(spark, folder, t) for t in RELATIONAL_TABLES}
    written = write_csv_tables(tables, root, run_folder="run-1", mode="overwrite")
    out = None
    for name, path in written.items():
        row = spark.read.option("header", "true").csv(path).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), F.count(F.lit(1)).alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out

def write_warehouse_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_observation_layout(read_table(spark, folder, "observations"),
                                    new_run_dir(spark, "warehouse"))
