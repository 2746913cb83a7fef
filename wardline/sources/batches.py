"""Append-only batch folders with a committed manifest.

A job writes each batch of output into its own folder and only then adds the
batch to a small manifest table, published as a snapshot (see
:mod:`wardline.sources.snapshots`). Readers take only committed batches, so a
job stopped at any point leaves nothing half-visible, and a rerun repeats
only the work whose batch was never committed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.snapshots import path_exists, publish_snapshot, read_snapshot


def new_batch_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def manifest(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The committed manifest ``name`` under ``root`` (empty when new)."""
    m = read_snapshot(spark, root, name)
    return m if m is not None else spark.createDataFrame([], schema)


def commit(spark: SparkSession, root: str, name: str, schema: str, entries: DataFrame) -> DataFrame:
    """Add ``entries`` to manifest ``name`` and publish it atomically."""
    current = manifest(spark, root, name, schema)
    return publish_snapshot(current.unionByName(entries), root, name)


def committed_rows(spark: SparkSession, folder: str, batches: DataFrame) -> DataFrame | None:
    """Rows under ``folder/batch=<id>`` for the committed batch ids only."""
    if not path_exists(spark, folder):  # nothing was staged yet
        return None
    data = spark.read.parquet(folder)
    ids = batches.select(F.col("batch_id").alias("batch")).distinct()
    return data.join(ids, "batch", "left_semi")
