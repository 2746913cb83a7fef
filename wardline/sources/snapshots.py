"""Snapshot tables: write a new version, then switch a pointer to it.

Parquet has no atomic overwrite: ``mode("overwrite")`` deletes the old files
before the new ones exist. A snapshot table is instead a folder of versions
plus a ``_CURRENT`` file naming the live one. Writers add a version and
replace the pointer (write a temporary file, then rename it over the old
one); readers follow the pointer, so they see the old or the new version and
never a partial one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardline.session import new_run_dir

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, target, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    # One step replaces the old pointer: a stop before it leaves the old table.
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files.rename(fs.makeQualified(tmp), fs.makeQualified(target), options)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; errors of the store surface."""
    fs, target, _ = _fs(spark, path)
    return fs.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; errors of the store surface."""
    fs, target, _ = _fs(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def delete_at_exit(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which this application has just made, when it ends."""
    fs, target, _ = _fs(spark, folder)
    fs.deleteOnExit(target)


def saved_for_run(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, for rows that
    several tables are made of. The copy goes when the application ends."""
    folder = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    delete_at_exit(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the live version of table ``name`` under ``root``, if any."""
    version = _read_text(spark, f"{root}/{name}/{POINTER}")
    return f"{root}/{name}/{version}" if version else None


@contextmanager
def one_release(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """A new folder for tables that belong together.

    They become current as a whole when the block ends. If it stops before,
    ``current_version`` keeps naming the folder of the last complete release.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
    yield f"{root}/{name}/{version}"
    _write_text(spark, f"{root}/{name}/{POINTER}", version)


def publish_snapshot(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                     sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``root/name``, make it current, and
    return the published table read back."""
    spark = df.sparkSession
    writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with one_release(spark, root, name) as target:
        writer.parquet(target)
    return spark.read.parquet(target)


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The live version of ``root/name``, or None when nothing was published."""
    folder = current_version(spark, root, name)
    return spark.read.parquet(folder) if folder else None
