"""Live emergency and inpatient board from store changes (streaming).

Encounter versions arrive out of order; per encounter name the state keeps
the highest version seen, so a lower version arriving later never wins.
Finished or completed encounters leave the board; of their state only the
version number stays, so that an old version cannot bring them back however
late it arrives. Each micro-batch merges its updates into a board snapshot, so
a restart from the checkpoint ends with the same board.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardline.session import new_run_dir
from wardline.sources.snapshots import publish_snapshot, read_snapshot
from wardline.sources.tables import SCHEMAS, stream_table

ACTIVE = ("arrived", "in-progress")
STATE_SCHEMA = ("version_id long, resource_id string, patient_ref string, class string, status string, "
                "since timestamp")
OUT_SCHEMA = ("name string, version_id long, resource_id string, patient_ref string, class string, "
              "status string, since timestamp")
BOARD_SCHEMA = "resource_id string, patient_ref string, class string, status string, since timestamp"


def encounter_versions(store: DataFrame) -> DataFrame:
    """Encounter versions with the fields the board shows."""
    r = F.col("resource")
    return store.where(F.col("resource_type") == "Encounter").select(
        "name", "version_id", "resource_id",
        F.get_json_object(r, "$.subject.reference").alias("patient_ref"),
        F.upper(F.get_json_object(r, "$.class.code")).alias("class"),
        F.lower(F.get_json_object(r, "$.status")).alias("status"),
        F.col("last_updated").alias("since"))


def _track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    best = state.get if state.exists else None
    changed = False
    for pdf in batches:
        if pdf.empty:
            continue
        top = pdf.loc[pdf["version_id"].idxmax()]
        if best is None or int(top["version_id"]) > int(best[0]):
            best = (int(top["version_id"]), top["resource_id"], top["patient_ref"], top["class"],
                    top["status"], top["since"])
            changed = True
    if changed:
        state.update(best if best[4] in ACTIVE else (best[0], None, None, None, best[4], None))
        yield pd.DataFrame([(key[0], *best)], columns=["name", "version_id", "resource_id", "patient_ref",
                                                       "class", "status", "since"])


def board_updates(versions: DataFrame) -> DataFrame:
    """Per-encounter current versions as they change (streaming or batch)."""
    return versions.groupBy("name").applyInPandasWithState(
        _track, OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def merge_board(root: str):
    """``foreachBatch`` function merging updates into the board snapshot."""
    def run(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()
        if updates.limit(1).count() == 0:
            updates.unpersist()
            return
        board = read_snapshot(spark, root, "board")
        if board is None:
            board = spark.createDataFrame([], "name string, version_id long, " + BOARD_SCHEMA)
        latest = updates.groupBy("name").agg(F.max_by(F.struct(*updates.columns), "version_id").alias("u")) \
            .select("u.*")
        kept = board.join(latest.select("name"), "name", "left_anti")
        fresh = latest.where(F.col("status").isin(*ACTIVE))
        publish_snapshot(kept.unionByName(fresh.select(*board.columns)), root, "board")
        updates.unpersist()
    return run


def run_board(source: DataFrame, root: str, checkpoint: str | None = None, available_now: bool = True):
    """Start the board over a stream of store rows; returns the query."""
    writer = (board_updates(encounter_versions(source)).writeStream.outputMode("update")
              .foreachBatch(merge_board(root)).option("checkpointLocation", checkpoint or f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def board_view(spark: SparkSession, root: str) -> DataFrame:
    """The current board with the census of its (class, status) group."""
    board = read_snapshot(spark, root, "board")
    if board is None:
        board = spark.createDataFrame([], "name string, version_id long, " + BOARD_SCHEMA)
    census = board.groupBy("class", "status").agg(F.count(F.lit(1)).alias("census"))
    return board.join(census, ["class", "status"], "left").select(
        "resource_id", "patient_ref", "class", "status", "since", "census")


def store_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["fhir_resources"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def ed_board_job(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "ed_board")
    run_board(stream_table(spark, folder, "fhir_resources"), root).awaitTermination()
    return board_view(spark, root)
