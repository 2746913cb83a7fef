"""Laboratory results from store changes (streaming): turnaround times, and the
list of results still awaiting their final version.

Preliminary and final versions of each Observation arrive as two event
streams (filtered from the store's change feed) and are paired per resource
name in keyed state holding the earliest time of each, however late a version
arrives. Pairs are merged into a snapshot table each micro-batch. The batch
equivalent is :func:`wardline.operators.events.lab_turnaround`.

The pending list keeps each result's highest version and earliest time in
state. A version that comes late can neither bring a final result back nor be
missed, and every micro-batch replaces only the results it touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardline.functions.columns import hours_between
from wardline.operators.events import DEFAULT_TOPICS, topic_for
from wardline.session import new_run_dir
from wardline.sources.snapshots import publish_snapshot, read_snapshot
from wardline.sources.tables import stream_table

STATE_SCHEMA = "resource_id string, prelim_at timestamp, final_at timestamp"
OUT_SCHEMA = "name string, resource_id string, prelim_at timestamp, final_at timestamp"


def lab_version_streams(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The preliminary and the final versions of Observations."""
    obs = store.where(F.col("resource_type") == "Observation").withColumn(
        "status", F.lower(F.get_json_object("resource", "$.status")))
    cols = ["name", "resource_id", "last_updated"]
    return (obs.where(F.col("status") == "preliminary").select(*cols, F.lit("preliminary").alias("kind")),
            obs.where(F.col("status") == "final").select(*cols, F.lit("final").alias("kind")))


def _pair(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rid, prelim, final = state.get if state.exists else (None, None, None)
    before = (prelim, final)
    for pdf in batches:
        for kind, when, r in zip(pdf["kind"], pdf["last_updated"], pdf["resource_id"]):
            rid = min(rid, r) if rid is not None else r
            if kind == "preliminary" and (prelim is None or when < prelim):
                prelim = when
            if kind == "final" and (final is None or when < final):
                final = when
    if (prelim, final) != before:
        state.update((rid, prelim, final))
        yield pd.DataFrame([(key[0], rid, prelim, final)],
                           columns=["name", "resource_id", "prelim_at", "final_at"])


def paired_versions(prelim: DataFrame, final: DataFrame) -> DataFrame:
    """Earliest preliminary and final time per name, updated as versions arrive."""
    return prelim.unionByName(final).groupBy("name").applyInPandasWithState(
        _pair, OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def merge_pairs(root: str):
    def run(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()
        if updates.limit(1).count() == 0:
            updates.unpersist()
            return
        current = read_snapshot(spark, root, "lab_pairs")
        if current is None:
            current = spark.createDataFrame([], OUT_SCHEMA)
        kept = current.join(updates.select("name").distinct(), "name", "left_anti")
        latest = updates.groupBy("name").agg(F.min("resource_id").alias("resource_id"),
                                             F.min("prelim_at").alias("prelim_at"),
                                             F.min("final_at").alias("final_at"))
        publish_snapshot(kept.unionByName(latest), root, "lab_pairs")
        updates.unpersist()
    return run


def run_lab_turnaround(source: DataFrame, root: str, checkpoint: str | None = None, available_now: bool = True):
    prelim, final = lab_version_streams(source)
    writer = (paired_versions(prelim, final).writeStream.outputMode("update")
              .foreachBatch(merge_pairs(root)).option("checkpointLocation", checkpoint or f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def lab_turnaround_view(spark: SparkSession, root: str, max_days: int = 7) -> DataFrame:
    """Names with both versions, final within ``max_days`` of preliminary."""
    pairs = read_snapshot(spark, root, "lab_pairs")
    if pairs is None:
        pairs = spark.createDataFrame([], OUT_SCHEMA)
    return (pairs.where(F.col("prelim_at").isNotNull() & F.col("final_at").isNotNull()
                        & (F.col("final_at") <= F.col("prelim_at") + F.make_dt_interval(F.lit(max_days))))
            .select("resource_id", "prelim_at", "final_at",
                    (hours_between("prelim_at", "final_at") * 60).alias("turnaround_minutes")))


def lab_turnaround_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "lab_turnaround")
    run_lab_turnaround(stream_table(spark, folder, "fhir_resources"), root).awaitTermination()
    return lab_turnaround_view(spark, root)


# Results awaiting their final version ---------------------------------------

VERSION_SCHEMA = "version_id long, pending boolean, resource_id string, patient_ref string, code string, since timestamp"
PENDING_SCHEMA = f"name string, {VERSION_SCHEMA}"
VERSION_FIELDS = ["version_id", "pending", "resource_id", "patient_ref", "code", "since"]


def result_versions(store: DataFrame) -> DataFrame:
    """Versions of Observations, each told whether it awaits a final one."""
    topic = topic_for(F.col("resource"), F.lit(None).cast("string"))
    return store.where(F.col("resource_type") == "Observation").select(
        "name", "version_id", F.coalesce(topic == DEFAULT_TOPICS["results_prelim"], F.lit(False)).alias("pending"),
        "resource_id", F.get_json_object("resource", "$.subject.reference").alias("patient_ref"),
        F.get_json_object("resource", "$.code.coding[0].code").alias("code"), F.col("last_updated").alias("since"))


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    before = best = state.get if state.exists else None
    for pdf in batches:
        for row in pdf[VERSION_FIELDS].itertuples(index=False, name=None):
            since = row[-1] if best is None else min(best[-1], row[-1])
            best = (*(row if best is None or row[0] > best[0] else best)[:-1], since)
    if best != before:
        state.update(best)
        yield pd.DataFrame([(key[0], *best)], columns=["name", *VERSION_FIELDS])


def merge_pending(root: str):
    """``foreachBatch`` function merging changed results into the pending list."""
    def run(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        if not updates.isEmpty():
            listed = read_snapshot(updates.sparkSession, root, "labs_pending")
            # A result has one update per key and batch, or several of rising version and falling time.
            newest = updates.groupBy("name").agg(
                F.max_by(F.struct(*VERSION_FIELDS[:-1]), "version_id").alias("_v"), F.min("since").alias("since")).select(
                "name", "_v.*", "since")
            fresh = newest.where("pending")
            if listed is not None:
                fresh = listed.join(newest.select("name"), "name", "left_anti").unionByName(fresh)
            publish_snapshot(fresh, root, "labs_pending")
        updates.unpersist()
    return run


def run_labs_pending(source: DataFrame, root: str, checkpoint: str | None = None, available_now: bool = True):
    """Start keeping the pending list over a stream of store rows; returns the query."""
    followed = result_versions(source).groupBy("name").applyInPandasWithState(
        _follow, PENDING_SCHEMA, VERSION_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    writer = (followed.writeStream.outputMode("update").foreachBatch(merge_pending(root))
              .option("checkpointLocation", checkpoint or f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def labs_pending_view(spark: SparkSession, root: str) -> DataFrame:
    """The results awaiting their final version, with the number that their
    patient has."""
    listed = read_snapshot(spark, root, "labs_pending")
    if listed is None:
        listed = spark.createDataFrame([], PENDING_SCHEMA)
    per_patient = listed.groupBy("patient_ref").agg(F.count(F.lit(1)).alias("patient_pending"))
    return listed.join(per_patient, "patient_ref", "left").select(
        "resource_id", "patient_ref", "code", F.col("since").alias("pending_since"), "patient_pending")


def labs_pending_job(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "labs_pending")
    run_labs_pending(stream_table(spark, folder, "fhir_resources"), root).awaitTermination()
    return labs_pending_view(spark, root)
