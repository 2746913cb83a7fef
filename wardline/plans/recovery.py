"""After an outage: find the store's changes that never reached the event
bridge, and publish their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.json import json_digest
from wardline.operators.events import (build_envelopes, decode_notifications, resolve_notification_resources,
                                       store_actions, topic_for)
from wardline.session import new_run_dir
from wardline.sources.batches import commit, committed_rows, manifest, new_batch_id
from wardline.sources.snapshots import publish_snapshot
from wardline.sources.tables import read_tables

REPUBLISHED = "name string, version_id long, batch_id string"


def missed_events(store: DataFrame, push: DataFrame) -> DataFrame:
    """Current resources with a topic that no notification has announced.

    Resources are compared as JSON values. ``state`` is outdated when an older
    version was announced, else never.
    """
    resolved = resolve_notification_resources(decode_notifications(push), store).where("outcome = 'resolved'")
    seen = resolved.select(json_digest("resource").alias("_digest")).distinct().withColumn("_seen", F.lit(True))
    versions = store_actions(store).withColumn("_digest", json_digest("resource")).join(seen, "_digest", "left")
    newest = versions.groupBy("name").agg(
        F.max_by(F.struct("version_id", "last_updated", "_seen", "action", "resource"), "version_id").alias("_v"),
        F.max("_seen").alias("_any")).select("name", "_v.*", "_any")
    return newest.where("_seen is null").withColumn("topic", topic_for(F.col("resource"), F.col("action"))).where(
        "topic is not null").select("name", "version_id", "topic", "last_updated",
                                    F.when(F.col("_any"), "outdated").otherwise("never").alias("state"))


def republish(store: DataFrame, missed: DataFrame, root: str) -> DataFrame:
    """Publish an envelope for each missed version under ``root``, unless an
    earlier run did; returns all published there."""
    spark = store.sparkSession
    done = manifest(spark, root, "republished", REPUBLISHED)
    fresh = missed.select("name", "version_id").join(done, ["name", "version_id"], "left_anti")
    batch = new_batch_id()
    target = f"{root}/envelopes/batch={batch}"
    build_envelopes(store.join(fresh, ["name", "version_id"], "left_semi")).dropDuplicates(
        ["name", "version_id"]).write.parquet(target)
    written = spark.read.parquet(target).select("name", "version_id", F.lit(batch).alias("batch_id"))
    commit(spark, root, "republished", REPUBLISHED, written)
    return committed_rows(spark, f"{root}/envelopes", manifest(spark, root, "republished", REPUBLISHED))


def missed_events_job(spark: SparkSession, folder: str) -> DataFrame:
    store, push = read_tables(spark, folder, "fhir_resources", "push_messages")
    root = new_run_dir(spark, "missed_events")
    missed = publish_snapshot(missed_events(store, push), root, "missed")
    republish(store, missed, root)
    return missed
