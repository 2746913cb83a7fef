"""The FHIR event bridge as a restartable Structured Streaming job.

Push deliveries arrive as files; each micro-batch is decoded, resolved
against the store (a stream-static lookup of the latest version per name),
routed and wrapped by the same functions as the batch jobs. Outputs per
micro-batch go to folders named by the batch id and are replaced if the
batch is replayed after a failure, so the checkpoint plus these folders give
exactly-once results:

- ``envelopes/``: new envelopes, partitioned by topic (a key already
  published by an earlier batch is not published again);
- ``published_keys/``: the keys of those envelopes by day of event, so that a
  batch only looks at the days its own events fall in;
- ``dispositions/``: one row per delivery with its outcome;
- ``dlq.fhir/``: failed deliveries on their fifth attempt or later, when
  the subscription stops redelivering them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import utc_timestamp
from wardline.operators.events import (DEAD_LETTER_AFTER, DEAD_LETTER_TOPIC, dedupe_envelopes,
                                       delivered_envelopes, latest_versions, routed_deliveries)
from wardline.session import new_run_dir
from wardline.sources.snapshots import path_exists, publish_snapshot
from wardline.sources.tables import SCHEMAS, read_table, stream_table

ENVELOPE_KEY = ["event_id", "topic", "resource_sha"]
# A batch without envelopes leaves a folder from which no schema can be read.
ENVELOPES = ("event_id string, topic string, resource_sha string, occurred_at string, patient_ref string, "
             "resource_type string, resource_id string, resource string, published_at timestamp, batch_id long")
KEYS = "event_id string, topic string, resource_sha string, batch_id long, day string"


def push_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Push deliveries landing as Parquet files in ``folder``, as a stream."""
    reader = spark.readStream.schema(SCHEMAS["push_messages"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _batch_folder(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


def _event_day(occurred_at: str) -> Column:
    """Equal envelopes have equal event times, as their event id is made from it."""
    return F.coalesce(F.date_format(utc_timestamp(occurred_at), "yyyy-MM-dd"), F.lit("unknown"))


def published_keys(spark: SparkSession, root: str, before: int, days: list[str]) -> DataFrame | None:
    """Keys that batches earlier than ``before`` published for events of ``days``."""
    if not path_exists(spark, f"{root}/published_keys"):
        return None
    keys = spark.read.schema(KEYS).parquet(f"{root}/published_keys")
    return keys.where(F.col("day").isin(days) & (F.col("batch_id") < before)).select(*ENVELOPE_KEY)


def process_batch(store: DataFrame, root: str):
    """The ``foreachBatch`` function of the bridge writing under ``root``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deliveries = routed_deliveries(batch, store).persist()
        deliveries.select("push_id", "delivery_attempt", "received_at", "disposition", "reason", "topic") \
            .write.mode("overwrite").parquet(_batch_folder(root, "dispositions", batch_id))
        (deliveries.where((F.col("disposition") == "error")
                          & (F.col("delivery_attempt") >= DEAD_LETTER_AFTER))
         .select("push_id", "delivery_attempt", "received_at", "reason",
                 F.lit(DEAD_LETTER_TOPIC).alias("topic"))
         .write.mode("overwrite").parquet(_batch_folder(root, DEAD_LETTER_TOPIC, batch_id)))
        fresh = dedupe_envelopes(delivered_envelopes(deliveries)).select(
            *ENVELOPE_KEY, F.col("_k.occurred_at").alias("occurred_at"),
            F.col("_k.patient_ref").alias("patient_ref"), F.col("_k.resource_type").alias("resource_type"),
            F.col("_k.resource_id").alias("resource_id"), F.col("_k.resource").alias("resource"),
            F.col("_k.published_at").alias("published_at"))
        days = [r.day for r in deliveries.where("disposition = 'ok'").select(
            _event_day("occurred_at").alias("day")).distinct().collect()]
        seen = published_keys(spark, root, batch_id, days)
        if seen is not None:
            fresh = fresh.join(seen, ENVELOPE_KEY, "left_anti")
        (fresh.write.mode("overwrite").partitionBy("topic")
         .parquet(_batch_folder(root, "envelopes", batch_id)))
        written = spark.read.schema(ENVELOPES).parquet(_batch_folder(root, "envelopes", batch_id))
        (written.select(*ENVELOPE_KEY, _event_day("occurred_at").alias("day")).hint("rebalance", F.col("day"))
         .write.mode("overwrite").partitionBy("day").parquet(_batch_folder(root, "published_keys", batch_id)))
        deliveries.unpersist()
    return run


def run_bridge(spark: SparkSession, source: DataFrame, store: DataFrame, root: str,
               checkpoint: str | None = None, available_now: bool = True):
    """Start the bridge over ``source`` (a streaming DataFrame of deliveries);
    returns the started query."""
    checkpoint = checkpoint or f"{root}/_checkpoint"
    # The store is reduced to its latest version per name once, not in every
    # micro-batch; a long-running deployment republishes this table as the
    # store changes.
    latest = publish_snapshot(latest_versions(store), root, "store_latest")
    writer = (source.writeStream.foreachBatch(process_batch(latest, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def bridge_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The envelopes the bridge has published under ``root``."""
    env = spark.read.schema(ENVELOPES).parquet(f"{root}/envelopes")
    return env.select("event_id", "topic", "occurred_at", "patient_ref", "resource_type", "resource_id",
                      "resource", "published_at")


def fhir_event_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bridge over the deliveries in ``folder`` to completion and
    return its published envelopes."""
    root = new_run_dir(spark, "bridge")
    store = read_table(spark, folder, "fhir_resources")
    q = run_bridge(spark, stream_table(spark, folder, "push_messages"), store, root)
    q.awaitTermination()
    return bridge_envelopes(spark, root)
