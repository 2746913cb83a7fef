"""The fact table of orders, prescriptions and drug administrations.

The table is partitioned by event date. An update writes only the dates whose
facts changed, including those that a new version moved away from. A small
list names the folder that holds each date; replacing it makes all new dates
current in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import utc_timestamp
from wardline.operators.events import occurred_at
from wardline.session import new_run_dir
from wardline.sources.batches import new_batch_id
from wardline.sources.snapshots import publish_snapshot, read_snapshot
from wardline.sources.tables import read_table

KINDS = {"ServiceRequest": "order", "MedicationRequest": "prescription", "MedicationAdministration": "administration"}
FACTS = ("name string, resource_id string, kind string, patient string, status string, event_time timestamp, "
         "event_date date, versions bigint")
DATES = "event_date date, batch string"


def order_facts(store: DataFrame) -> DataFrame:
    """The newest version of every order, prescription and administration in the
    store, with its clinical time and the number of versions."""
    kind = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])[F.col("resource_type")]
    newest = store.where(F.col("resource_type").isin(*KINDS)).groupBy("name").agg(
        F.max_by(F.struct("resource_id", kind.alias("kind"), "resource"), "version_id").alias("_v"),
        F.count(F.lit(1)).alias("versions")).select("name", "_v.*", "versions")
    return newest.withColumn("event_time", utc_timestamp(occurred_at(F.col("resource"), F.lit(None).cast("string")))).select(
        "name", "resource_id", "kind",
        F.regexp_replace(F.get_json_object("resource", "$.subject.reference"), "^Patient/", "").alias("patient"),
        F.lower(F.get_json_object("resource", "$.status")).alias("status"),
        "event_time", F.to_date("event_time").alias("event_date"), "versions")


def read_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """The current facts under ``root``."""
    dates = read_snapshot(spark, root, "order_dates")
    if dates is None or dates.isEmpty():
        return spark.createDataFrame([], FACTS)
    stored = spark.read.schema(FACTS + ", batch string").parquet(f"{root}/order_facts")
    held = dates.select(F.col("event_date").alias("_date"), F.col("batch").alias("_batch"))
    same = F.col("event_date").eqNullSafe(F.col("_date")) & (F.col("batch") == F.col("_batch"))
    return stored.join(held, same, "left_semi").select(*[part.split()[0] for part in FACTS.split(", ")])


def update_order_facts(facts: DataFrame, root: str) -> DataFrame:
    """Make the table under ``root`` equal to ``facts`` by rewriting the dates
    that differ; returns the table."""
    spark = facts.sparkSession
    stored = read_order_facts(spark, root)
    changed = facts.exceptAll(stored).select("event_date").union(stored.exceptAll(facts).select("event_date")).distinct()
    changed = publish_snapshot(changed, root, "changed_order_dates")
    if changed.isEmpty():
        return stored
    batch = new_batch_id()
    touched = changed.select(F.col("event_date").alias("_date"))
    same = F.col("event_date").eqNullSafe(F.col("_date"))
    (facts.join(touched, same, "left_semi").repartition("event_date").write.partitionBy("event_date")
     .parquet(f"{root}/order_facts/batch={batch}"))
    written = facts.join(touched, same, "left_semi").select("event_date").distinct().withColumn("batch", F.lit(batch))
    dates = read_snapshot(spark, root, "order_dates")
    if dates is not None:
        written = dates.join(touched, same, "left_anti").unionByName(written)
    publish_snapshot(written, root, "order_dates")
    return read_order_facts(spark, root)


def order_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    return update_order_facts(order_facts(read_table(spark, folder, "fhir_resources")), new_run_dir(spark, "order_facts"))


ORDER_FACTS_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version_id DESC) rn, count(*) OVER (PARTITION BY name) versions
           FROM fhir_resources WHERE resource_type IN ('ServiceRequest', 'MedicationRequest', 'MedicationAdministration')),
t AS (SELECT *, CASE resource_type WHEN 'ServiceRequest' THEN 'order' WHEN 'MedicationRequest' THEN 'prescription'
                                   ELSE 'administration' END AS kind,
        TRY_CAST(coalesce(
          CASE WHEN resource_type = 'MedicationAdministration'
               THEN coalesce(nullif(resource->>'$.effectiveDateTime', ''), nullif(resource->>'$.effectivePeriod.start', ''))
               ELSE nullif(resource->>'$.authoredOn', '') END,
          nullif(resource->>'$.meta.lastUpdated', '')) AS TIMESTAMPTZ) AS event_time
      FROM s WHERE rn = 1)
SELECT name, resource_id, kind, regexp_replace(resource->>'$.subject.reference', '^Patient/', '') AS patient,
       lower(resource->>'$.status') AS status, event_time, CAST(event_time AS DATE) AS event_date, versions
FROM t
"""
