"""Batch load of FHIR export files: bundles to NDJSON, staging of new files
exactly once, and the keyed, versioned ``patients`` table.

Every step writes into batch folders under a root folder and commits them
through a manifest or a snapshot pointer, so each job can be stopped at any
point and rerun: committed work is never repeated and uncommitted work is
never seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import utc_timestamp
from wardline.functions.json import file_lines, json_kind, localize_resource, string_at
from wardline.functions.ranking import sequence_within
from wardline.operators.fhir import bundle_files, explode_resources, ndjson_files
from wardline.session import new_run_dir
from wardline.sources.batches import commit, committed_rows, manifest, new_batch_id
from wardline.sources.snapshots import publish_snapshot, read_snapshot
from wardline.sources.tables import read_export_folder, read_table

# Places assigned to bundle files in turn: (city, percent), filling 100 slots.
DEFAULT_PLACES = (("Surrey", 50), ("New Westminster", 25), ("Coquitlam", 25))
DEFAULT_STATE = "British Columbia"
DEFAULT_COUNTRY = "CA"
POSTAL_PREFIX = "V5"

NDJSON_FILE_BYTES = 16 << 20     # files by type hold about so much at most, since staging reads each as one row

LOADED_SCHEMA = "path string, batch_id string, lines bigint, loaded_at timestamp"
CONVERTED_SCHEMA = "path string, batch_id string, converted_at timestamp"


def now_text() -> str:
    from datetime import datetime, timezone
    return datetime.now(timezone.utc).replace(microsecond=0).strftime("%Y-%m-%dT%H:%M:%SZ")


def _slot_place(position: Column, places) -> Column:
    expr, upto = None, 0
    for city, pct in places:
        upto += pct
        cond = position < upto
        expr = F.when(cond, F.lit(city)) if expr is None else expr.when(cond, F.lit(city))
    return expr


def postal_code(key: Column) -> Column:
    """A six-character postal code derived from a hash of ``key``."""
    h = F.abs(F.xxhash64(key))
    letters = F.lit("ABCEGHJKLMNPRSTVWXYZ")

    def letter(shift: int) -> Column:
        return F.substring(letters, (F.pmod(F.shiftright(h, shift), F.lit(20)) + 1).cast("int"), 1)

    def digit(shift: int) -> Column:
        return F.pmod(F.shiftright(h, shift), F.lit(10)).cast("string")
    return F.concat(F.lit(POSTAL_PREFIX), letter(8), digit(16), letter(24), digit(32))


def bundle_report(raw_files: DataFrame) -> DataFrame:
    """Every bundle file with ``readable`` (valid UTF-8 holding one JSON value)."""
    files = bundle_files(raw_files).select("path", "content")
    text = F.col("content").cast("string")
    return files.select("path", text.alias("text"),
                        (F.is_valid_utf8("content") & json_kind(text).isNotNull()).alias("readable"))


def bundle_ingest(raw_files: DataFrame, stamp: str | None = None, places=DEFAULT_PLACES,
                  state: str = DEFAULT_STATE, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Entry resources of readable patient bundles, stamped and localized.

    Readable files are numbered in path order; file ``i`` takes place slot
    ``(i - 1) mod 100`` and one postal code for all its resources.
    """
    stamp = stamp or now_text()
    ok = bundle_report(raw_files).where("readable")
    numbered = sequence_within(ok.select("path"), [], ["path"], name="file_no")
    slot = F.pmod(F.col("file_no") - 1, F.lit(100))
    files = ok.join(numbered, "path").select(
        "path", "text", _slot_place(slot, places).alias("city"), postal_code(F.col("path")).alias("_postal"))
    entries = files.select("path", "city", "_postal", F.posexplode(
        F.from_json("text", "struct<entry: array<string>>")["entry"]).alias("entry_index", "_entry"))
    entries = entries.where(
        F.from_json("_entry", "struct<resource: map<string,string>>")["resource"].isNotNull())
    patched = localize_resource(F.get_json_object("_entry", "$.resource"), F.col("city"), F.lit(state),
                                F.lit(country), F.col("_postal"), F.lit(stamp))
    out = entries.select("path", F.col("entry_index").cast("int").alias("entry_index"), "city",
                         patched.alias("resource"))
    return out.select("path", "entry_index",
                      F.get_json_object("resource", "$.resourceType").alias("resource_type"),
                      F.get_json_object("resource", "$.id").alias("resource_id"), "city", "resource")


def write_ndjson(resources: DataFrame, folder: str) -> None:
    """Write resources as NDJSON twice: grouped by resource type
    (``by_type/resource_type=<T>/``) and grouped by patient file
    (``by_patient/``, one file's resources contiguous and in entry order).
    A type is spread over as many files as its size needs."""
    size = resources.agg(F.sum(F.octet_length("resource").cast("long"))).first()[0] or 0
    tasks = size // NDJSON_FILE_BYTES + 1
    typed = resources.withColumn("_type", F.coalesce("resource_type", F.lit("Unknown")))
    (typed.repartition(tasks, "path", "entry_index").select(F.col("_type").alias("resource_type"), "resource")
     .write.mode("errorifexists").partitionBy("resource_type").text(f"{folder}/by_type"))
    (resources.repartitionByRange("path", "entry_index").sortWithinPartitions("path", "entry_index")
     .select("resource").write.mode("errorifexists").text(f"{folder}/by_patient"))


def convert_new_bundles(spark: SparkSession, raw_files: DataFrame, root: str,
                        stamp: str | None = None) -> DataFrame:
    """Convert bundles not converted before into an NDJSON batch and commit it.

    Returns the rows of :func:`bundle_ingest` for the new bundles. The unreadable
    ones are listed in ``unreadable_bundles``; their number is its row count."""
    done = manifest(spark, root, "converted_bundles", CONVERTED_SCHEMA)
    fresh = raw_files.join(done.select("path"), "path", "left_anti")
    publish_snapshot(bundle_report(fresh).where("not readable").select("path"), root, "unreadable_bundles")
    rows = bundle_ingest(fresh, stamp)
    batch = new_batch_id()
    rows = publish_snapshot(rows, f"{root}/bundle_rows", batch)
    if rows.limit(1).count() == 0:
        return rows
    write_ndjson(rows, f"{root}/ndjson/batch={batch}")
    entries = rows.select("path").distinct().select(
        "path", F.lit(batch).alias("batch_id"), F.current_timestamp().alias("converted_at"))
    commit(spark, root, "converted_bundles", CONVERTED_SCHEMA, entries)
    return rows


def converted_ndjson_files(spark: SparkSession, root: str) -> DataFrame | None:
    """NDJSON files of committed bundle conversions, in the file-table layout."""
    done = manifest(spark, root, "converted_bundles", CONVERTED_SCHEMA)
    batches = sorted(r.batch_id for r in done.select("batch_id").distinct().collect())
    if not batches:
        return None
    return read_export_folder(spark, [f"{root}/ndjson/batch={b}/by_type" for b in batches], "*.txt")


def stage_new_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Append every non-blank line of each file not loaded before to the
    staging table under ``root`` exactly once; returns the staging table.

    Files without content are reported in ``failed_files`` and not marked
    loaded, so a later run retries them.
    """
    loaded = manifest(spark, root, "loaded_files", LOADED_SCHEMA)
    fresh = files.join(loaded.select("path"), "path", "left_anti")
    failed = fresh.where(F.col("content").isNull()).select("path")
    if failed.limit(1).count() > 0:
        publish_snapshot(failed.withColumn("reported_at", F.current_timestamp()), root, "failed_files")
    good = fresh.where(F.col("content").isNotNull())
    batch = new_batch_id()
    lines = file_lines(good).select(F.col("path").alias("source_file"), "line_no",
                                    F.col("text").alias("raw"))
    target = f"{root}/staging/batch={batch}"
    lines.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    counts = written.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("lines"))
    entries = (good.select("path").join(counts, "path", "left")
               .select("path", F.lit(batch).alias("batch_id"),
                       F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                       F.current_timestamp().alias("loaded_at")))
    commit(spark, root, "loaded_files", LOADED_SCHEMA, entries)
    return staged_lines(spark, root)


def staged_lines(spark: SparkSession, root: str) -> DataFrame:
    """The committed staging table: ``source_file``, ``line_no``, ``raw``."""
    loaded = manifest(spark, root, "loaded_files", LOADED_SCHEMA)
    rows = committed_rows(spark, f"{root}/staging", loaded)
    if rows is None:
        return spark.createDataFrame([], "source_file string, line_no bigint, raw string")
    return rows.select("source_file", "line_no", "raw")


PATIENT_COLUMNS = ("patient_id", "gender", "birth_date", "family_name", "city", "raw",
                   "generated_ts", "ingestion_ts")
PATIENTS_SCHEMA = ("patient_id string, gender string, birth_date string, family_name string, "
                   "city string, raw string, generated_ts timestamp, ingestion_ts timestamp")


def staged_patients(staged: DataFrame) -> DataFrame:
    """Patient resources of staged lines (bundles and ``raw`` wrappers
    unwrapped) with their flattened columns."""
    lines = staged.select(F.col("source_file").alias("path"), "line_no", F.col("raw").alias("text"),
                          json_kind(F.col("raw")).alias("kind"))
    res = explode_resources(lines).where(F.col("resource_type") == "Patient")

    def j(path: str) -> Column:
        return string_at("resource", path)
    return res.select(
        j("$.id").alias("patient_id"), j("$.gender").alias("gender"), j("$.birthDate").alias("birth_date"),
        j("$.name[0].family").alias("family_name"),
        F.coalesce(j("$.address[0].city"), j("$.address.city")).alias("city"),
        F.col("resource").alias("raw"), utc_timestamp(j("$.meta.generated")).alias("generated_ts"))


def materialize_patients(spark: SparkSession, staged: DataFrame, root: str) -> DataFrame:
    """Upsert the latest version of each staged Patient into the keyed
    ``patients`` snapshot table under ``root`` and return the new table.

    Per id the version with the latest ``generated_ts`` wins (unparseable
    lowest), ties by the greatest raw text. A stored row is replaced only by a
    staged version that beats it; ids missing from staging keep their rows.
    Rows without an id go to ``patients_quarantine``.
    """
    pts = staged_patients(staged)
    bad = pts.where(F.col("patient_id").isNull() | (F.col("patient_id") == ""))
    if bad.limit(1).count() > 0:
        publish_snapshot(bad.withColumn("quarantined_at", F.current_timestamp()), root, "patients_quarantine")
    good = pts.where(F.col("patient_id").isNotNull() & (F.col("patient_id") != ""))
    cols = ["gender", "birth_date", "family_name", "city", "raw", "generated_ts"]
    best = good.groupBy("patient_id").agg(
        F.max_by(F.struct(*cols), F.struct("generated_ts", "raw")).alias("_s"))
    current = read_snapshot(spark, root, "patients")
    if current is None:
        current = spark.createDataFrame([], PATIENTS_SCHEMA)
    cur = current.select("patient_id", F.struct(*cols, "ingestion_ts").alias("_c"))
    merged = best.join(cur, "patient_id", "full_outer")
    wins = F.col("_c").isNull() | (F.col("_s").isNotNull() & (
        F.struct("_s.generated_ts", "_s.raw") > F.struct("_c.generated_ts", "_c.raw")))
    out = merged.select(
        "patient_id",
        *[F.when(wins, F.col(f"_s.{c}")).otherwise(F.col(f"_c.{c}")).alias(c) for c in cols],
        F.when(wins, F.current_timestamp()).otherwise(F.col("_c.ingestion_ts")).alias("ingestion_ts"))
    return publish_snapshot(out.select(*PATIENT_COLUMNS), root, "patients")


def fhir_batch_load(spark: SparkSession, raw_files: DataFrame, root: str,
                    stamp: str | None = None) -> DataFrame:
    """Whole batch load: new bundles to NDJSON, staging of every new NDJSON
    file once (exported ones and converted ones), then the patients upsert."""
    convert_new_bundles(spark, raw_files, root, stamp)
    exported = ndjson_files(raw_files, include_wrapped=False)
    converted = converted_ndjson_files(spark, root)
    files = exported.select("path", "content")
    if converted is not None:
        files = files.unionByName(converted.select("path", "content"))
    staged = stage_new_files(spark, files, root)
    return materialize_patients(spark, staged, root)


# Jobs over a folder of tables --------------------------------------------

def bundle_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "bundle_ingest")
    rows = convert_new_bundles(spark, read_table(spark, folder, "raw_files"), root)
    return rows


def stage_new_files_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_files")
    return stage_new_files(spark, ndjson_files(raw, include_wrapped=False), new_run_dir(spark, "staging"))


def materialize_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_files")
    lines = file_lines(ndjson_files(raw, include_wrapped=True)).select(
        F.col("path").alias("source_file"), "line_no", F.col("text").alias("raw"))
    return materialize_patients(spark, lines, new_run_dir(spark, "patients"))


def fhir_batch_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return fhir_batch_load(spark, read_table(spark, folder, "raw_files"), new_run_dir(spark, "batch_load"))
