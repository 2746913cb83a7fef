"""Typed readers for the relational export, reference tables and raw feeds.

Each table is read from ``<folder>/<name>.parquet`` with its fixed schema, so
column pruning and filter pushdown reach the Parquet scan and a drifting file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.snapshots import is_folder

# Column layout of every table the jobs read, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "patients": (
        "Id string, BIRTHDATE date, DEATHDATE date, FIRST string, LAST string, "
        "GENDER string, RACE string, VETERAN boolean, CITY string, REGION string, "
        "ZIP string, LAT double, LON double, INCOME bigint"),
    "encounters": (
        "Id string, START timestamp, STOP timestamp, PATIENT string, "
        "ORGANIZATION string, PROVIDER string, PAYER string, ENCOUNTERCLASS string, "
        "CODE string, DESCRIPTION string, BASE_ENCOUNTER_COST decimal(18,2), "
        "REASONCODE string, REASONDESCRIPTION string"),
    "observations": (
        "DATE timestamp, PATIENT string, ENCOUNTER string, CATEGORY string, "
        "CODE string, DESCRIPTION string, VALUE string, UNITS string, TYPE string"),
    "procedures": (
        "START timestamp, STOP timestamp, PATIENT string, ENCOUNTER string, "
        "CODE string, DESCRIPTION string, BASE_COST decimal(18,2), "
        "REASONCODE string, REASONDESCRIPTION string"),
    "conditions": (
        "START date, STOP date, PATIENT string, ENCOUNTER string, CODE string, "
        "DESCRIPTION string"),
    "medications": (
        "START timestamp, STOP timestamp, PATIENT string, PAYER string, "
        "ENCOUNTER string, CODE string, DESCRIPTION string, BASE_COST decimal(18,2), "
        "REFILLS int, SUPPLY_DAYS int, REASONCODE string"),
    "enrolments": (
        "enrol_id bigint, PATIENT string, PAYER string, SECONDARY_PAYER string, "
        "START timestamp, OWNERSHIP string, MEMBERID string"),
    "symptoms": (
        "PATIENT string, CONDITION string, SYMPTOM string, SEVERITY int, "
        "ONSET timestamp, RESOLVED timestamp"),
    "cost_ranges": (
        "code string, kind string, low decimal(18,2), mode decimal(18,2), "
        "high decimal(18,2)"),
    "region_factors": "region string, factor double",
    "payers": (
        "payer_id string, name string, ownership string, deductible decimal(18,2), "
        "default_coinsurance double, default_copay decimal(18,2), "
        "monthly_premium decimal(18,2), services_covered array<string>, "
        "regions_covered array<string>"),
    "providers": (
        "provider_id string, organization_id string, name string, "
        "organization_name string, kind string, speciality string, "
        "services array<string>, quality double, lat double, lon double, region string"),
    "raw_files": (
        "path string, file_name string, modified_at timestamp, size bigint, "
        "content binary"),
    "fhir_resources": (
        "name string, resource_type string, resource_id string, version_id bigint, "
        "last_updated timestamp, resource string"),
    "push_messages": (
        "push_id string, received_at timestamp, delivery_attempt int, body string"),
}

# Tables whose size is fixed by configuration rather than by the population;
# joins may broadcast them.
SMALL_TABLES = frozenset({"payers", "providers", "cost_ranges", "region_factors"})


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``folder``, in the order named."""
    return [read_table(spark, folder, n) for n in names]


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of its files.

    A table is one file or, once it is large, a folder of files. Streams only
    take folders, so a single file is picked by its name.
    """
    reader, path = spark.readStream.schema(SCHEMAS[name]), table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_export_folder(spark: SparkSession, folder: str | list[str],
                       glob: str = "*") -> DataFrame:
    """List export files under ``folder`` in the ``raw_files`` layout.

    Uses the binary-file source, so each file becomes one row of
    ``path, file_name, modified_at, size, content`` and files are spread over
    tasks; the jobs that take ``raw_files`` accept this frame unchanged.
    """
    from pyspark.sql import functions as F

    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true")
             .load(folder if isinstance(folder, str) else list(folder)))
    return files.select(
        F.col("path"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size"),
        F.col("content"))
