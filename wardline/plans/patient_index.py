"""Master patient index: which identity records of different providers belong
to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import norm_lower
from wardline.functions.components import smallest_reachable
from wardline.session import new_run_dir
from wardline.sources.snapshots import one_release
from wardline.sources.tables import read_table

# Two records match when they agree in all fields of one of these rules.
MATCH_RULES = (("first", "last", "birth_date"), ("first", "birth_date", "city"), ("first", "last", "city"))


def _existing_date(text: Column) -> Column:
    """The date written as yyyy-mm-dd; null for anything else."""
    return F.when(F.trim(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.trim(text).try_cast("date"))


def _filled(text: Column) -> Column:
    return F.when(F.trim(text) != "", F.trim(text))


def identity_records(registry: DataFrame) -> DataFrame:
    """Identity records of the registry with the fields that matching compares:
    trimmed names and city (null when blank) and a birth date that exists."""
    return registry.where(F.col("IDENTITY").isNotNull()).select(
        F.col("record_id").alias("identity_id"), _filled(F.col("IDENTITY.FIRST")).alias("first"),
        _filled(F.col("IDENTITY.LAST")).alias("last"), _existing_date(F.col("IDENTITY.BIRTHDATE")).alias("birth_date"),
        _filled(F.col("IDENTITY.CITY")).alias("city"))


def match_identities(records: DataFrame, rules=MATCH_RULES) -> DataFrame:
    """``records`` with ``person_id``: the smallest identity_id that a chain of
    matches leads to. A rule with an empty field matches nothing."""
    def key(number: int, fields: tuple[str, ...]) -> Column:
        values = [norm_lower(F.col(f).cast("string")) for f in fields]
        filled = F.forall(F.array(*values), lambda v: v.isNotNull())
        return F.when(filled, F.to_json(F.array(F.lit(str(number)), *values)))

    keys = F.explode(F.array_compact(F.array(*[key(i, fields) for i, fields in enumerate(rules)])))
    people = smallest_reachable(records.select(F.col("identity_id").alias("member"), keys.alias("group")))
    return records.join(people.withColumnRenamed("member", "identity_id"), "identity_id", "left").withColumn(
        "person_id", F.coalesce("root", "identity_id")).drop("root")


def merge_people(matched: DataFrame) -> DataFrame:
    """One record per person: the number of its identity records, and of every
    field the first value that is filled, in order of identity_id."""
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("identity_id"))).alias(c)
    return matched.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"), *[first(c) for c in ("first", "last", "birth_date", "city")])


def master_patient_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``people`` (a merged record per person) and ``identities`` (every
    identity record with its person) as one release, and return the latter."""
    matched = match_identities(identity_records(read_table(spark, folder, "registry")))
    with one_release(spark, new_run_dir(spark, "patient_index"), "index") as release:
        matched.select("identity_id", "person_id").write.parquet(f"{release}/matches")
        matches = spark.read.parquet(f"{release}/matches")
        records = identity_records(read_table(spark, folder, "registry"))
        merge_people(records.join(matches, "identity_id")).write.parquet(f"{release}/people")
        people = spark.read.parquet(f"{release}/people")
        matches.join(people, "person_id").select(
            "identity_id", "person_id", "records", "birth_date", "city").write.parquet(f"{release}/identities")
    return spark.read.parquet(f"{release}/identities")
