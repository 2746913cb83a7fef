"""Column helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import new_run_dir

# Words are runs of characters other than the ASCII space and the control
# characters tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WHITE_SPACE_CHARS = " \t\n\x0b\x0c\r"


def words_of(text: str | Column) -> Column:
    """The words of a text in order; empty for a null text."""
    value = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(value, F.lit("")), WHITE_SPACE), "")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    Later branches and retried tasks then see one copy of the rows, whichever
    executors are lost meanwhile.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_offset(df: DataFrame, by: list[str], order: list[str], weight: Column,
                name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows placed before this one
    in its ``by`` group.

    A group may hold a large share of all rows, so rows are placed by a hash
    bucket of ``order`` first and by ``order`` inside the bucket. With about
    sqrt(rows) buckets, neither a bucket nor the list of buckets is large. The
    placement depends on the rows alone, so reruns agree. ``df`` is read
    twice: pass a small or saved table.
    """
    buckets = max(1, int(df.count() ** 0.5))
    placed = df.withColumns({
        "_bucket": F.pmod(F.xxhash64(*order), F.lit(buckets)),
        "_weight": weight.cast("long")})
    inside = (Window.partitionBy(*by, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (Window.partitionBy(*[f"_by{i}" for i in range(len(by))]).orderBy("_in")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (placed.groupBy(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)],
                             F.col("_bucket").alias("_in"))
              .agg(F.sum("_weight").alias("_total"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
              .drop("_total"))
    same = F.col("_bucket") == F.col("_in")
    for i, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_by{i}"))
    return (placed
            .withColumn("_inside", F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
            .join(before, same)
            .withColumn(name, F.col("_inside") + F.col("_before"))
            .drop("_bucket", "_weight", "_in", "_inside", "_before",
                  *[f"_by{i}" for i in range(len(by))]))
