"""Ordered positions and neighbours that stay balanced under hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, and
``Window.orderBy`` without a partition sends the whole table to one task. One
patient may own a third of a fact table, so positions are computed instead
from a range-partitioned sort: rows are split into ordered ranges on the full
sort key (a hot key spreads over many ranges), numbered inside each range,
and shifted by the row counts of earlier ranges. Only a small table of
per-range, per-group counts is ever windowed.

Range bounds come from sampling, so two evaluations of the same input may
split it differently. The numbered ranges are therefore written once to the
shared folder and every later branch reads that copy: positions stay
consistent across branches, retries and lost executors. The copy is Parquet,
which takes a fraction of the space of checkpointed rows and lets a branch
read only the columns that it needs; it is deleted when the application ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.sources.snapshots import saved_for_run


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _ranged(df: DataFrame, key: list[Column], n: int, unique: list[str] | None = None) -> DataFrame:
    spread = df.repartitionByRange(n, *key)
    if unique:  # equal keys are in one range, so this moves no rows
        spread = spread.dropDuplicates(unique)
    numbered = (spread.sortWithinPartitions(*key)
                .withColumn("_range", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    return saved_for_run(numbered, "sequences")


def _join_back(ranged: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Join per-(range, group) stats back to the rows, treating null group
    keys as equal."""
    renamed = stats.select(F.col("_range").alias("_s_range"),
                           *[F.col(c).alias(f"_s_by{i}") for i, c in enumerate(by)],
                           *[c for c in stats.columns if c != "_range" and c not in by])
    cond = [F.col("_range") == F.col("_s_range")]
    cond += [F.col(c).eqNullSafe(F.col(f"_s_by{i}")) for i, c in enumerate(by)]
    return ranged.join(renamed, cond, "inner").drop(
        "_s_range", *[f"_s_by{i}" for i in range(len(by))])


def sequence_within(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                    name: str = "seq", ranges: int | None = None, unique: bool = False) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its ``by`` group.

    ``order`` should be a total order; rows equal in every ``order`` column get
    consecutive positions in an unspecified order. With ``by`` empty the
    position is global. ``ranges`` is the number of sort ranges (defaults to
    ``spark.sql.shuffle.partitions``). With ``unique``, for which ``order`` must
    name columns, one of several rows equal in ``by`` and ``order`` is kept.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = list(by)
    key = _as_cols(by) + _as_cols(order)
    ranged = _ranged(df, key, n, [*by, *order] if unique else None)
    stats = ranged.groupBy("_range", *by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn(
        "_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    # The counts table has one row per (range, group): at most the number of
    # groups plus the number of ranges, so it is broadcast when it is small.
    joined = _join_back(ranged, stats.drop("_rows"), by)
    return (joined
            .withColumn(name, F.col("_pos") - F.col("_first") + F.col("_before") + 1)
            .drop("_range", "_pos", "_first", "_before"))


def sequence_by_group(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "seq",
                      last: str = "last", unique: bool = False, late: dict[str, Column] | None = None,
                      largest: int = 200_000) -> DataFrame:
    """Like ``sequence_within``, for rows that are then used group by group.

    Groups of up to ``largest`` rows are shuffled once, stay together and need no
    copy; ``last`` marks the last row of a group. Only larger groups are numbered
    over many tasks. Either way each partition holds consecutive rows in order
    of ``by`` and ``order``, and a group's partitions follow one another. Columns
    of ``order`` that follow from others can be given in ``late``: they are made
    after the shuffle.
    """
    by, keys = list(by), [f"_large{i}" for i in range(len(by))]
    within = Window.partitionBy(*by).orderBy(*order)

    def numbered(rows: DataFrame) -> DataFrame:
        rows = rows.repartitionByRange(*by).withColumns(late or {})
        if unique:
            rows = rows.dropDuplicates([*by, *order])
        return rows.withColumns({name: F.row_number().over(within).cast("long"),
                                 last: F.lead(F.lit(True)).over(within).isNull()})

    large = df.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)]).count().where(F.col("count") > largest).drop("count")
    if large.isEmpty():
        return numbered(df)
    match = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)]
    spread = df.join(F.broadcast(large), match, "left_semi").withColumns(late or {})
    spread = sequence_within(spread, by, order, name, unique=unique)
    ends = spread.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(F.max(name).alias("_end"))
    spread = (spread.join(F.broadcast(ends), match).withColumn(last, F.col(name) == F.col("_end"))
              .drop("_end", *keys).repartitionByRange(*by, name).sortWithinPartitions(*by, name))
    return numbered(df.join(F.broadcast(large), match, "left_anti")).unionByName(spread)


def with_next(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
              carry: Sequence[str], prefix: str = "next_",
              seq_name: str = "_seq") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry`` from the next row of the group.

    The next row is found by an equi-join on ``(by, position + 1)``, which is
    spread evenly however large one group is. The last row of a group gets
    nulls. The position column is kept as ``seq_name``.
    """
    seq = sequence_within(df, by, order, name=seq_name)
    following = seq.select(
        *by, (F.col(seq_name) - 1).alias(seq_name),
        *[F.col(c).alias(prefix + c) for c in carry])
    return seq.join(following, on=[*by, seq_name], how="left")


def running_sum_within(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                       weight: str | Column, name: str = "running",
                       ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over rows of the group up to and
    including this one in ``order``.

    Inside each sort range the sum is a window over ``(range, group)``, which
    holds at most one range of rows; sums of earlier ranges are added from a
    small per-range table.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = list(by)
    key = _as_cols(by) + _as_cols(order)
    w = F.col(weight) if isinstance(weight, str) else weight
    ranged = _ranged(df.withColumn("_w", w), key, n)
    inside = Window.partitionBy("_range", *by).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("_w").over(inside))
    stats = ranged.groupBy("_range", *by).agg(F.sum("_w").alias("_tot"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.select("_range", *by, F.coalesce(
        F.sum("_tot").over(earlier), F.lit(0)).alias("_before"))
    return (_join_back(local, stats, by)
            .withColumn(name, F.col("_cum") + F.col("_before"))
            .drop("_w", "_range", "_pos", "_cum", "_before"))


def with_neighbours(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                    prev: Sequence[str] = (), next_: Sequence[str] = (),
                    seq_name: str = "seq") -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` columns from the neighbouring rows of
    the group, plus the 1-based position ``seq_name``; equi-joins on
    ``(by, position ± 1)`` keep every step balanced."""
    by = list(by)
    seq = sequence_within(df, by, order, name=seq_name)
    out = seq
    if prev:
        before = seq.select(*by, (F.col(seq_name) + 1).alias(seq_name),
                            *[F.col(c).alias("prev_" + c) for c in prev])
        out = out.join(before, on=[*by, seq_name], how="left")
    if next_:
        after = seq.select(*by, (F.col(seq_name) - 1).alias(seq_name),
                           *[F.col(c).alias("next_" + c) for c in next_])
        out = out.join(after, on=[*by, seq_name], how="left")
    return out
