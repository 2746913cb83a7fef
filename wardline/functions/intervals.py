"""Which time spans hold a point: lookups by equality on blocks of days.

A span is cut into few blocks: single days at its ends, blocks of 8, 64, 512
... days between them. A point lies in one block of each size. Both sides meet
by an equi-join on (group, size, block), so the work follows the spans found
and not all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 8           # blocks of one size in a block of the next
LEVELS = 6          # the largest blocks have 8 ** 5 days
LAST_DAY = WIDTH ** LEVELS - 1


def _day(time: Column) -> Column:
    """Days since 1900 in UTC, within the range that blocks cover."""
    return F.least(F.greatest(F.datediff(F.to_date(time), F.lit("1900-01-01").cast("date")), F.lit(0)), F.lit(LAST_DAY))


def covering_blocks(first: Column, last: Column) -> Column:
    """The blocks (level, block) that make up the days from first to last."""
    def blocks(level: int, start: Column, end: Column) -> Column:
        return F.when(start <= end, F.transform(F.sequence(start, end), lambda b: F.struct(
            F.lit(level).alias("level"), b.alias("block")))).otherwise(F.array())
    parts = []
    for level in range(LEVELS):
        size = WIDTH ** level
        start, end = F.ceil(first / size).cast("int"), (F.floor((last + 1) / size) - 1).cast("int")
        if level == LEVELS - 1:
            parts.append(blocks(level, start, end))
            break
        # Days between these two are left to larger blocks.
        upper = F.ceil(first / (size * WIDTH)).cast("int") * WIDTH
        lower = F.floor((last + 1) / (size * WIDTH)).cast("int") * WIDTH
        parts += [blocks(level, start, F.least(end, upper - 1)), blocks(level, F.greatest(upper, lower), end)]
    return F.concat(*parts)


def spans_at(points: DataFrame, spans: DataFrame, by: Sequence[str], time: str, start: str, stop: str) -> DataFrame:
    """Join each point with the spans of its group that hold it: start <= time,
    and stop > time or none. Other columns of both sides must have different
    names; spans without a start hold nothing."""
    first, last = _day(F.col(start)), F.when(F.col(stop).isNull(), LAST_DAY).otherwise(_day(F.col(stop)))
    cut = spans.where(F.col(start).isNotNull() & (F.col(stop).isNull() | (F.col(stop) > F.col(start)))).withColumn(
        "_b", F.explode(covering_blocks(first, last))).select("*", "_b.*").drop("_b")
    day = _day(F.col(time))
    sought = points.where(F.col(time).isNotNull()).withColumn("_b", F.explode(F.array(*[F.struct(
        F.lit(level).alias("level"), F.floor(day / WIDTH ** level).cast("int").alias("block"))
        for level in range(LEVELS)]))).select("*", "_b.*").drop("_b")
    return sought.join(cut, [*by, "level", "block"]).where(
        (F.col(start) <= F.col(time)) & (F.col(stop).isNull() | (F.col(stop) > F.col(time)))).drop("level", "block")
