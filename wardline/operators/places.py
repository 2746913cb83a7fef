"""Place assignment over a global order of patients, by cycle or by quota."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.ranking import sequence_within
from wardline.sources.tables import read_table

DEFAULT_SHARES = (("A", 50), ("B", 25), ("C", 25))


def _pick(position: Column, bounds: Sequence[tuple[str, Column]]) -> Column:
    """The first place whose cumulative upper bound is >= ``position``."""
    expr = None
    for place, upper in bounds:
        expr = (F.when(position <= upper, F.lit(place)) if expr is None
                else expr.when(position <= upper, F.lit(place)))
    return expr


def assign_places_by_cycle(patients: DataFrame, shares=DEFAULT_SHARES) -> DataFrame:
    """Rank patients by ``Id`` and give rank i the slot ``(i - 1) mod 100`` of
    the share list expanded to 100 slots in list order."""
    ranked = sequence_within(patients.select("Id"), [], ["Id"], name="rank_no")
    slot = F.pmod(F.col("rank_no") - 1, F.lit(100))
    bounds, upto = [], 0
    for place, pct in shares:
        upto += pct
        bounds.append((place, F.lit(upto - 1)))
    return ranked.select("Id", "rank_no", _pick(slot, bounds).alias("place"))


ASSIGN_PLACES_BY_CYCLE_SQL = """
SELECT Id, rank_no, CASE WHEN (rank_no - 1) % 100 < 50 THEN 'A'
                         WHEN (rank_no - 1) % 100 < 75 THEN 'B' ELSE 'C' END AS place
FROM (SELECT Id, row_number() OVER (ORDER BY Id) AS rank_no FROM patients)
"""


def assign_places_by_quota(patients: DataFrame, shares=DEFAULT_SHARES) -> DataFrame:
    """Rank patients by ``Id`` and cut the ranks into consecutive blocks of
    ``(n * pct + 50) div 100`` rows per share, the last share taking the rest."""
    ranked = sequence_within(patients.select("Id"), [], ["Id"], name="rank_no")
    n = patients.select(F.count(F.lit(1))).scalar()
    bounds, upto = [], F.lit(0).cast("long")
    for place, pct in shares[:-1]:
        quota = F.floor((n * F.lit(pct) + F.lit(50)) / F.lit(100)).cast("long")
        upto = F.least(upto + quota, n)
        bounds.append((place, upto))
    bounds.append((shares[-1][0], n))
    return ranked.select("Id", "rank_no", _pick(F.col("rank_no"), bounds).alias("place"))


ASSIGN_PLACES_BY_QUOTA_SQL = """
WITH r AS (SELECT Id, row_number() OVER (ORDER BY Id) AS rank_no, count(*) OVER () AS n FROM patients)
SELECT Id, rank_no, CASE WHEN rank_no <= least((n * 50 + 50) // 100, n) THEN 'A'
                         WHEN rank_no <= least((n * 50 + 50) // 100 + (n * 25 + 50) // 100, n) THEN 'B'
                         ELSE 'C' END AS place
FROM r
"""


def assign_places_by_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    return assign_places_by_cycle(read_table(spark, folder, "patients"))


def assign_places_by_quota_job(spark: SparkSession, folder: str) -> DataFrame:
    return assign_places_by_quota(read_table(spark, folder, "patients"))
