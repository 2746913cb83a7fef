"""Groups of rows that are tied together by chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import new_run_dir
from wardline.sources.snapshots import publish_snapshot


def smallest_reachable(members: DataFrame) -> DataFrame:
    """Map every member to the smallest member that a chain of shared groups
    ties it to.

    ``members`` has columns ``member`` and ``group``; members of a group belong
    together. The result has ``member`` and ``root``. Each round gives a group
    the smallest root among its members, and every root follows the smallest
    one it met to the end of that chain, so that a long chain of ascending
    members closes in one round. Groups are only summed and joined, never
    gathered, whatever their size.
    """
    spark, root = members.sparkSession, new_run_dir(members.sparkSession, "components")
    members = publish_snapshot(members.distinct(), root, "members")
    roots = publish_snapshot(members.groupBy("member").agg(F.col("member").alias("root")), root, "roots")
    while True:
        tied = members.join(roots, "member").groupBy("group", "root").count().drop("count")
        least = tied.groupBy("group").agg(F.min("root").alias("_least"))
        moves = publish_snapshot(tied.join(least, "group").groupBy("root").agg(F.min("_least").alias("_next"))
                                 .where("_next < root"), root, "moves")
        if moves.isEmpty():
            return roots
        # A root may follow one that moves as well: each pass doubles the steps taken.
        while True:
            further = moves.select(F.col("root").alias("_next"), F.col("_next").alias("_after"))
            if moves.join(further, "_next", "left_semi").isEmpty():
                break
            moves = publish_snapshot(moves.join(further, "_next", "left").select(
                "root", F.coalesce("_after", "_next").alias("_next")), root, "moves")
        roots = publish_snapshot(roots.join(moves, "root", "left").select(
            "member", F.coalesce("_next", "root").alias("root")), root, "roots")
