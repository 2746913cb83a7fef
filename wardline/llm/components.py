"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.columns import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has columns a and b; the result has node and component.
    Each round ties the neighbours of a node to the smallest of them, first
    upwards, then downwards, until every tree is a star. The number of
    rounds grows with the logarithm of the longest path. Nodes with very many
    links only pass through sums and joins that Spark can split.
    """
    edges = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct(), "components")
    while True:
        parents = edges.select(F.col("m").alias("v")).distinct()
        twice = edges.groupBy("v").count().where("count > 1").select("v")
        if edges.join(parents, "v", "left_semi").select("v").union(twice).isEmpty():
            return edges.select(F.col("v").alias("node"), F.col("m").alias("component")).union(
                edges.select("m", "m").distinct())
        both = edges.select(F.col("v").alias("u"), F.col("m").alias("w")).union(edges.select("m", "v"))
        least = both.groupBy("u").agg(F.least(F.min("w"), F.col("u")).alias("least"))
        up = both.join(least, "u").where("w > u").select(F.col("w").alias("v"), F.col("least").alias("m"))
        up = saved(up.where("v <> m").distinct(), "components")
        least = up.groupBy("v").agg(F.min("m").alias("least"))
        down = up.join(least, "v")
        edges = saved(down.select(F.col("m").alias("v"), F.col("least").alias("m"))
                      .union(down.select("v", "least")).where("v <> m").distinct(), "components")
