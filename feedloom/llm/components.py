"""Connected components of a graph of any size by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import stage


def _hook(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "node").select("node", "other", "root")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True if every node points to one root and no root points anywhere."""
    roles = (edges.select("node", F.lit(1).alias("points"), F.lit(0).alias("root"))
             .unionAll(edges.select("other", F.lit(0), F.lit(1))))
    return (roles.groupBy("node").agg(F.sum("points").alias("points"), F.max("root").alias("root"))
            .where("points > 1 or points > 0 and root > 0").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``links`` lead to.

    ``links`` holds two integer columns, one link a row, in any direction; rows with a null
    and links from a node to itself are ignored. Only nodes that aren't the smallest of
    their component are returned. The large star ties each node's larger neighbours to its
    smallest neighbour, the small star the others; after few rounds only stars are left.
    Every round is written to the shared folder, so a lost executor repeats one round.
    """
    a, b = links.columns
    edges = stage(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                  .distinct(), "components")
    while not _is_forest_of_stars(edges):
        both = edges.unionAll(edges.select(F.col("other"), F.col("node")))
        least = both.groupBy("node").agg(F.min("other").alias("root")).select(
            "node", F.least("node", "root").alias("root"))
        large = (_hook(both, least).where("other > node")
                 .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
        least = large.groupBy("node").agg(F.min("other").alias("root"))
        small = (_hook(large, least).where("other <> root")
                 .select(F.col("other").alias("node"), F.col("root").alias("other"))
                 .unionAll(least.select("node", "root")).distinct())
        edges = stage(small, "components")
    return edges.select("node", F.col("other").alias("component"))
