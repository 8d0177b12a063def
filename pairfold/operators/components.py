"""Connected components of a large edge table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(edges: DataFrame) -> DataFrame:
    """Per node, the smallest node among itself and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Columns a, root: the smallest node reachable from each node that isn't its own root.

    ``edges`` has the long columns a and b; direction and repeats don't matter.
    Each pass hangs every node and its larger neighbours below the smallest
    node it sees, until the edges form stars. A pass is two aggregations and
    two joins on single nodes, so a component of any size is spread over all
    tasks. The edges of each pass go to the checkpoint folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _is_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_nearest(edges), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct().checkpoint()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        edges = (smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", F.col("low").alias("b")))
                 .where("a <> b").distinct().checkpoint())
    return edges.select("a", F.col("b").alias("root"))


def _is_stars(edges: DataFrame) -> bool:
    """Whether each node hangs below one node, which hangs below none."""
    double = edges.groupBy("a").count().where("count > 1").select("a")
    chained = edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")
    return double.union(chained).isEmpty()
