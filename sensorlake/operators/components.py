"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame) -> DataFrame:
    """Hang every neighbour of a node, and the node itself, on the least of them."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.union(least.select("a", F.col("root").alias("b"))).where("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang the lower neighbours of a node, and the node itself, on the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    hung = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.union(least.select("a", F.col("root").alias("b"))).where("a != b").distinct()


def components(edges: DataFrame, keep: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """``a, b``: each node of a component but the least, with the least.

    Alternating stars: every round hangs nodes on the least neighbour they know of, above and
    below, until all hang on one. Rounds grow with the logarithm of a component's size. Neighbours
    of a busy node are reduced by aggregates, so none is gathered in a task. ``keep`` writes a table
    under a name and reads it back.
    """
    before, round_ = None, 0
    now = keep(edges.select("a", "b").where("a != b"), f"{name}-0")
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == before:
            return now
        before, round_ = digest, round_ + 1
        now = keep(_small_star(_star(now)), f"{name}-{round_}")
