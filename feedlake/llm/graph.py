"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the least neighbour ``m`` of each ``a``; a join, so that Spark can split a large hub."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def components(edges: DataFrame) -> DataFrame:
    """Each vertex of ``edges`` (long columns a, b) and the least vertex it is connected with: id, component.

    Large-star and small-star steps alternate until the edges no longer change:
    each vertex ties its larger, then its smaller neighbours to the least one it
    knows. The number of edges never grows, and paths shorten by a factor each
    time. Edges are stored after each round. A self-loop makes a component of one.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ordered, before = stored(ordered), None
    while True:
        state = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = ordered.union(ordered.select(F.col("b"), F.col("a"))).distinct()
        least = F.least("a", "m")
        large = _with_least(both).filter(F.col("b") >= F.col("a")).select(F.col("b").alias("a"), least.alias("b")).distinct()
        small = _with_least(large)
        ordered = stored(small.select("a", F.col("m").alias("b")).union(small.select(F.col("b"), F.col("m"))).distinct())
    return ordered.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
