"""Connected components of a graph given as edges, in a few shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayclock.llm.common import Workspace


def _with_least(pairs: DataFrame) -> DataFrame:
    """Pairs (x, y) with ``m``, the smallest of x and all its y."""
    least = pairs.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    return pairs.join(least, "x")


def _only_stars(pairs: DataFrame) -> bool:
    """Whether every x has one y, and no y is an x."""
    ends = pairs.select(F.col("x").alias("id"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        pairs.select(F.col("y").alias("id"), F.lit(0).alias("leaf"), F.lit(1).alias("centre")))
    return ends.groupBy("id").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre")).where(
        "leaf > 1 or (leaf = 1 and centre = 1)").isEmpty()


def components(work: Workspace, edges: DataFrame, name: str) -> DataFrame:
    """Smallest id reachable from each id that has an edge: id, component.

    ``edges`` has a and b. Two steps alternate until only stars are left: every vertex
    hands its larger neighbours to the smallest one it knows, then does the same with its
    smaller neighbours and itself. Paths shrink to stars around the smallest id in a
    number of rounds that grows with the logarithm of their length.
    """
    pairs = work.save(edges.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"))
                      .where("x > y").distinct(), f"{name}_0")
    turn = 0
    while not _only_stars(pairs):
        turn += 1
        both = pairs.unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y")))
        large = _with_least(both).where("y > x").select(F.col("y").alias("x"), F.col("m").alias("y"))
        star = _with_least(large)
        small = star.select(F.col("y").alias("x"), F.col("m").alias("y")).unionByName(
            star.select("x", F.col("m").alias("y"))).where("x > y").distinct()
        pairs = work.save(small, f"{name}_{turn}")
        work.drop(f"{name}_{turn - 1}")
    return pairs.select(F.col("x").alias("id"), F.col("y").alias("component")).unionByName(
        pairs.select(F.col("y").alias("id"), F.col("y").alias("component")).distinct())
