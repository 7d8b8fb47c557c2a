"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.llm.tables import stored


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("m").alias("a"), "b").distinct()


def _flatten(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    others = edges.join(smallest, "b").where(F.col("a") != F.col("m")).select(F.col("m").alias("a"), F.col("a").alias("b"))
    return others.unionByName(smallest.select(F.col("m").alias("a"), "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two rewritings that pull all nodes towards the smallest of their component
    until only stars are left, in a number of passes that grows with the logarithm of the
    component's size. Neighbours are never gathered into one row, so a node may have any
    number of them. Passes are stored, so a lost executor costs one pass.
    """
    ordered = edges.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    now, before = stored(ordered, "links"), None
    while True:
        # A sum over the links' hashes tells whether a pass changed any.
        mark = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if mark == before:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        now, before = stored(_flatten(_point_to_smallest(now)), "links"), mark
