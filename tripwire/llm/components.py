"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.workspace import materialize


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One step: each node's neighbours (with ``larger_only``, the larger ones) link to the smallest of node and neighbours instead."""
    both = edges.union(edges.select("b", "a")) if larger_only else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a")
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes of ``edges`` (a, b of one orderable type); a component is its smallest node.

    Alternates between linking a node's larger neighbours and all its
    neighbours to the smallest of them until nothing changes, which takes a
    number of rounds that grows with the logarithm of a component's size. No
    task gathers a node's neighbours. Each round is stored, which cuts the lineage.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = materialize(spark, df, "components")
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, before = stored(edges.where("a <> b").select("a", "b").distinct())
    while before[0]:
        edges, now = stored(_stars(_stars(edges, larger_only=True), larger_only=False))
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
