"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One step of contraction over rows (a, b) with b < a.

    Each node tells its neighbours the smallest node it knows: with
    ``larger_only`` only its larger neighbours, else only its smaller ones and
    itself. Either keeps the components as they are.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    told = both.join(smallest, "a")
    if larger_only:
        moved = told.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        moved = told.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b")))
    return moved.where("b < a").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b): root is the smallest node of its component.

    Large-star and small-star steps alternate until every edge points to its
    component's smallest node, which takes a number of rounds that grows with
    the logarithm of the graph's size. No step gathers a node's neighbours in
    one place. Edges from a node to itself are allowed; missing ends are not.
    """
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        now = stored(_point_to_smallest(_point_to_smallest(now, True), False), "edges")
    return nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))
