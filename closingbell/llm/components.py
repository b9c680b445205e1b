"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.store import saved, sized


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's neighbours to the least of them and itself: the
    larger neighbours only, or the smaller ones and the node."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = around.join(sized(saved(least, "components")), "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return saved(moved.where("a > b").distinct(), "components")


def _stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = edges.select(F.explode(F.array(F.struct("a", F.lit(1).alias("up")), F.struct(F.col("b").alias("a"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 or up = 1 and least = 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (two columns of
    one orderable type); the component is its least node.

    Edges are rewired to smaller nodes until each component is a star, in a
    number of passes that grows with the logarithm of its diameter.  Edges
    with a null and loops are ignored; repeated edges count once.
    """
    a, b = (F.col(x) for x in edges.columns)
    now = saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "components")
    while not _stars(now):
        now = _star(_star(now, larger=True), larger=False)
    return now.toDF("node", "component").union(now.select("b", "b").distinct())
