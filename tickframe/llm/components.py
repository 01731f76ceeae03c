"""Connected components of a graph given as a table of edges, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(node, component)`` for each node of ``edges(a, b)``; component is the smallest node reachable.

    Each round links every group to its smallest neighbour, follows those
    links to their roots by doubling, and contracts the edges; groups at least
    halve, so the rounds grow with the logarithm of the nodes.  Minimums are
    combined before the shuffle, and the joins have one row per node on one
    side, so a node with very many edges is split by Spark's skew join.
    Edges with a NULL end and self-loops add no link; a self-loop still names its node.
    """
    edges = edges.toDF("a", "b").dropna()
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    groups = saved(nodes.select("node", F.col("node").alias("component")), "components")
    left = saved(_ordered(edges), "components")
    while not left.isEmpty():
        roots = _roots(left.groupBy("high").agg(F.min("low").alias("low")))
        groups = saved(_renamed(groups, "component", roots), "components")
        left = saved(_ordered(_renamed(_renamed(left, "high", roots), "low", roots).select(
            F.col("high").alias("a"), F.col("low").alias("b"))), "components")
    return groups


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _renamed(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``df`` with the values of ``column`` replaced by their roots; values without one stay."""
    new = roots.select(F.col("high").alias("_old"), F.col("low").alias("_new"))
    return df.join(new, F.col(column) == F.col("_old"), "left").withColumn(
        column, F.coalesce("_new", column)).drop("_old", "_new")


def _roots(links: DataFrame) -> DataFrame:
    """Links ``(high, low)`` from each node to a smaller one, followed to their ends.

    Each round doubles the steps of the links that can still go on; those at their ends are joined no more.
    """
    links = active = saved(links, "components")
    ended = links.limit(0)
    while not active.isEmpty():
        onward = links.select(F.col("high").alias("_via"), F.col("low").alias("_end"))
        step = saved(active.join(onward, F.col("low") == F.col("_via"), "left").select(
            "high", F.coalesce("_end", "low").alias("low"), F.col("_end").isNotNull().alias("moved")), "components")
        ended = ended.union(step.where("not moved").drop("moved"))
        active = step.where("moved").drop("moved")
        links = ended.union(active)
    return links
