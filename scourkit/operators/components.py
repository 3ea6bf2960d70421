"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scourkit.session import ensure_checkpointing


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Per node ``a``: every neighbour ``b`` with the smallest of them and
    ``a`` itself. The minimum is pre-aggregated and joined back, so a node
    with very many neighbours is never gathered in one place."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges(a, b)`` with ``root``, the smallest node that it
    reaches.

    Alternates two steps until nothing changes: link larger neighbours to a
    node's smallest neighbour, then smaller ones. Both keep what is connected
    and the graph ends as stars around the smallest nodes, in a number of
    rounds that grows with the logarithm of the longest chain. Each round is
    kept in the checkpoint folder. Self-links, repeated edges and an empty
    table are fine; rows with a null end are ignored.
    """
    ensure_checkpointing(edges.sparkSession)

    def state(graph: DataFrame) -> tuple:
        return tuple(graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    nodes = edges.select("a", "b").where("a is not null and b is not null")
    graph = nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(graph)) != before:
        before = now
        both = graph.union(graph.select("b", "a")).toDF("a", "b")
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _to_smallest(larger.where("a > b"))
        smaller = near.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        graph = smaller.select("e.*").where("a > b").distinct().checkpoint()
    stars = graph.select("a", F.col("b").alias("root"))
    alone = nodes.select("a").union(nodes.select("b")).distinct().join(stars.select("a"), "a", "left_anti")
    return stars.union(alone.select("a", F.col("a").alias("root"))).toDF("node", "root")
