"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Stages
from .skew import look_up


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """Per linked node but the smallest of each component: node, component.

    ``links`` has columns a and b; a component is named by its smallest node.
    Every round hangs each node's neighbours on the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes. The
    number of rounds grows with the logarithm of the graph; links stay in
    Spark, and each round starts from a stored table. The links of a node that
    many others share are dealt over several tasks.
    """
    edges = stages.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()):
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("least"))
        hung = look_up(both, least, "node", spread_by="component").where("component > node")
        hung = hung.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = hung.groupBy("node").agg(F.min("component").alias("least"))
        moved = look_up(hung, least, "node", spread_by="component").where("component <> least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = stages.store(moved.union(least).distinct())
    return edges
