"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.operators.lookup import Lookup
from featuresieve.sources.workspace import checkpoint


def connected_components(edge_list: DataFrame) -> Lookup:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``edge_list`` has two columns of node ids. In each iteration, a node takes its smallest
    neighbour as its parent. That edge is redirected to the grandparent (pointer jumping), and every
    other edge is replaced by one between its endpoints' parents. Path lengths halve with each
    iteration, and the edge count never increases.
    """
    src, dst = edge_list.columns
    edges = edge_list.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    while True:
        edges = checkpoint(edges.filter("high > low").distinct())
        parents = Lookup.of(
            edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        )
        low_parents = parents.view("true", ["high AS low", "high_parent AS low_parent"])
        edges = low_parents.attach_to(parents.attach_to(edges, ["high"]), ["low"])
        edges = edges.withColumn("low_parent", F.coalesce("low_parent", "low"))
        if not edges.filter("high_parent != low_parent").count():
            return parents.view("true", ["high AS node", "high_parent AS root"])
        edges = edges.selectExpr(
            "IF(low = high_parent, high, greatest(high_parent, low_parent)) AS high",
            "least(high_parent, low_parent) AS low",
        )
