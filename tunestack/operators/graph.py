"""Connected components by repeated contraction.

In each round every node follows the neighbour (or itself) that comes first in an order drawn anew
for the round, and nodes that follow the same one become one node. That removes a fixed share of the
nodes on average, whatever the shape of the graph, so the number of rounds grows with the logarithm
of its size, also for long chains. A hot node is never collected: rounds are grouped minima and
equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.session import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Components of the graph with an edge between columns ``a`` and ``b`` of each row.

    Returns one row per node that has an edge, an edge to itself included: node and component, the
    smallest node that can be reached. Rows with a null end are ignored.
    """
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u is not null and v is not null")
    nodes = materialize(pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct())
    both = materialize(pairs.filter("u != v").select(F.explode(F.array(
        F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*").distinct())
    steps: list[DataFrame] = []
    while not both.isEmpty():
        def order(node: str, salt: int = len(steps)):
            return F.struct(F.xxhash64(F.lit(salt), F.col(node)).alias("h"), F.col(node).alias("to"))

        follow = both.groupBy("u").agg(F.least(F.min(order("v")), F.min(order("u"))).alias("best"))
        follow = materialize(follow.select("u", F.col("best.to").alias("to")))
        steps.append(follow)
        moved = both.join(follow, "u").select(F.col("to").alias("x"), "v")
        moved = moved.join(follow.withColumnRenamed("u", "v"), "v").select(F.col("x").alias("u"), F.col("to").alias("v"))
        both = materialize(moved.filter("u != v").distinct())
    labels = nodes.withColumn("label", F.col("node"))
    for follow in steps:
        labels = labels.join(follow.withColumnRenamed("u", "label"), "label", "left").select(
            "node", F.coalesce("to", "label").alias("label"))
    labels = materialize(labels)
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")


def bipartite_components(links: DataFrame, node: str, via: str) -> DataFrame:
    """Group ``node`` values that share a ``via`` value, transitively.

    ``links`` holds (node, via) pairs. Returns one row per distinct node with ``component`` =
    the smallest node of its component (binary string order) and ``size`` = nodes in it.
    """
    known = materialize(links.select(node, via).filter(F.col(node).isNotNull()).distinct())
    firsts = materialize(known.filter(F.col(via).isNotNull()).groupBy(via).agg(F.min(node).alias("__first")))
    edges = known.join(firsts, via, "left").select(node, F.coalesce("__first", node).alias("__first"))
    found = materialize(connected_components(edges, node, "__first"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias(node), "component", "size")
