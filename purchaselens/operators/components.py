"""Connected components of an undirected graph given as an edge table.

The rounds alternate the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is one
grouped minimum and one join, so no node's neighbour list is ever gathered
into one task: a hub node linked to a third of the graph is reduced by
partial aggregation, and its join side is split by adaptive skew handling.
The edge count never grows beyond the input's, and the rounds needed grow
with the logarithm of the component size, not its diameter.

Each round's edges are checkpointed into the shared checkpoint folder, so the
plan does not grow with the round count and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchaselens.session import compact, materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, partitions: int) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its closed neighbourhood."""
    adj = _both_ways(edges)
    least = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (adj.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .coalesce(partitions).distinct())


def _small_star(edges: DataFrame, partitions: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), "m")
    return (moved.unionByName(least).select(F.col("u"), F.col("m").alias("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .coalesce(partitions).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every larger end has one edge and no smaller end is a larger end elsewhere."""
    inner = edges.select(F.col("u").alias("v")).distinct()
    if not edges.join(inner, "v", "left_semi").isEmpty():
        return False
    return edges.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node that has an edge; component is the smallest node.

    Nodes are compared by their natural order (text order for strings).
    Self-loops and repeated edges change nothing. An edge with a null end
    links nothing; its other end stays a node of its own. Raises if the
    graph has not settled after ``max_rounds``.
    """
    cur = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
           .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct())
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node")))
    nodes = nodes.where(F.col("node").isNotNull()).distinct()
    cur = compact(materialize(cur))
    partitions = cur.rdd.getNumPartitions()
    for _ in range(max_rounds):
        if _is_star_forest(cur):
            break
        cur = compact(materialize(_small_star(_large_star(cur, partitions), partitions)))
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # In a star forest every edge runs from a leaf (u) to its root (v).
    leaves = cur.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (nodes.join(leaves, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
