"""Connected components by alternating large-star and small-star rounds.

Each round is a pair of grouped aggregations and joins over the edge list, so no node's
neighbourhood is ever collected into one place, and the number of rounds grows with the
logarithm of the component size rather than its diameter (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014). The edge list is checkpointed to the
shared checkpoint folder after every round, which keeps plans short and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    mins = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _undirected(d.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are stored with u < v; orient each one from its larger end to the smaller
    d = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    mins = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(linked.unionByName(mins.select("u", F.col("m").alias("v"))))


def _state(edges: DataFrame) -> tuple:
    """Row count and two order-free hashes of the edges: equal for equal edge sets."""
    row = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``u`` and ``v``. Returns ``node`` and
    ``component``. Isolated nodes are their own component. Rounds go on until one changes
    nothing.
    """
    current = cut_lineage(_undirected(edges))
    before, state = None, _state(current)
    while state != before:
        current = cut_lineage(_small_star(_large_star(current)))
        before, state = state, _state(current)
    labels = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return nodes.join(labels.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
