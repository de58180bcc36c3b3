"""Influence of nodes in an undirected graph (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ranking import number_rows
from tidewater.runtime import checkpoint_root, log


def influence(edges: DataFrame, damping: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``(node, degree, influence)`` of every node of ``edges`` (node, neighbor: each ordered pair once).

    The influence of a node is ``(1 - damping) / N`` plus ``damping`` times the influence
    that its neighbours hand on, each dividing its own among its neighbours. Every value
    is within the share ``error`` of the exact solution.

    Solved for influence per link, y: a step takes the mean y of the neighbours, times
    ``damping``, plus a constant. If a step changes no y by more than d, it ends within
    ``damping / (1 - damping) * d`` of the solution everywhere, which tells when to stop.
    The number of steps grows with the logarithm of ``1 / error``, not with the graph.

    Nodes are numbered first, so that each step shuffles pairs of numbers. A well-connected
    node is one row in the joined table of results, and means are combined within
    tasks. Each step is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    nodes = number_rows(edges.groupBy("node").agg(F.count("*").alias("degree")), [F.col("node")], "id")
    n, ends = nodes.agg(F.count("*"), F.sum("degree")).first()
    if not n:
        return nodes.select("node", "degree", F.lit(0.0).alias("influence"))
    ids = nodes.select("node", "id")
    links = edges.join(ids, "node").select("id", F.col("neighbor").alias("node")).join(ids.withColumnRenamed("id", "near"), "node").select("id", "near").checkpoint()
    base = (1 - damping) / (n * F.col("degree"))
    state = nodes.select("id", "degree", F.lit(1 / ends).alias("next"))
    away, least = 1.0, 0.0
    while away > error * (least - away):
        state = state.withColumnRenamed("next", "y")
        means = links.join(state.select(F.col("id").alias("near"), "y"), "near").groupBy("id").agg(F.avg("y").alias("mean"))
        state = state.join(means, "id").select("id", "degree", "y", (base + damping * F.col("mean")).alias("next")).checkpoint()
        change, least = state.agg(F.max(F.abs(F.col("next") - F.col("y"))), F.min("next")).first()
        away = damping / (1 - damping) * change
        log.info("influence: within %.2g of values from %.2g", away, least)
        state = state.drop("y")
    return nodes.join(state, "id").select("node", nodes["degree"], (F.col("next") * nodes["degree"]).alias("influence"))
