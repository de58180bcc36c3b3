"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.runtime import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b: long) can reach.

    Returns ``node`` and ``component`` for every node that has a link to another
    one. Each round points all larger neighbours of a node at its smallest
    neighbour, then all smaller ones (alternating large and small stars), until
    nothing changes; the number of rounds grows with the logarithm of a
    component's size. A node with very many links is combined within tasks for its
    minimum, and its links are split over tasks when they are joined.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()

    def star(ends: DataFrame, larger: bool) -> DataFrame:
        """Point the neighbours b of a (all larger ones, or all) at a's smallest neighbour."""
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = ends.where("b > a") if larger else ends
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved if larger else moved.union(least.select("a", F.col("least").alias("b")))

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while (now := mark(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("b", "a"))
        large = star(both, True).where("a != b").distinct()
        pairs = star(large, False).where("a != b").distinct().checkpoint()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def least_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The same for nodes 0 to n - 1 and links (i, j) that fit in memory."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, before[i], low)
        np.minimum.at(label, before[j], low)
        label = np.minimum(label, label[label])
        if (label == before).all():
            break
    return label
