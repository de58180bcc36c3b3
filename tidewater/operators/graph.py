"""The review graph: reviewer-to-business edges, degrees, traversal, recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_list
from tidewater.runtime import checkpoint_root

log = logging.getLogger("tidewater.graph")


def review_graph(reviews: DataFrame) -> DataFrame:
    """Directed ``(from_node, to_node, score)`` edges; null ends dropped, parallel edges kept."""
    return reviews.filter(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    ).select(
        F.col("user_id").alias("from_node"),
        F.col("business_id").alias("to_node"),
        F.col("stars").alias("score"),
    )


def most_reviewed(edges: DataFrame, businesses: DataFrame, scale: int = 4) -> DataFrame:
    """In-degree per known business with its name and mean score, most reviewed first.

    The degree is aggregated before the join, so a hot business costs one row per
    map task, not one per edge, when it meets the dimension table.
    """
    degree = edges.groupBy(F.col("to_node").alias("business_id")).agg(
        F.count("*").alias("num_reviews"),
        F.round(F.avg("score"), scale).alias("avg_score"),
    )
    return (
        degree.join(businesses.select("business_id", "name"), "business_id")
        .select("business_id", "name", "num_reviews", "avg_score")
        .orderBy(F.col("num_reviews").desc(), F.col("business_id"))
    )


def prolific_reviewers(edges: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Out-degree per known reviewer, counting scored edges, most prolific first."""
    degree = edges.groupBy(F.col("from_node").alias("user_id")).agg(
        F.count("score").alias("num_reviews")
    )
    return (
        degree.join(reviewers.select("user_id", "name"), "user_id")
        .select("user_id", "name", "num_reviews")
        .orderBy(F.col("num_reviews").desc(), F.col("user_id"))
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Each connection in both directions, every ordered pair once.

    One scan emits both orientations; the distinct is partially aggregated per
    task, so parallel edges into a hot node collapse before the shuffle.
    """
    both = F.array(
        F.struct(F.col("from_node").alias("node"), F.col("to_node").alias("neighbor")),
        F.struct(F.col("to_node").alias("node"), F.col("from_node").alias("neighbor")),
    )
    return edges.select(F.explode(both).alias("e")).select("e.node", "e.neighbor").distinct()


def bfs(adjacency: DataFrame, origins: DataFrame, max_depth: int) -> DataFrame:
    """Fewest hops from any origin: ``(node, distance)`` for distance <= ``max_depth``.

    ``adjacency`` holds ``(node, neighbor)`` pairs in both directions; ``origins``
    one column ``node``. Each level joins the frontier to the adjacency, drops nodes
    already reached (anti join), and cuts lineage with a reliable checkpoint in the
    session's checkpoint directory so a lost executor recomputes one level only. The
    adjacency is checkpointed as well, as every level reads all of it.
    Stops early when the frontier is empty.
    """
    checkpoint_root(adjacency.sparkSession)
    frontier = origins.select("node").distinct().withColumn("distance", F.lit(0))
    frontier = frontier.checkpoint()
    if max_depth > 0:
        adjacency = adjacency.checkpoint()
    levels = [frontier]
    visited = frontier.select("node")
    for depth in range(1, max_depth + 1):
        step = (
            frontier.join(adjacency, "node")
            .select(F.col("neighbor").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .withColumn("distance", F.lit(depth))
        ).checkpoint()
        if step.isEmpty():
            break
        levels.append(step)
        visited = visited.unionByName(step.select("node"))
        frontier = step
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select("node", F.col("distance").cast("int"))


def recommend(
    edges: DataFrame, businesses: DataFrame, me: str, min_score: int = 3
) -> DataFrame:
    """Businesses reviewed by people who reviewed what ``me`` reviewed.

    Level 1: businesses ``me`` scored at least ``min_score``; level 2: other users
    with such an edge to a level-1 business; candidates: their other businesses,
    outside level 1 and known. Ranked by distinct level-2 co-reviewers.
    """
    good = edges.filter(F.col("score") >= min_score).select("from_node", "to_node")
    level1 = good.filter(F.col("from_node") == me).select("to_node").distinct()
    level2 = (
        good.filter(F.col("from_node") != me)
        .join(level1, "to_node", "left_semi")
        .select("from_node")
        .distinct()
    )
    candidates = (
        good.join(level2, "from_node", "left_semi")
        .join(level1, "to_node", "left_anti")
        .groupBy(F.col("to_node").alias("business_id"))
        .agg(F.countDistinct("from_node").alias("co_reviewers"))
    )
    return (
        candidates.join(businesses.select("business_id", "name"), "business_id")
        .select("business_id", "name", "co_reviewers")
        .orderBy(F.col("co_reviewers").desc(), F.col("name").asc_nulls_last(), F.col("business_id"))
    )


def friend_edges(users: DataFrame, sep: str = ",") -> DataFrame:
    """``(source, level_1, target)``: one row per listed friend with its 0-based position.

    Lists that are null, empty or the text ``None`` give no rows; pieces are trimmed
    and empty ones dropped before positions are counted.
    """
    listed = users.filter(
        F.col("friends").isNotNull() & (F.col("friends") != "") & (F.col("friends") != "None")
    )
    return listed.select(
        F.col("user_id").alias("source"),
        F.posexplode(split_list("friends", sep)).alias("level_1", "target"),
    ).select("source", F.col("level_1").cast("int"), "target")


def business_lists(reviews: DataFrame) -> DataFrame:
    """Per reviewer, the business ids of their reviews in date order, repeats kept.

    ``collect_list`` merges partial lists per map task; the final sort happens on
    the gathered list of each user.
    """
    entry = F.when(
        F.col("business_id").isNotNull(), F.struct(F.col("date"), F.col("business_id"))
    )
    return (
        reviews.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list(entry)).alias("entries"))
        .select(
            "user_id",
            F.transform("entries", lambda e: e["business_id"]).alias("businesses"),
            F.size("entries").cast("long").alias("num"),
        )
    )
