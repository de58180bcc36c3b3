"""Influence in the friend graph against a dense solution."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators.influence import influence
from tidewater.plans import reviews


def dense(edges, damping=0.85):
    names = sorted({a for a, _ in edges})
    at = {name: i for i, name in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for a, b in edges:
        links[at[b], at[a]] = 1
    exact = np.linalg.solve(np.eye(len(names)) - damping * links / links.sum(axis=0), np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, exact, strict=True))


def both_ways(pairs):
    pairs = list(pairs)
    return {(a, b) for a, b in pairs if a != b} | {(b, a) for a, b in pairs if a != b}


def test_matches_a_dense_solution(spark):
    rng = random.Random(2)
    hub = [("hub", f"n{i}") for i in range(150)]
    chain = [(f"c{i}", f"c{i + 1}") for i in range(60)]  # slow to settle, with an island beside it
    others = [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(200)]
    edges = both_ways(hub + chain + others + [("c0", "hub"), ("x", "y")])
    got = influence(spark.createDataFrame(sorted(edges), "node string, neighbor string")).collect()
    exact = dense(edges)
    assert len(got) == len(exact) and abs(sum(r.influence for r in got) - 1) < 1e-3
    assert max(abs(r.influence / exact[r.node] - 1) for r in got) < 1e-3
    assert {r.node: r.degree for r in got}["hub"] == 151
    assert influence(spark.createDataFrame([], "node string, neighbor string")).count() == 0


def test_friend_lists(spark, sf0001):
    lists = spark.read.parquet(f"{sf0001}/reviewers.parquet").where("friends != 'None'").select("user_id", "friends").collect()
    exact = dense(both_ways((r.user_id, f.strip()) for r in lists for f in r.friends.split(",") if f.strip()))
    got = reviews.reviewer_influence(spark, sf0001)
    assert got.columns == ["node", "degree", "influence"]
    rows = got.collect()
    assert {r.node for r in rows} == set(exact)
    assert max(abs(r.influence / exact[r.node] - 1) for r in rows) < 1e-3
    assert [r.influence for r in rows] == sorted((r.influence for r in rows), reverse=True)
    assert got.where(F.col("degree") < 1).count() == 0
