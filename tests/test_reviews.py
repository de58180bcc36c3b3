import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, rows_of
from tidewater.operators import graph, reviews as rv
from tidewater.plans import reviews as plans

ORDERED = {
    "best_rated_businesses": plans.BEST_RATED_BUSINESSES_SQL,
    "negative_reviewers": plans.NEGATIVE_REVIEWERS_SQL,
    "top_cities": plans.TOP_CITIES_SQL,
    "most_reviewed_businesses": plans.MOST_REVIEWED_BUSINESSES_SQL,
    "prolific_reviewers": plans.PROLIFIC_REVIEWERS_SQL,
    "recommend_businesses": plans.RECOMMEND_BUSINESSES_SQL,
}
UNORDERED = {
    "reviews_below_global_average": plans.REVIEWS_BELOW_GLOBAL_AVERAGE_SQL,
    "average_of_user_averages": plans.AVERAGE_OF_USER_AVERAGES_SQL,
    "co_reviewers": plans.CO_REVIEWERS_SQL,
    "review_graph_edges": plans.REVIEW_GRAPH_EDGES_SQL,
    "undirected_review_edges": plans.UNDIRECTED_REVIEW_EDGES_SQL,
    "review_graph_bfs": plans.REVIEW_GRAPH_BFS_SQL,
    "friend_edges": plans.FRIEND_EDGES_SQL,
    "user_business_lists": plans.USER_BUSINESS_LISTS_SQL,
    "clean_review_tables": plans.CLEAN_REVIEW_TABLES_SQL,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_against_sql(spark, sf001, name):
    assert_matches(getattr(plans, name)(spark, sf001), sf001, ORDERED[name], ordered=True)


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_against_sql(spark, sf001, name):
    assert_matches(getattr(plans, name)(spark, sf001), sf001, UNORDERED[name])


@pytest.mark.parametrize("name", ["best_rated_businesses", "friend_edges", "review_graph_bfs", "clean_review_tables"])
def test_odd_tables(spark, odd, name):
    sql = {**ORDERED, **UNORDERED}[name]
    assert_matches(getattr(plans, name)(spark, odd), odd, sql, ordered=name in ORDERED)


def test_bfs_matches_queue_search(spark):
    # small made-up graph with a cycle, a self-loop and an unreachable part
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("d", "e"), ("x", "y")]
    edges = spark.createDataFrame(pairs, "from_node string, to_node string").withColumn("score", F.lit(1))
    adj = graph.undirected_edges(edges)
    origins = spark.createDataFrame([("a",)], "node string")
    got = dict(rows_of(graph.bfs(adj, origins, 3)))
    assert got == {"a": 0, "b": 1, "c": 1, "d": 2, "e": 3}
    iso = spark.createDataFrame([("z",)], "node string")
    assert dict(rows_of(graph.bfs(adj, iso, 3))) == {"z": 0}
    assert dict(rows_of(graph.bfs(adj, origins, 0))) == {"a": 0}


def test_friend_edges_trims_and_drops_empty(spark):
    # made-up friend lists
    users = spark.createDataFrame(
        [("u1", " a ,b,,c "), ("u2", "None"), ("u3", None), ("u4", ""), ("u5", "a, a")],
        "user_id string, friends string",
    )
    got = sorted(rows_of(graph.friend_edges(users)))
    assert got == [("u1", 0, "a"), ("u1", 1, "b"), ("u1", 2, "c"), ("u5", 0, "a"), ("u5", 1, "a")]


def test_best_average_rounds_half_up_and_keeps_null_names(spark):
    reviews = spark.createDataFrame(
        [("r1", "b1", 3), ("r2", "b1", 4), ("r3", "b2", None), ("r4", "bx", 5), (None, "b1", 5)],
        "review_id string, business_id string, stars int",
    )
    businesses = spark.createDataFrame([("b1", "Cafe"), ("b2", None)], "business_id string, name string")
    got = rows_of(rv.best_average(reviews, businesses))
    assert got == [("Cafe", 4.0, 2), (None, None, 1)]
