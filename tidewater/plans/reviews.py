"""Review-site jobs: ratings, reviewer averages, cities, the review graph and
its traversal, friend lists and the sentinel clean-up of the exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import SENTINELS, sentinels_to_null
from tidewater.operators import graph, reviews as rv
from tidewater.operators.influence import influence
from tidewater.runtime import run_dir
from tidewater.sources.tables import read_table, table_path

log = logging.getLogger("tidewater.reviews")

# The reviewer whose neighbourhood the graph jobs explore.
FOCUS_USER = "8jYWKrDuspCZBfZIgI-K8I"


def _reviews(spark, base, cols=("review_id", "user_id", "business_id", "stars")):
    return read_table(spark, base, "reviews", list(cols))


def best_rated_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Average rating (4 decimals) and review count per business name, best first."""
    return rv.best_average(_reviews(spark, base), read_table(spark, base, "businesses"))


BEST_RATED_BUSINESSES_SQL = """
SELECT b.name, round(avg(r.stars), 4) AS avg_rating, count(r.review_id) AS count
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
GROUP BY b.name
ORDER BY avg_rating DESC NULLS LAST, b.name ASC NULLS LAST
"""


def reviews_below_global_average(spark: SparkSession, base: str) -> DataFrame:
    """Reviews under the rounded global mean rating, with reviewer names, lowest first."""
    return rv.below_global_average(_reviews(spark, base), read_table(spark, base, "reviewers"))


REVIEWS_BELOW_GLOBAL_AVERAGE_SQL = """
WITH g AS (SELECT round(avg(stars)) AS g FROM reviews)
SELECT r.review_id, r.user_id, u.name, r.stars
FROM reviews r JOIN reviewers u ON r.user_id = u.user_id CROSS JOIN g
WHERE r.stars < g.g AND u.name IS NOT NULL AND u.name NOT IN ('None', 'Na')
ORDER BY r.stars, r.review_id
"""

_PER_USER_SQL = """
pu AS (SELECT user_id, avg(stars) AS a FROM reviews
       WHERE user_id IS NOT NULL AND stars IS NOT NULL GROUP BY user_id)
"""


def negative_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Reviewers whose mean rating is under the mean of all reviewers' means."""
    return rv.negative_users(_reviews(spark, base), read_table(spark, base, "reviewers"))


NEGATIVE_REVIEWERS_SQL = f"""
WITH {_PER_USER_SQL}, m AS (SELECT avg(a) AS m FROM pu)
SELECT pu.user_id, u.name, round(pu.a, 4) AS avg_rating
FROM pu JOIN reviewers u ON pu.user_id = u.user_id CROSS JOIN m
WHERE pu.a < m.m AND u.name IS NOT NULL AND u.name NOT IN ('None', 'Na')
ORDER BY avg_rating, u.name, pu.user_id
"""


def average_of_user_averages(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean of per-reviewer means next to the plain mean of all ratings."""
    return rv.average_of_averages(_reviews(spark, base))


AVERAGE_OF_USER_AVERAGES_SQL = f"""
WITH {_PER_USER_SQL}
SELECT (SELECT count(*) FROM pu) AS users, (SELECT avg(a) FROM pu) AS mean_of_means,
       (SELECT avg(stars) FROM reviews) AS global_mean
"""


def co_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct other reviewers of any business the focus reviewer reviewed."""
    return rv.co_purchasers(
        _reviews(spark, base),
        read_table(spark, base, "businesses"),
        read_table(spark, base, "reviewers"),
        FOCUS_USER,
    )


CO_REVIEWERS_SQL = f"""
WITH b AS (SELECT DISTINCT r.business_id FROM reviews r
           JOIN businesses x ON r.business_id = x.business_id
           WHERE r.user_id = '{FOCUS_USER}')
SELECT u.user_id, u.name FROM reviewers u
WHERE u.user_id <> '{FOCUS_USER}'
  AND u.user_id IN (SELECT r.user_id FROM reviews r
                    WHERE r.user_id IS NOT NULL
                      AND r.business_id IN (SELECT business_id FROM b))
"""


def top_cities(spark: SparkSession, base: str) -> DataFrame:
    """The ten cities with the most businesses."""
    return rv.top_cities(read_table(spark, base, "businesses", ["business_id", "city"]))


TOP_CITIES_SQL = """
SELECT city AS name, count(*) AS num_restaurants FROM businesses
WHERE city IS NOT NULL AND city NOT IN ('None', 'Na')
GROUP BY city ORDER BY num_restaurants DESC, name LIMIT 10
"""

_EDGES_SQL = """
e AS (SELECT user_id AS from_node, business_id AS to_node, stars AS score FROM reviews
      WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
"""


def review_graph_edges(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer-to-business edges with the review score, registered as view ``review_graph``."""
    edges = graph.review_graph(_reviews(spark, base))
    edges.createOrReplaceTempView("review_graph")
    log.info("review_graph edges: %d", spark.table("review_graph").count())
    return edges


REVIEW_GRAPH_EDGES_SQL = f"WITH {_EDGES_SQL} SELECT * FROM e"


def most_reviewed_businesses(spark: SparkSession, base: str) -> DataFrame:
    """In-degree and mean score of each known business, most reviewed first."""
    edges = graph.review_graph(_reviews(spark, base))
    return graph.most_reviewed(edges, read_table(spark, base, "businesses"))


MOST_REVIEWED_BUSINESSES_SQL = f"""
WITH {_EDGES_SQL}
SELECT e.to_node AS business_id, b.name, count(*) AS num_reviews,
       round(avg(e.score), 4) AS avg_score
FROM e JOIN businesses b ON e.to_node = b.business_id
GROUP BY e.to_node, b.name ORDER BY num_reviews DESC, business_id
"""


def prolific_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Scored out-degree of each known reviewer, most prolific first."""
    edges = graph.review_graph(_reviews(spark, base))
    return graph.prolific_reviewers(edges, read_table(spark, base, "reviewers"))


PROLIFIC_REVIEWERS_SQL = f"""
WITH {_EDGES_SQL}
SELECT e.from_node AS user_id, u.name, count(e.score) AS num_reviews
FROM e JOIN reviewers u ON e.from_node = u.user_id
GROUP BY e.from_node, u.name ORDER BY num_reviews DESC, user_id
"""


def undirected_review_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every reviewer-business connection in both directions, each ordered pair once."""
    return graph.undirected_edges(graph.review_graph(_reviews(spark, base)))


UNDIRECTED_REVIEW_EDGES_SQL = f"""
WITH {_EDGES_SQL}
SELECT from_node AS node, to_node AS neighbor FROM e
UNION SELECT to_node AS node, from_node AS neighbor FROM e
"""


def review_graph_bfs(spark: SparkSession, base: str) -> DataFrame:
    """Fewest undirected hops (at most three) from the focus reviewer."""
    adjacency = graph.undirected_edges(graph.review_graph(_reviews(spark, base)))
    origins = spark.range(1).select(F.lit(FOCUS_USER).alias("node"))
    return graph.bfs(adjacency, origins, max_depth=3)


REVIEW_GRAPH_BFS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
u AS (SELECT from_node AS a, to_node AS b FROM e UNION SELECT to_node, from_node FROM e),
walk(node, d) AS (
  SELECT '{FOCUS_USER}', 0
  UNION SELECT u.b, w.d + 1 FROM walk w JOIN u ON u.a = w.node WHERE w.d < 3)
SELECT node, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY node
"""


def recommend_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Businesses popular with people who reviewed what the focus reviewer reviewed."""
    edges = graph.review_graph(_reviews(spark, base))
    return graph.recommend(edges, read_table(spark, base, "businesses"), FOCUS_USER, 3)


RECOMMEND_BUSINESSES_SQL = f"""
WITH {_EDGES_SQL},
g AS (SELECT from_node AS f, to_node AS t FROM e WHERE score >= 3),
l1 AS (SELECT DISTINCT t FROM g WHERE f = '{FOCUS_USER}'),
l2 AS (SELECT DISTINCT f FROM g WHERE t IN (SELECT t FROM l1) AND f <> '{FOCUS_USER}')
SELECT g.t AS business_id, b.name, count(DISTINCT g.f) AS co_reviewers
FROM g JOIN businesses b ON g.t = b.business_id
WHERE g.f IN (SELECT f FROM l2) AND g.t NOT IN (SELECT t FROM l1)
GROUP BY g.t, b.name ORDER BY co_reviewers DESC, b.name NULLS LAST, business_id
"""


def friend_edges(spark: SparkSession, base: str) -> DataFrame:
    """One edge row per listed friend, with its position in the reviewer's list."""
    return graph.friend_edges(read_table(spark, base, "reviewers", ["user_id", "friends"]))


FRIEND_EDGES_SQL = r"""
WITH s AS (
  SELECT user_id,
         list_filter(list_transform(string_split(friends, ','),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                     lambda x: x <> '') AS l
  FROM reviewers WHERE friends IS NOT NULL AND friends <> '' AND friends <> 'None')
SELECT s.user_id AS source, CAST(i - 1 AS INTEGER) AS level_1, s.l[i] AS target
FROM s, LATERAL (SELECT unnest(range(1, len(s.l) + 1)) AS i) AS p
"""


def reviewer_influence(spark: SparkSession, base: str) -> DataFrame:
    """Everyone in the friend graph by influence, where an influential friend counts for more."""
    friends = graph.friend_edges(read_table(spark, base, "reviewers", ["user_id", "friends"])).where("source != target")
    edges = graph.undirected_edges(friends.toDF("from_node", "level", "to_node"))
    return influence(edges).orderBy(F.col("influence").desc(), "node")


def user_business_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer, the businesses they reviewed in date order, repeats kept."""
    return graph.business_lists(read_table(spark, base, "reviews", ["user_id", "business_id", "date"]))


USER_BUSINESS_LISTS_SQL = """
SELECT user_id,
       coalesce(list(business_id ORDER BY date, business_id)
                FILTER (WHERE business_id IS NOT NULL), CAST([] AS VARCHAR[])) AS businesses,
       count(business_id) AS num
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Declared schemas of the three review-site exports, so no inference pass runs.
REVIEWERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("member_since", T.StringType()),
        T.StructField("friends", T.StringType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("elite", T.StringType()),
        T.StructField("average_stars", T.DoubleType()),
    ]
    + [
        T.StructField(f"compliment_{k}", T.LongType())
        for k in ("hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos")
    ]
)
BUSINESSES_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("business_id", "name", "address", "city", "state", "postal_code")]
    + [T.StructField(n, T.DoubleType()) for n in ("latitude", "longitude", "stars")]
    + [
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
    ]
)
REVIEWS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("review_id", "user_id", "business_id")]
    + [T.StructField(n, T.IntegerType()) for n in ("stars", "useful", "funny", "cool")]
    + [T.StructField("text", T.StringType()), T.StructField("date", T.TimestampNTZType())]
)
EXPORT_SCHEMAS = {"reviewers": REVIEWERS_SCHEMA, "businesses": BUSINESSES_SCHEMA, "reviews": REVIEWS_SCHEMA}


def sentinel_count(df: DataFrame) -> DataFrame:
    """One row: how many string cells still hold a sentinel text."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    hits = [F.count_if(F.col(c).isin(*SENTINELS)) for c in strings]
    total = hits[0] if len(hits) == 1 else sum(hits[1:], hits[0])
    return df.agg(total.alias("sentinels"))


def clean_review_tables(spark: SparkSession, base: str) -> DataFrame:
    """Turn the sentinel texts ``None``/``Na`` into nulls in every export, keeping all rows.

    Each export is read with its declared schema, cleaned in one projection, written
    to a fresh folder and registered as ``clean_<name>``; the job then checks that no
    string cell still holds a sentinel. Returns the cleaned reviewers table.
    """
    out = run_dir(spark, "clean_review_tables")
    for name, schema in EXPORT_SCHEMAS.items():
        raw = spark.read.schema(schema).parquet(table_path(base, name))
        sentinels_to_null(raw).write.mode("overwrite").parquet(f"{out}/{name}")
        cleaned = spark.read.parquet(f"{out}/{name}")
        cleaned.createOrReplaceTempView(f"clean_{name}")
        left = sentinel_count(cleaned).first()["sentinels"]
        if left:
            raise AssertionError(f"{name}: {left} sentinel values left after cleaning")
    return spark.table("clean_reviewers")


def _clean_sql(cols):
    return ", ".join(
        f"CASE WHEN {c} IN ('None', 'Na') THEN NULL ELSE {c} END AS {c}" if t == "s" else c
        for c, t in cols
    )


CLEAN_REVIEW_TABLES_SQL = "SELECT " + _clean_sql(
    [(f.name, "s" if isinstance(f.dataType, T.StringType) else "n") for f in REVIEWERS_SCHEMA.fields]
) + " FROM reviewers"


def load_reviews(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the review export into a clean fact table with one current version per review.

    A review is refused as ``ambiguous`` if different rows share its latest date, as
    ``missing`` without a reviewer or business, and as ``unknown`` if either is not in
    its table. Writes ``versions`` below ``out`` (a fresh folder by default), where each
    verdict is a partition, and ``refused``, all exported rows of refused reviews with
    the reason. Returns the loaded reviews.
    """
    out = out or run_dir(spark, "load_reviews")
    columns = [f.name for f in REVIEWS_SCHEMA.fields]
    export = read_table(spark, base, "reviews", columns)
    real = {c: F.when(~F.col(c).isin(*SENTINELS), F.col(c)) for c in ("user_id", "business_id", "text")}
    current = rv.current_versions(export.withColumns(real), "review_id", "date").select("current.*", "ambiguous")
    for table, key in (("reviewers", "user_id"), ("businesses", "business_id")):
        known = read_table(spark, base, table, [key]).distinct().withColumn(f"{key}_known", F.lit(True))
        current = current.join(known, key, "left")
    verdict = (
        F.when(F.col("ambiguous"), "ambiguous")
        .when(F.col("user_id").isNull() | F.col("business_id").isNull(), "missing")
        .when(F.col("user_id_known").isNull() | F.col("business_id_known").isNull(), "unknown")
        .otherwise("loaded")
    )
    versions = current.select(*columns, verdict.alias("verdict"))
    versions.write.partitionBy("verdict").parquet(f"{out}/versions")
    stored = spark.read.schema(versions.schema).parquet(f"{out}/versions")
    refused = stored.where("verdict != 'loaded'").select("review_id", F.col("verdict").alias("reason"))
    export.join(refused, "review_id").write.parquet(f"{out}/refused")
    for reason, n in refused.groupBy("reason").count().collect():
        log.info("reviews refused as %s: %d", reason, n)
    return stored.where("verdict = 'loaded'").select(*columns)


LOAD_REVIEWS_SQL = """
WITH r AS (
  SELECT DISTINCT review_id, CASE WHEN user_id NOT IN ('None', 'Na') THEN user_id END AS user_id,
         CASE WHEN business_id NOT IN ('None', 'Na') THEN business_id END AS business_id, stars, useful, funny, cool,
         CASE WHEN text NOT IN ('None', 'Na') THEN text END AS text, date
  FROM reviews),
latest AS (SELECT *, count(*) OVER (PARTITION BY review_id) AS n
           FROM (SELECT *, rank() OVER (PARTITION BY review_id ORDER BY date DESC) AS k FROM r) WHERE k = 1)
SELECT * EXCLUDE (k, n) FROM latest
WHERE n = 1 AND user_id IN (SELECT user_id FROM reviewers) AND business_id IN (SELECT business_id FROM businesses)
"""
