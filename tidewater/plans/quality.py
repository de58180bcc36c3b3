"""Data-quality jobs: repeated keys and lines, review expectations, the
config-driven review validation, and passenger null and shape profiles."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import SENTINELS
from tidewater.operators import catalog, graph, quality
from tidewater.runtime import run_dir
from tidewater.sources.files import CSV_AS_IS, SourceSpec, load_source
from tidewater.sources.tables import read_table, table_path

log = logging.getLogger("tidewater.quality")


def duplicate_review_keys(spark: SparkSession, base: str) -> DataFrame:
    """Review ids seen more than once (re-exports and edits alike), with how often."""
    return quality.repeated_groups(read_table(spark, base, "reviews", ["review_id"]))


DUPLICATE_REVIEW_KEYS_SQL = """
SELECT review_id, count(*) AS count FROM reviews GROUP BY review_id HAVING count(*) > 1
"""


def duplicate_landed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines that arrived more than once identically (same file, number, text and time)."""
    return quality.repeated_groups(read_table(spark, base, "landed_lines", ["file_path", "line_no", "line", "landed_at"]))


DUPLICATE_LANDED_LINES_SQL = """
SELECT file_path, line_no, line, landed_at, count(*) AS count
FROM landed_lines GROUP BY file_path, line_no, line, landed_at HAVING count(*) > 1
"""


def review_expectations(spark: SparkSession, base: str) -> DataFrame:
    """Key type, non-empty table, star range, sentinel-free business ids and present users."""
    reviews = read_table(spark, base, "reviews")
    key_is_string = isinstance(reviews.schema["review_id"].dataType, T.StringType)
    stars = F.col("stars")
    return quality.row_rules(
        reviews.select("stars", "business_id", "user_id"),
        {
            "stars_in_range": stars.isNotNull() & ((stars < 1) | (stars > 5)),
            "no_sentinel_business": F.col("business_id").isin(*SENTINELS),
            "no_null_user": F.col("user_id").isNull(),
        },
        {"review_id_is_string": key_is_string},
    )


REVIEW_EXPECTATIONS_SQL = """
WITH r AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE stars IS NOT NULL AND (stars < 1 OR stars > 5)) AS bad_stars,
         count(*) FILTER (WHERE business_id IN ('None', 'Na')) AS sentinel_business,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user
  FROM reviews),
t AS (
  SELECT 'review_id_is_string' AS rule,
         CAST(CASE WHEN (SELECT column_type FROM (DESCRIBE reviews) WHERE column_name = 'review_id') = 'VARCHAR'
                   THEN 0 ELSE 1 END AS BIGINT) AS failing
  UNION ALL SELECT 'has_rows', CAST(CASE WHEN n > 0 THEN 0 ELSE 1 END AS BIGINT) FROM r
  UNION ALL SELECT 'stars_in_range', bad_stars FROM r
  UNION ALL SELECT 'no_sentinel_business', sentinel_business FROM r
  UNION ALL SELECT 'no_null_user', null_user FROM r)
SELECT rule, failing, failing = 0 AS passed FROM t
"""


def run_validation(spark: SparkSession, config: dict) -> DataFrame:
    """Config-driven checks over one source; one verdict row per check.

    ``config``: ``source`` (a :class:`SourceSpec` mapping: catalog query, file or
    JDBC table), ``checks`` (each ``{"name", "type": "null" | "duplicate",
    "columns"?: [...], "mode"?: "any" | "all"}``; a duplicate check without
    columns groups whole rows) and ``output`` (folder for offender files).

    A failed check never raises. Each failed duplicate check writes its
    offending groups (the grouping columns plus ``count``) as headerless CSV to
    ``output/<check name>``; a passing check writes nothing.
    """
    df = load_source(spark, SourceSpec.from_config(config["source"]))
    out = config["output"].rstrip("/")
    verdicts = []
    for check in config["checks"]:
        name, kind = check["name"], check["type"]
        if kind == "null":
            counts = quality.null_verdicts(quality.column_null_counts(df), check.get("mode", "any"))
            offenders = counts.filter(~F.col("passed")).count()
        elif kind == "duplicate":
            groups = quality.repeated_groups(df, check.get("columns")).persist(StorageLevel.MEMORY_AND_DISK)
            offenders = groups.count()
            if offenders:
                groups.write.mode("overwrite").options(header=False, **CSV_AS_IS).csv(f"{out}/{name}")
            groups.unpersist()
        else:
            raise ValueError(f"unknown check type {kind!r}")
        verdict = "passed" if offenders == 0 else "FAILED"
        log.warning("check %s %s: %d offenders", name, verdict, offenders)
        verdicts.append((name, int(offenders), offenders == 0))
    return spark.createDataFrame(verdicts, "check string, offenders bigint, passed boolean")


def validate_references(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Which references between the review and catalogue tables lead nowhere; missing values are written to ``out``."""

    def column(table: str, name: str) -> DataFrame:
        return read_table(spark, base, table, [name])

    users, categories = column("reviewers", "user_id"), column("categories", "categoryId")
    feed = read_table(spark, base, "catalog_docs", ["products"]).select(F.explode("products").alias("p"))
    checks = {
        "review_user": (column("reviews", "user_id"), users),
        "review_business": (column("reviews", "business_id"), column("businesses", "business_id")),
        "friend": (graph.friend_edges(read_table(spark, base, "reviewers", ["user_id", "friends"])).select("target"), users),
        "category_parent": (column("categories", "parentId").where("parentId != 0"), categories),
        "product_category": (feed.select(F.explode("p.categories.id")), categories.select(F.col("categoryId").cast("string"))),
        "price_sku": (column("prices", "sku"), feed.select("p.sku")),
    }
    return quality.check_references(spark, checks, out or f"{run_dir(spark, 'validate_references')}/missing")


VALIDATE_REFERENCES_SQL = """
WITH friends AS (SELECT trim(unnest(string_split(friends, ','))) AS target FROM reviewers WHERE friends <> 'None'),
products AS (SELECT unnest(products) AS p FROM catalog_docs),
placed AS (SELECT unnest(p.categories) AS c FROM products),
v AS (
  SELECT 'review_user' AS "check", user_id AS value, user_id IN (SELECT user_id FROM reviewers) AS found FROM reviews
  UNION ALL SELECT 'review_business', business_id, business_id IN (SELECT business_id FROM businesses) FROM reviews
  UNION ALL SELECT 'friend', target, target IN (SELECT user_id FROM reviewers) FROM friends WHERE target <> ''
  UNION ALL SELECT 'category_parent', CAST(parentId AS VARCHAR), parentId IN (SELECT categoryId FROM categories)
    FROM categories WHERE parentId <> 0
  UNION ALL SELECT 'product_category', c.id, c.id IN (SELECT CAST(categoryId AS VARCHAR) FROM categories) FROM placed
  UNION ALL SELECT 'price_sku', sku, sku IN (SELECT p.sku FROM products WHERE p.sku IS NOT NULL) FROM prices),
names AS (SELECT unnest(['review_user', 'review_business', 'friend', 'category_parent', 'product_category', 'price_sku']) AS "check")
SELECT "check", count(value) AS checked, count(value) FILTER (WHERE NOT found) AS dangling,
       count(DISTINCT value) FILTER (WHERE NOT found) AS missing_values, count(value) FILTER (WHERE NOT found) = 0 AS passed
FROM names LEFT JOIN v USING ("check") GROUP BY ALL
"""


def review_validation_config(base: str, output: str) -> dict:
    """The review export's validation: nulls anywhere, repeated review ids, repeated rows."""
    return {
        "source": {"path": table_path(base, "reviews"), "format": "parquet"},
        "checks": [
            {"name": "null_check", "type": "null", "mode": "any"},
            {"name": "key_duplicate_check", "type": "duplicate", "columns": ["review_id"]},
            {"name": "row_duplicate_check", "type": "duplicate"},
        ],
        "output": output,
    }


def validate_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Null, key-duplicate and row-duplicate checks on the review export, offenders written."""
    return run_validation(spark, review_validation_config(base, run_dir(spark, "validate_reviews")))


_REVIEW_COLS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
VALIDATE_REVIEWS_SQL = f"""
WITH n AS (SELECT {' + '.join(f'(CASE WHEN count(*) > count("{c}") THEN 1 ELSE 0 END)' for c in _REVIEW_COLS)}
           AS offenders FROM reviews),
k AS (SELECT count(*) AS offenders FROM (SELECT review_id FROM reviews GROUP BY review_id HAVING count(*) > 1)),
w AS (SELECT count(*) AS offenders FROM (SELECT 1 FROM reviews GROUP BY {', '.join(f'"{c}"' for c in _REVIEW_COLS)}
                                         HAVING count(*) > 1))
SELECT 'null_check' AS "check", CAST(offenders AS BIGINT) AS offenders, offenders = 0 AS passed FROM n
UNION ALL SELECT 'key_duplicate_check', offenders, offenders = 0 FROM k
UNION ALL SELECT 'row_duplicate_check', offenders, offenders = 0 FROM w
"""


def null_profile(spark: SparkSession, base: str, mode: str = "any") -> DataFrame:
    """Per passenger column: rows, nulls and the null-check verdict (mode 'any' or 'all')."""
    return quality.null_verdicts(quality.column_null_counts(read_table(spark, base, "passengers")), mode)


_PASSENGER_COLS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
                   "Cabin", "Embarked", "dataset"]
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count(\"{c}\") AS nulls, "
    f"count(*) = count(\"{c}\") AS passed, {i} AS pos FROM passengers"
    for i, c in enumerate(_PASSENGER_COLS)
)
NULL_PROFILE_SQL = f"SELECT column_name, rows, nulls, passed FROM ({NULL_PROFILE_SQL}) ORDER BY pos"


def profile_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Shape of the passenger table and, per column, its type and non-null count."""
    return quality.column_profile(read_table(spark, base, "passengers"))


PROFILE_PASSENGERS_SQL = """
WITH d AS (SELECT column_name, lower(column_type) AS t, row_number() OVER () AS pos FROM (DESCRIBE passengers)),
s AS (SELECT unnest(map_keys(c)) AS column_name, unnest(map_values(c)) AS non_null, n FROM (
  SELECT map([{names}], [{counts}]) AS c, count(*) AS n FROM passengers))
SELECT d.column_name,
       CASE d.t WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' ELSE d.t END AS data_type,
       s.non_null, s.n AS rows, CAST((SELECT count(*) FROM d) AS INTEGER) AS columns
FROM d JOIN s USING (column_name) ORDER BY d.pos
""".format(
    names=", ".join(f"'{c}'" for c in _PASSENGER_COLS),
    counts=", ".join(f'count("{c}")' for c in _PASSENGER_COLS),
)
