"""Web-shop order jobs: spend per user with gender splits, two-level spend
rankings, and list transforms over each order's product lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.arrays import field_of, fold_product, fold_sum, money_sum, or_empty
from tidewater.operators import buckets
from tidewater.sources.tables import read_table


def _orders(spark, base):
    return read_table(spark, base, "shop_orders", ["order_id", "user", "customer_gender", "products"])


def order_spend() -> F.Column:
    """Exact sum of the product prices of one order (quantity ignored)."""
    return money_sum(field_of("products", "price"))


def user_order_spend(spark: SparkSession, base: str) -> DataFrame:
    """Top ten users by order count: orders, summed product price, orders per gender.

    Cells (user, gender) are aggregated once; user totals roll up from the cells,
    the top ten are cut from those totals, and the bounded list is joined back.
    """
    cells = (
        _orders(spark, base)
        .filter(F.col("user").isNotNull())
        .groupBy("user", "customer_gender")
        .agg(F.count("*").alias("gender_count"), F.sum(order_spend()).alias("spend"))
    )
    users = (
        cells.groupBy("user")
        .agg(F.sum("gender_count").alias("doc_count"), F.sum("spend").alias("price"))
        .orderBy(F.col("doc_count").desc(), F.col("user"))
        .limit(10)
    )
    return (
        users.join(cells.filter(F.col("customer_gender").isNotNull()), "user")
        .select("user", "doc_count", F.col("price").cast("double").alias("price"), "customer_gender", "gender_count")
        .orderBy(F.col("doc_count").desc(), F.col("user"), F.col("customer_gender"))
    )


_SPEND_SQL = """
o AS (SELECT order_id, "user", customer_gender,
             coalesce(list_sum(list_transform(products, lambda p: CAST(p.price AS DECIMAL(38,6)))), 0) AS spend
      FROM shop_orders WHERE "user" IS NOT NULL)
"""

USER_ORDER_SPEND_SQL = f"""
WITH {_SPEND_SQL},
u AS (SELECT "user", count(*) AS doc_count, sum(spend) AS price FROM o
      GROUP BY "user" ORDER BY doc_count DESC, "user" LIMIT 10)
SELECT u."user", u.doc_count, CAST(u.price AS DOUBLE) AS price, o.customer_gender,
       count(*) AS gender_count
FROM u JOIN o ON o."user" = u."user" WHERE o.customer_gender IS NOT NULL
GROUP BY u."user", u.doc_count, u.price, o.customer_gender
ORDER BY u.doc_count DESC, u."user", o.customer_gender
"""


def top_users_by_spend(spark: SparkSession, base: str) -> DataFrame:
    """Fifty users by summed product price, and within each up to fifty genders the same way."""
    out = buckets.nested_terms_by_metric(_orders(spark, base), "user", "customer_gender", order_spend(), 50, 50)
    return out.select(
        "user",
        F.col("outer_m").cast("double").alias("user_spend"),
        "customer_gender",
        F.col("m").cast("double").alias("gender_spend"),
    )


TOP_USERS_BY_SPEND_SQL = f"""
WITH {_SPEND_SQL},
u AS (SELECT "user", sum(spend) AS user_spend FROM o
      GROUP BY "user" ORDER BY user_spend DESC, "user" LIMIT 50),
g AS (SELECT "user", customer_gender, sum(spend) AS gender_spend,
             row_number() OVER (PARTITION BY "user" ORDER BY sum(spend) DESC, customer_gender) AS rn
      FROM o WHERE customer_gender IS NOT NULL GROUP BY "user", customer_gender)
SELECT u."user", CAST(u.user_spend AS DOUBLE) AS user_spend, g.customer_gender,
       CAST(g.gender_spend AS DOUBLE) AS gender_spend
FROM u JOIN g ON u."user" = g."user" WHERE g.rn <= 50
ORDER BY u.user_spend DESC, u."user", g.gender_spend DESC, g.customer_gender
"""


def order_line_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Per order, list transforms over product prices: doubled, filtered, zipped, flattened, folded.

    All transforms are higher-order SQL functions evaluated in the JVM, one row at a time,
    with no shuffle.
    """
    products = F.col("products")
    prices = or_empty(field_of(products, "price"), "double")
    return _orders(spark, base).select(
        "order_id",
        prices.alias("prices"),
        F.transform(prices, lambda x: x * 2).alias("doubled"),
        F.filter(prices, lambda x: x.isNotNull() & (x > 50)).alias("over_50"),
        or_empty(F.transform(products, lambda p: p["price"] * p["quantity"]), "double").alias("line_totals"),
        or_empty(
            F.flatten(F.transform(products, lambda p: F.array(p["price"], p["quantity"].cast("double")))), "double"
        ).alias("flat_pairs"),
        fold_sum(prices).alias("total"),
        fold_product(prices).alias("product"),
    )


_EMPTY = "CAST([] AS DOUBLE[])"
ORDER_LINE_ARRAYS_SQL = f"""
SELECT order_id,
  coalesce(list_transform(products, lambda p: p.price), {_EMPTY}) AS prices,
  coalesce(list_transform(products, lambda p: p.price * 2), {_EMPTY}) AS doubled,
  coalesce(list_filter(list_transform(products, lambda p: p.price), lambda x: x > 50), {_EMPTY}) AS over_50,
  coalesce(list_transform(products, lambda p: p.price * p.quantity), {_EMPTY}) AS line_totals,
  coalesce(flatten(list_transform(products, lambda p: [p.price, CAST(p.quantity AS DOUBLE)])), {_EMPTY}) AS flat_pairs,
  list_reduce(list_prepend(0.0, coalesce(list_transform(products, lambda p: coalesce(p.price, 0.0)), {_EMPTY})),
              lambda a, b: a + b) AS total,
  list_reduce(list_prepend(1.0, coalesce(list_transform(products, lambda p: coalesce(p.price, 1.0)), {_EMPTY})),
              lambda a, b: a * b) AS product
FROM shop_orders
"""
