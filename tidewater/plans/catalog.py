"""Catalogue ETL jobs: category levels, products placed in them, their prices,
attributes and feed dates, each load inserting by ``_id`` into a keyed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import iso_date_text, parse_first_format
from tidewater.operators import catalog
from tidewater.runtime import run_dir
from tidewater.sources import keyed
from tidewater.sources.files import scan_feed_json, stream_feed_json
from tidewater.sources.tables import read_table

log = logging.getLogger("tidewater.catalog")

CATEGORY_COLUMNS = ["_id", "categoryId", "parentId", "name", "level"]
PRODUCT_COLUMNS = ["_id", "sku", "categoryId", "timestamp"]
PRICE_COLUMNS = ["_id", "sku", "quantity", "listType", "originId", "price", "effective_from"]
RECORD_COLUMNS = ["sku", "type", "name", "file_name", "feed_ts", "categories", "attributes"]
ASSIGNMENT_COLUMNS = ["_id", "sku", "type", "assignmentId", "timestamp"]


def _docs(spark, base):
    return read_table(spark, base, "catalog_docs")


def load_categories(spark, path, categories):
    catalog.load_category_levels(spark, path, categories)
    return spark.read.parquet(path).select(*CATEGORY_COLUMNS)


def load_products(spark, path, docs, stored_categories):
    keyed.insert_into(spark, path, catalog.products_in_categories(docs, stored_categories), "_id", ["categoryId"])
    return spark.read.parquet(path).select(*PRODUCT_COLUMNS)


def load_prices(spark, path, prices, stored_products):
    keyed.insert_into(spark, path, catalog.prices_for_products(prices, stored_products), "_id", ["effective_from"])
    return spark.read.parquet(path).select(*PRICE_COLUMNS)


def category_levels(spark: SparkSession, base: str) -> DataFrame:
    """Top four category levels under root 0, inserted level by level into a keyed table."""
    path = f"{run_dir(spark, 'category_levels')}/category"
    return load_categories(spark, path, read_table(spark, base, "categories"))


def products_in_categories(spark: SparkSession, base: str) -> DataFrame:
    """Feed product-category pairs whose category is among the top four levels."""
    out = run_dir(spark, "products_in_categories")
    levels = catalog.category_levels(read_table(spark, base, "categories"))
    return load_products(spark, f"{out}/product", _docs(spark, base), levels)


def prices_for_products(spark: SparkSession, base: str) -> DataFrame:
    """Price lines of the skus placed in the top four category levels, by composite key."""
    out = run_dir(spark, "prices_for_products")
    levels = catalog.category_levels(read_table(spark, base, "categories"))
    products = catalog.products_in_categories(_docs(spark, base), levels)
    return load_prices(spark, f"{out}/price", read_table(spark, base, "prices"), products)


def load_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Loads categories, then products, then prices into three keyed tables.

    Each step filters on the table stored by the step before, so earlier loads into
    the same folder count too; keys already stored are skipped, which makes a
    repeated load a no-op. Returns ``(table, rows)`` per keyed table.
    """
    out = out or run_dir(spark, "load_catalog")
    cats = load_categories(spark, f"{out}/category", read_table(spark, base, "categories"))
    prods = load_products(spark, f"{out}/product", _docs(spark, base), cats)
    prices = load_prices(spark, f"{out}/price", read_table(spark, base, "prices"), prods)
    counts = [
        df.agg(F.lit(name).alias("table"), F.countDistinct("_id").alias("rows"))
        for name, df in (("category", cats), ("product", prods), ("price", prices))
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def product_attributes(spark: SparkSession, base: str) -> DataFrame:
    """One row per file, sku, attribute key and value, with the attribute's position."""
    return catalog.attributes(_docs(spark, base))


def normalize_feed_dates(spark: SparkSession, base: str) -> DataFrame:
    """The feed files' mixed-layout timestamp text as one timestamp and an ISO date text."""
    ts = parse_first_format("timestamp")
    return (
        read_table(spark, base, "catalog_docs", ["file_name", "timestamp"])
        .select("file_name", F.col("timestamp").alias("raw"), ts.alias("feed_ts"))
        .withColumn("feed_date", iso_date_text("feed_ts"))
    )


def category_product_counts(spark: SparkSession, base: str) -> DataFrame:
    """Products placed directly in each category, and in it or anywhere below it."""
    return catalog.category_product_counts(read_table(spark, base, "categories"), _docs(spark, base))


def load_product_assignments(spark: SparkSession, feed: str, out: str | None = None) -> DataFrame:
    """Keyed product-category assignment rows from the feed files at ``feed``; the first file per key wins, later ones conflict."""
    path = f"{out or run_dir(spark, 'load_product_assignments')}/assignments"
    docs = scan_feed_json(spark, feed)
    conflicts = keyed.insert_into(spark, path, catalog.product_assignments(docs), "_id", ["file_name"])
    log.info("conflicting assignment keys: %d", conflicts.select("_id").distinct().count())
    return spark.read.parquet(path).select(*ASSIGNMENT_COLUMNS)


def current_products(spark: SparkSession, feed: str, out: str | None = None) -> DataFrame:
    """The current record of every product, from the latest feed file that lists it.

    Follows the files at ``feed`` as a stream. Run again with the same ``out``, it reads
    only files that have arrived since. A file that arrives late or twice does no harm.
    """
    out = out or run_dir(spark, "current_products")
    path, order = f"{out}/product", ["feed_ts", "file_name", "position"]

    def update(batch: DataFrame, batch_id: int) -> None:
        keyed.update_newest(spark, path, catalog.product_records(batch), "sku", order)
        log.info("feed batch %d loaded", batch_id)

    writer = stream_feed_json(spark, feed).writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()
    return keyed.read_newest(spark, path, "sku", order).select(*RECORD_COLUMNS)


_LEVELS_CTE = """
lv(categoryId, parentId, name, level) AS (
  SELECT categoryId, parentId, name, 1 FROM categories WHERE parentId = 0
  UNION ALL
  SELECT c.categoryId, c.parentId, c.name, lv.level + 1
  FROM categories c JOIN lv ON c.parentId = lv.categoryId WHERE lv.level < 4),
cat AS (
  SELECT _id, categoryId, parentId, name, CAST(level AS INTEGER) AS level FROM (
    SELECT concat_ws('_', parentId, categoryId) AS _id, categoryId, parentId, name, level,
           row_number() OVER (PARTITION BY concat_ws('_', parentId, categoryId)
                              ORDER BY level, name NULLS FIRST) AS rn
    FROM lv) WHERE rn = 1)
"""
_PLACEMENTS_CTE = """
fp AS (SELECT file_name, "timestamp", unnest(products) AS p FROM catalog_docs),
fc AS (SELECT file_name, "timestamp", p.sku AS sku, unnest(p.categories) AS c FROM fp)
"""
_PRODUCTS_CTE = """
pic AS (
  SELECT _id, sku, categoryId, "timestamp" FROM (
    SELECT concat_ws('_', sku, c.id) AS _id, sku, c.id AS categoryId, "timestamp",
           row_number() OVER (PARTITION BY concat_ws('_', sku, c.id) ORDER BY file_name) AS rn
    FROM fc WHERE c.id IN (SELECT CAST(categoryId AS VARCHAR) FROM cat)) WHERE rn = 1)
"""
_PRICES_CTE = """
prc AS (
  SELECT _id, sku, quantity, listType, originId, price, effective_from FROM (
    SELECT concat_ws('_', sku, quantity, listType, originId) AS _id, *,
           row_number() OVER (PARTITION BY concat_ws('_', sku, quantity, listType, originId)
                              ORDER BY effective_from DESC, price DESC) AS rn
    FROM prices WHERE sku IN (SELECT sku FROM pic WHERE sku IS NOT NULL)) WHERE rn = 1)
"""

CATEGORY_LEVELS_SQL = f"WITH RECURSIVE {_LEVELS_CTE} SELECT * FROM cat"
PRODUCTS_IN_CATEGORIES_SQL = f"WITH RECURSIVE {_LEVELS_CTE}, {_PLACEMENTS_CTE}, {_PRODUCTS_CTE} SELECT * FROM pic"
PRICES_FOR_PRODUCTS_SQL = (
    f"WITH RECURSIVE {_LEVELS_CTE}, {_PLACEMENTS_CTE}, {_PRODUCTS_CTE}, {_PRICES_CTE} SELECT * FROM prc"
)
LOAD_CATALOG_SQL = f"""
WITH RECURSIVE {_LEVELS_CTE}, {_PLACEMENTS_CTE}, {_PRODUCTS_CTE}, {_PRICES_CTE}
SELECT 'category' AS "table", count(DISTINCT _id) AS rows FROM cat
UNION ALL SELECT 'product', count(DISTINCT _id) FROM pic
UNION ALL SELECT 'price', count(DISTINCT _id) FROM prc
"""
CATEGORY_PRODUCT_COUNTS_SQL = f"""
WITH RECURSIVE {_PLACEMENTS_CTE},
ids AS (SELECT DISTINCT categoryId AS id FROM categories),
below(id, member) AS (
  SELECT id, id FROM ids
  UNION SELECT below.id, c.categoryId FROM below JOIN categories c ON c.parentId = below.member AND c.parentId <> 0)
SELECT below.id AS categoryId, count(DISTINCT sku) FILTER (WHERE below.id = member) AS direct_products,
       count(DISTINCT sku) AS all_products
FROM below LEFT JOIN fc ON fc.c.id = CAST(member AS VARCHAR) GROUP BY below.id
"""
PRODUCT_ATTRIBUTES_SQL = """
WITH p AS (SELECT file_name, unnest(products) AS p FROM catalog_docs),
a AS (SELECT file_name, p.sku AS sku, unnest(p.attributes) AS attr,
             unnest(range(len(p.attributes))) AS position FROM p),
e AS (SELECT file_name, sku, position, unnest(map_entries(attr)) AS e FROM a)
SELECT file_name, sku, e.key AS attr_key,
       unnest(CASE WHEN e.value IS NULL OR len(e.value) = 0 THEN [CAST(NULL AS VARCHAR)] ELSE e.value END)
         AS attr_value,
       CAST(position AS INTEGER) AS position
FROM e
"""
NORMALIZE_FEED_DATES_SQL = """
WITH t AS (
  SELECT file_name, "timestamp" AS raw,
         coalesce(try_strptime("timestamp", '%m/%d/%Y %I:%M:%S %p'), try_strptime("timestamp", '%b %d, %Y'),
                  try_strptime("timestamp", '%B %d %Y'), try_strptime("timestamp", '%Y-%m-%d')) AS feed_ts
  FROM catalog_docs)
SELECT file_name, raw, feed_ts, strftime(feed_ts, '%Y-%m-%d') AS feed_date FROM t
"""
