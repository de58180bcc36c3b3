"""Product-catalogue ETL: category levels, product placements, prices and attributes.

Inputs are the nested feed documents (one row per feed file with a ``products``
list), the category adjacency table and price lines. Membership tests are semi
joins against stored tables, never id lists collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_first_format
from tidewater.functions.text import composite_key
from tidewater.runtime import checkpoint_root
from tidewater.sources import keyed


def level_rows(categories: DataFrame, root: int = 0, levels: int = 4):
    """The rows qualifying at each level 1..``levels`` under ``root``, as a list.

    Level 1 holds rows whose parent is ``root``; level k + 1 rows whose parent is
    the id of a level-k row. A node listed under two parents qualifies through each
    row separately; rows with a null parent, orphans and deeper rows never appear.
    """
    nodes = categories.filter(F.col("parentId").isNotNull()).select("categoryId", "parentId", "name")
    level = nodes.filter(F.col("parentId") == root)
    out = []
    for k in range(1, levels + 1):
        if k > 1:
            parents = level.select(F.col("categoryId").alias("parentId")).distinct()
            level = nodes.join(parents, "parentId", "left_semi")
        out.append(
            level.select(
                composite_key(["parentId", "categoryId"]).alias("_id"),
                "categoryId", "parentId", "name", F.lit(k).alias("level"),
            )
        )
    return out


def category_levels(categories: DataFrame, root: int = 0, levels: int = 4) -> DataFrame:
    """One row per ``_id`` (parent and id): the category at the smallest level it reaches."""
    rows = level_rows(categories, root, levels)
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    return keyed.first_per_key(union, "_id", ["level", "name"])


def load_category_levels(spark, path: str, categories: DataFrame, root: int = 0, levels: int = 4) -> None:
    """Inserts each level into the keyed category table at ``path``; stored keys win."""
    for level in level_rows(categories, root, levels):
        keyed.insert_into(spark, path, level, "_id", ["name"])


def placements(docs: DataFrame) -> DataFrame:
    """One row per feed file, product and category element of the product.

    Carries only the row's own product fields, never the whole products list.
    Products whose categories are empty or null give no rows.
    """
    products = docs.select("file_name", "timestamp", F.explode("products").alias("p"))
    return products.select(
        "file_name", "timestamp", F.col("p.sku").alias("sku"), F.explode("p.categories").alias("c")
    ).select(
        "file_name", "timestamp", "sku",
        F.col("c.id").alias("category_id"),
        F.col("c.type").alias("type"),
        F.col("c.assignmentId").alias("assignmentId"),
    )


def product_assignments(docs: DataFrame) -> DataFrame:
    """Candidate assignment rows keyed by sku, category type and assignment id joined by ``|``.

    A null key part is written as the text ``null``. Returns every candidate with
    its ``file_name``; the keyed load keeps the first file's row per key.
    """
    return placements(docs).select(
        composite_key(["sku", "type", "assignmentId"], "|", null_token="null").alias("_id"),
        "sku", "type", "assignmentId", "timestamp", "file_name",
    )


def products_in_categories(docs: DataFrame, category_ids: DataFrame) -> DataFrame:
    """Product and category pairs whose category id (decimal text) is in ``category_ids``.

    ``category_ids`` has one column ``categoryId``. One row per ``_id`` (sku and
    category id), taken from the file with the smallest name.
    """
    kept = category_ids.select(F.col("categoryId").cast("string").alias("category_id")).distinct()
    cand = placements(docs).join(kept, "category_id", "left_semi").select(
        composite_key(["sku", "category_id"]).alias("_id"),
        "sku", F.col("category_id").alias("categoryId"), "timestamp", "file_name",
    )
    return keyed.first_per_key(cand, "_id", ["file_name"]).drop("file_name")


def prices_for_products(prices: DataFrame, skus: DataFrame) -> DataFrame:
    """Price lines of the given skus, one per ``_id`` (sku, quantity, listType, originId).

    The kept line per key is the one with the latest ``effective_from``, then the
    highest price.
    """
    kept = skus.select("sku").filter(F.col("sku").isNotNull()).distinct()
    lines = prices.join(kept, "sku", "left_semi").select(
        composite_key(["sku", "quantity", "listType", "originId"]).alias("_id"),
        "sku", "quantity", "listType", "originId", "price", "effective_from",
    )
    return keyed.first_per_key(lines, "_id", ["effective_from", "price"], largest=True)


def attributes(docs: DataFrame) -> DataFrame:
    """``(file_name, sku, attr_key, attr_value, position)`` per attribute value.

    ``position`` is the index of the one-key attribute map within the product's
    list; repeated keys give rows for each occurrence, and an empty value list
    gives one row with a null value.
    """
    products = docs.select("file_name", F.explode("products").alias("p"))
    maps = products.select(
        "file_name", F.col("p.sku").alias("sku"), F.posexplode("p.attributes").alias("position", "attr")
    )
    entries = maps.select("file_name", "sku", "position", F.explode(F.map_entries("attr")).alias("e"))
    return entries.select(
        "file_name", "sku",
        F.col("e.key").alias("attr_key"),
        F.explode_outer("e.value").alias("attr_value"),
        F.col("position").cast("int"),
    )


def product_records(docs: DataFrame) -> DataFrame:
    """One row per product with a sku in each feed file, and its ``position`` there.

    ``categories`` lists the ids of its category elements. ``attributes`` has all values
    under each attribute key, in stored order; a key without values has an empty list.
    """
    products = docs.select("file_name", parse_first_format("timestamp").alias("feed_ts"), F.posexplode("products").alias("position", "p"))
    no_text = F.array().cast("array<string>")
    entries = F.flatten(F.transform(F.filter("p.attributes", lambda m: m.isNotNull()), F.map_entries))

    def values(key):
        return F.flatten(F.transform(F.filter("entries", lambda e: e.key == key), lambda e: F.coalesce(e.value, no_text)))

    keys = F.array_distinct(F.transform("entries", lambda e: e.key))
    return (
        products.where("p.sku is not null")
        .withColumn("entries", F.coalesce(entries, F.array().cast("array<struct<key: string, value: array<string>>>")))
        .select(
            "p.sku", "p.type", "p.name", "file_name", "feed_ts", "position",
            F.coalesce(F.col("p.categories.id"), no_text).alias("categories"),
            F.map_from_arrays(keys, F.transform(keys, values)).alias("attributes"),
        )
    )


def categories_below(categories: DataFrame) -> DataFrame:
    """``(categoryId, below)``: every category with itself and all that lie below it, to any depth.

    A null or 0 parent is none; a category with several parents lies below each, and all
    members of a circle lie below each other. Each round joins the paths found so far
    end to end, so their length doubles, and checkpoints them; it stops when no pair is new.
    """
    checkpoint_root(categories.sparkSession)
    own = categories.where("categoryId is not null").select("categoryId", F.col("categoryId").alias("below"))
    links = categories.where("parentId != 0 and categoryId is not null").select(F.col("parentId").alias("categoryId"), F.col("categoryId").alias("below"))
    paths, before = own.union(links).distinct().checkpoint(), 0
    while (now := paths.count()) != before:
        before = now
        onward = paths.select(F.col("categoryId").alias("via"), F.col("below").alias("end"))
        longer = paths.join(onward, F.col("below") == F.col("via")).select("categoryId", F.col("end").alias("below"))
        paths = paths.union(longer).distinct().checkpoint()
    return paths


def category_product_counts(categories: DataFrame, docs: DataFrame) -> DataFrame:
    """``(categoryId, direct_products, all_products)``: distinct skus placed in each category, and in it or anywhere below."""
    placed = placements(docs).where("sku is not null").select("category_id", "sku").distinct()
    ids = categories.where("categoryId is not null").select("categoryId").distinct()
    in_it = F.when(F.col("categoryId") == F.col("below"), F.col("sku"))
    counts = (
        categories_below(categories)
        .join(placed, F.col("below").cast("string") == F.col("category_id"))
        .groupBy("categoryId")
        .agg(F.count(in_it).alias("direct_products"), F.countDistinct("sku").alias("all_products"))
    )
    return ids.join(counts, "categoryId", "left").na.fill(0, ["direct_products", "all_products"])
