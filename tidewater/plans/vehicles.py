"""Vehicle collection jobs: term buckets, ranges, bucket trees, token search,
paging, id lookups, inserts and replaying the write log."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import buckets, search
from tidewater.runtime import run_dir
from tidewater.sources import keyed
from tidewater.sources.tables import read_table

log = logging.getLogger("tidewater.vehicles")

# The nine document fields a put replaces and a patch may set.
VEHICLE_FIELDS = ["make", "model", "title", "color", "hp", "milage", "price", "sold", "condition"]

# Price buckets [from, to); None is an open end. They overlap on purpose.
PRICE_RANGES = [
    buckets.Range(None, 5000.0),
    buckets.Range(5000.0, 15000.0),
    buckets.Range(10000.0, 20000.0),
    buckets.Range(15000.0, 30000.0),
    buckets.Range(30000.0, None),
    buckets.Range(1000000.0, 2000000.0),
]

# Sale-date buckets [from, to).
SOLD_RANGES = [
    buckets.Range(datetime.date(2016, 1, 1), datetime.date(2016, 5, 18)),
    buckets.Range(datetime.date(2016, 5, 18), datetime.date(2017, 1, 1)),
]

_TOKENS_SQL = r"regexp_extract_all(lower(title), '[\p{L}\p{N}]+')"


def _vehicles(spark, base, cols=None):
    return read_table(spark, base, "vehicles", cols)


def vehicle_terms(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent makes with their document counts."""
    return buckets.top_terms(_vehicles(spark, base, ["make"]), "make", 10)


VEHICLE_TERMS_SQL = """
SELECT make AS term, count(*) AS doc_count FROM vehicles WHERE make IS NOT NULL
GROUP BY make ORDER BY doc_count DESC, term LIMIT 10
"""


def vehicle_terms_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Top ten makes with document count and mean, maximum and minimum price."""
    metrics = [
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    ]
    return buckets.top_terms(_vehicles(spark, base, ["make", "price"]), "make", 10, metrics)


VEHICLE_TERMS_METRICS_SQL = """
SELECT make AS term, count(*) AS doc_count, avg(price) AS avg_price,
       max(price) AS max_price, min(price) AS min_price
FROM vehicles WHERE make IS NOT NULL
GROUP BY make ORDER BY doc_count DESC, term LIMIT 10
"""


def vehicle_price_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean price in fixed, possibly overlapping price ranges; empty ones kept."""
    out = buckets.range_buckets(_vehicles(spark, base, ["price"]), "price", PRICE_RANGES)
    return out.select(
        "key",
        F.col("from").alias("from_price"),
        F.col("to").alias("to_price"),
        "doc_count",
        F.col("avg").alias("avg_price"),
    )


def _sql_num(v):
    return "NULL" if v is None else f"{v}"


VEHICLE_PRICE_RANGES_SQL = (
    "WITH r(key, from_price, to_price) AS (VALUES "
    + ", ".join(
        f"('{r.key()}', CAST({_sql_num(r.lo)} AS DOUBLE), CAST({_sql_num(r.hi)} AS DOUBLE))"
        for r in PRICE_RANGES
    )
    + """)
SELECT r.key, r.from_price, r.to_price, count(v.price) AS doc_count, avg(v.price) AS avg_price
FROM r LEFT JOIN vehicles v
  ON (r.from_price IS NULL OR v.price >= r.from_price) AND (r.to_price IS NULL OR v.price < r.to_price)
GROUP BY r.key, r.from_price, r.to_price
"""
)


def vehicle_sold_range_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per top make and sale-date range: document count and price statistics."""
    v = _vehicles(spark, base, ["make", "sold", "price"])
    return buckets.terms_range_stats(v, "make", "sold", SOLD_RANGES, "price", 10)


VEHICLE_SOLD_RANGE_STATS_SQL = (
    """
WITH t AS (SELECT make AS term FROM vehicles WHERE make IS NOT NULL
           GROUP BY make ORDER BY count(*) DESC, make LIMIT 10),
r(range_key, lo, hi) AS (VALUES """
    + ", ".join(f"('{r.key()}', DATE '{r.lo}', DATE '{r.hi}')" for r in SOLD_RANGES)
    + """)
SELECT t.term, r.range_key, count(v.doc_id) AS doc_count, count(v.price) AS count,
       min(v.price) AS min, max(v.price) AS max, avg(v.price) AS avg,
       coalesce(sum(v.price), 0) AS sum
FROM t CROSS JOIN r LEFT JOIN vehicles v ON v.make = t.term AND v.sold >= r.lo AND v.sold < r.hi
GROUP BY t.term, r.range_key
"""
)


def vehicle_nested_terms(spark: SparkSession, base: str) -> DataFrame:
    """Condition buckets with mean price, and inside each the top makes with price bounds."""
    v = _vehicles(spark, base, ["condition", "make", "price"])
    return buckets.nested_terms(v, "condition", "make", "price", 10, 10).select(
        "condition",
        F.col("outer_count").alias("condition_count"),
        F.col("outer_avg").alias("condition_avg_price"),
        "make",
        F.col("n").alias("make_count"),
        F.col("mn").alias("min_price"),
        F.col("mx").alias("max_price"),
    )


VEHICLE_NESTED_TERMS_SQL = """
WITH o AS (SELECT condition, count(*) AS condition_count, avg(price) AS condition_avg_price
           FROM vehicles WHERE condition IS NOT NULL
           GROUP BY condition ORDER BY condition_count DESC, condition LIMIT 10),
i AS (SELECT condition, make, count(*) AS make_count, min(price) AS min_price,
             max(price) AS max_price,
             row_number() OVER (PARTITION BY condition ORDER BY count(*) DESC, make) AS rn
      FROM vehicles WHERE condition IS NOT NULL AND make IS NOT NULL GROUP BY condition, make)
SELECT o.condition, o.condition_count, o.condition_avg_price, i.make, i.make_count,
       i.min_price, i.max_price
FROM o JOIN i ON o.condition = i.condition WHERE i.rn <= 10
ORDER BY o.condition_count DESC, o.condition, i.make_count DESC, i.make
"""


def vehicle_term_search(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles whose title holds the token ``silver``, ignoring case."""
    return search.term_search(_vehicles(spark, base, ["doc_id", "title"]), "title", "silver")


VEHICLE_TERM_SEARCH_SQL = f"""
SELECT doc_id, title FROM vehicles WHERE list_contains({_TOKENS_SQL}, 'silver')
"""


def vehicle_bool_search(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles matching a title token, a colour, a price range and a sale-date range."""
    v = _vehicles(spark, base, ["doc_id", "make", "color", "price", "sold", "title"])
    from tidewater.functions.text import has_token

    clauses = [
        has_token("title", "fiat"),
        F.col("color") == "grey",
        (F.col("price") >= 5000) & (F.col("price") < 30000),
        F.col("sold").between(F.lit(datetime.date(2015, 6, 1)), F.lit(datetime.date(2016, 12, 31))),
    ]
    return search.bool_must(v, clauses).select("doc_id", "make", "color", "price", "sold")


VEHICLE_BOOL_SEARCH_SQL = f"""
SELECT doc_id, make, color, price, sold FROM vehicles
WHERE list_contains({_TOKENS_SQL}, 'fiat') AND color = 'grey'
  AND price >= 5000 AND price < 30000
  AND sold BETWEEN DATE '2015-06-01' AND DATE '2016-12-31'
"""


def vehicle_match_all_page(spark: SparkSession, base: str) -> DataFrame:
    """The first 1000 documents in id order, each with the collection's total count."""
    v = _vehicles(spark, base, ["doc_id", "make", "price"])
    return search.page_rows(v, [F.col("doc_id")], start=0, size=1000)


VEHICLE_MATCH_ALL_PAGE_SQL = """
SELECT doc_id, make, price, (SELECT count(*) FROM vehicles) AS total
FROM vehicles ORDER BY doc_id LIMIT 1000 OFFSET 0
"""


def patch_targets_exist(spark: SparkSession, base: str) -> DataFrame:
    """For each id the write log patches: whether the snapshot holds it, and its make and price."""
    ids = read_table(spark, base, "vehicle_writes", ["doc_id", "op"]).filter(F.col("op") == "patch")
    return keyed.lookup(ids, _vehicles(spark, base), "doc_id", ["make", "price"])


PATCH_TARGETS_EXIST_SQL = """
WITH p AS (SELECT DISTINCT doc_id FROM vehicle_writes WHERE op = 'patch')
SELECT p.doc_id, v.doc_id IS NOT NULL AS found, v.make, v.price
FROM p LEFT JOIN vehicles v ON p.doc_id = v.doc_id
"""


def insert_new_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Inserts put documents whose id is new (first put wins); reports every conflicting put.

    The stored documents and the inserted ones are published as one collection in a
    fresh run folder, and the inserted ones also by themselves; conflicting puts (id already stored, or a later put of a new
    id) are written beside them with their id and write id.
    """
    out = run_dir(spark, "insert_new_vehicles")
    puts = read_table(spark, base, "vehicle_writes").filter(F.col("op") == "put").select(
        "doc_id", "write_id", *VEHICLE_FIELDS
    )
    inserted, conflicts = keyed.insert_new(_vehicles(spark, base, ["doc_id"]), puts, "doc_id", "write_id")
    inserted.write.mode("append").parquet(f"{out}/additions")
    additions = spark.read.parquet(f"{out}/additions")
    whole = _vehicles(spark, base, ["doc_id", *VEHICLE_FIELDS]).unionByName(additions.drop("write_id"))
    whole.write.parquet(f"{out}/collection")
    conflicts.select("doc_id", "write_id").write.mode("overwrite").parquet(f"{out}/conflicts")
    log.info("conflicting puts: %d", spark.read.parquet(f"{out}/conflicts").count())
    return additions


INSERT_NEW_VEHICLES_SQL = f"""
WITH p AS (SELECT * FROM vehicle_writes
           WHERE op = 'put' AND doc_id NOT IN (SELECT doc_id FROM vehicles)),
f AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY write_id) AS rn FROM p)
SELECT doc_id, write_id, {", ".join(VEHICLE_FIELDS)} FROM f WHERE rn = 1
"""


def apply_vehicle_writes(spark: SparkSession, base: str) -> DataFrame:
    """Replays the write log over the snapshot and publishes the new collection.

    The collection is written to a fresh folder, never over the snapshot; patches
    that met no document are written beside it. The same snapshot and log always
    give the same collection.
    """
    out = run_dir(spark, "apply_vehicle_writes")
    docs, unapplied = keyed.apply_writes(
        _vehicles(spark, base), read_table(spark, base, "vehicle_writes"), "doc_id", VEHICLE_FIELDS
    )
    docs.write.mode("overwrite").parquet(f"{out}/vehicles")
    unapplied.write.mode("overwrite").parquet(f"{out}/unapplied_patches")
    log.info("patches that met no document: %d", spark.read.parquet(f"{out}/unapplied_patches").count())
    return spark.read.parquet(f"{out}/vehicles")


_F = ", ".join(VEHICLE_FIELDS)
APPLY_VEHICLE_WRITES_SQL = (
    f"""
WITH ev AS (
  SELECT doc_id, 0 AS src, CAST(NULL AS BIGINT) AS write_id, 'put' AS op, indexed_at AS ts, {_F}
  FROM vehicles
  UNION ALL
  SELECT doc_id, 1, write_id, op, written_at, {_F} FROM vehicle_writes),
o AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY src, write_id) AS o FROM ev),
b AS (SELECT *, min(o) FILTER (WHERE op = 'put') OVER (PARTITION BY doc_id) AS first_put,
                max(o) FILTER (WHERE op = 'put') OVER (PARTITION BY doc_id) AS last_put
      FROM o)
SELECT doc_id, """
    + ", ".join(
        f"(max({{'o': o, 'v': {f}}}) FILTER (WHERE o = last_put OR (op = 'patch' AND o > last_put AND {f} IS NOT NULL))).v AS {f}"
        for f in VEHICLE_FIELDS
    )
    + """,
       count(*) AS version,
       (max({'o': o, 't': ts})).t AS updated_at
FROM b WHERE first_put IS NOT NULL AND o >= first_put
GROUP BY doc_id
"""
)


def vehicle_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Every price a vehicle has had, with the time from which and until which it held.

    Replays the snapshot and the write log: puts set the price, null included, and
    patches set one that is not null, on documents that exist by then.
    """
    snapshot = _vehicles(spark, base, ["doc_id", "price", "indexed_at"])
    writes = read_table(spark, base, "vehicle_writes", ["doc_id", "price", "written_at", "write_id", "op"])
    return keyed.value_history(
        snapshot.select("doc_id", "price", F.col("indexed_at").alias("set_at")), writes.withColumnRenamed("written_at", "set_at"), "doc_id", "price"
    )


VEHICLE_PRICE_HISTORY_SQL = """
WITH e AS (
  SELECT doc_id, price, indexed_at AS ts, -1 AS id, 'put' AS op FROM vehicles
  UNION ALL SELECT doc_id, price, written_at, write_id, op FROM vehicle_writes),
s AS (
  SELECT * FROM e WHERE op = 'put' OR price IS NOT NULL
   AND EXISTS (SELECT 1 FROM e p WHERE p.doc_id = e.doc_id AND p.op = 'put' AND p.id < e.id)),
c AS (
  SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w AS changed
  FROM s WINDOW w AS (PARTITION BY doc_id ORDER BY id))
SELECT doc_id, CAST(row_number() OVER w AS INTEGER) AS period, price, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM c WHERE changed WINDOW w AS (PARTITION BY doc_id ORDER BY id)
"""


def search_all_collections(spark: SparkSession, base: str) -> DataFrame:
    """Documents of vehicles, businesses and shop orders holding the token ``las``."""
    collections = {
        "vehicles": (_vehicles(spark, base), "doc_id"),
        "businesses": (read_table(spark, base, "businesses"), "business_id"),
        "shop_orders": (read_table(spark, base, "shop_orders"), "order_id"),
    }
    return search.search_collections(collections, "las")

