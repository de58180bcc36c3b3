import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, rows_of
from tidewater.operators import catalog
from tidewater.plans import catalog as cat_plans
from tidewater.plans import shop
from tidewater.runtime import run_dir
from tidewater.sources import keyed

CASES = {
    "category_levels": (cat_plans, cat_plans.CATEGORY_LEVELS_SQL, False),
    "products_in_categories": (cat_plans, cat_plans.PRODUCTS_IN_CATEGORIES_SQL, False),
    "prices_for_products": (cat_plans, cat_plans.PRICES_FOR_PRODUCTS_SQL, False),
    "load_catalog": (cat_plans, cat_plans.LOAD_CATALOG_SQL, False),
    "product_attributes": (cat_plans, cat_plans.PRODUCT_ATTRIBUTES_SQL, False),
    "normalize_feed_dates": (cat_plans, cat_plans.NORMALIZE_FEED_DATES_SQL, False),
    "user_order_spend": (shop, shop.USER_ORDER_SPEND_SQL, True),
    "top_users_by_spend": (shop, shop.TOP_USERS_BY_SPEND_SQL, True),
    "order_line_arrays": (shop, shop.ORDER_LINE_ARRAYS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, sf001, name):
    mod, sql, ordered = CASES[name]
    assert_matches(getattr(mod, name)(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    mod, sql, ordered = CASES[name]
    assert_matches(getattr(mod, name)(spark, odd), odd, sql, ordered=ordered)


def test_repeated_catalog_load_is_noop(spark, sf0001):
    out = run_dir(spark, "catalog-twice")
    first = sorted(rows_of(cat_plans.load_catalog(spark, sf0001, out)))
    second = sorted(rows_of(cat_plans.load_catalog(spark, sf0001, out)))
    assert first == second
    for table in ("category", "product", "price"):
        df = spark.read.parquet(f"{out}/{table}")
        assert df.count() == df.select("_id").distinct().count()


def test_a_load_shuffles_only_new_rows(spark, sf0001):
    out = run_dir(spark, "keyed-plan")
    cat_plans.load_catalog(spark, sf0001, out)
    spark.sql(f"DROP TABLE {keyed.table_name(f'{out}/price')}")  # as in a later session, only the files are left
    again = spark.newSession()
    again.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    prices = spark.read.parquet(f"{out}/price")
    stored = keyed.open_table(again, f"{out}/price", "_id", prices.schema)
    assert stored.count() == prices.count() > 0
    new = again.range(10).select(F.col("id").cast("string").alias("_id"), F.lit(1.0).alias("price"))
    inserted, _ = keyed.insert_new(stored, new, "_id", ["price"])
    plan = inserted._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("LeftAnti") :]
    assert below.count("Exchange") == 1 and "Bucketed: true" in below  # the new rows'


def test_conflicts_are_skipped_or_refused(spark):
    path = f"{run_dir(spark, 'it' + chr(39) + 's keyed')}/t"

    def batch(*rows):
        return spark.createDataFrame(rows, "_id string, v long")

    assert keyed.insert_into(spark, path, batch(("a", 1), ("a", 2), ("b", 3)), "_id", ["v"]).collect() == [("a", 2)]
    assert sorted(keyed.insert_into(spark, path, batch(("b", 3), ("c", 4)), "_id", ["v"]).collect()) == [("b", 3)]
    for rows in ([("d", 5), ("a", 9)], [("d", 5), ("d", 6)]):
        with pytest.raises(ValueError, match="nothing was written"):
            keyed.insert_into(spark, path, batch(*rows), "_id", ["v"], on_conflict="error")
    keyed.insert_into(spark, path, batch(("d", 5)), "_id", ["v"], on_conflict="error")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("a", 1), ("b", 3), ("c", 4), ("d", 5)]


def test_assignments_from_feed_files(spark, tmp_path):
    # made-up feed: the same placement in two files, and products without categories
    def product(sku, *placed):
        return {"sku": sku, "categories": [{"type": t, "assignmentId": a} for t, a in placed] or None}

    for name, when, products in (("b.json", "May 1, 2019", [product("x", ("main", "1"), ("main", None))]), ("a.json", None, [product("x", ("main", "1")), product(None, ("side", "2")), product("y")])):
        (tmp_path / name).write_text(json.dumps({"timestamp": when, "products": products}, indent=1))
    out = run_dir(spark, "assignments")
    for _ in range(2):  # loading the files again changes nothing
        got = cat_plans.load_product_assignments(spark, str(tmp_path), out)
        assert sorted(map(tuple, got.collect()), key=str) == [("null|side|2", None, "side", "2", None), ("x|main|1", "x", "main", "1", None), ("x|main|null", "x", "main", None, "May 1, 2019")]


def test_category_levels_two_parents_and_orphans(spark):
    # made-up tree: 1 root, 2 under 1, 3 under 2 and under 1, 9 is an orphan, 5 levels deep chain
    rows = [(1, 0, "a"), (2, 1, "b"), (3, 2, "c"), (3, 1, "c"), (4, 3, "d"), (5, 4, "e"), (6, 5, "f"),
            (9, 77, "x"), (8, None, "y")]
    cats = spark.createDataFrame(rows, "categoryId long, parentId long, name string")
    got = sorted(rows_of(catalog.category_levels(cats).select("_id", "level")))
    assert got == [("0_1", 1), ("1_2", 2), ("1_3", 2), ("2_3", 3), ("3_4", 3), ("4_5", 4)]
