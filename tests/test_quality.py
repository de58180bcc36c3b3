import glob
import os

import pytest

from tests.oracle import assert_matches, rows_of
from tidewater.operators import quality
from tidewater.plans import quality as plans
from tidewater.runtime import run_dir

UNORDERED = {
    "duplicate_review_keys": plans.DUPLICATE_REVIEW_KEYS_SQL,
    "duplicate_landed_lines": plans.DUPLICATE_LANDED_LINES_SQL,
    "review_expectations": plans.REVIEW_EXPECTATIONS_SQL,
    "validate_reviews": plans.VALIDATE_REVIEWS_SQL,
}
ORDERED = {
    "null_profile": plans.NULL_PROFILE_SQL,
    "profile_passengers": plans.PROFILE_PASSENGERS_SQL,
}


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_against_sql(spark, sf001, name):
    assert_matches(getattr(plans, name)(spark, sf001), sf001, UNORDERED[name])


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_against_sql(spark, sf001, name):
    assert_matches(getattr(plans, name)(spark, sf001), sf001, ORDERED[name], ordered=True)


@pytest.mark.parametrize("name", sorted({**UNORDERED, **ORDERED}))
def test_odd_tables(spark, odd, name):
    sql = {**UNORDERED, **ORDERED}[name]
    assert_matches(getattr(plans, name)(spark, odd), odd, sql, ordered=name in ORDERED)


def test_validation_writes_offenders_only_for_failed_checks(spark):
    # made-up rows: id "a" twice (one exact repeat), a null text, and a clean row
    rows = [("a", "x"), ("a", "x"), ("b", None), ("c", "z")]
    df = spark.createDataFrame(rows, "id string, text string")
    df.createOrReplaceTempView("validation_input")
    out = run_dir(spark, "validation-test")
    conf = {
        "source": {"query": "SELECT * FROM validation_input"},
        "checks": [
            {"name": "nulls", "type": "null"},
            {"name": "keys", "type": "duplicate", "columns": ["id"]},
            {"name": "texts", "type": "duplicate", "columns": ["text"]},
            {"name": "rows", "type": "duplicate"},
        ],
        "output": out,
    }
    got = sorted(rows_of(plans.run_validation(spark, conf)))
    assert got == [("keys", 1, False), ("nulls", 1, False), ("rows", 1, False), ("texts", 1, False)]
    keys = spark.read.csv(f"{out}/keys", schema="id string, count long").collect()
    assert [(r.id, r["count"]) for r in keys] == [("a", 2)]
    whole = spark.read.csv(f"{out}/rows", schema="id string, text string, count long").collect()
    assert [tuple(r) for r in whole] == [("a", "x", 2)]

    conf["checks"] = [{"name": "clean", "type": "duplicate", "columns": ["id", "text"]}]
    spark.createDataFrame([("a", "x"), ("b", None)], "id string, text string").createOrReplaceTempView(
        "validation_input"
    )
    assert rows_of(plans.run_validation(spark, conf)) == [("clean", 0, True)]
    assert not os.path.exists(f"{out}/clean") or not glob.glob(f"{out}/clean/*.csv")


def test_null_mode_all(spark):
    df = spark.createDataFrame([(None, 1.0), (None, float("nan"))], "a string, b double")
    got = rows_of(quality.null_verdicts(quality.column_null_counts(df), "all"))
    assert got == [("a", 2, 2, False), ("b", 2, 0, True)]
