"""Credited revenue, price histories and the review load."""

import datetime

import pytest

from tests.oracle import assert_matches, duck
from tidewater.operators.credit import credit_last_source
from tidewater.plans import reviews, vehicles
from tidewater.sources import keyed


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (vehicles.vehicle_price_history, vehicles.VEHICLE_PRICE_HISTORY_SQL),
        (reviews.load_reviews, reviews.LOAD_REVIEWS_SQL),
    ],
)
def test_against_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert assert_matches(job(spark, base), base, sql)


def test_direct_visits_count_for_the_last_source(spark):
    at = lambda day, hour: datetime.datetime(2024, 1, day, hour)
    rows = [
        (1, "a", at(1, 9), "pageview", "(direct)", "(none)"),
        (2, "a", at(1, 9), "transaction", "(direct)", "(none)"),  # nothing came before
        (3, "a", at(1, 10), "pageview", "news", "email"),
        (4, "a", at(1, 11), "transaction", "(direct)", "(none)"),  # the same day
        (5, "a", at(3, 1), "pageview", "(direct)", "(none)"),
        (6, "a", at(9, 1), "transaction", "(direct)", "(none)"),  # days later
        (7, "a", at(9, 2), "transaction", "search", "organic"),  # its own source
        (8, "b", at(9, 3), "transaction", "(direct)", "(none)"),  # another visitor
        (10, "a", at(9, 4), "pageview", "late", "cpc"),
        (9, "a", at(9, 4), "transaction", "(direct)", "(none)"),  # equal times go by id
    ]
    hits = spark.createDataFrame(rows, "hit_id long, client_id string, hit_ts timestamp_ntz, hit_type string, source string, medium string").selectExpr("*", "'v' AS view_id")
    got = {r.hit_id: r.credited.source for r in credit_last_source(hits).collect()}
    assert got == {2: "(direct)", 4: "news", 6: "news", 7: "search", 8: "(direct)", 9: "search"}


def test_periods_end_only_when_the_value_changes(spark):
    at = lambda day: datetime.datetime(2024, 1, day)
    snapshot = spark.createDataFrame([("a", 5.0, at(1))], "k string, v double, set_at timestamp_ntz")
    log = [
        ("a", 5.0, at(2), 1, "put"), ("a", None, at(3), 2, "patch"), ("a", None, at(4), 3, "put"), ("a", 7.0, at(5), 4, "patch"),
        ("b", 1.0, at(2), 5, "patch"), ("b", None, at(3), 6, "put"), ("b", 2.0, at(4), 7, "patch"), ("c", 1.0, at(5), 8, "patch"),
    ]
    writes = spark.createDataFrame(log, "k string, v double, set_at timestamp_ntz, write_id long, op string")
    got = sorted((tuple(r) for r in keyed.value_history(snapshot, writes, "k", "v").collect()), key=lambda r: r[:2])
    assert got == [
        ("a", 1, 5.0, at(1), at(4)), ("a", 2, None, at(4), at(5)), ("a", 3, 7.0, at(5), None),
        ("b", 1, None, at(3), at(4)), ("b", 2, 2.0, at(4), None),
    ]


def test_loaded_and_refused_reviews_are_all_reviews(spark, odd, tmp_path):
    loaded = {r.review_id for r in reviews.load_reviews(spark, odd, str(tmp_path)).collect()}
    refused = spark.read.parquet(str(tmp_path / "refused"))
    set_aside = {r.review_id for r in refused.collect()}
    exported = [r[0] for r in duck(odd, "SELECT review_id FROM reviews")[1]]
    assert not loaded & set_aside and loaded | set_aside == set(exported)
    assert refused.count() == sum(i in set_aside for i in exported)
    assert {r.reason for r in refused.select("reason").distinct().collect()} <= {"ambiguous", "missing", "unknown"}
