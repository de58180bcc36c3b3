"""Results that must not depend on session settings, on rows made up for these tests."""

import datetime
import json

import pytest

from tidewater.functions.dates import parse_local_time
from tidewater.operators import pages
from tidewater.operators.search import search_collections


@pytest.fixture
def elsewhere(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_times_do_not_move_with_the_zone(elsewhere):
    # 02:30 does not exist in Los Angeles on this day
    rows = elsewhere.createDataFrame([("2019-03-10 02:30:00",), ("no time",), (None,)], "t string")
    got = rows.select(parse_local_time("t", "yyyy-MM-dd HH:mm:ss").cast("string")).collect()
    assert [r[0] for r in got] == ["2019-03-10 02:30:00", None, None]


def test_null_list_counts_as_none(elsewhere):
    rows = elsewhere.createDataFrame([(None,)], "repositories struct<edges: array<int>>")
    assert rows.select(pages._repo_count()).first()[0] == 0


def test_search_returns_null_fields(spark):
    cars = spark.createDataFrame([("1", "red car", None)], "id string, title string, price double")
    (row,) = search_collections({"cars": (cars, "id")}, "red").collect()
    assert json.loads(row.source) == {"id": "1", "title": "red car", "price": None}
