import glob
import os

import pytest

from tests.oracle import rows_of, sort_key
from tidewater.functions import arrays
from tidewater.sources.tables import read_table

CUSTOMER = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]


def _sorted(df):
    return sorted(rows_of(df), key=sort_key)


@pytest.fixture(scope="module")
def customers(spark, sf001):
    return read_table(spark, sf001, "customer", CUSTOMER)


def test_array_folds_match_python(spark):
    # made-up lists with nulls, an empty list and a null list
    rows = [([1.0, 2.0, None, 4.0], [1, 2, 3]), ([], [5]), (None, None), ([0.5, None], [7, 8, 9, 10])]
    df = spark.createDataFrame(rows, "xs array<double>, ys array<int>")
    got = df.select(
        arrays.fold_sum("xs").alias("s"),
        arrays.fold_product("xs").alias("p"),
        arrays.money_sum("xs").cast("double").alias("m"),
        arrays.zip_map("xs", "ys", lambda x, y: x * y).alias("z"),
    ).collect()
    for (xs, ys), r in zip(rows, got):
        if xs is None:
            assert r.s is None and r.p is None and r.m == 0.0 and r.z is None
            continue
        vals = [x for x in xs if x is not None]
        assert r.s == pytest.approx(sum(vals))
        prod = 1.0
        for x in vals:
            prod *= x
        assert r.p == pytest.approx(prod)
        assert r.m == pytest.approx(sum(vals))
        expected = [None if x is None else x * y for x, y in zip(xs, ys)]
        assert r.z == expected
