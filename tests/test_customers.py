"""Customer jobs: exact round trips, hand-worked rows and reference SQL."""

import random

import pytest
from pyspark.sql import functions as F
from tidewater.operators.combine import combine_by_key


def test_partial_results_merge_the_same_however_rows_are_split(spark):
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, None, rng.randrange(3, 900)]), rng.choice("ab") if rng.random() < 0.9 else None, rng.choice([None, rng.randrange(50)])) for _ in range(6000)]
    expected = {}
    for k, kind, v in rows:
        n, low, names = expected.get((k, kind), (0, None, ()))
        expected[k, kind] = (n + 1, v if low is None else low if v is None else min(v, low), tuple(sorted({*names, str(v)})))

    def add(state, v):
        return merge(state, (1, v, [str(v)]))

    def merge(a, b):
        low = [x for x in (a[1], b[1]) if x is not None]
        return a[0] + b[0], min(low, default=None), sorted({*a[2], *b[2]})

    for parts, held in ((1, 100_000), (20, 100_000), (20, 7)):
        df = spark.createDataFrame(rows, "k long, kind string, v long").repartition(parts)
        got = combine_by_key(df, ["k", "kind"], ["v"], "n long, low long, names array<string>", lambda v: (1, v, [str(v)]), add, merge, held).collect()
        assert {(r.k, r.kind): (r.n, r.low, tuple(r.names)) for r in got} == expected and len(got) == len(expected)


def test_one_partial_result_per_key_and_task(spark):
    df = spark.range(0, 40_000, 1, 4).select((F.col("id") % 10).alias("k"), "id")
    sizes = combine_by_key(df, ["k"], ["id"], "rows long, merged long", lambda v: (1, 1), lambda s, v: (s[0] + 1, s[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]))
    assert sorted(map(tuple, sizes.collect())) == [(k, 4000, 4) for k in range(10)]
    assert combine_by_key(df.limit(0), ["k"], ["id"], "n long", lambda v: (1,), None, None).count() == 0
