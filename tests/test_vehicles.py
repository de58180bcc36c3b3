import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck, rows_of
from tidewater.operators import buckets
from tidewater.plans import vehicles as plans
from tidewater.sources import keyed

ORDERED = {
    "vehicle_terms": plans.VEHICLE_TERMS_SQL,
    "vehicle_terms_metrics": plans.VEHICLE_TERMS_METRICS_SQL,
    "vehicle_nested_terms": plans.VEHICLE_NESTED_TERMS_SQL,
    "vehicle_match_all_page": plans.VEHICLE_MATCH_ALL_PAGE_SQL,
}
UNORDERED = {
    "vehicle_price_ranges": plans.VEHICLE_PRICE_RANGES_SQL,
    "vehicle_sold_range_stats": plans.VEHICLE_SOLD_RANGE_STATS_SQL,
    "vehicle_term_search": plans.VEHICLE_TERM_SEARCH_SQL,
    "vehicle_bool_search": plans.VEHICLE_BOOL_SEARCH_SQL,
    "patch_targets_exist": plans.PATCH_TARGETS_EXIST_SQL,
    "insert_new_vehicles": plans.INSERT_NEW_VEHICLES_SQL,
    "apply_vehicle_writes": plans.APPLY_VEHICLE_WRITES_SQL,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_against_sql(spark, sf001, name):
    assert_matches(getattr(plans, name)(spark, sf001), sf001, ORDERED[name], ordered=True)


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_against_sql(spark, sf001, name):
    assert_matches(getattr(plans, name)(spark, sf001), sf001, UNORDERED[name])


@pytest.mark.parametrize("name", ["apply_vehicle_writes", "insert_new_vehicles", "vehicle_nested_terms"])
def test_odd_tables(spark, odd, name):
    sql = {**ORDERED, **UNORDERED}[name]
    assert_matches(getattr(plans, name)(spark, odd), odd, sql, ordered=name in ORDERED)


def test_search_all_collections_keys(spark, sf001):
    got = plans.search_all_collections(spark, sf001)
    parts = []
    for table, key, cols in [
        ("vehicles", "doc_id", ["doc_id", "make", "model", "title", "color", "condition"]),
        ("businesses", "business_id", ["business_id", "name", "address", "city", "state", "postal_code", "categories"]),
        ("shop_orders", "order_id", ["user", "customer_gender", "currency"]),
    ]:
        cond = " OR ".join(
            f"coalesce(list_contains(regexp_extract_all(lower({c}), '[\\p{{L}}\\p{{N}}]+'), 'las'), false)" for c in cols
        )
        parts.append(f"SELECT '{table}' AS collection, CAST({key} AS VARCHAR) AS doc_id FROM {table} WHERE {cond}")
    _, exp = duck(sf001, " UNION ALL ".join(parts))
    assert sorted(rows_of(got.select("collection", "doc_id"))) == sorted(exp)
    assert len(exp) > 0
    import json

    for row in got.limit(20).collect():
        assert isinstance(json.loads(row.source), dict)


def brute_force_replay(snapshot, writes, fields):
    docs = {d["doc_id"]: (dict(d), 1, d["indexed_at"]) for d in snapshot}
    unapplied = []
    for w in sorted(writes, key=lambda w: w["write_id"]):
        cur = docs.get(w["doc_id"])
        if w["op"] == "put":
            body = {f: w[f] for f in fields}
            docs[w["doc_id"]] = (body, (cur[1] if cur else 0) + 1, w["written_at"])
        elif cur is None:
            unapplied.append(w["write_id"])
        else:
            body = dict(cur[0])
            body.update({f: w[f] for f in fields if w[f] is not None})
            docs[w["doc_id"]] = (body, cur[1] + 1, w["written_at"])
    return {k: (tuple(v[0][f] for f in fields), v[1], v[2]) for k, v in docs.items()}, sorted(unapplied)


def test_apply_writes_matches_sequential_replay(spark):
    t = datetime.datetime
    fields = ["make", "price"]
    # made-up snapshot and write log: put over existing, patch before create, repeated writes
    snapshot = [
        {"doc_id": "a", "make": "fiat", "price": 10.0, "indexed_at": t(2020, 1, 1)},
        {"doc_id": "b", "make": "audi", "price": None, "indexed_at": t(2020, 1, 1)},
    ]
    writes = [
        {"write_id": 1, "doc_id": "c", "op": "patch", "make": "x", "price": None, "written_at": t(2020, 1, 2)},
        {"write_id": 2, "doc_id": "c", "op": "put", "make": None, "price": 5.0, "written_at": t(2020, 1, 3)},
        {"write_id": 3, "doc_id": "c", "op": "patch", "make": "kia", "price": None, "written_at": t(2020, 1, 4)},
        {"write_id": 4, "doc_id": "a", "op": "patch", "make": None, "price": 12.5, "written_at": t(2020, 1, 5)},
        {"write_id": 5, "doc_id": "a", "op": "put", "make": "bmw", "price": None, "written_at": t(2020, 1, 6)},
        {"write_id": 6, "doc_id": "a", "op": "patch", "make": None, "price": 7.0, "written_at": t(2020, 1, 7)},
        {"write_id": 7, "doc_id": "d", "op": "patch", "make": "z", "price": 1.0, "written_at": t(2020, 1, 8)},
        {"write_id": 8, "doc_id": "a", "op": "patch", "make": "seat", "price": None, "written_at": t(2020, 1, 9)},
    ]
    snap_df = spark.createDataFrame(snapshot, "doc_id string, make string, price double, indexed_at timestamp_ntz")
    w_df = spark.createDataFrame(
        writes, "write_id long, doc_id string, op string, make string, price double, written_at timestamp_ntz"
    )
    docs, unapplied = keyed.apply_writes(snap_df, w_df, "doc_id", fields)
    expected, exp_unapplied = brute_force_replay(snapshot, writes, fields)
    got = {r.doc_id: ((r.make, r.price), r.version, r.updated_at) for r in docs.collect()}
    assert got == expected
    assert sorted(r.write_id for r in unapplied.collect()) == exp_unapplied


def test_range_buckets_keep_empty_and_overlap(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (7.0,), (None,)], "price double")
    ranges = [buckets.Range(None, 5.0), buckets.Range(5.0, 10.0), buckets.Range(4.0, 6.0), buckets.Range(100.0, None)]
    got = rows_of(buckets.range_buckets(df, "price", ranges))
    assert got == [
        ("*-5", None, 5.0, 1, 1.0),
        ("5-10", 5.0, 10.0, 2, 6.0),
        ("4-6", 4.0, 6.0, 1, 5.0),
        ("100-*", 100.0, None, 0, None),
    ]


def test_top_terms_breaks_ties_by_term(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (None,), (None,)], "make string")
    assert rows_of(buckets.top_terms(df, "make", 2)) == [("c", 2), ("a", 1)]


def test_insert_new_reports_conflicts(spark):
    existing = spark.createDataFrame([("a",)], "doc_id string")
    batch = spark.createDataFrame([("a", 1), ("b", 3), ("b", 2), ("c", 4)], "doc_id string, write_id long")
    inserted, conflicts = keyed.insert_new(existing, batch, "doc_id", "write_id")
    assert sorted(rows_of(inserted)) == [("b", 2), ("c", 4)]
    assert sorted(rows_of(conflicts)) == [("a", 1), ("b", 3)]
