import pytest

from tests.oracle import assert_matches
from tidewater.plans import inventory

CASES = {
    "flatten_org_pages": inventory.FLATTEN_ORG_PAGES_SQL,
    "org_inventory_counts": inventory.ORG_INVENTORY_COUNTS_SQL,
    "audit_org_pages": inventory.AUDIT_ORG_PAGES_SQL,
    "nest_org_inventory": inventory.NEST_ORG_INVENTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, folder, name, request):
    base = request.getfixturevalue(folder)
    assert_matches(getattr(inventory, name)(spark, base), base, CASES[name])


def test_pages_in_order_and_empty_lists(spark):
    # made-up pages for the test: one organisation spread over two pages, one
    # with nothing below it, an error page and a repeated landing of a line
    p1 = (
        '{"data":{"organizations":{"edges":['
        '{"node":{"name":"acme","repositories":{"edges":['
        '{"node":{"name":"b","languages":{"edges":[{"size":5,"node":{"name":"Go"}},'
        '{"size":2,"node":{"name":"C"}}]}}},'
        '{"node":{"name":"a","languages":{"edges":[]}}}],'
        '"pageInfo":{"endCursor":"r1","hasNextPage":true}}}},'
        '{"node":{"name":"empty","repositories":{"edges":[],'
        '"pageInfo":{"endCursor":null,"hasNextPage":false}}}}],'
        '"pageInfo":{"endCursor":"o1","hasNextPage":true}}}}'
    )
    p2 = (
        '{"data":{"organizations":{"edges":['
        '{"node":{"name":"acme","repositories":{"edges":['
        '{"node":{"name":"c","languages":{"edges":[{"size":1,"node":{"name":"Rust"}}]}}}],'
        '"pageInfo":{"endCursor":null,"hasNextPage":false}}}}],'
        '"pageInfo":{"endCursor":null,"hasNextPage":false}}}}'
    )
    err = '{"errors":[{"type":"RATE_LIMITED","message":"slow down"}]}'
    rows = [
        ("landing/org_pages/p1.json", 1, p1),
        ("landing/org_pages/p1.json", 1, p1),
        ("landing/org_pages/p2.json", 1, p2),
        ("landing/org_pages/p3.json", 1, err),
        ("landing/other/x.json", 1, p2),
    ]
    from tidewater.operators import pages as pg
    from pyspark.sql import functions as F

    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    pages = pg.parse_pages(lines.filter(F.col("file_path").startswith("landing/org_pages/")))
    orgs = pg.org_nodes(pages)
    nested = {r["org"]: [(x["name"], list(x["languages"])) for x in r["repos"]] for r in pg.nest(orgs).collect()}
    assert nested == {"acme": [("b", ["Go", "C"]), ("a", []), ("c", ["Rust"])], "empty": []}
    flat = sorted(pg.flatten(orgs).collect(), key=str)
    assert len(flat) == 5
    assert ("empty", None, None, None) in [tuple(r) for r in flat]
    assert ("acme", "a", None, None) in [tuple(r) for r in flat]
    counts = {r["org"]: r["repos"] for r in pg.repo_counts(orgs).collect()}
    assert counts == {"acme": 3, "empty": 0}
    audit = sorted(tuple(r) for r in pg.audit(pages).collect())
    assert audit == [
        ("landing/org_pages/p1.json", "orgs_next", None, "o1", None),
        ("landing/org_pages/p1.json", "repos_next", "acme", "r1", None),
        ("landing/org_pages/p3.json", "errors", None, None, "slow down"),
    ]
