"""Categories of any depth and references that lead nowhere, on made-up rows and against SQL."""

import pytest

from tests.oracle import assert_matches
from tidewater.operators import catalog, quality
from tidewater.plans import catalog as catalog_jobs
from tidewater.plans import quality as quality_jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (catalog_jobs.category_product_counts, catalog_jobs.CATEGORY_PRODUCT_COUNTS_SQL),
        (quality_jobs.validate_references, quality_jobs.VALIDATE_REFERENCES_SQL),
    ],
)
def test_against_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), base, sql)


def test_missing_values_are_counted_and_written(spark, tmp_path):
    def column(*values):
        return spark.createDataFrame([(v,) for v in values], "v string")

    checks = {"good": (column("a", "a", None), column("a", "a", "b")), "bad": (column("a", "x", "x", "X", ""), column("a", None)), "none": (column(None), column("a"))}
    got = quality.check_references(spark, checks, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [("good", 2, 0, 0, True), ("bad", 5, 4, 3, False), ("none", 0, 0, 0, True)]
    assert [p.name for p in (tmp_path / "out").glob("check=*")] == ["check=bad"]
    missing = spark.read.parquet(str(tmp_path / "out" / "check=bad")).collect()
    assert sorted((r.value, r.rows) for r in missing) == [("", 1), ("X", 1), ("x", 2)]
