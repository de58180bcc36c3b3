import pytest

from tests.oracle import rows_of, sort_key
from tidewater.__main__ import main, resolve
from tidewater.plans import reviews
from tidewater.runtime import run_dir


def test_resolve_finds_jobs_and_rejects_others():
    assert resolve("reviews.top_cities") is reviews.top_cities
    for bad in ["top_cities", "reviews._nothing", "reviews.missing", "reviews."]:
        with pytest.raises(ValueError):
            resolve(bad)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_command_line_writes_the_job_result(spark, sf0001, fmt):
    out = f"{run_dir(spark, 'cli')}/top_cities"
    main(["reviews.top_cities", sf0001, out, "--format", fmt])
    expected = reviews.top_cities(spark, sf0001)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema(expected.schema)
    back = reader.load(out)
    assert back.columns == expected.columns
    assert sorted(rows_of(back), key=sort_key) == sorted(rows_of(expected), key=sort_key)
