"""Run one job and write its result.

    python -m tidewater reviews.top_cities /data/tables /data/out/top_cities
    python -m tidewater web.web_report /data/tables /data/out/report --format csv

The job is ``<module>.<function>`` of ``tidewater.plans``; it reads the
``<table>.parquet`` inputs under the tables folder. The session comes from
``spark-submit`` or the environment, so cluster settings (including
``spark.checkpoint.dir`` for jobs that checkpoint or stream) are taken as given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function named ``<module>.<function>`` in ``tidewater.plans``."""
    module, _, name = job.rpartition(".")
    if not module or not name or name.startswith("_"):
        raise ValueError(f"job must be <module>.<function>, got {job!r}")
    fn = getattr(importlib.import_module(f"tidewater.plans.{module}"), name, None)
    if not callable(fn):
        raise ValueError(f"no job {name!r} in tidewater.plans.{module}")
    return fn


def run(spark: SparkSession, job: str, tables: str, out: str, fmt: str = "parquet") -> None:
    """Runs ``job`` over ``tables`` and writes the result to ``out`` (replacing it)."""
    writer = resolve(job)(spark, tables).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(out)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description="Run one job and write its result.")
    parser.add_argument("job", help="<module>.<function> of tidewater.plans, e.g. reviews.top_cities")
    parser.add_argument("tables", help="folder holding the <table>.parquet inputs")
    parser.add_argument("out", help="where the result is written; replaced if present")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewater {args.job}").getOrCreate()
    run(spark, args.job, args.tables, args.out, args.format)


if __name__ == "__main__":
    main()
