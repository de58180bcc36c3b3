"""tidewater: DataFrame operators and jobs for review, catalogue, search-style,
ingest, reporting and model workloads, built on Spark SQL, Structured Streaming
and MLlib.

Every operator is a plain function from DataFrames to a DataFrame, so it can be
chained with ``DataFrame.transform``. Jobs that read whole tables live in
``tidewater.plans``; each takes ``(spark, base_dir)`` where ``base_dir`` holds one
parquet dataset per table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
