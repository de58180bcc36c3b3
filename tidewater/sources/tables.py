"""Named parquet tables below one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name``; ``columns`` prunes the scan to those columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    """Load each table and register it as a temp view under its own name."""
    frames = {}
    for name in names:
        frames[name] = read_table(spark, base_dir, name)
        frames[name].createOrReplaceTempView(name)
    return frames
