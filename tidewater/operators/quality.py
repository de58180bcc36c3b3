"""Data-quality checks: null counts, repeated keys and rows, rule expectations
and table profiles.

Every check is one aggregation over the table. Per-column counts are computed in
a single pass (one ``agg`` with a count per column) instead of one job per
column, and the one-row result is unpivoted with ``inline`` so no result passes
through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def repeated_groups(df: DataFrame, cols=None, count_name: str = "count") -> DataFrame:
    """Groups of ``cols`` (default all columns) holding more than one row, with their size.

    ``groupBy`` treats a null as equal to a null. The count is combined map-side,
    so a hot key costs one partial row per task before the shuffle.
    """
    cols = list(cols or df.columns)
    return (
        df.groupBy(*[_q(c) for c in cols])
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def column_null_counts(df: DataFrame) -> DataFrame:
    """One row per column in table order: column_name, rows, nulls.

    A NaN is a value, not a null.
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(_q(c).isNull(), 1)).alias(f"__n{i}") for i, c in enumerate(names)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("rows"), F.col(f"__n{i}").alias("nulls"))
            for i, c in enumerate(names)
        ]
    )
    return counts.select(F.inline(rows))


def null_verdicts(counts: DataFrame, mode: str = "any") -> DataFrame:
    """``passed`` per column: mode 'any' fails on any null, mode 'all' only when every row is null."""
    if mode == "any":
        passed = F.col("nulls") == 0
    elif mode == "all":
        passed = (F.col("nulls") < F.col("rows")) | (F.col("rows") == 0)
    else:
        raise ValueError(f"unknown null-check mode {mode!r}")
    return counts.withColumn("passed", passed)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: name, SQL type, non-null count, rows and columns."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_q(f.name)).alias(f"__c{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__c{i}").alias("non_null"),
                F.col("__rows").alias("rows"),
                F.lit(len(fields)).alias("columns"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def looked_up(values: DataFrame, known: DataFrame) -> DataFrame:
    """``(value, rows, found)``: each distinct non-null value of the only column of ``values``,
    how often it occurs, and whether the only column of ``known`` holds it.

    Values are counted first and only then looked up, so one that a third of all rows
    refer to is a single row in the join.
    """
    counted = values.toDF("value").where("value is not null").groupBy("value").agg(F.count("*").alias("rows"))
    held = known.toDF("value").distinct().withColumn("held", F.lit(True))
    return counted.join(held, "value", "left").select("value", "rows", F.coalesce("held", F.lit(False)).alias("found"))


def check_references(spark: SparkSession, checks: dict[str, tuple[DataFrame, DataFrame]], out: str) -> DataFrame:
    """Whether all values of one column occur in another, for each named pair of one-column tables.

    Returns check, checked (values looked up, repeats included), dangling (those not
    found), missing_values (distinct ones not found) and passed. The missing values of
    failed checks, with how often each occurs, are written to ``out`` in a folder per
    check (``check=<name>``); the counts are taken in the same pass. A failed check never
    raises, and one without values passes.
    """
    found = [looked_up(values, known).select(F.lit(name).alias("check"), F.col("value").cast("string").alias("value"), "rows", "found") for name, (values, known) in checks.items()]
    missing, counts = ~F.col("found"), Observation()
    metrics = []
    for i, name in enumerate(checks):
        mine = F.col("check") == name
        metrics += [
            F.sum(F.when(mine, F.col("rows"))).alias(f"checked{i}"), F.sum(F.when(mine & missing, F.col("rows"))).alias(f"dangling{i}"), F.count_if(mine & missing).alias(f"missing{i}")
        ]
    seen = reduce(DataFrame.unionByName, found).observe(counts, *metrics)
    seen.where(missing).select("check", "value", "rows").write.partitionBy("check").parquet(out)
    of = {k: v or 0 for k, v in counts.get.items()}
    verdicts = [(name, of[f"checked{i}"], of[f"dangling{i}"], of[f"missing{i}"], of[f"dangling{i}"] == 0) for i, name in enumerate(checks)]
    return spark.createDataFrame(verdicts, "check string, checked long, dangling long, missing_values long, passed boolean")


def row_rules(df: DataFrame, rules: dict[str, Column], table_rules: dict[str, bool] | None = None) -> DataFrame:
    """Evaluate expectations in one pass: rule, failing, passed.

    ``rules`` maps a name to a Column that is true on a failing row (null counts
    as not failing). ``table_rules`` maps a name to a fact known from the schema;
    ``False`` fails it. The built-in table rule ``has_rows`` fails on an empty table.
    """
    table_rules = dict(table_rules or {})
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(cond, 1)).alias(f"__r{i}") for i, cond in enumerate(rules.values())],
    )
    entries = []
    for name, ok in table_rules.items():
        entries.append(F.struct(F.lit(name).alias("rule"), F.lit(0 if ok else 1).cast("bigint").alias("failing")))
    entries.append(
        F.struct(F.lit("has_rows").alias("rule"), F.when(F.col("__rows") > 0, 0).otherwise(1).cast("bigint").alias("failing"))
    )
    for i, name in enumerate(rules):
        entries.append(F.struct(F.lit(name).alias("rule"), F.col(f"__r{i}").alias("failing")))
    return agg.select(F.inline(F.array(*entries))).withColumn("passed", F.col("failing") == 0)
