"""Positions in one total order over a table of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.runtime import checkpoint_root


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: the 1-based position of each row by ``order``, over the whole table.

    Spark sorts by ranges, so each task holds one run of the order. The sorted rows
    are checkpointed with their place in their run; what is added to it, the number of
    rows in all runs before, comes from a table with one row per task. No task ever
    holds more than its run. ``order`` should tell all rows apart: tied rows get
    positions next to each other, in any order, and stay in one task.
    """
    checkpoint_root(df.sparkSession)
    run, place = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    ordered = df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    runs = ordered.groupBy(run.alias("__run")).agg(F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__run")) - F.col("__rows")
    offsets = runs.select("__run", before.alias("__before"))
    return (
        ordered.withColumn("__run", run)
        .join(F.broadcast(offsets), "__run")  # one row per task of the sort
        .withColumn(name, place + F.col("__before") + 1)
        .drop("__run", "__at", "__before")
    )
