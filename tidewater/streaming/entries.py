"""Follow an application log and keep every entry together with its stack trace.

Lines may arrive in any order, more than once, and in a later batch than their entry.
So the stream keeps the lines it has seen in a table, and each batch writes new
versions of just the entries that its lines can have changed. Both tables are written
in a folder per batch, which a batch that runs again after a failure replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import logs
from tidewater.streaming.ingest import batch_table_path

ENTRY_FIELDS = ["ts", "level", "logger", "line_number", "message"]
LINE = ["file_path", "line_no"]


def entries_with_traces(lines: DataFrame) -> DataFrame:
    """One row per entry line of ``lines`` (file_path, line_no, line): its fields and ``trace``,
    the continuation lines up to the next entry of its file. Lines before a first entry are left out."""
    linked = logs.link_continuations(logs.parse_app_lines(lines))
    entry = F.when(~F.col("continuation"), F.struct(*ENTRY_FIELDS))
    trace = F.array_sort(F.collect_list(F.when(F.col("continuation"), F.struct("line_no", "line"))))
    found = linked.where("entry_line_no is not null").groupBy("file_path", "entry_line_no").agg(F.max(entry).alias("entry"), trace.alias("trace"))
    return found.select("file_path", F.col("entry_line_no").alias("line_no"), "entry.*", F.transform("trace", lambda x: x["line"]).alias("trace"))


def reached_lines(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The lines of all entries whose trace the ``arrived`` lines can have changed.

    Per file these lie between the last entry before the first arrived line and the first
    entry after the last one, so lines that follow what is there reach back one entry.
    Of a line delivered several times the earliest delivery counts, then the smallest text.
    """
    span = arrived.groupBy("file_path").agg(F.min("line_no").alias("low"), F.max("line_no").alias("high"))
    lines = stored.join(span, "file_path").groupBy(*LINE, "low", "high").agg(F.min(F.struct("landed_at", "line")).alias("first")).select(*LINE, "low", "high", "first.line")
    entry = F.when(F.col("line").rlike(logs.APP_ENTRY), F.col("line_no"))
    edges = lines.groupBy("file_path").agg(F.max(F.when(entry < F.col("low"), entry)).alias("start"), F.min(F.when(entry > F.col("high"), entry)).alias("end"))
    inside = (F.col("line_no") >= F.coalesce("start", "low")) & F.coalesce(F.col("line_no") < F.col("end"), F.lit(True))
    return lines.join(edges, "file_path").where(inside).select(*LINE, "line")


def follow_entries(stream: DataFrame, out: str):
    """Run ``stream`` (file_path, line_no, line, landed_at) to its end; see :func:`stored_entries` for the result.

    Started again with the same ``out``, it goes on with what has landed since.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*LINE, "line", "landed_at").write.mode("overwrite").parquet(batch_table_path(f"{out}/lines", batch_id))
        arrived = spark.read.parquet(batch_table_path(f"{out}/lines", batch_id))
        stored = spark.read.parquet(f"{out}/lines").where(F.col("batch_id") <= batch_id)
        entries = entries_with_traces(reached_lines(stored, arrived))
        # a line that is no entry, though an earlier delivery may have made it one, has no trace at all
        others = arrived.select(*LINE).distinct().join(entries, LINE, "left_anti")
        entries.unionByName(others, allowMissingColumns=True).write.mode("overwrite").parquet(batch_table_path(f"{out}/entries", batch_id))

    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stored_entries(spark, out: str) -> DataFrame:
    """The latest version of every entry that :func:`follow_entries` has written to ``out``."""
    rows = spark.read.parquet(f"{out}/entries")
    latest = rows.groupBy(*LINE).agg(F.max_by(F.struct(*ENTRY_FIELDS, "trace"), "batch_id").alias("row"))
    return latest.select(*LINE, "row.*").where("trace is not null")
