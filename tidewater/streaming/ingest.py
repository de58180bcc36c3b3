"""Stream landed lines into tables with exactly-once batch writes.

A stream reads the landed-lines table (or any parquet folder it grows into)
from the beginning and then as files arrive. Its progress lives in a
checkpoint, so a restarted stream neither loses nor repeats lines. Each
micro-batch is persisted once and written to every sink under a folder named
by its batch id, overwriting that folder: a batch replayed after a failure
replaces its own output instead of appending twice.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.runtime import log


def stream_lines(spark: SparkSession, path: str, prefix: str, max_files: int = 200) -> DataFrame:
    """Landed lines whose ``file_path`` starts with ``prefix``, as a stream.

    The schema is taken from the files already there, so no inference runs per batch.
    A micro-batch takes at most ``max_files`` files, also when a backlog waits.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    folder = path
    if _is_file(spark, path):
        # a table kept as one file: watch its folder for files of that name
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder).filter(F.col("file_path").startswith(prefix))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def print_rows(rows) -> None:
    """Writes the only column of every row to the executor's stdout."""
    for (text,) in rows:
        sys.stdout.write(text + "\n")


def console_sink(df: DataFrame) -> None:
    """Sends every row to a console as a line of JSON; each executor prints its own rows,
    so nothing is gathered on the driver."""
    df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).foreachPartition(print_rows)


def batch_table_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_stream(
    stream: DataFrame,
    sinks: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
    checkpoint: str,
    console: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Runs ``stream`` into parquet sinks. ``sinks`` maps a name to
    ``(transform of the batch, table folder)``. ``console`` also prints what the sinks get.

    With ``available_now`` the query processes everything landed so far and
    stops (the job form); otherwise it keeps running on ``processing_time``
    and the query handle is returned.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, (transform, root) in sinks.items():
                transform(batch).write.mode("overwrite").parquet(batch_table_path(root, batch_id))
                log.info("stream batch %d written to %s", batch_id, name)
            if console:
                for transform, _ in sinks.values():
                    console_sink(transform(batch))
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def read_sink(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """A sink table written by :func:`run_stream`, without its batch-id column.

    ``schema`` (DDL of the sink's columns) lets an empty or not yet written sink
    read as an empty table.
    """
    from tidewater.sources.keyed import read_if_exists

    df = read_if_exists(spark, root)
    if df is None:
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")
