"""Keyed document tables: insert-if-new, lookups by id, and replaying a write log
of whole-document puts and partial patches.

Plain parquet has no MERGE, so every operation is a transform whose result is
written to a new location or appended; stored rows are never overwritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window
from pyspark.sql.utils import AnalysisException

from tidewater.runtime import checkpoint_root

#: Parts by key that a keyed table is stored in. A table keeps the number it began with;
#: choose it so that one part of the full table suits one task.
BUCKETS = 16


def read_if_exists(spark, path: str):
    """The parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def first_per_key(df: DataFrame, key: str, order, largest: bool = False) -> DataFrame:
    """One row per ``key``: the row with the smallest (or largest) ``order``.

    ``order`` is a column name, a Column or a list of them, compared left to right.
    An aggregate (``min_by``/``max_by`` over the whole row) instead of a window, so
    a hot key is combined map-side rather than sorted in one task.
    """
    cols = df.columns
    orders = order if isinstance(order, (list, tuple)) else [order]
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in orders])
    pick = F.max_by if largest else F.min_by
    return (
        df.groupBy(key)
        .agg(pick(F.struct(*[F.col(f"`{c}`") for c in cols]), rank).alias("_row"))
        .select("_row.*")
    )


def insert_new(existing: DataFrame | None, batch: DataFrame, key: str, order, largest: bool = False):
    """Rows of ``batch`` to insert and the conflicting rows.

    A batch row conflicts when its key is already stored, or when another row of
    the batch with the same key ranks first by ``order`` (column names). Returns
    ``(inserted, conflicts)``; rows tied with the winner on key and order count as
    the winner.
    """
    fresh = batch if existing is None else batch.join(existing.select(key), key, "left_anti")
    inserted = first_per_key(fresh, key, order, largest)
    return inserted, conflicting(batch, inserted, key, order)


def conflicting(batch: DataFrame, inserted: DataFrame, key: str, order) -> DataFrame:
    """The rows of ``batch`` that are not among the ``inserted`` ones by key and order."""
    orders = list(order) if isinstance(order, (list, tuple)) else [order]
    join_keys = [key] + [o for o in orders if isinstance(o, str)]
    return batch.join(inserted.select(*join_keys), join_keys, "left_anti")


def open_table(spark, path: str, key: str, schema: StructType, buckets: int = BUCKETS) -> DataFrame:
    """The keyed table at ``path``, empty if nothing has been stored there.

    Its files are bucketed by ``key``, so a join on the key reads them part by part and
    shuffles the other side only. The session's catalog needs to know about buckets; the
    table is entered there under a name made from its path, and its files stay where they are.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    where = path.replace("\\", "\\\\").replace("'", "\\'")
    name = table_name(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{where}'")
    return spark.table(name)


def table_name(path: str) -> str:
    """The catalog name of the keyed table at ``path``."""
    return f"keyed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def insert_into(
    spark, path: str, batch: DataFrame, key: str, order, largest: bool = False, on_conflict: str = "skip", buckets: int = BUCKETS
) -> DataFrame:
    """Appends the new rows of ``batch`` to the keyed table at ``path``.

    Keys already stored are skipped, so repeating a load is a no-op; with ``on_conflict``
    ``"error"`` they raise a ValueError before anything is written, as do keys that
    differing rows of the batch share. Returns the conflicting rows (not yet computed).
    Only the batch is shuffled, however large the table is.
    """
    if on_conflict not in ("skip", "error"):
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    checkpoint_root(spark)
    existing = open_table(spark, path, key, batch.schema, buckets)
    inserted, _ = insert_new(existing, batch, key, order, largest)
    inserted = inserted.checkpoint()  # conflicts are told from these rows after the table has changed
    conflicts = conflicting(batch, inserted, key, order)
    if on_conflict == "error" and (first := conflicts.first()):
        raise ValueError(f"{key} {first[key]!r} is stored already or occurs twice; nothing was written")
    inserted.select(*existing.columns).repartition(buckets, key).write.insertInto(table_name(path))
    return conflicts


def update_newest(spark, path: str, batch: DataFrame, key: str, order: list[str], buckets: int = BUCKETS) -> None:
    """Brings the keyed table at ``path`` up to date with ``batch``.

    Of the rows with one key, the one with the largest ``order`` counts; nulls are
    smallest. A row is stored only if it outranks the one stored, so batches may come
    in any order and more than once. ``read_newest`` passes over outranked rows, which
    stay in the files. Only the batch is shuffled, however large the table is.
    """
    checkpoint_root(spark)
    open_table(spark, path, key, batch.schema, buckets)
    existing = _refreshed(spark, path)
    stored = existing.groupBy(key).agg(F.max(F.struct(*order)).alias("_stored"))
    newest = first_per_key(batch, key, order, largest=True).join(stored, key, "left")
    newer = newest.where(F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored"))).select(*existing.columns).checkpoint()
    newer.repartition(buckets, key).write.insertInto(table_name(path))


def read_newest(spark, path: str, key: str, order: list[str]) -> DataFrame:
    """The row that counts for each key of a table kept by ``update_newest``."""
    return first_per_key(_refreshed(spark, path), key, order, largest=True)


def _refreshed(spark, path: str) -> DataFrame:
    """The keyed table with the files that other sessions, such as a stream's, have added."""
    spark.catalog.refreshTable(table_name(path))
    return spark.table(table_name(path))


def lookup(ids: DataFrame, docs: DataFrame, key: str, fields) -> DataFrame:
    """``(key, found, *fields)`` for every requested id; fields are null when not found."""
    stored = docs.select(F.col(key), F.lit(True).alias("found"), *fields)
    return ids.select(key).distinct().join(stored, key, "left").select(
        key, F.coalesce("found", F.lit(False)).alias("found"), *fields
    )


def apply_writes(
    snapshot: DataFrame,
    writes: DataFrame,
    key: str,
    fields,
    seq: str = "write_id",
    op: str = "op",
    written_at: str = "written_at",
    indexed_at: str = "indexed_at",
):
    """Replays a write log over a document snapshot.

    Writes apply in ``seq`` order: a ``put`` creates or wholly replaces a document
    (nulls included); a ``patch`` sets its non-null fields on a document that exists
    at that point and is otherwise not applied. Returns ``(documents, unapplied)``:
    one row per resulting document with ``version`` (1 for a snapshot document plus
    one per applied write) and ``updated_at``, and the patches that met no document.

    The replay needs no per-document list: one aggregate finds each document's first
    and last put, a join brings those bounds to the patches, and a second aggregate
    takes, per field, the latest non-null patch value after the last put.
    """
    order = F.struct(F.col("_src"), F.col("_seq"))
    snap = snapshot.select(
        key, *fields,
        F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_seq"),
        F.lit("put").alias("_op"), F.col(indexed_at).alias("_ts"),
    )
    log = writes.select(
        key, *fields,
        F.lit(1).alias("_src"), F.col(seq).cast("long").alias("_seq"),
        F.col(op).alias("_op"), F.col(written_at).alias("_ts"),
    )
    events = snap.unionByName(log).withColumn("_order", order)
    is_put = F.col("_op") == "put"
    puts = events.groupBy(key).agg(
        F.min(F.when(is_put, F.col("_order"))).alias("first_put"),
        F.max(F.when(is_put, F.struct("_order", "_ts", F.struct(*fields).alias("doc")))).alias("last_put"),
        F.count_if(is_put & (F.col("_src") == 1)).alias("put_writes"),
        F.max(F.when(is_put, F.col("_src") == 0)).alias("in_snapshot"),
    )
    patches = events.filter(F.col("_op") == "patch").join(
        puts.select(key, "first_put", F.col("last_put._order").alias("last_order")), key, "left"
    )
    applies = F.col("first_put").isNotNull() & (F.col("_order") > F.col("first_put"))
    unapplied = patches.filter(~applies).select(key, F.col("_seq").alias(seq))
    after_last = F.col("_order") > F.col("last_order")
    patch_state = (
        patches.filter(applies)
        .groupBy(key)
        .agg(
            F.count("*").alias("patch_writes"),
            F.max(F.struct("_order", "_ts")).alias("last_patch"),
            *[
                F.max(F.when(after_last & F.col(f).isNotNull(), F.struct(F.col("_order"), F.col(f).alias("v")))).alias(f"_p_{f}")
                for f in fields
            ],
        )
    )
    docs = puts.filter(F.col("first_put").isNotNull()).join(patch_state, key, "left")
    last_ts = F.when(
        F.col("last_patch").isNotNull() & (F.col("last_patch._order") > F.col("last_put._order")),
        F.col("last_patch._ts"),
    ).otherwise(F.col("last_put._ts"))
    result = docs.select(
        key,
        *[F.coalesce(F.col(f"_p_{f}.v"), F.col(f"last_put.doc.{f}")).alias(f) for f in fields],
        (
            F.col("in_snapshot").cast("long")
            + F.col("put_writes")
            + F.coalesce(F.col("patch_writes"), F.lit(0))
        ).alias("version"),
        last_ts.alias("updated_at"),
    )
    return result, unapplied


def value_history(snapshot: DataFrame, writes: DataFrame, key: str, field: str) -> DataFrame:
    """The periods in which ``field`` of each document kept its value.

    ``snapshot`` (key, field, ``set_at``) is what the log starts from; ``writes`` also
    has ``write_id`` and ``op`` and is applied in that order, as ``apply_writes`` does.
    A null is a value like any other. Returns the key, ``period`` (from 1), the field,
    ``valid_from`` and ``valid_to`` (null for the last period).
    """
    start = snapshot.select(key, field, "set_at", F.lit(None).cast("long").alias("write_id"), F.lit("put").alias("op"))
    log = start.unionByName(writes.select(key, field, "set_at", "write_id", "op"))
    order = Window.partitionBy(key).orderBy(F.col("write_id").asc_nulls_first())
    exists = F.max(F.col("op") == "put").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        log.where((F.col("op") == "put") | (F.col("op") == "patch") & F.col(field).isNotNull())
        .withColumn("exists", exists)
        .where("exists")
        .withColumns({"first": F.row_number().over(order) == 1, "before": F.lag(field).over(order)})
        .where(F.col("first") | ~F.col(field).eqNullSafe(F.col("before")))
        .select(key, F.row_number().over(order).alias("period"), field, F.col("set_at").alias("valid_from"), F.lead("set_at").over(order).alias("valid_to"))
    )
