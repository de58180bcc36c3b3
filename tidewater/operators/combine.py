"""Aggregates by key that a user defines in three functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def combine_by_key(
    df: DataFrame, keys: list[str], values: list[str], partial: str, start: Callable[..., tuple], add: Callable[..., tuple], merge: Callable[[tuple, tuple], tuple], held: int = 100_000
) -> DataFrame:
    """One row per key: the ``keys``, then the fields of its ``partial`` result (names and types in DDL).

    ``start(*values)`` makes a partial result from a key's first row, ``add(partial,
    *values)`` takes in another row, and ``merge(partial, partial)`` joins two results.
    Each task folds its rows as it reads them and sends one partial result per key (or
    more, where it meets over ``held`` keys), so a frequent key is no more to shuffle or
    to hold than a rare one. Rows come in no fixed order: the functions have to give the
    same result in any. A null key is a key of its own; an empty table gives no rows.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(partial)])
    types, width = df.sparkSession.createDataFrame([], schema).toArrow().schema, len(keys)

    def rows(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple]:
        return zip(*(batch.column(c).to_pylist() for c in names), strict=True)

    def packed(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types.types, strict=True)], schema=types)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple] = {}
        for batch in batches:
            for row in rows(batch, batch.schema.names):
                key, value = row[:width], row[width:]
                found[key] = add(found[key], *value) if key in found else start(*value)
            if len(found) > held:
                yield packed([k + v for k, v in found.items()])
                found = {}
        if found:
            yield packed([k + v for k, v in found.items()])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for row in rows(batch, types.names):
                if row[:width] == key:
                    state = merge(state, row[width:])
                    continue
                if key is not None:
                    done.append(key + state)
                key, state = row[:width], row[width:]
            if done:
                yield packed(done)
        if key is not None:
            yield packed([key + state])

    partials = df.select(*keys, *values).mapInArrow(fold, schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, schema)
