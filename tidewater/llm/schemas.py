"""Schemas of results that keep a table's key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def keyed(docs: DataFrame, key: str, columns: str) -> StructType:
    """The column ``key`` as in ``docs``, then ``columns`` (names and types in DDL)."""
    return StructType([docs.schema[key], *StructType.fromDDL(columns).fields])
