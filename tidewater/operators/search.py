"""Document lookups: token match, compound filters, paging and cross-collection search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.functions.text import has_token
from tidewater.operators.ranking import number_rows


def term_search(df: DataFrame, field: str, term: str) -> DataFrame:
    """Documents whose ``field`` holds ``term`` as a whole token, ignoring case."""
    return df.filter(has_token(field, term))


def bool_must(df: DataFrame, predicates) -> DataFrame:
    """Documents for which every predicate holds; a null result fails its clause."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & F.coalesce(p, F.lit(False))
    return df.filter(cond)


def page_rows(df: DataFrame, order, start: int, size: int) -> DataFrame:
    """Rows ``start`` (0-based) to ``start + size - 1`` of ``order``, plus ``total``.

    Rows are numbered where they are sorted, so a page far back gathers no more rows
    than the first one.
    """
    numbered = number_rows(df, order, "__place")
    total = numbered.select(F.count("*")).scalar()
    wanted = numbered.where(F.col("__place").between(start + 1, start + size))
    return wanted.orderBy("__place").drop("__place").withColumn("total", total)


def any_string_has_token(df: DataFrame, term: str) -> Column:
    """True when any top-level string column holds ``term`` as a token."""
    cond = F.lit(False)
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            cond = cond | has_token(F.col(f"`{f.name}`"), term)
    return cond


def search_collections(collections, term: str) -> DataFrame:
    """One token search across collections with different schemas.

    ``collections`` maps a name to ``(DataFrame, id column)``. Each match becomes
    ``(collection, doc_id, source)`` with the whole row as JSON, so the union has
    one schema whatever the collections hold.
    """
    parts = []
    for name, (df, id_col) in collections.items():
        parts.append(
            df.filter(any_string_has_token(df, term)).select(
                F.lit(name).alias("collection"),
                F.col(id_col).cast("string").alias("doc_id"),
                F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("source"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
