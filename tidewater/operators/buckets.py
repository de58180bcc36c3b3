"""Bucket aggregations over a document table: top terms with metrics, ranges,
terms crossed with ranges, and two-level bucket trees.

Results are flat rows, one per leaf bucket, with parent metrics repeated. Every
operator aggregates first and ranks the aggregated rows, so a hot term costs one
partial row per task; limits give the ranked sets a proven size bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Range:
    """A bucket ``[lo, hi)``; ``None`` leaves that end open."""

    lo: object = None
    hi: object = None

    def key(self) -> str:
        def end(v):
            if v is None:
                return "*"
            if isinstance(v, float) and v.is_integer():
                return str(int(v))
            return str(v)

        return f"{end(self.lo)}-{end(self.hi)}"

    def holds(self, c: Column) -> Column:
        cond = c.isNotNull()
        if self.lo is not None:
            cond = cond & (c >= F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (c < F.lit(self.hi))
        return cond


def top_terms(df: DataFrame, field: str, size: int = 10, metrics=()) -> DataFrame:
    """The ``size`` most frequent non-null values as ``(term, doc_count, *metrics)``.

    Ties at the cut are broken by the term, so the result is deterministic.
    """
    return (
        df.filter(F.col(field).isNotNull())
        .groupBy(F.col(field).alias("term"))
        .agg(F.count("*").alias("doc_count"), *metrics)
        .orderBy(F.col("doc_count").desc(), F.col("term"))
        .limit(size)
    )


def range_buckets(df: DataFrame, field: str, ranges, value: str | None = None) -> DataFrame:
    """``(key, from, to, doc_count, avg)`` per range; ranges may overlap; empty ones kept.

    One global aggregate with a conditional count and average per range, so the
    table is scanned once with no join or per-row explode.
    """
    value = value or field
    c = F.col(field)
    aggs = []
    for i, r in enumerate(ranges):
        inside = r.holds(c)
        aggs += [F.count_if(inside).alias(f"n{i}"), F.avg(F.when(inside, F.col(value))).alias(f"a{i}")]
    row = df.agg(*aggs)
    buckets = [
        F.struct(
            F.lit(r.key()).alias("key"),
            F.lit(r.lo).cast("double").alias("from"),
            F.lit(r.hi).cast("double").alias("to"),
            F.col(f"n{i}").alias("doc_count"),
            F.col(f"a{i}").alias("avg"),
        )
        for i, r in enumerate(ranges)
    ]
    return row.select(F.inline(F.array(*buckets)))


def terms_range_stats(
    df: DataFrame, field: str, range_field: str, ranges, value: str, size: int = 10
) -> DataFrame:
    """Per top term and range: ``doc_count`` and stats (count, min, max, avg, sum) of ``value``.

    Ranking and every range's statistics come from one grouped aggregate. An
    empty bucket keeps its row with count and sum 0 and the other stats null.
    """
    rc, v = F.col(range_field), F.col(value)
    aggs = []
    for i, r in enumerate(ranges):
        inside = r.holds(rc)
        priced = F.when(inside, v)
        aggs += [
            F.count_if(inside).alias(f"d{i}"),
            F.count(priced).alias(f"c{i}"),
            F.min(priced).alias(f"mn{i}"),
            F.max(priced).alias(f"mx{i}"),
            F.avg(priced).alias(f"av{i}"),
            F.coalesce(F.sum(priced), F.lit(0.0)).alias(f"s{i}"),
        ]
    ranked = (
        df.filter(F.col(field).isNotNull())
        .groupBy(F.col(field).alias("term"))
        .agg(F.count("*").alias("all_docs"), *aggs)
        .orderBy(F.col("all_docs").desc(), F.col("term"))
        .limit(size)
    )
    cells = [
        F.struct(
            F.lit(r.key()).alias("range_key"),
            F.col(f"d{i}").alias("doc_count"),
            F.col(f"c{i}").alias("count"),
            F.col(f"mn{i}").alias("min"),
            F.col(f"mx{i}").alias("max"),
            F.col(f"av{i}").alias("avg"),
            F.col(f"s{i}").alias("sum"),
        )
        for i, r in enumerate(ranges)
    ]
    return ranked.select("term", F.inline(F.array(*cells)))


def nested_terms(
    df: DataFrame, outer: str, inner: str, value: str, outer_size: int = 10, inner_size: int = 10
) -> DataFrame:
    """Two-level buckets: top ``outer`` values with their count and mean ``value``, and
    within each, the top ``inner`` values with their count, min and max ``value``.

    One shuffle builds the (outer, inner) cells; parent metrics are rolled up from
    all cells of the parent (including a null inner value) before children are cut.
    """
    cells = (
        df.filter(F.col(outer).isNotNull())
        .groupBy(outer, inner)
        .agg(
            F.count("*").alias("n"),
            F.sum(value).alias("s"),
            F.count(value).alias("c"),
            F.min(value).alias("mn"),
            F.max(value).alias("mx"),
        )
    )
    parents = (
        cells.groupBy(outer)
        .agg(F.sum("n").alias("outer_count"), (F.sum("s") / F.sum("c")).alias("outer_avg"))
        .orderBy(F.col("outer_count").desc(), F.col(outer))
        .limit(outer_size)
    )
    rank = F.row_number().over(Window.partitionBy(outer).orderBy(F.col("n").desc(), F.col(inner)))
    children = (
        cells.filter(F.col(inner).isNotNull())
        .join(parents.select(outer), outer, "left_semi")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= inner_size)
    )
    return (
        parents.join(children, outer)
        .select(outer, "outer_count", "outer_avg", inner, "n", "mn", "mx")
        .orderBy(F.col("outer_count").desc(), F.col(outer), F.col("n").desc(), F.col(inner))
    )


def nested_terms_by_metric(
    df: DataFrame, outer: str, inner: str, metric: Column, outer_size: int = 50, inner_size: int = 50
) -> DataFrame:
    """Two-level buckets ranked by a summed metric instead of the document count.

    ``metric`` is a per-row Column (for example the spend of one order); outer
    buckets are ranked by its sum over all their rows, inner ones within each.
    Returns ``(outer, outer_metric, inner, inner_metric)``.
    """
    cells = (
        df.filter(F.col(outer).isNotNull())
        .withColumn("_m", metric)
        .groupBy(outer, inner)
        .agg(F.sum("_m").alias("m"))
    )
    parents = (
        cells.groupBy(outer)
        .agg(F.sum("m").alias("outer_m"))
        .orderBy(F.col("outer_m").desc(), F.col(outer))
        .limit(outer_size)
    )
    rank = F.row_number().over(Window.partitionBy(outer).orderBy(F.col("m").desc(), F.col(inner)))
    children = (
        cells.filter(F.col(inner).isNotNull())
        .join(parents.select(outer), outer, "left_semi")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= inner_size)
    )
    return (
        parents.join(children, outer)
        .select(outer, "outer_m", inner, "m")
        .orderBy(F.col("outer_m").desc(), F.col(outer), F.col("m").desc(), F.col(inner))
    )


def top_n_per_group(df: DataFrame, keys, order, n: int) -> DataFrame:
    """Keeps the first ``n`` rows of each group by ``order`` (a rank filter)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")
