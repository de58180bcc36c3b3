"""Bounded, repeatable samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_keys(labels: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (at most twice as many), as ``key`` and ``label``.

    The same rows always give the same sample. Rows without a label are left out.
    """
    labels = labels.where(F.col(label).isNotNull()).select(key, label)
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(share)
    return labels.where(_dice(key) < share * 1_000_000).limit(2 * len(counts) * per_label)


def _dice(key: str) -> Column:
    """A number below 1,000,000 that the key decides."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000))


def sample_texts(docs: DataFrame, label: str, per_label: int, chars: int, key: str = "doc_id") -> pa.Table:
    """About ``per_label`` rows of each label value, as (text, label), with one
    excerpt of at most ``chars`` characters from a place in the text that its key
    decides. Equal excerpts count once. Rows without text or label are left out.

    The result holds at most 2 * labels * per_label * chars characters, whatever
    the size of ``docs``. The same rows always give the same sample.
    """
    docs = docs.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in docs.groupBy(label).count().collect()}
    if not counts:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.string())})
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(share)
    return (
        docs.where(_dice(key) < share * 1_000_000)
        .select(excerpt(F.col("text"), F.col(key), chars).alias("text"), F.col(label).alias("label"))
        .distinct()
        .orderBy(F.xxhash64("text"), "label")
        .limit(2 * len(counts) * per_label)
        .toArrow()
    )


def excerpt(text: Column, key: Column, chars: int) -> Column:
    """``chars`` characters of ``text`` from a place that ``key`` decides; all of a shorter text."""
    room = F.greatest(F.length(text) - chars, F.lit(0))
    return F.substring(text, (F.pmod(F.xxhash64(key), room + 1) + 1).cast("int"), F.lit(chars))
