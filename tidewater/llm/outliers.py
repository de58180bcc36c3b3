"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Each document becomes a short vector of transformed text statistics. For every
language and source the centre and shape of the ordinary documents are estimated
by minimum covariance determinant: starting from medians, each round keeps the
three quarters of the rows nearest to the current estimate and estimates again
from those. A document far from its group by Mahalanobis distance is rejected;
labelled documents say how far is too far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import SPACE, mix, split_words, text_slices, windows
from tidewater.runtime import checkpoint_root
from tidewater.sources.tables import read_table

#: Columns that the limits use, then others that only the vector uses.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits")
#: Words in a window that is looked for again in the same text.
WINDOW = 8

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"[#*$%&|<>]"[1:-1], np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_NEWLINE = np.arange(256) == 10

#: The vector: mean word length, then shares of symbols, repeated lines, repeated
#: words, capitals and digits. The logarithm and square roots even out the spread.
VECTOR = {
    "v0": "ln(greatest(word_chars, 1) / greatest(n_words, 1))",
    "v1": "sqrt(n_symbols / greatest(word_chars, 1))",
    "v2": "sqrt(n_dup_lines / greatest(n_lines, 1))",
    "v3": "sqrt(n_repeat_words / greatest(n_words, 1))",
    "v4": "sqrt(n_upper / greatest(word_chars, 1))",
    "v5": "sqrt(n_digits / greatest(word_chars, 1))",
}
#: Standard deviations below which a difference in a statistic means nothing.
LEAST_SPREAD = (0.08, 0.05, 0.12, 0.12, 0.05, 0.05)


def text_counts(texts: pa.Array) -> np.ndarray:
    """The columns COUNTS (one row per text)."""
    words = split_words(texts)
    data, n, bounds = words.data, len(texts), words.bounds

    def total(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])

    each = np.diff(words.first)
    whole = (data & 0xC0) != 0x80  # first byte of a character
    lines = split_words(texts, gaps=_NEWLINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text = np.repeat(np.arange(n), np.diff(lines.first))[filled]
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    distinct = np.unique(lines.hashes()[filled] ^ salt[line_text], return_index=True)[1]
    n_lines = np.bincount(line_text, minlength=n)
    word_text = np.repeat(np.arange(n), each)
    found = windows(words.hashes(), WINDOW)
    inside = np.flatnonzero(word_text[: len(found)] == word_text[WINDOW - 1 :]) if len(found) else np.zeros(0, int)
    _, group, times = np.unique(found[inside] ^ salt[word_text[inside]], return_inverse=True, return_counts=True)
    again = inside[times[group] > 1]
    cover = np.bincount(again, minlength=len(word_text) + WINDOW) - np.bincount(again + WINDOW, minlength=len(word_text) + WINDOW)
    repeated = np.bincount(word_text[np.cumsum(cover)[: len(word_text)] > 0], minlength=n)
    return np.column_stack(
        [each, total(whole & ~SPACE[data]), total(_SYMBOL[data]), n_lines - np.bincount(line_text[distinct], minlength=n), repeated, n_lines, total(_UPPER[data]), total(_DIGIT[data])]
    ).astype(np.int64)


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts COUNTS of its ``text``; a null text counts as empty."""
    schema = docs.select(*keep).schema
    for name in COUNTS:
        schema = schema.add(name, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                counts = text_counts(texts)
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(at, len(texts)) for c in keep] + [pa.array(c) for c in counts.T], names=schema.names)

    return docs.select(*keep, "text").mapInArrow(count, schema)


def chi_square(p: float, degrees: int) -> float:
    """Quantile ``p`` of the chi-square distribution, by Wilson and Hilferty."""
    from statistics import NormalDist

    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(p) * part**0.5) ** 3


def _distance(d: int) -> str:
    """Squared Mahalanobis distance of v0.. from the centre m0.. under the inverse p0_0.."""
    return " + ".join(f"{1 if i == j else 2} * (v{i} - m{i}) * (v{j} - m{j}) * p{i}_{j}" for i in range(d) for j in range(i, d))


def robust_distance(rows: DataFrame, by: list[str], least_spread: tuple[float, ...], rounds: int = 4, share: float = 0.75) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance of v0.. from the robust centre of its group ``by``.

    All rows of a group take part in its estimate. Only sums and quantiles of
    groups are shuffled, combined within tasks first, so a large group is no
    burden. ``least_spread`` keeps a group of equal rows from rejecting all others.
    """
    d = len(least_spread)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    names = [f"m{i}" for i in range(d)] + [f"p{i}_{j}" for i, j in pairs]
    keys = rows.select(*by).schema
    schema = rows.select(*by).schema
    for name in names:
        schema = schema.add(name, "double")

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.diag(np.square(least_spread))
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                n, sums = row[len(keys)], np.array(row[len(keys) + 1 :], float)
                centre, square = sums[:d] / n, np.zeros((d, d))
                for (i, j), total in zip(pairs, sums[d:], strict=True):
                    square[i, j] = square[j, i] = total / n - centre[i] * centre[j]
                inverse = np.linalg.inv(square + floor)
                out.append([*row[: len(keys)], *centre, *(inverse[i, j] for i, j in pairs)])
            yield pd.DataFrame(out, columns=schema.names)

    def same(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, by)

    middle = rows.groupBy(*by).agg(*(F.percentile_approx(f"v{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q{i}") for i in range(d)))
    shape = middle.select(
        *by,
        *(F.expr(f"q{i}[1]").alias(f"m{i}") for i in range(d)),
        *((F.expr(f"1 / (pow((q{i}[2] - q{i}[0]) / 1.349, 2) + {least_spread[i] ** 2})") if i == j else F.lit(0.0)).alias(f"p{i}_{j}") for i, j in pairs),
    )
    for _ in range(rounds):
        near = same(rows, shape).withColumn("distance", F.expr(_distance(d)))
        limit = near.groupBy(*by).agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        sums = [F.sum(f"v{i}").alias(f"s{i}") for i in range(d)] + [F.sum(F.expr(f"v{i} * v{j}")).alias(f"s{i}_{j}") for i, j in pairs]
        total = same(near, limit).where("distance <= limit").groupBy(*by).agg(F.count("*").alias("n"), *sums)
        shape = total.mapInPandas(invert, schema).checkpoint()
    near = same(rows, shape).withColumn("distance", F.expr(_distance(d)))
    # the nearest rows alone make a shape too small; bring the median distance to its place
    scale = near.groupBy(*by).agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / chi_square(0.5, d), F.lit(1.0)).alias("scale"))
    return same(near, scale).withColumn("distance", F.col("distance") / F.col("scale")).drop("scale", *names)


def calibrated_limit(judged: DataFrame, labels: DataFrame, usual: float, step: float = 0.5, steps: int = 1000) -> float:
    """The limit for ``distance`` with the fewest wrong verdicts on labelled rows.

    ``labels`` (doc_id, quality) marks junk with 0 and good text with 1. Of equally
    good limits the one nearest to ``usual`` counts, which also stands where either
    kind is missing. Only counts by distance, in ``steps`` of ``step``, leave the executors.
    """
    at = F.least(F.ceil(F.col("distance") / step), F.lit(steps)).cast("int").alias("at")
    counts = np.zeros((2, steps + 1), np.int64)
    for row in judged.select("doc_id", at).join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").groupBy("quality", "at").count().collect():
        counts[int(row["quality"]), row["at"]] = row["count"]
    junk, good = counts
    if not junk.any() or not good.any():
        return usual
    wrong = np.cumsum(junk) + good.sum() - np.cumsum(good)
    return step * min(range(steps), key=lambda k: (wrong[k], abs(k * step - usual)))


def judge_quality(docs: DataFrame, labels: DataFrame | None = None, tail: float = 1e-6, least_rows: int = 200) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the counts, ``base_failed`` (fewer than 20 words, or over 30 %
    of them in repeated windows), ``distance`` and ``kept``: not failed, and not too
    far from its group. How far is learned from ``labels`` (doc_id, quality); without
    them it is where an ordinary document would lie with chance ``tail``. Groups are language and source (null is a value of its own); one with
    fewer than ``least_rows`` ordinary rows is judged with all small groups of its
    language. Documents that failed a limit take no part in the estimates.
    """
    checkpoint_root(docs.sparkSession)
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    rows = text_statistics(docs, ("doc_id", "lang", "source")).checkpoint()
    rows = rows.withColumns({"base_failed": failed, "of_lang": F.coalesce("lang", F.lit("")), "of_source": F.coalesce("source", F.lit(""))})
    good = rows.where("not base_failed").withColumns({k: F.expr(v) for k, v in VECTOR.items()})
    sizes = good.groupBy("of_lang", "of_source").agg((F.count("*") >= least_rows).alias("large"))
    good = good.join(sizes, ["of_lang", "of_source"]).withColumn("of_source", F.when(F.col("large"), F.concat(F.lit("="), "of_source")).otherwise(""))
    judged = robust_distance(good, ["of_lang", "of_source"], LEAST_SPREAD)
    limit = chi_square(1 - tail, len(LEAST_SPREAD))
    if labels is not None:
        limit = calibrated_limit(judged, labels, limit)
    kept = F.col("distance") <= limit
    out = ["doc_id", *COUNTS, "base_failed"]
    return judged.select(*out, "distance", kept.alias("kept")).unionByName(
        rows.where("base_failed").select(*out, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are ordinary text for their language and source."""
    return judge_quality(read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang", "source"]), read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
