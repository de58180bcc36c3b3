"""Score documents for quality by ridge regression on random Fourier features.

A document becomes a short vector of text statistics. Random cosines of it stand for
a Gaussian kernel, so a linear model on them draws curved borders between good and
bad text. The model needs only sums over the labelled rows (the normal equations),
which every task adds up for itself. Isotonic regression then turns its output into
the chance that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.outliers import text_statistics
from tidewater.llm.schemas import keyed
from tidewater.runtime import checkpoint_root
from tidewater.sources.tables import read_table

#: The vector: length, word and line length, then shares of symbols, capitals, digits,
#: repeated lines and repeated words. Logarithms and roots even out the spread.
STATISTICS = (
    "ln(1 + n_words)",
    "ln((1 + word_chars) / (1 + n_words))",
    "ln((1 + n_words) / (1 + n_lines))",
    "sqrt(n_symbols / greatest(word_chars, 1))",
    "sqrt(n_upper / greatest(word_chars, 1))",
    "sqrt(n_digits / greatest(word_chars, 1))",
    "sqrt(n_dup_lines / greatest(n_lines, 1))",
    "sqrt(n_repeat_words / greatest(n_words, 1))",
)


def document_vectors(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``x``, the STATISTICS of each row's whole ``text`` (null: empty)."""
    return text_statistics(docs, (key,)).select(key, F.array(*map(F.expr, STATISTICS)).alias("x"))


class Kernel(NamedTuple):
    """Random Fourier features: cosines along ``waves`` (one column each), moved by ``shifts``."""

    centre: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """One row per vector: the cosines, then a constant."""
        z = np.cos((x - self.centre) @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([z, np.ones(len(x))])


class QualityModel(NamedTuple):
    """Ridge ``weights`` on the features of ``kernel``; ``chances`` belong to the outputs ``at``."""

    kernel: Kernel
    weights: np.ndarray
    at: np.ndarray
    chances: np.ndarray


def draw_kernel(x: DataFrame, features: int, width: float, seed: int) -> Kernel:
    """A kernel ``width`` standard deviations wide in every direction of the vectors ``x``."""
    d = len(STATISTICS)
    row = x.agg(*(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(d))).first()
    centre, spread = np.array([0.0 if v is None else v for v in row]).reshape(2, d)
    rng = np.random.default_rng(seed)
    waves = rng.normal(size=(d, features)) / (width * np.maximum(spread, 1e-3))[:, None]
    return Kernel(centre, waves, rng.uniform(0, 2 * np.pi, features))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def normal_equations(rows: DataFrame, kernel: Kernel, folds: int) -> np.ndarray:
    """Per fold, the sums of z z' and, in the last column, of z y over ``rows`` (fold, x, y).

    Every task sends one row per fold and feature, however many rows it has read.
    """
    size = len(kernel.shifts) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = np.zeros((folds, size, size + 1))
        for batch in batches:
            z, y, fold = kernel.features(matrix(batch.column("x"))), batch.column("y").to_numpy(), batch.column("fold").to_numpy()
            for k in range(folds):
                mine = z[fold == k]
                total[k] += mine.T @ np.column_stack([mine, y[fold == k]])
        at = pa.array(np.arange(folds * size, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([at, pa.array(list(total.reshape(folds * size, size + 1)))], names=["at", "sums"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": parts["at"][:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    schema = "at int, sums array<double>"
    out = np.zeros((folds * size, size + 1))
    for at, sums in rows.select("fold", "x", "y").mapInArrow(add, schema).groupBy("at").applyInPandas(merge, schema).collect():
        out[at] = sums
    return out.reshape(folds, size, size + 1)


def ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    """The weights that solve the normal equations ``sums`` with ``penalty`` per row; the constant is free."""
    rows = max(sums[-1, -2], 1.0)
    return np.linalg.solve(sums[:, :-1] + np.diag([penalty * rows] * (len(sums) - 1) + [1e-9]), sums[:, -1])


def fit_quality(rows: DataFrame, features: int = 256, width: float = 3.0, penalty: float = 1e-5, folds: int = 4, seed: int = 7) -> QualityModel:
    """Learn from all ``rows`` (x: a document vector, y: 1 good or 0 bad, fold: 0 to ``folds`` - 1).

    Chances come from outputs for rows that a model has not seen: each fold is judged
    by the sums of the others. Outputs are rounded to thousandths for that, so the
    calibration sees a few thousand rows however many labels there are. With labels of
    one kind every document gets that kind's chance, without labels 0.5.
    """
    kernel = draw_kernel(rows, features, width, seed)
    sums = normal_equations(rows, kernel, folds)
    total = sums.sum(axis=0)
    n, good = total[-1, -2], total[-1, -1]
    if good in (0, n):
        return QualityModel(kernel, np.zeros(features + 1), np.zeros(1), np.array([good / n if n else 0.5]))
    others = [ridge(total - part, penalty) for part in sums]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = batch.column("fold").to_numpy()
            output = (kernel.features(matrix(batch.column("x"))) * np.stack(others)[fold]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(output, -1, 2).round(3)), batch.column("y")], names=["output", "y"])

    outputs = rows.select("fold", "x", "y").mapInArrow(judge, "output double, y double").groupBy("output").agg(F.avg("y").alias("label"), F.count("*").cast("double").alias("weight"))
    steps = IsotonicRegression(featuresCol="output", weightCol="weight").fit(outputs)
    return QualityModel(kernel, ridge(total, penalty), steps.boundaries.toArray(), steps.predictions.toArray())


def score_quality(vectors: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``, the chance that the document is good, for each row of :func:`document_vectors`."""
    schema = keyed(vectors, key, "score double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output = model.kernel.features(matrix(batch.column("x"))) @ model.weights
            score = np.clip(np.interp(output, model.at, model.chances), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(score)], names=schema.names)

    return vectors.select(key, "x").mapInArrow(judge, schema)


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is good text, learned from two thirds of the labels."""
    checkpoint_root(spark)
    vectors = document_vectors(read_table(spark, sf_dir, "documents", ["doc_id", "text"])).checkpoint()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).where(~held_out & F.col("quality").isin(0, 1))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4)).cast("int")
    model = fit_quality(vectors.join(labels, "doc_id").select("x", F.col("quality").cast("double").alias("y"), fold.alias("fold")), folds=4)
    return score_quality(vectors, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
