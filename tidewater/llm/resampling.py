"""Draw the documents that look most like a target collection.

Importance resampling with hashed n-grams: features of the corpus and of the target
are counted by bucket, a document's weight is the mean log ratio of its features'
buckets, and Gumbel noise turns the highest weights into a random draw without
replacement.

Features are found by one regular expression over text in which every run of
separators is a single space. Its matches may overlap, so each n-gram is a span of
the text itself and is hashed where it stands.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.schemas import keyed
from tidewater.operators.ranking import number_rows
from tidewater.runtime import checkpoint_root, run_dir
from tidewater.sources.tables import read_table

#: Lower-cases A-Z; of the other ASCII characters only digits and a-z stay, the rest separate words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def span_pattern(size: int) -> regex.Pattern:
    """Runs of ``size`` words in text that has one space before and after every word."""
    return regex.compile(rb"(?<= )[^ ]++(?: [^ ]++){%d}(?= )" % (size - 1))


def ngram_buckets(text: str | None, sizes: range, buckets: int) -> tuple[int, list[int]]:
    """The number of words, and the bucket (CRC-32 of its UTF-8 bytes) of every n-gram of ``text``."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    spaced = b" %b " % b" ".join(words)
    crc = zlib.crc32
    return len(words), [crc(span[0]) % buckets for size in sizes for span in span_pattern(size).finditer(spaced, overlapped=True)]


def bucket_features(docs: DataFrame, sizes: range, buckets: int, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words`` and ``buckets`` (one per n-gram, repeats kept) of each row's whole ``text``."""
    schema = keyed(docs, key, "n_words long, buckets array<int>")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [ngram_buckets(text.as_py(), sizes, buckets) for text in part.column("text")]
                ends = np.cumsum([0, *(len(x) for _, x in found)]).astype(np.int32)
                values = np.fromiter((b for _, x in found for b in x), np.int32, int(ends[-1]))
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array([n for n, _ in found], pa.int64()), pa.ListArray.from_arrays(ends, values)], names=schema.names)

    return docs.select(key, "text").mapInArrow(find, schema)


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """floor(1000 * ln) of how much likelier each bucket is in ``target`` than in ``corpus``.

    Both are results of :func:`bucket_features`; every bucket counts once more than it
    was seen. At most one count per bucket leaves the executors.
    """

    def counts(features: DataFrame) -> list[int]:
        found = dict(features.select(F.explode("buckets").alias("b")).groupBy("b").count().collect())
        return [found.get(b, 0) for b in range(buckets)]

    seen, wanted = counts(corpus), counts(target)
    s, t = sum(seen) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(seen, wanted, strict=True)])


def weigh(features: DataFrame, gains: np.ndarray, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``: the floored mean gain of a document's features, 0 without any."""
    schema = keyed(features, key, "n_words long, n_features long, weight long")

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            ends = lists.offsets.to_numpy().astype(np.int64)
            total = np.concatenate([[0], np.cumsum(gains[lists.values.to_numpy()])])
            n = np.diff(ends)
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("n_words"), pa.array(n), pa.array((total[ends[1:]] - total[ends[:-1]]) // np.maximum(n, 1))], names=schema.names)

    return features.select(key, "n_words", "buckets").mapInArrow(mean, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, sizes: range = range(1, 3), buckets: int = 10_000, least_words: int = 20, seed: int = 2024, key: str = "doc_id") -> DataFrame:
    """Draw ``percent`` % of ``docs`` so that they resemble ``target`` (both have a ``text``).

    Only documents of ``least_words`` words or more can be drawn. Returns a row per
    document: ``key``, ``n_features``, ``weight``, ``score`` (weight and noise that
    ``seed`` and the key decide) and ``rank`` from 1, null if not drawn. Null and empty
    texts have no features and weight 0; repeated keys are rows of their own. The
    features of the corpus are written once and read for counts and for weights.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = run_dir(spark, "resampling")
    bucket_features(docs, sizes, buckets, key).write.parquet(folder)
    features = spark.read.parquet(folder)
    gains = bucket_gains(features, bucket_features(target.select(F.lit(0).alias("id"), "text"), sizes, buckets, "id"), buckets)
    dice = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((dice + 0.5) / 4294967296)))
    enough = F.col("n_words") >= least_words
    scored = weigh(features, gains, key).withColumn("score", F.col("weight") + noise).checkpoint()
    drawn = scored.where(enough).count() * percent // 100
    numbered = number_rows(scored, [enough.desc(), F.col("score").desc(), F.col(key)], "rank")
    return numbered.select(key, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark texts word by word."""
    return resample(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), read_table(spark, sf_dir, "benchmark", ["text"]), sizes=range(1, 2))
