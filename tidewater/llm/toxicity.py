"""Severity of abusive language by cumulative-link ordinal regression.

One weight for each telling word gives a text a position on a line; ordered
thresholds cut the line into grades. All thresholds share the weights, so a word
that marks mild abuse also counts towards severe abuse.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.sampling import sample_keys, sample_texts
from tidewater.llm.schemas import keyed
from tidewater.llm.words import hash_words, mix, text_slices
from tidewater.sources.tables import read_table

#: A word is bytes of letters, in lower case; scripts other than ASCII count as letters.
_GAPS = np.array([not (b >= 128 or 97 <= b <= 122) for b in range(256)])


class SeverityModel(NamedTuple):
    """``words``: sorted hashes of the telling words; ``weights``: theirs;
    ``cuts``: ordered thresholds, one fewer than there are grades."""

    words: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray


def _counts(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, index in ``words``, occurrences) for each telling word of each text."""
    hashes, first = hash_words(texts, lower=True, gaps=_GAPS)
    if not len(words) or not len(hashes):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    maybe = np.zeros(1 << 16, bool)
    maybe[words & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
    index = np.searchsorted(words, hashes[at]).clip(0, len(words) - 1)
    true = words[index] == hashes[at]
    text = np.searchsorted(first, at[true], side="right") - 1
    pairs, n = np.unique(text * len(words) + index[true], return_counts=True)
    return pairs // len(words), pairs % len(words), n.astype(float)


def telling_words(texts: pa.Array, flagged: np.ndarray, least: int = 5, odds: float = 6.0, strength: float = 20.0) -> np.ndarray:
    """Sorted hashes of words that ``flagged`` texts use far more often than others.

    A use is a distinct pair of a word and the word before it, so a passage that
    many copies of one text repeat counts once. A telling word has at least
    ``least`` uses in flagged texts, ``odds`` times the share it has elsewhere, and
    a log-likelihood ratio of at least ``strength``.
    """
    hashes, first = hash_words(texts, lower=True, gaps=_GAPS)
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[: len(hashes)]
    before[first[:-1][first[:-1] < len(hashes)]] = 0
    marked = np.repeat(flagged, np.diff(first))
    words, word = np.unique(hashes, return_inverse=True)
    use = mix(hashes + before * np.uint64(3))

    def uses(where: np.ndarray) -> np.ndarray:
        return np.bincount(word[where][np.unique(use[where], return_index=True)[1]], minlength=len(words)).astype(float)

    a, b = uses(marked), uses(~marked)
    n, m = max(a.sum(), 1), max(b.sum(), 1)
    share = np.maximum(a + b, 1) / (n + m)
    ratio = 2 * (a * np.log(np.maximum(a, 1e-9) / (n * share)) + b * np.log(np.maximum(b, 1e-9) / (m * share)))
    return words[(a >= least) & (a / n >= odds * b / m) & (ratio >= strength)]


def grade_flags(texts: pa.Array, flagged: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Grades for texts that are only flagged or not: 0 for the rest, 1 and 2 for
    flagged ones with at most, or more than, the median number of telling words."""
    text, _, n = _counts(texts, words)
    total = np.bincount(text, n, len(texts))
    held = total[flagged & (total > 0)]
    return np.where(flagged, 1 + (total > (np.median(held) if len(held) else 0)), 0)


def fit_severity(texts: pa.Array, grades: np.ndarray, words: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 1e-3) -> SeverityModel:
    """Maximum-likelihood weights and ordered thresholds for integer ``grades``."""
    top = max(int(grades.max(initial=0)), 1)
    text, word, n = _counts(texts, words)
    x = np.log1p(n)
    weights, first, gaps = np.zeros(len(words)), 1.0, np.zeros(top - 1)
    state = [np.zeros(len(words) + top), np.zeros(len(words) + top)]
    for step in range(1, steps + 1):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        line = np.bincount(text, weights[word] * x, len(texts))
        below = 1 / (1 + np.exp(np.clip(line[:, None] - cuts, -500, 500)))  # P(grade <= k)
        padded = np.column_stack([np.zeros(len(texts)), below, np.ones(len(texts))])
        rows = np.arange(len(texts))
        low, high = padded[rows, grades], padded[rows, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / chance, low * (1 - low) / chance
        d_line = (d_high - d_low) / max(len(texts), 1)
        d_cuts = np.array([d_low[grades == k + 1].sum() - d_high[grades == k].sum() for k in range(top)]) / max(len(texts), 1)
        d_gaps = np.cumsum(d_cuts[::-1])[::-1][1:] * np.exp(gaps)
        slope = np.concatenate([np.bincount(word, d_line[text] * x, len(words)) + decay * weights / max(len(words), 1), [d_cuts.sum()], d_gaps])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, first, gaps = weights - move[: len(words)], first - move[len(words)], gaps - move[len(words) + 1 :]
    return SeverityModel(words, weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]))


def _chances(texts: pa.Array, model: SeverityModel) -> np.ndarray:
    """P(grade > k) for each text and threshold k."""
    text, word, n = _counts(texts, model.words)
    line = np.bincount(text, model.weights[word] * np.log1p(n), len(texts))
    return 1 / (1 + np.exp(np.clip(model.cuts - line[:, None], -500, 500)))


def score_severity(docs: DataFrame, model: SeverityModel, key: str = "doc_id") -> DataFrame:
    """Severity of every text of ``docs`` (``key``, text).

    Returns the key, ``severity`` (the expected grade), ``grade`` (the likeliest
    one) and ``toxic`` (a grade above 0 is likelier than not). A null or empty text
    has no telling word and is judged as such. Rows are judged one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = keyed(docs, key, "severity double, grade int, toxic boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                above = _chances(texts, sent.value)
                each = -np.diff(np.column_stack([np.ones(len(texts)), above, np.zeros(len(texts))]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(at, len(texts)), pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] >= 0.5)], names=schema.names
                )

    return docs.select(key, "text").mapInArrow(judge, schema)


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is more likely clean than toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                yield batch.slice(at, len(texts)).filter(pa.array(_chances(texts, sent.value)[:, 0] < 0.5))

    return docs.mapInArrow(choose, docs.schema)


def fit_from_flags(docs: DataFrame, flags: DataFrame, per_label: int = 4000, chars: int = 4000) -> SeverityModel:
    """Fit on excerpts of documents with a 0/1 column ``toxic`` in ``flags``, at most
    about ``per_label`` of each value and ``chars`` characters long.

    The documents are drawn from ``flags`` first; only their ids go to the texts, which stay where they are.
    """
    drawn = sample_keys(flags, "toxic", per_label)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = sample_texts(labelled, "toxic", per_label, chars)
    texts = sample["text"].combine_chunks()
    flagged = np.array(sample["label"].to_pylist(), dtype=object).astype(float) > 0 if len(sample) else np.zeros(0, bool)
    words = telling_words(texts, flagged)
    return fit_severity(texts, grade_flags(texts, flagged, words), words)


def document_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of abuse in every document, learned from the labelled ones."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return score_severity(docs, fit_from_flags(docs, read_table(spark, sf_dir, "labels")))
