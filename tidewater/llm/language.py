"""Language identification with a linear-chain conditional random field.

Every word gets a label. Its score for a language sums learned weights of its
byte n-grams, of its affixes (n-grams that include the word's edge) and of the
whole word in a learned lexicon; learned transitions say how languages follow
one another. Forward-backward turns both into word probabilities, so a text that
switches between languages is labelled part by part, and the language that
holds most of the probability names the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.sampling import sample_texts
from tidewater.llm.schemas import keyed
from tidewater.llm.words import split_words, text_slices
from tidewater.sources.tables import read_table

#: The language of a text without any letter.
UNDETERMINED = "und"
#: Slots of the hashed weight tables: n-grams and affixes, then whole words.
GRAM_SLOTS, WORD_SLOTS = 1 << 17, 1 << 17
GRAM_SIZES = (2, 3, 4)
#: Words in one chain; a longer text is several chains.
CHAIN = 128

#: Bytes between words: all of ASCII but letters. Other scripts have bytes above.
_GAPS = np.array([not (b >= 128 or 97 <= b <= 122) for b in range(256)])


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    grams: np.ndarray
    lexicon: np.ndarray
    moves: np.ndarray


class _Features(NamedTuple):
    """Weight slots: of each n-gram (a column per size), of each word; where each
    word's n-grams begin; each text's first word."""

    grams: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def _features(texts: pa.Array) -> _Features:
    spaced = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    words = split_words(spaced, gaps=_GAPS)
    letter = ~_GAPS[words.data]
    keep = letter.copy()
    keep[words.starts - 1] = True  # one edge before each word
    data = np.append(np.where(letter, words.data, 0)[keep], np.zeros(max(GRAM_SIZES), np.uint8)).astype(np.uint32)
    n = len(data) - max(GRAM_SIZES)
    slots = np.empty((n, len(GRAM_SIZES)), np.int32)
    code = data[:n].copy()
    for size in range(2, max(GRAM_SIZES) + 1):
        code = code * np.uint32(257) + data[size - 1 : size - 1 + n]
        if size in GRAM_SIZES:
            spread = (code + np.uint32(size)) * np.uint32(2654435761)
            slots[:, GRAM_SIZES.index(size)] = spread >> np.uint32(32 - GRAM_SLOTS.bit_length() + 1)
    return _Features(slots, (words.hashes() % np.uint64(WORD_SLOTS)).astype(np.int64), np.flatnonzero(data[:n] == 0), words.first)


def _scores(f: _Features, model: LanguageModel) -> np.ndarray:
    """Each word's score for each language."""
    if not len(f.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    total = model.grams[f.grams[:, 0]]
    for k in range(1, f.grams.shape[1]):
        total += model.grams[f.grams[:, k]]
    return np.add.reduceat(total, f.starts, axis=0) + model.lexicon[f.words]


def _chains(first: np.ndarray) -> np.ndarray:
    """Where chains begin, then the number of words: texts cut after each CHAIN words."""
    counts = np.diff(first)
    pieces = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(first[text] + nth * CHAIN, first[-1])


def forward_backward(scores: np.ndarray, cuts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities (words x languages), and the expected number of each
    transition, for chains that begin at ``cuts`` (whose last entry ends them)."""
    lengths, k = np.diff(cuts), scores.shape[1]
    if not len(scores):
        return np.zeros((0, k)), np.zeros((k, k))
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = cuts[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")  # chains with a t-th word
    given = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + 1e-30
    step = np.exp(moves)
    ahead = np.empty(given.shape)
    last = np.ones((len(begin), k))
    for t, n in enumerate(alive):
        at = begin[:n] + t
        now = given[at] * (last[:n] @ step if t else 1.0)
        last = ahead[at] = now / now.sum(axis=1, keepdims=True)
    found, moved = np.empty(given.shape), np.zeros((k, k))
    back = np.ones((len(begin), k))
    for t in range(len(alive) - 1, -1, -1):
        at = begin[: alive[t]] + t
        if t + 1 < len(alive):
            m = alive[t + 1]
            onward = given[at[:m] + 1] * back[:m]
            pair = ahead[at[:m]] / ((ahead[at[:m]] @ step) * onward).sum(axis=1, keepdims=True)
            moved += step * (pair.T @ onward)
            reached = onward @ step.T
            back[:m] = reached / reached.sum(axis=1, keepdims=True)
        both = ahead[at] * back[: alive[t]]
        found[at] = both / both.sum(axis=1, keepdims=True)
    return found, moved


def fit_languages(sample: pa.Table, rounds: int = 4, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit the field on (text, label) rows.

    Labels hold for whole texts, but the transitions must know how languages
    mix. So the texts are cut into runs of 5 to 60 words, shuffled, and the field
    learns from the mixed sequence by stochastic gradient steps.
    """
    languages = tuple(sorted(set(sample["label"].to_pylist())))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((GRAM_SLOTS, k), np.float32), np.zeros((WORD_SLOTS, k), np.float32), np.zeros((k, k)))
    rng = np.random.default_rng(seed)
    runs, labels = [], []
    for text, label in zip(sample["text"].to_pylist(), sample["label"].to_pylist(), strict=True):
        words, at = text.split(), 0
        while at < len(words):
            to = at + int(rng.integers(5, 61))
            runs.append(" ".join(words[at:to]))
            labels.append(languages.index(label))
            at = to
    if k < 2 or not runs:
        return model
    tables = (model.grams, model.lexicon, model.moves)
    speeds = [np.full(t.shape, 1e-2, t.dtype) for t in tables]

    def descend(which: int, gradient: np.ndarray) -> None:
        speeds[which] += gradient**2
        tables[which][...] -= rate * gradient / np.sqrt(speeds[which])

    for _ in range(rounds):
        order = rng.permutation(len(runs))
        for part in np.array_split(order, max(1, len(runs) // 1000)):
            f = _features(pa.array([runs[i] for i in part]))
            truth = np.repeat(np.array(labels)[part], np.diff(f.first))
            if not len(truth):
                continue
            cuts = np.append(np.arange(0, len(truth), CHAIN), len(truth))
            found, moved = forward_backward(_scores(f, model), cuts, model.moves)
            found[np.arange(len(truth)), truth] -= 1
            inner = np.setdiff1d(np.arange(1, len(truth)), cuts)
            np.subtract.at(moved, (truth[inner - 1], truth[inner]), 1)
            each = np.repeat(found, np.diff(np.append(f.starts, len(f.grams))), axis=0)
            size = f.grams.shape[1]
            descend(0, np.stack([np.bincount(f.grams.ravel(), np.repeat(each[:, j], size), GRAM_SLOTS) for j in range(k)], axis=1).astype(np.float32))
            descend(1, np.stack([np.bincount(f.words, found[:, j], WORD_SLOTS) for j in range(k)], axis=1).astype(np.float32))
            descend(2, moved)
    return model


def label_words(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every word, and each text's first word."""
    f = _features(texts)
    return forward_backward(_scores(f, model), _chains(f.first), model.moves)[0], f.first


def _runs(best: np.ndarray, first: np.ndarray, languages: tuple[str, ...]) -> list[list[dict]]:
    """Per text, its runs of words of one language, in order."""
    turn = np.zeros(len(best) + 1, bool)
    turn[1:-1] = best[1:] != best[:-1]
    turn[first] = True
    at = np.flatnonzero(turn[:-1])
    sizes = np.diff(np.append(at, len(best)))
    rows = [{"lang": languages[i], "words": n} for i, n in zip(best[at].tolist(), sizes.tolist(), strict=True)]
    ends = np.searchsorted(at, first)
    return [rows[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


_LETTER = regex.compile(r"\p{L}")


def name_languages(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """Language, score and runs of each text, as ``identify_languages`` returns them."""
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), [[] for _ in range(len(texts))]
    odds, first = label_words(texts, model)
    counts = np.diff(first)
    total = np.zeros((len(texts), len(model.languages)))
    if len(odds):
        total[counts > 0] = np.add.reduceat(odds, first[:-1][counts > 0], axis=0)
    lettered = np.array([n > 0 and bool(_LETTER.search(t)) for n, t in zip(counts, texts.to_pylist(), strict=True)], bool)
    names = np.array([*model.languages, UNDETERMINED], object)[np.where(lettered, total.argmax(axis=1), len(model.languages))]
    scores = np.where(lettered, total.max(axis=1) / np.maximum(counts, 1), 0.0).clip(0, 1)
    runs = _runs(odds.argmax(axis=1) if len(odds) else np.zeros(0, int), first, model.languages)
    return names, scores, [r if ok else [] for r, ok in zip(runs, lettered, strict=True)]


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """The language of every text of ``docs`` (``key``, text).

    Returns the key, ``lang_pred``, ``score`` (the mean probability of that
    language over the words, 0 to 1) and ``runs`` (language and word count of each
    stretch of words, in order). A null text and a text without a letter are
    ``und`` with score 0 and no runs. Repeated rows and keys are judged row by row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = keyed(docs, key, "lang_pred string, score double, runs array<struct<lang string, words int>>")
    kind = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                names, scores, runs = name_languages(texts, sent.value)
                yield pa.RecordBatch.from_arrays([batch.column(key).slice(at, len(texts)), pa.array(names, pa.string()), pa.array(scores), pa.array(runs, kind)], names=schema.names)

    return docs.select(key, "text").mapInArrow(judge, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.35) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has a language that holds at least ``least`` of it;
    all rows if the model has learned no language."""
    if not model.languages:
        return docs
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                names, scores, _ = name_languages(texts, sent.value)
                yield batch.slice(at, len(texts)).filter(pa.array((names != UNDETERMINED) & (scores >= least)))

    return docs.mapInArrow(choose, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str, per_language: int = 1500, chars: int = 2000) -> DataFrame:
    """Predict the language of every document and mark those held out from fitting.

    A quarter of the documents (by a checksum of their id) is held out, so that
    accuracy can be read from the result. The field is fitted on at most about
    ``per_language`` excerpts of ``chars`` characters for each language of the rest.
    """
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(sample_texts(docs.where(~held_out), "lang", per_language, chars))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")
