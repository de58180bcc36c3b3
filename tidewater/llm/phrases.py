"""Find phrases whose words stand together more often than apart.

Counts of words and phrases are kept as sorted streams, as builders of language
models keep theirs: once ordered by first words and once by last words. Merging them
side by side gives each phrase the counts of its parts and of its extensions; no task
needs a table of all counts.

Most phrases of a corpus occur once or twice. To spare them the way through strings
and shuffles, a first pass sends four bytes of hash per occurrence and marks the
hashes that are frequent enough in a bit table of fixed size. The table never misses
a frequent phrase, and the second pass counts exactly what it lets through. Every task
meets many frequent phrases, most of them a few times only. So their counts travel in
compressed blocks, dealt out by hash, and each part of them is summed by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.frequent import BitTable, frequent_bits, marked, text_size
from tidewater.llm.frequent import hash_ranges as hash_ranges
from tidewater.llm.words import hash_words, mix, split_words, text_slices, windows
from tidewater.runtime import run_dir
from tidewater.sources.tables import read_table

#: Characters that end a piece of text, which no phrase crosses, and those between words.
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_GAP = _BREAK | np.isin(np.arange(256), [0x20, 0x09])

#: Hashes or phrases that a task gathers before it sends them on.
HELD = 1_000_000
#: Occurrences of phrases in the whole corpus for each part of the counts that is summed by
#: itself, and how many parts there are at least. Of so many, tasks send some 1.5 million counts.
PART_PHRASES = 1 << 23
LEAST_PARTS = 128


class Grams(NamedTuple):
    """All runs of 1 to ``longest`` words in a slice of texts.

    ``text``: the words, each with one space behind it; ``sizes``: per size, where its
    runs begin and end there, a hash that depends on the language, and their text.
    """

    text: np.ndarray
    sizes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all bytes of several spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def find_grams(texts: pa.Array, salts: np.ndarray, longest: int) -> Grams:
    """The phrases of ``texts``; ``salts`` has a number for the language of each."""
    words = split_words(texts, lower=True, gaps=_GAP)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    piece = np.cumsum(_BREAK[words.data])[words.starts] + owner if len(owner) else owner
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1)
    text = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    text[spans(ends - lengths - 1, lengths)] = words.data[spans(words.starts, lengths)]
    hashes, sizes = words.hashes(), []
    for size in range(1, longest + 1):
        at = np.flatnonzero(piece[size - 1 :] == piece[: max(0, len(piece) - size + 1)])
        codes = mix(windows(hashes, size)[at] ^ salts[owner[at]])
        sizes.append(((ends - lengths - 1)[at], ends[at + size - 1] - 1, codes, owner[at]))
    return Grams(text, sizes)


def slices(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[pa.Array, Grams]]:
    """The languages and phrases of the rows (lang, text), a slice of texts at a time."""
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            langs = batch.column("lang").slice(at, len(texts)).dictionary_encode()
            salt = np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64)
            yield langs, find_grams(texts, mix(salt + np.uint64(1))[langs.indices.to_numpy()], longest)


def frequent_phrases(docs: DataFrame, longest: int, least: int, expected: int, bits: int) -> BitTable:
    """A bit table that marks the phrases which occur ``least`` times, see :func:`frequent_bits`."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, grams in slices(batches, longest):
            yield from (codes for _, _, codes, _ in grams.sizes)

    return frequent_bits(docs, find, expected, least, bits, HELD)[0]


def merged(held: list[pa.Table]) -> pa.Table:
    """One row for each lang, phrase and size in ``held``, which is emptied, with the sum of f."""
    rows = pa.concat_tables(held)
    held.clear()
    sums = rows.group_by(["lang", "phrase", "size"], use_threads=False).aggregate([("f", "sum")])
    return sums.select(["lang", "phrase", "size", "f_sum"]).rename_columns(["lang", "phrase", "size", "f"])


def frequent_counts(batches: Iterator[pa.RecordBatch], longest: int, often: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts (lang, phrase, size, f) of those phrases in the rows (lang, text) that ``often`` marks, and of all words."""

    def table(langs: pa.Array, owner: np.ndarray, phrases: pa.Array, size: int) -> pa.Table:
        lang = langs.take(pa.array(owner)).cast(pa.string())
        return pa.table({"lang": lang, "phrase": phrases, "size": pa.array(np.full(len(owner), size, np.int32)), "f": pa.array(np.ones(len(owner), np.int64))})

    held, fresh = [], 0
    for langs, grams in slices(batches, longest):
        for size, (starts, ends, codes, owner) in enumerate(grams.sizes, 1):
            if size == 1:  # all words, frequent or not
                words = np.bincount(owner, minlength=len(langs))
                held.append(table(langs, np.arange(len(langs)), pa.array([""] * len(langs), pa.string()), 0).set_column(3, "f", pa.array(words)))
            passed = np.flatnonzero(marked(often, codes))
            lengths = ends[passed] - starts[passed]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            data = grams.text[spans(starts[passed], lengths)]
            phrases = pa.StringArray.from_buffers(len(passed), pa.py_buffer(offsets), pa.py_buffer(data))
            held.append(merged([table(langs, owner[passed], phrases, size)]))
            fresh += len(held[-1])
        if fresh > HELD // 4:
            held, fresh = [merged(held)], 0
            if len(held[0]) > HELD // 2:
                yield from held.pop().to_batches()
    if held:
        yield from merged(held).to_batches()
    pa.default_memory_pool().release_unused()  # the process stays for later tasks


def gathered(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``least`` rows or more; the last may have fewer."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= least:
            yield pa.concat_batches(held)
            held, n = [], 0
    if n:
        yield pa.concat_batches(held)


def pack_counts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Deal counts (lang, phrase, size, f) to ``parts`` by a hash of the phrase, a block for each part and language.

    No phrase has a line end, so one stands between each two. A block takes about a
    third of the room of its rows, if it has many.
    """
    for batch in gathered(batches, HELD // 4):
        hashes, first = hash_words(batch["phrase"], gaps=np.zeros(256, bool))
        key = np.zeros(batch.num_rows, np.int64)
        key[np.diff(first) > 0] = (hashes % np.uint64(parts)).astype(np.int64)  # the empty phrase is in the first part
        langs = batch["lang"].dictionary_encode()
        key = key * len(langs.dictionary) + langs.indices.to_numpy()
        order = np.argsort(key, kind="stable")
        blocks, starts = np.unique(key[order], return_index=True)
        edges = np.append(starts, len(order))
        lines = pc.binary_join(pa.ListArray.from_arrays(edges.astype(np.int32), batch["phrase"].take(pa.array(order))), "\n").view(pa.binary())
        counts = np.split(batch["f"].to_numpy()[order], starts[1:])
        columns = [
            pa.array((blocks // len(langs.dictionary)).astype(np.int32)),
            langs.dictionary.take(pa.array(blocks % len(langs.dictionary))),
            pa.array([zlib.compress(x.as_buffer(), 1) for x in lines], pa.binary()),
            pa.array([zlib.compress(x.tobytes(), 1) for x in counts], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "lang", "phrases", "counts"])


def sum_counts(part: pa.Table, least: int) -> pa.Table:
    """The rows (lang, phrase, size, f) of one part's blocks, summed; of phrases with ``least`` occurrences or more, and of all words."""
    lines = pc.split_pattern(pa.array([zlib.decompress(x.as_buffer()) for x in part["phrases"]], pa.binary()).view(pa.string()), "\n")
    phrases = lines.flatten()
    size = pc.if_else(pc.equal(pc.binary_length(phrases), 0), 0, pc.add(pc.count_substring(phrases, " "), 1)).cast(pa.int32())
    f = np.frombuffer(b"".join(zlib.decompress(x.as_buffer()) for x in part["counts"]), np.int64)
    sums = merged([pa.table({"lang": part["lang"].take(pc.list_parent_indices(lines)), "phrase": phrases, "size": size, "f": pa.array(f)})])
    return sums.filter(pc.or_(pc.greater_equal(sums["f"], least), pc.equal(sums["size"], 0)))


def count_phrases(docs: DataFrame, longest: int, least: int, bits: int = 27) -> DataFrame:
    """Per language, each word and phrase (up to ``longest`` words) that occurs ``least`` times or more.

    Returns lang, phrase, size (words in it) and f (its count). The row of the empty phrase,
    of size 0, counts all words. A larger ``bits`` costs memory and spares large corpora work.
    """
    expected = text_size(docs) * longest // 6  # a word has six bytes or so, and up to `longest` phrases begin at it
    often = frequent_phrases(docs, longest, least, expected, bits)
    parts = max(LEAST_PARTS, expected // PART_PHRASES)
    return (
        docs.mapInArrow(lambda batches: pack_counts(frequent_counts(batches, longest, often.unpacked()), parts), "part int, lang string, phrases binary, counts binary")
        .groupBy("part")
        .applyInArrow(lambda part: sum_counts(part, least), "lang string, phrase string, size int, f long")
    )


def score_phrases(counts: DataFrame, cover: int) -> DataFrame:
    """Score each phrase of :func:`count_phrases` at the place where it holds together least.

    Cut in two, a phrase counted a times has parts counted l and r times and the score
    floor(1000000 * a * a / (l * r)); its lowest cut counts, the first of equal ones.
    Phrases that a longer one covers in ``cover`` % of their occurrences are left out.
    Returns lang, phrase, a, l, r and score.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1")
    cuts = phrases.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "size", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"), F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("tail")
    )
    parts = counts.where("size > 0")
    # both joins merge streams that are sorted by the part: once the first words, once the last
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")).hint("merge")
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")).hint("merge")
    exact = "decimal(19,0)"  # products have up to 38 digits
    together = F.expr(f"(1000000 * (cast(a as {exact}) * cast(a as {exact}))) div (cast(l as {exact}) * cast(r as {exact}))")
    scored = (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct(together.alias("score"), "k", "a", "l", "r")).alias("cut"))
    )
    # an extension by one word occurs at least as often as any longer one
    longer = cuts.where("k = size - 1").select("lang", F.col("head").alias("phrase"), "a").union(cuts.where("k = 1 and size > 2").select("lang", F.col("tail").alias("phrase"), "a"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer")).hint("merge")
    return (
        scored.join(covered, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < cover * F.col("cut.a"), F.lit(True)))
        .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
    )


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, cover: int = 50, top: int = 2000, bits: int = 27) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language of ``docs`` (text, lang).

    Phrases occur ``least`` times or more and stay within a piece of text between
    punctuation or line ends; A-Z count as a-z. A null ``lang`` is the language ``und``,
    null and empty texts have no words, and repeated rows count each time. Returns lang,
    rank, phrase, a, l, r (see :func:`score_phrases`), n (all words of the language) and score.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    count_phrases(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), longest, least, bits).write.parquet(folder)
    counts = spark.read.parquet(folder)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # first the best of each slice of a language, then the best of those
    scored = score_phrases(counts, cover).withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best, per language."""
    return collocations(read_table(spark, sf_dir, "documents", ["lang", "text"]))
