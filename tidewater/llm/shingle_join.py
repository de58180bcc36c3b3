"""Similarity join of documents on word shingles by universe partition.

Two sets of at most r shingles with Jaccard similarity of 0.8 or more differ in at
most 2 r / 9 of them. Hash the universe of shingles into more segments than that,
and such sets agree in whole segments. So each document files a hash of every
segment's subset, and only documents that share one are compared.

* Sets of over WHOLE shingles are first cut by parts of the universe. If two sets are
  similar, then so are their shares of one part at least, so each part is filed and
  compared like a set of its own. What a comparison costs does not grow with the text.
* Segments are counted by size band (r doubles from band to band). A set close to
  its band's end is also filed in the next band.
* Not every subset is filed. Two similar sets share all but a known number of
  subsets, so each may leave out that surplus, provided both leave out the same
  ones: those that cost most. A subset costs what it drags in, the number of
  documents with the same one, as counted over the whole corpus; of equally
  common ones the shorter costs more. That leaves out empty segments and segments
  full of a passage that many documents quote.
* Most subsets are in one document only. A first pass over the corpus finds those that
  occur again, and no others are written or sent.
* Sets of 4 to 7 shingles may differ in one only. They are filed as one segment
  with all its one-deletion neighbours, which costs less than cutting them up.

Similar sets share more than one filed subset, and their sizes say how many at
least. Pairs that share fewer are no candidates; the others are verified on all
their shingles. Within a group of documents that share a subset, all are first
compared with the first of them only; pairs that are still in different components
are compared after that. Each part carries a parity sketch there: the universe is
cut once more into pieces, with one bit for each that says whether the part holds an odd
number of its shingles. Every differing bit proves a differing shingle, so most texts
that merely share a passage are told apart without being moved or listed as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.components import connected_components
from tidewater.llm.frequent import BitTable, frequent_bits, marked, text_size
from tidewater.llm.schemas import keyed
from tidewater.llm.words import mix, split_words, text_slices, windows
from tidewater.runtime import checkpoint_root, run_dir
from tidewater.sources.tables import read_table

#: Words in a shingle.
SHINGLE = 5
#: Subsets filed beyond those that one shared subset needs. Each is one more that
#: similar sets must share, which spares most comparisons of texts with a common passage.
SPARE = 8
#: First documents of groups that a document is compared with before anything else. It
#: is in fewer groups than it has shingles. Whatever this leaves open is compared later.
HEADS = 3
#: 64-bit numbers in a parity sketch. With more bits than a part has shingles, few
#: differences cancel out.
SKETCH_WORDS = 8
#: Sets of more shingles are cut, into parts of a quarter to a half as many on average.
WHOLE = 768
#: How often that limit is doubled at most; the part and band must fit into 16 bits.
DOUBLINGS = 8
#: Counters for subsets, by hash. A busy one stands out from the average.
COST_SLOTS = 1 << 18
#: The table of subsets that occur twice has up to 2 ** TABLE_BITS bits (32 MB). The fuller it
#: gets with a large corpus, the more subsets are filed that no other document has.
TABLE_BITS = 28


class Sets(NamedTuple):
    """Shingle sets of several texts in a row. ``hashes``: the distinct shingles of each,
    in order; ``bounds``: where each set begins and the last one ends."""

    hashes: np.ndarray
    bounds: np.ndarray

    def each(self) -> list[np.ndarray]:
        return [self.hashes[a:b] for a, b in pairwise(self.bounds.tolist())]


def shingle_sets(texts: pa.Array) -> Sets:
    """Hashes of the distinct shingles of each text: runs of SHINGLE words in lower
    case (A-Z), or all words where there are fewer."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    runs, out = windows(hashes, SHINGLE), [np.zeros(0, np.uint64)]
    for a, b in pairwise(words.first.tolist()):
        if b - a >= SHINGLE:
            runs[a : b - SHINGLE + 1].sort()
            out.append(runs[a : b - SHINGLE + 1])
        else:
            out.append(windows(hashes[a:b], b - a) + np.uint64(b - a) if b > a else out[0])
    bounds = np.cumsum([len(s) for s in out])
    every = np.concatenate(out)
    new = np.ones(len(every), bool)
    new[1:] = every[1:] != every[:-1]
    new[bounds[:-1][bounds[:-1] < len(every)]] = True
    return Sets(every[new], np.concatenate([[0], np.cumsum(new)])[bounds])


def _total(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two bounds."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[bounds])


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class Parts(NamedTuple):
    """Parts of several sets. ``hashes`` and ``at``: a shingle and the part that it is in;
    per part ``owner`` (its set), ``code`` (which part of the universe) and ``n`` (its size)."""

    hashes: np.ndarray
    at: np.ndarray
    owner: np.ndarray
    code: np.ndarray
    n: np.ndarray


def cut_sets(sets: Sets) -> Parts:
    """Cut sets of over WHOLE shingles by 4 parts of the universe, of over twice as many by 8, and so on.

    A set close to its limit is also cut as larger similar sets are.
    """
    sizes = np.diff(sets.bounds)
    level = np.minimum(np.ceil(np.log2(np.maximum(sizes, 1) / WHOLE)).clip(0).astype(np.int64), DOUBLINGS)
    again = (5 * sizes > 4 * (WHOLE << level)) & (level < DOUBLINGS)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    more = again[owner]
    sets_of = np.concatenate([np.arange(len(sizes)), np.flatnonzero(again)])
    level = np.concatenate([level, level[again] + 1])
    cuts = np.where(level == 0, 1, 2 << level)
    first = _starts(cuts)
    second = len(sizes) + np.cumsum(again) - 1
    row = np.concatenate([owner, second[owner[more]]])
    hashes = np.concatenate([sets.hashes, sets.hashes[more]])
    place = (mix(hashes ^ np.uint64(0x5A5A5A5A)) & (cuts[row] - 1).astype(np.uint64)).astype(np.int64)
    at = first[row] + place
    total = int(cuts.sum())
    code = np.arange(total) - np.repeat(first - cuts, cuts)
    return Parts(hashes, at, np.repeat(sets_of, cuts), code, np.bincount(at, minlength=total))


class Subsets(NamedTuple):
    """Subsets of several parts. ``hashes`` and ``sizes``: one for each segment; ``row``: its
    part and band, of which ``part``, ``n`` and ``segments`` tell more; ``fewer``: hashes of
    all one-deletion neighbours and their rows."""

    hashes: np.ndarray
    sizes: np.ndarray
    row: np.ndarray
    part: np.ndarray
    n: np.ndarray
    segments: np.ndarray
    fewer: tuple[np.ndarray, np.ndarray]


def find_subsets(parts: Parts) -> Subsets:
    """File every part in its size bands: all sizes up to 2 ** k - 1, and the next band close to that end.

    A band has one segment where sets may differ in one shingle at most, else 2 r / 9 + 1
    and about a third more, so that there is a surplus to leave out.
    """
    bits = np.ceil(np.log2(parts.n + 1)).astype(np.int64)
    again = 5 * parts.n > 4 * ((1 << bits) - 1)
    more = again[parts.at]
    part = np.concatenate([np.arange(len(bits)), np.flatnonzero(again)])
    bits = np.concatenate([bits, bits[again] + 1])
    n, end = parts.n[part], (1 << bits) - 1
    segments = np.where(n == 0, 0, np.where(end <= 7, 1, end * 3 // 10 + 3))
    # the lowest bits name the band and the part
    mark = (bits | parts.code[part] << 6).astype(np.uint64)
    second = len(parts.n) + np.cumsum(again) - 1
    row = np.concatenate([parts.at, second[parts.at[more]]])
    hashes = np.concatenate([parts.hashes, parts.hashes[more]])
    each = mix(hashes ^ np.uint64(0xA5A5A5A5))
    segment = (mix(hashes + end[row].astype(np.uint64)) % segments[row].astype(np.uint64)).astype(np.int64)
    at, total = _starts(segments)[row] + segment, int(segments.sum())
    sums = np.zeros(total, np.uint64)
    np.add.at(sums, at, each)

    def marked(sums: np.ndarray, row: np.ndarray) -> np.ndarray:
        return (mix(sums + mark[row]) & ~np.uint64(0xFFFF)) | mark[row]

    rows = np.repeat(np.arange(len(segments)), segments)
    number = (np.arange(total) - _starts(segments)[rows]).astype(np.uint64)
    few = np.flatnonzero((segments[row] == 1) & (n[row] >= 4))
    fewer = marked(sums[at[few]] - each[few], row[few]), row[few]
    return Subsets(marked(sums + number * np.uint64(0x100000001B3), rows), np.bincount(at, minlength=total), rows, part, n, segments, fewer)


def _parities(shingles: np.ndarray, at: np.ndarray | int = 0, sets: int = 1) -> np.ndarray:
    """For each of several sets, one bit for each piece of the universe: whether the set
    holds an odd number of its shingles. ``at``: the set that each shingle is in."""
    bits = 64 * SKETCH_WORDS
    piece = (mix(shingles ^ np.uint64(0x3C3C3C3C)) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(piece + bits * at, minlength=bits * sets) & 1).astype(np.uint8)).view(np.int64)


def _may_be_similar() -> str:
    """Condition on ``n``, ``sketch``, ``n_b`` and ``sketch_b``. Similar sets differ in
    (n + n_b) / 9 shingles at most, and sets differ in at least as many as their sketches."""
    return " + ".join(f"bit_count(sketch[{k}] ^ sketch_b[{k}])" for k in range(SKETCH_WORDS)) + " <= (n + n_b) div 9"


def _least_shared(percent: int) -> str:
    """Condition on ``n``, ``n_b`` (sizes), ``place`` (its lowest six bits name the band) and ``shared``: whether two sets
    share as many filed subsets of a band as similar ones do at least.

    They agree in all segments but (n + n_b) / 9, and of those each leaves out only
    the costliest, the same ones.
    """
    segments = "((shiftleft(1L, place & 63) - 1) * 3 div 10 + 3)"
    filed = f"least({segments}, least(n, n_b) div 4 + 1 + {SPARE})"
    return f"100 * least(n, n_b) >= {percent} * greatest(n, n_b) and (place & 63 <= 3 or shared >= {filed} - (n + n_b) div 9)"


def _spared(n: str, band: str) -> str:
    """How many of its filed subsets a set of ``n`` can do without in a band: one fewer
    than it shares with any similar set. If every set leaves out that many of the most
    common ones, similar sets still meet in another."""
    end = f"(shiftleft(1L, {band}) - 1)"
    return f"if({band} <= 3, 0, least({SPARE}, {end} * 3 div 10 + 2 - least({n} div 4, 2 * {end} div 9)))"


def _slots(subsets: np.ndarray) -> np.ndarray:
    return (subsets >> np.uint64(64 - COST_SLOTS.bit_length() + 1)).astype(np.int64)


def signatures(found: Subsets, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes under which parts are filed, and their parts, in order. ``cost``: the rank of each slot."""
    many = found.segments[found.row] > 1
    rank = (found.row << 40) + np.where(many, cost[_slots(found.hashes)].astype(np.int64) << 32, 0) - found.sizes
    order = np.lexsort((found.hashes, rank))
    # a set that is similar to one of n, up to 5 n / 4 large, differs in n / 4 shingles at most
    filed = order[np.arange(len(order)) - _starts(found.segments)[found.row] < (found.n // 4 + 1 + SPARE)[found.row]]
    hashes, part = np.append(found.hashes[filed], found.fewer[0]), found.part[np.append(found.row[filed], found.fewer[1])]
    order = np.argsort(part, kind="stable")
    return hashes[order], part[order]


def _repeated_subsets(docs: DataFrame, size: int) -> tuple[BitTable, np.ndarray]:
    """A bit table that marks all subsets which occur twice, and how busy each slot is over
    all documents: 0 up to four times the average, then by powers of two. ``size``: bytes of text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                found = find_subsets(cut_sets(shingle_sets(texts)))
                yield found.hashes
                yield found.fewer[0]

    # a word has six bytes or so, and there is a subset for every two or three of them
    expected = size // 15
    bits = min(TABLE_BITS, max(10, (32 * expected).bit_length()))
    repeated, total = frequent_bits(docs.select("text"), find, expected, 2, bits, tally_bits=COST_SLOTS.bit_length() - 1)
    mean = total.mean() or 1.0
    return repeated, np.log2(np.where(total > 4 * mean, total / mean, 1)).astype(np.uint8)


def _sets(docs: DataFrame, repeated: BitTable, cost: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, ``same`` (hash of the whole set; null if empty) and of each part,
    in ``filed``, its size and those signatures that may occur again, and in ``sketches``,
    its code and sketch."""
    sent = docs.sparkSession.sparkContext.broadcast((repeated, cost))
    schema = keyed(docs, "doc_id", "n_shingles long, same binary, filed array<struct<n: int, keys: array<long>>>, sketches array<struct<code: int, sketch: array<long>>>")

    def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, cost = sent.value
        repeated = table.unpacked()
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                sets = shingle_sets(texts)
                parts = cut_sets(sets)
                keys, of = signatures(find_subsets(parts), cost)
                again = marked(repeated, keys)
                keys, of = keys[again], of[again]
                sizes, count = np.diff(sets.bounds), len(parts.n)
                whole = np.stack([_total(sets.hashes, sets.bounds), _total(mix(sets.hashes), sets.bounds)], axis=1)
                filed = [pa.array(parts.n.astype(np.int32)), lists(keys.view(np.int64), np.bincount(of, minlength=count))]
                sketches = [pa.array(parts.code.astype(np.int32)), lists(_parities(parts.hashes, parts.at, count), np.full(count, SKETCH_WORDS))]
                order, owned = pa.array(np.argsort(parts.owner, kind="stable")), np.bincount(parts.owner, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(sizes, pa.int64()),
                        pa.array([x.tobytes() if n else None for x, n in zip(whole, sizes, strict=True)], pa.binary()),
                        lists(pa.StructArray.from_arrays(filed, names=["n", "keys"]).take(order), owned),
                        lists(pa.StructArray.from_arrays(sketches, names=["code", "sketch"]).take(order), owned),
                    ],
                    names=schema.names,
                )

    return docs.select("doc_id", "text").mapInArrow(build, schema)


def _kept(rows: DataFrame) -> DataFrame:
    """Cut the lineage of ``rows`` with a table in the shared checkpoint folder. Its
    columns are compressed, so it takes far less room than a checkpoint of the rows."""
    folder = run_dir(rows.sparkSession, "shingle_join")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough."""
    # texts cross the network once, and only those of candidates are kept for the joins
    pairs = _kept(pairs)
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _kept(docs.select("doc_id", "text").join(named, "doc_id", "left_semi"))
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(batch.num_rows, bool)
            for at, first in text_slices(batch.column("text_a")):
                other = [s for _, texts in text_slices(batch.column("text_b").slice(at, len(first))) for s in shingle_sets(texts).each()]
                for k, (x, y) in enumerate(zip(shingle_sets(first).each(), other, strict=True)):
                    if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                        shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                        similar[at + k] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 80, any_case: bool = False) -> DataFrame:
    """Components of documents (doc_id: long, text) linked by shingle similarity.

    Two documents link when 100 * intersection >= ``percent`` * union of their
    shingle sets; ``percent`` may be 80 or more. Returns doc_id, ``n_shingles`` (set
    size) and ``component_id``, the smallest doc_id that links reach from it. A text
    that is null or has no word has an empty set and links with nothing. Repeated
    ids count as one document, by the text that is found first. A-Z count as a-z, and
    with ``any_case`` all other capitals as small letters too.
    """
    if percent < 80:
        raise ValueError("documents are filed for a similarity of 80 percent or more")
    checkpoint_root(docs.sparkSession)
    docs, size = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), text_size(docs)
    if any_case:
        docs = docs.withColumn("text", F.lower("text"))
    sets = _kept(_sets(docs, *_repeated_subsets(docs, size)))

    # equal sets are one class, filed once under its smallest document
    classes = sets.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.min_by("filed", "doc_id").alias("filed"), F.min_by("sketches", "doc_id").alias("sketches"))
    order = Window.partitionBy("key").orderBy("doc_id")
    filed = _kept(
        classes.select("doc_id", F.inline("filed"))
        .select("doc_id", "n", F.explode("keys").alias("key"))
        .withColumns({"head": F.first("doc_id").over(order), "n_head": F.first("n").over(order), "next": F.lead("doc_id").over(order)})
        .where("doc_id != head or next is not null")  # a subset that one class alone has is done
        .drop("next")
    )
    place = F.col("key").bitwiseAND(0xFFFF).cast("int").alias("place")  # part and band
    tried = (
        filed.where("doc_id != head")
        .groupBy(F.col("head").alias("a"), F.col("doc_id").alias("b"), F.col("n_head").alias("n_b"), "n", place)
        .agg((4 * F.count("*")).alias("shared"))  # other documents head some of the groups that a pair shares
        .where(_least_shared(percent))
        .groupBy("b")
        .agg(F.sort_array(F.collect_list(F.struct("shared", (-F.col("a")).alias("head"))), False).alias("heads"))
        .select(F.explode(F.slice(F.array_distinct("heads.head"), 1, HEADS)).alias("head"), "b")
        .select((-F.col("head")).alias("a"), "b")
    )
    links = _verified(tried, docs, percent).checkpoint()
    joined = connected_components(links).toDF("doc_id", "component")

    # a group whose documents are not one component yet: compare across its components
    spread = filed.join(joined, "doc_id", "left").select("key", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    several = spread.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")).where("low != high")
    common = Window.partitionBy("doc_id", place).orderBy(F.desc("members"), "key")
    left = _kept(
        spread.join(several.select("key", "members"), "key")
        .withColumns({"spared": F.expr(_spared("n", "cast(key & 63 as int)")), "rank": F.row_number().over(common)})
        .where("rank > spared")
        .drop("members", "rank")
    )
    # groups of the same documents make the same pairs, so one stands for all of them
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"hash{i}") for i in range(2)]
    groups = left.groupBy("key").agg(F.count("*").alias("size"), *members).where("size > 1")
    groups = groups.groupBy(place, "size", "hash0", "hash1").agg(F.min("key").alias("key"), F.count("*").alias("times"))
    left = _kept(
        left.join(groups.select("key", "times"), "key")
        .withColumn("code", F.expr("cast(key >> 6 & 1023 as int)"))
        .join(classes.select("doc_id", F.inline("sketches")), ["doc_id", "code"])
        .select("key", "doc_id", "n", "component", "spared", "sketch", "times")
    )
    rest = (
        left.join(left.drop("times").toDF("key", "b", "n_b", "other", "spared_b", "sketch_b"), "key")
        .where(f"doc_id < b and component != other and 100 * least(n, n_b) >= {percent} * greatest(n, n_b) and {_may_be_similar()}")
        .groupBy(F.col("doc_id").alias("a"), "b", "n", "n_b", place)
        .agg((F.sum("times") + F.max(F.greatest("spared", "spared_b"))).alias("shared"))
        .where(_least_shared(percent))
        .select("a", "b")
        .distinct()
    )
    more = _verified(rest.join(tried, ["a", "b"], "left_anti"), docs, percent)
    found = connected_components(links.union(more)).toDF("least", "component")

    sizes = sets.select("doc_id", "n_shingles", "same").distinct()
    named = classes.select("same", F.col("doc_id").alias("least")).join(found, "least", "left").select("same", F.coalesce("component", "least").alias("component"))
    return sizes.join(named, "same", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by five-word shingles at 80 percent similarity."""
    return similar_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
