"""Pack documents into training sequences of fixed capacity by constrained best fit.

Documents are dealt to parts of a few thousand, longest first within a part. Each
goes to the open bin whose free room fits it most tightly, unless that bin already
holds its source or a copy of it; then the search moves on to the next larger room.
A document longer than a bin fills whole bins first, and its rest is packed.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shingle_join import similar_documents
from tidewater.sources.tables import read_table

#: Documents packed together; bounds the memory and the search of one task.
PART_ROWS = 4000


def _pack(items: pd.DataFrame, capacity: int) -> list[tuple]:
    """(row, piece, bin, start, length) for each piece of each row of ``items``."""
    out, rooms, held = [], [], []  # rooms: (free, bin) in order; held: the bin's source and copy bitmaps
    bits: list[dict] = [{}, {}]
    full = 0
    order = items.sort_values(["length", "key"], ascending=[False, True], kind="stable")
    rests = []
    for row, length, source, copies in zip(order.index, order["length"], order["source"], order["copies"], strict=True):
        whole = max(0, length - 1) // capacity
        for piece in range(whole):
            out.append((row, piece, -1 - full, 0, capacity))
            full += 1
        rests.append((length - whole * capacity, row, whole, source, copies))
    for length, row, piece, source, copies in sorted(rests, key=lambda r: -r[0]):
        own = [0 if pd.isna(v) else 1 << seen.setdefault(v, len(seen)) for seen, v in zip(bits, (source, copies), strict=True)]
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & own[0] or held[rooms[at][1]][1] & own[1]):
            at += 1
        if at < len(rooms):
            free, chosen = rooms.pop(at)
        else:
            free, chosen = capacity, len(held)
            held.append([0, 0])
        held[chosen][0] |= own[0]
        held[chosen][1] |= own[1]
        out.append((row, piece, chosen, capacity - free, length))
        insort(rooms, (free - length, chosen))
    return out


def pack_documents(docs: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Assign every row of ``docs`` (``key``, length, source, copies) to bins.

    ``length`` is in any unit, as is ``capacity``. Rows with the same ``source``, or
    the same ``copies`` (an id of a group of duplicates), never share a bin; nulls
    conflict with nothing. A row of null or no length takes no room but has a bin.

    Returns one row for each piece: the key, ``piece`` (0, 1, ... of a document cut
    at the capacity), ``bin_id``, ``start`` in the bin and ``length``. Lengths of a
    document's pieces add up to its own.
    """
    parts = max(1, -(-docs.count() // PART_ROWS))
    items = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"), F.xxhash64("source").alias("source_hash"), "source", "copies",
        F.pmod(F.xxhash64(key, "length"), F.lit(parts)).alias("part"),
    ).select("part", "key", "length", F.when(F.col("source").isNotNull(), F.col("source_hash").cast("string")).alias("source"), F.col("copies").cast("string").alias("copies"))
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, bin_id long, start long, length long"

    def pack(items: pd.DataFrame) -> pd.DataFrame:
        part = int(items["part"].iloc[0])
        rows = pd.DataFrame(_pack(items, capacity), columns=["row", "piece", "bin", "start", "length"])
        # whole bins have negative numbers, so both kinds interleave without a clash
        number = rows["bin"].where(rows["bin"] < 0, rows["bin"] * 2).where(rows["bin"] >= 0, -2 * rows["bin"] - 1)
        return pd.DataFrame({key: items["key"].loc[rows["row"]].to_numpy(), "piece": rows["piece"], "bin_id": number * parts + part, "start": rows["start"], "length": rows["length"]})

    return items.groupBy("part").applyInPandas(pack, schema)


def pack_texts(docs: DataFrame, capacity: int = 8192) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source) into bins of ``capacity`` UTF-8 bytes, about 2,000 tokens.

    Texts that differ only in case and white space are copies of one another. Near
    copies are not looked for; ``pack_distinct`` does that.
    """
    plain = F.trim(F.lower(F.regexp_replace("text", r"\s+", " ")))
    return pack_documents(docs.select("doc_id", F.octet_length("text").alias("length"), "source", F.when(plain != "", F.xxhash64(plain)).alias("copies")), capacity)


def pack_distinct(docs: DataFrame, capacity: int = 8192) -> DataFrame:
    """Pack ``docs`` as ``pack_texts`` does, but keep near copies apart as well.

    Copies are the groups of ``similar_documents``, whatever the case of their letters.
    """
    groups = similar_documents(docs.select("doc_id", "text"), any_case=True).groupBy("doc_id").agg(F.min("component_id").alias("copies"))
    sized = docs.select("doc_id", F.octet_length("text").alias("length"), "source")
    return pack_documents(sized.join(groups, "doc_id", "left"), capacity)


def document_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences that mix sources and hold no copies or near copies."""
    return pack_distinct(read_table(spark, sf_dir, "documents", ["doc_id", "text", "source"]))
