"""Find out which of very many hashes occur repeatedly, before anything is done with them.

What a corpus is counted by (phrases, subsets of shingles) mostly occurs once. To spare
such items the way through shuffles and files, a first pass sends four bytes for each
and marks the frequent ones in a bit table of fixed size. The table never misses a
frequent hash. It lets some others through, more of them the larger the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes that a task gathers before it sends them on.
HELD = 1_000_000
#: Bytes of hashes that are judged together. Spark hands them over in one piece.
PART_BYTES = 1 << 21
#: Ranges of hashes whose sizes are sent together.
TALLY = 1 << 12


class BitTable(NamedTuple):
    """A table of bits in compressed ``pieces`` of ``size`` bytes each; a piece without set bits is empty.

    Few bits are set, so the driver can hold it and hand it on in a small part of its size.
    """

    pieces: list[bytes]
    size: int

    def unpacked(self) -> np.ndarray:
        """The table for :func:`marked`."""
        table = np.zeros((len(self.pieces), self.size), np.uint8)
        for at, piece in enumerate(self.pieces):
            if piece:
                table[at] = np.frombuffer(pa.decompress(piece, self.size, codec="zstd"), np.uint8)
        return table.ravel()


def hash_ranges(held: list[np.ndarray], least: int, part_bits: int) -> pa.RecordBatch:
    """Deal the hashes in ``held``, which is emptied, to 2 ** ``part_bits`` ranges.

    Each keeps the 32 bits that follow those of its range, and is sent ``least`` times at most.
    """
    codes = np.concatenate(held)
    held.clear()
    codes.sort()
    new = np.ones(len(codes), bool)
    np.not_equal(codes[least:], codes[:-least], out=new[least:])
    codes = codes[new]
    edges = np.searchsorted(codes, np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits))
    codes <<= np.uint64(part_bits)
    codes >>= np.uint64(32)
    parts = [x.tobytes() for x in np.split(codes.astype(np.uint32), edges)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(parts, pa.binary())], names=["part", "codes"])


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the first bits of each hash lead to a set bit of ``table``."""
    at = (hashes >> np.uint64(65 - (8 * len(table)).bit_length())).astype(np.int64)
    return (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def frequent_bits(
    docs: DataFrame, find: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], expected: int, least: int, bits: int, held: int = HELD, tally_bits: int = 0
) -> tuple[BitTable, np.ndarray]:
    """A table of 2 ** ``bits`` bits that marks the hashes (64 bits) which ``find`` yields ``least`` times for ``docs``.

    Tasks send hashes by range, so that each range is sorted and judged by itself. A
    hash that a task has met ``least`` times is not sent again, so none fills a range.
    ``expected`` is about how many hashes there are. With ``tally_bits``, all hashes
    are also counted by that many first bits, and the second result has the counts.
    """
    part_bits = min(bits, max(5, int(4 * expected // PART_BYTES).bit_length()))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n, tally = [], 0, np.zeros(1 << tally_bits, np.int64)
        for codes in find(batches):
            gathered.append(codes)
            n += len(codes)
            if tally_bits:
                np.add.at(tally, (codes >> np.uint64(64 - tally_bits)).astype(np.int64), 1)
            if n >= held:
                yield hash_ranges(gathered, least, part_bits)
                n = 0
        if n:
            yield hash_ranges(gathered, least, part_bits)
        if tally.any():
            counts = [x.tobytes() for x in np.split(tally, range(TALLY, len(tally), TALLY))]
            yield pa.RecordBatch.from_arrays([pa.array(-1 - np.arange(len(counts), dtype=np.int32)), pa.array(counts, pa.binary())], names=["part", "codes"])

    def judge(part: pa.Table) -> pa.Table:
        if part["part"][0].as_py() < 0:
            return pa.table({"part": part["part"][:1], "codes": pa.array([sum(np.frombuffer(x.as_buffer(), np.int64) for x in part["codes"]).tobytes()], pa.binary())})
        codes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in part["codes"]])
        codes.sort()
        often = codes[least - 1 :][codes[least - 1 :] == codes[: len(codes) - least + 1]]
        table = np.zeros(1 << (bits - part_bits), bool)
        table[often.astype(np.uint64) >> np.uint64(32 - bits + part_bits)] = True
        return pa.table({"part": part["part"][:1], "codes": pa.array([pa.compress(np.packbits(table), codec="zstd", asbytes=True)], pa.binary())})

    schema = "part int, codes binary"
    found = docs.mapInArrow(send, schema).groupBy("part").applyInArrow(judge, schema)
    pieces = [b""] * (1 << part_bits)
    tally = np.zeros(1 << tally_bits, np.int64)
    for part, codes in found.collect():
        if part < 0:
            counts = np.frombuffer(codes, np.int64)
            tally[(-1 - part) * TALLY :][: len(counts)] = counts
        else:
            pieces[part] = bytes(codes)
    return BitTable(pieces, (1 << (bits - part_bits)) // 8), tally


def text_size(docs: DataFrame) -> int:
    """Bytes in all texts of ``docs``."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
