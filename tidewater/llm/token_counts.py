"""Exact token counts of texts of any length.

A long document is encoded in overlapping chunks. Each chunk gives the places
where its pieces end and the tokens of each piece. A chunk's start may cut a piece,
so its first places can be wrong, and so can the last ones before a cut. But how a
text splits after a piece depends only on what follows. So a place that both
chunks have in their overlap, clear of the left one's end, is a true one, and the
counts are spliced there. Where an overlap has no such place it is widened.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.pieces import byte_level, byte_letters, share_file, shared_text
from tidewater.llm.schemas import keyed
from tidewater.sources.tables import read_table

#: Characters between the starts of chunks, and by which a chunk runs into the next one.
STEP, OVERLAP = 50_000, 500
#: Pieces whose counts a worker remembers.
REMEMBERED = 500_000


class _PieceCounts(dict):
    """Tokens of each piece met so far; the library's model encodes a new one."""

    def __init__(self, settings: str, special: list[str]):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(settings).model
        self.special = set(special)
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        n = self[piece] = 1 if piece in self.special else len(self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))
        return n


class TokenCounter:
    """Counts tokens as the tokenizer file ``settings`` (JSON text) does."""

    def __init__(self, settings: str, step: int = STEP, overlap: int = OVERLAP):
        parsed = json.loads(settings)
        self.split = byte_level(parsed)
        special = [t["content"] for t in parsed["added_tokens"]]
        self.margin = max([1, *map(len, special)])
        self.step, self.overlap = step, overlap
        self.known = _PieceCounts(settings, special)

    def encode(self, text: str, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of text[start:stop] end, and their token counts."""
        pieces = self.split(text[start:stop])
        counts = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        return start + np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))), counts

    def count(self, text: str) -> int:
        size = len(text)
        if size <= self.step + self.overlap:
            return sum(map(self.known.__getitem__, self.split(text)))
        total = done = start = 0
        stop = self.step + self.overlap
        ends, counts = self.encode(text, start, stop)
        while stop < size:
            follow = start + self.step
            wide = self.overlap
            while True:
                further = min(size, max(follow + self.step + self.overlap, stop))
                next_ends, next_counts = self.encode(text, follow, further)
                # the last two pieces may go on after the cut, as may a special string
                stable = ends[:-2][ends[:-2] <= stop - self.margin]
                common = np.intersect1d(stable[stable > max(done, follow)], next_ends)
                if len(common) or stop == size:
                    break
                wide *= 4
                stop = min(size, stop + wide)
                ends, counts = self.encode(text, start, stop)
            if stop == size:
                break
            total += int(counts[(ends > done) & (ends <= common[-1])].sum())
            done, start, stop, ends, counts = int(common[-1]), follow, further, next_ends, next_counts
        return total + int(counts[ends > done].sum())


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Tokens of every text of ``docs`` (``key``, text) under the file ``tokenizer``.

    No tokens are added around a text; a special string inside a text is one token,
    as the library has it by default. Returns the key, ``n_bytes`` (UTF-8) and
    ``n_tokens``; a null text has none.
    """
    name = share_file(docs.sparkSession.sparkContext, tokenizer)
    schema = keyed(docs, key, "n_bytes long, n_tokens long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(shared_text(name))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([counter.count(t) for t in texts], pa.int64())], names=schema.names)

    return docs.select(key, "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), tokenizer)
    return counted.withColumn("over_limit", counted["n_tokens"] > limit)
