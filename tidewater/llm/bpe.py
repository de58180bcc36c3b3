"""Byte-level BPE over all texts of a batch at once, and back.

The usual encoder merges word by word. Here an index maps each pair of symbols that
has a merge rank to all its positions in all words of the batch. The ranks that
occur are applied in ascending order, each to all its positions in one step, and
the pairs that a merge creates join the lists of their own ranks.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.pieces import byte_level, byte_letters, share_file, shared_settings
from tidewater.llm.schemas import keyed
from tidewater.sources.tables import read_table

#: Distinct pieces that a worker remembers with their tokens.
REMEMBERED = 600_000


class Codec:
    """Encodes and decodes with the vocabulary of a tokenizer file (parsed JSON)."""

    def __init__(self, settings: dict):
        letters = byte_letters()
        vocab = settings["model"]["vocab"]
        self.split = byte_level(settings)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.size = max(spelled) + 1
        self.token_bytes = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(self.size)), np.uint8)
        self.token_ends = np.cumsum([0, *(len(spelled.get(i, b"")) for i in range(self.size))])
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        pairs = self.left * self.size + self.right
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.tokens = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, or -1."""
        pair = left * self.size + right
        at = np.searchsorted(self.pairs, pair).clip(0, max(len(self.pairs) - 1, 0))
        return np.where(self.pairs[at] == pair, self.order[at], -1) if len(self.pairs) else np.full(len(pair), -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all ``words`` in a row, and where each word's begin and the last ends."""
        ends = np.cumsum([0, *map(len, words)])
        symbol = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends[1:][ends[1:] > 0] - 1] = n
        before[ends[:-1][ends[:-1] < n]] = -1
        symbol = np.append(symbol, -1)  # stands after each word's end
        merged = np.zeros(n + 1, bool)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """Enter the pairs that begin at ``at`` into the index."""
            at = at[after[at] < n]
            rank = self._ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            by = np.argsort(rank, kind="stable")
            at, rank = at[by], rank[by]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for a, b, r in zip(starts, [*starts[1:], len(at)], rank[starts].tolist(), strict=True):
                if r not in places:
                    places[r] = []
                    heappush(active, r)
                places[r].append(at[a:b])

        add(np.arange(n))
        while active:
            rank = heappop(active)
            lists = places.pop(rank)
            at = lists[0]
            if len(lists) > 1:
                at = np.sort(np.concatenate(lists))
                at = at[np.append(True, at[1:] != at[:-1])]
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of equal symbols, every other pair merges
                at = np.sort(at)
                chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
                first = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.made[rank], -2
            after[at] = after[gone]
            follows = after[at] < n
            before[after[at][follows]] = at[follows]
            ahead = before[at]
            merged[at] = True
            add(np.concatenate([at, ahead[(ahead >= 0) & ~merged[ahead]]]))
            merged[at] = False
        kept = symbol[:n] >= 0
        return symbol[:n][kept].astype(np.int32), np.concatenate([[0], np.cumsum(kept)])[ends]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all ``texts`` in a row, and where each text's begin and the last ends."""
        if len(self.known) > REMEMBERED:
            self.forget()
        pieces = []
        for text in texts:
            found = self.split(text)
            pieces.append(np.fromiter(map(self.known.__getitem__, found), np.int32, len(found)))
        new = list(self.known)[len(self.bounds) - 1 :]
        if new:
            tokens, bounds = self.merge([b"" if p in self.special else p.encode() for p in new])
            fixed = [i for i, p in enumerate(new) if p in self.special]
            if fixed:
                tokens = np.insert(tokens, bounds[fixed], [self.special[new[i]] for i in fixed]).astype(np.int32)
                bounds = bounds + np.concatenate([[0], np.cumsum([p in self.special for p in new])])
            self.bounds = np.append(self.bounds, self.bounds[-1] + bounds[1:])
            self.tokens = np.append(self.tokens, tokens)
        each = np.concatenate(pieces) if pieces else np.zeros(0, np.int32)
        totals = np.concatenate([[0], np.cumsum(self.bounds[each + 1] - self.bounds[each])])
        return _gather(self.tokens, self.bounds, each), totals[np.cumsum([0, *map(len, pieces)])]

    def decode(self, tokens: np.ndarray) -> str:
        """The text of tokens, special ones included; bytes that are no UTF-8 become U+FFFD."""
        return _gather(self.token_bytes, self.token_ends, tokens).tobytes().decode("utf-8", "replace")


def _gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The stretches values[bounds[i]:bounds[i + 1]] for each i of ``which``, in a row."""
    starts = bounds[which]
    sizes = bounds[which + 1] - starts
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _groups(texts: list[str], size: int = 8_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """The key and the token ids (``ids``: array<int>) of every text of ``docs``; a null text has none."""
    name = share_file(docs.sparkSession.sparkContext, tokenizer)
    schema = keyed(docs, key, "ids array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared_settings(name))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in _groups(texts):
                ids, bounds = codec.encode(texts[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(key).slice(a, b - a), pa.ListArray.from_arrays(bounds.astype(np.int32), ids)], names=schema.names)

    return docs.select(key, "text").mapInArrow(encode, schema)


def digest_encoding(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Encode and decode every text of ``docs`` and return digests of both.

    Returns the key, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8), to compare
    encodings without storing them. A null text counts as empty.
    """
    name = share_file(docs.sparkSession.sparkContext, tokenizer)
    schema = keyed(docs, key, "n_tokens long, ids_sha256 string, decoded_sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared_settings(name))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in _groups(texts):
                ids, bounds = codec.encode(texts[a:b])
                each = [ids[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(key).slice(a, b - a),
                        pa.array(np.diff(bounds)),
                        pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each]),
                        pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in each]),
                    ],
                    names=schema.names,
                )

    return docs.select(key, "text").mapInArrow(digest, schema)


def document_encodings(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document. ``tokenizer`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digest_encoding(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), tokenizer)
