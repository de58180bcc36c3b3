"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays.

The operators that read whole documents (shingles, statistics, text features)
spend their time on words. Here one call splits and hashes every word of a batch
of texts without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the size of the working arrays.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: White space between words: space and the control characters tab to return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below at least ``n``."""
    found = _tables.get(base)
    if found is None or len(found) < n:
        found = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        found[0] = 1
        _tables[base] = found = np.multiply.accumulate(found)
    return found


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """``data``: bytes of all texts; ``bounds``: where each text begins and the
    last ends; ``starts`` and ``ends``: each word's bytes; ``first``: index of
    each text's first word, then the number of words."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n + 1)[:n], out=total[1:])
        back = _powers(pow(_BASE, -1, 2**64), n + 1)
        return mix((total[self.ends] - total[self.starts]) * back[self.starts])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive rows of at most SLICE_BYTES (or one longer text), with the
    index of their first row. Nulls become empty texts."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Split texts into runs of bytes that are not in ``gaps``; ``lower`` maps A-Z to a-z."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~gaps[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def hash_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and each text's first word, then their number.

    The working arrays hold one slice at a time, however long all texts are.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, part in text_slices(texts):
        words = split_words(part, lower, gaps)
        hashes.append(words.hashes())
        counts.append(np.diff(words.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; fewer words give none."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
