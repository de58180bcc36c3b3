"""Collocations against a plain version, on texts made up for this test."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tidewater.llm import phrases


def plain(docs, longest, least, cover, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in able.items():
            inside = [q for q in able if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * f[q] >= cover * a for q in inside):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -s))
    return sorted(out)


@pytest.mark.parametrize("longest, least, bits", [(3, 10, 27), (4, 3, 8), (2, 1, 20)])
def test_matches_a_plain_version(spark, longest, least, bits, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 3000)  # so that tasks send more than once
    rng = random.Random(longest)
    words = ["New", "york", "a", "A", "ß", "日本", "it's", "🙂", "x-y"] + [f"w{i}" for i in range(25)]
    docs = [(None, "New  York\tcity, new york"), ("en", None), ("en", ""), (None, " . "), ("fr", "x" * 5000)]
    for _ in range(250):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", ", "\r"]) for _ in range(rng.choice([2, 9, 60])))
        docs.append((rng.choice(["en", "en", "de", None, "und"]), text + rng.choice(["", "new york city " * 3, "a a a a"])))
    rows = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, phrase int").repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(rows, longest, least, 50, 40, bits).collect())
    assert got == plain(docs, longest, least, 50, 40)


def test_exact_beyond_64_bits_and_empty_tables(spark):
    big = 3_037_000_501  # its square needs more than 63 bits
    rows = [("en", "", 0, 5 * big), ("en", "a", 1, 2 * big), ("en", "b", 1, big + 2), ("en", "a b", 2, big)]
    got = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, size int, f long"), 50).collect()
    assert [tuple(r) for r in got] == [("en", "a b", big, 2 * big, big + 2, 1000000 * big * big // (2 * big * (big + 2)))]
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_hashes_are_dealt_out_in_little_memory():
    codes = np.random.default_rng(3).integers(0, 2**63, 400_000, np.int64).astype(np.uint64) * np.uint64(2)
    codes[:50] = codes[50]
    held, each = np.split(codes, 8), codes.nbytes
    want = np.sort(np.unique(codes)) << np.uint64(5) >> np.uint64(32)
    held = [x.copy() for x in held]
    tracemalloc.start()
    batch = phrases.hash_ranges(held, 1, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not held and peak < 2.5 * each
    assert batch.num_rows == 32 and (np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint32) == want).all()


def test_few_hashes_are_sent_as_often_as_needed():
    batch = phrases.hash_ranges([np.array([7, 7, 7, 7, 9], np.uint64) << np.uint64(40)], 3, 5)
    assert sum(map(len, batch["codes"].to_pylist())) == 4 * 4
    assert sum(map(len, phrases.hash_ranges([np.array([7], np.uint64)], 3, 5)["codes"].to_pylist())) == 4


def test_counts_are_sent_without_a_second_copy_in_memory(monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 10**8)  # so that all are sent at the end
    texts = [" ".join(f"w{i}" for i in range(k, k + 5000)) for k in range(0, 400_000, 5000)]
    rows = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    before, size, most = pa.total_allocated_bytes(), 0, 0
    for batch in phrases.frequent_counts(iter([rows]), 3, np.full(1 << 10, 255, np.uint8)):
        most = max(most, pa.total_allocated_bytes() - before)
        size += batch.num_rows
    assert size == 3 * 400_000 - 3 * len(texts) + 1  # one row counts all words
    assert most < 50 * size  # a row takes about 36 bytes


def test_counts_travel_in_a_third_of_their_room():
    rng = np.random.default_rng(5)
    langs = ["en", "de"]
    found = sorted({(langs[a % 2], f"word{a} word{b}") for a, b in rng.integers(0, 900, (60_000, 2)).tolist()})
    rows = pa.record_batch({"lang": [x for x, _ in found], "phrase": [x for _, x in found], "size": pa.array([2] * len(found), pa.int32()), "f": [1 + i % 12 for i in range(len(found))]})
    total = pa.record_batch({"lang": langs, "phrase": ["", ""], "size": pa.array([0, 0], pa.int32()), "f": [3, 4]})
    blocks = pa.Table.from_batches(phrases.pack_counts(iter([*pa.Table.from_batches([rows, rows]).to_batches(1000), total]), 8))
    assert blocks.num_rows == 2 * 8 and blocks.nbytes < 2 * rows.nbytes / 3
    summed = pa.concat_tables(phrases.sum_counts(blocks.filter(pc.equal(blocks["part"], k)), 10) for k in range(8))
    want = [(lang, phrase, 2, 2 * (1 + i % 12)) for i, (lang, phrase) in enumerate(found) if 2 * (1 + i % 12) >= 10]
    assert sorted(tuple(r.values()) for r in summed.to_pylist()) == sorted([*want, ("en", "", 0, 3), ("de", "", 0, 4)])
