"""Importance resampling against a plain version, on rows made up for this test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tidewater.llm.resampling import resample


def plain(docs, target, percent, sizes, buckets, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in sizes for i in range(len(words) - n + 1)]

    seen, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in (docs.values(), target))
    s, t = sum(seen.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((seen[b] + 1) * (t + buckets)))) for b in seen}
    rows = {}
    for i, text in docs.items():
        n_words, found = features(text)
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][3], i))
    rank = {i: k + 1 for k, i in enumerate(able[: len(able) * percent // 100])}
    return {i: (*r[1:], rank.get(i)) for i, r in rows.items()}


def test_matches_a_plain_version(spark):
    rng = random.Random(4)
    words = ["The", "a-b", "x1y", "É", "日本", "it's", " ", "🙂", "end.", "--", "Q" * 300] + [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "--", "one", *(rng.choice([" ", "\n\t ", "_"]).join(rng.choices(words, k=rng.choice([3, 20, 21, 60, 900]))) for _ in range(300))]
    texts += texts[10:40]  # repeated rows get noise of their own
    docs, target = dict(enumerate(texts)), ["w1 w2 w3 the end", None, "w1 " * 40]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in docs.items()], "doc_id long, text string, buckets int, n_words string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for sizes in (range(1, 2), range(1, 4)):
        got = {r.doc_id: tuple(r)[1:] for r in resample(rows, wanted, 30, sizes, 500, 20).collect()}
        assert got == plain(docs, target, 30, sizes, 500, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resample(none, none).count() == 0
    assert [tuple(r)[1] for r in resample(some, none, 100).collect()] == [59]
