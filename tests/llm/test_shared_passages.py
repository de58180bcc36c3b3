"""Texts that quote one passage at length but are not near duplicates."""

import pickle
import random

import numpy as np

from tidewater.llm import shingle_join


def test_quoted_passage_links_only_similar_texts(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(4000)}"
    passage = [word() for _ in range(90)]
    words = []
    for _ in range(250):  # 60 to 85 percent of each text is the passage
        words.append([word() for _ in range(rng.randrange(5, 30))] + passage + [word() for _ in range(rng.randrange(5, 30))])
    for k in range(0, 60, 3):  # copies with one word changed
        copy = list(words[k])
        copy[rng.randrange(len(copy))] = "changed"
        words.append(copy)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words]
    label = list(range(len(sets)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert 0 < len(links) < len(sets) ** 2 / 8
    for _ in sets:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(6)
    for size in (0, 1, 40, 300, 5000):
        for changed in (0, 1, 7, 200):
            first = rng.integers(0, 2**63, size, np.int64).astype(np.uint64)
            second = np.concatenate([first[changed:], rng.integers(0, 2**63, changed, np.int64).astype(np.uint64)])
            gap = sum(int(x).bit_count() for x in (shingle_join._parities(first) ^ shingle_join._parities(second)).view(np.uint64))
            assert gap <= len(set(first.tolist()) ^ set(second.tolist()))


def test_long_similar_sets_have_a_similar_part():
    rng = np.random.default_rng(7)
    for size in (600, 768, 769, 1500, 4000):
        first = rng.integers(0, 2**63, size, np.int64).astype(np.uint64)
        second = np.concatenate([first, rng.integers(0, 2**63, size // 4, np.int64).astype(np.uint64)])
        parts = shingle_join.cut_sets(shingle_join.Sets(np.concatenate([first, second]), np.array([0, size, 2 * size + size // 4])))
        sets = [{int(c): set(parts.hashes[parts.at == i].tolist()) for i, c in enumerate(parts.code) if parts.owner[i] == of} for of in (0, 1)]
        assert any(10 * len(sets[0][c] & sets[1][c]) >= 8 * len(sets[0][c] | sets[1][c]) > 0 for c in sets[0].keys() & sets[1].keys())
        assert size < 1000 or max(map(len, sets[0].values())) < 500  # what is compared stays small


def test_long_texts_are_linked(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(4000)}" for _ in range(2000)]
    near, far = list(words), list(words)
    near[::60], far[::25] = ["new"] * len(near[::60]), ["other"] * len(far[::25])  # about 85 and 67 percent similar
    docs = spark.createDataFrame([(3, " ".join(words)), (5, " ".join(near)), (7, " ".join(far))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()} == {3: 3, 5: 3, 7: 7}


def test_only_repeated_subsets_are_filed(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 9, 40, 300]))) for _ in range(200)]
    texts += [f"{text} more" for text in texts[:10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    filed = {r.doc_id: sum(len(part["keys"]) for part in r.filed) for r in shingle_join._sets(docs, *shingle_join._repeated_subsets(docs, 10**6)).collect()}
    pairs = [(i, 200 + i) for i in range(10) if len(texts[i].split()) > 9]
    assert pairs and all(filed[a] and filed[b] for a, b in pairs)
    assert sum(filed[i] for i in range(10, 200)) < 200  # there are about 30 for each text


def test_the_table_of_repeated_subsets_is_small_in_the_driver(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i // 2}x{k}" for k in range(60))) for i in range(400)], "doc_id long, text string")
    table, _ = shingle_join._repeated_subsets(docs, 10**7)  # room for many more documents
    bits = table.unpacked()
    assert np.unpackbits(bits).sum() > 1000 and len(pickle.dumps(table)) < len(bits) / 20
