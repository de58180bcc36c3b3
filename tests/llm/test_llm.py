"""Corpus operators against brute force, round trips and held-out labels, on rows made up for these tests."""

import collections
import itertools
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import bpe, language, outliers, packing, pii, shingle_join, token_counts, toxicity, urls, vector_links
from tidewater.llm.components import connected_components
from tidewater.llm.sampling import sample_keys, sample_texts

ODD = [None, "", " \n\t ", "one", "a b c", "ÀÉ 日本語 🙂 ²³", "x" * 30_000, "a " * 3_000, "<|endoftext|> it's  \n\n we'll"]


def texts(spark, values, start=0):
    return spark.createDataFrame(list(enumerate(values, start)), "doc_id long, text string")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000, 1000 + i) for i in range(1, 60)]
    label = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in range(400):
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == label and len(got) == len(label)


def test_shingle_groups_match_all_pairs(spark):
    rng = random.Random(5)

    def word():
        return "".join(rng.choices("abcdefgh", k=4))

    values = list(ODD)
    for size in (4, 8, 9, 12, 20, 60, 200, 400):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                values.append(" ".join(copy).title())
    sets = []
    for text in values:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(values)))
    links = [(i, j) for i, j in itertools.combinations(label, 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in range(30):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(texts(spark, values)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_token_counts_and_encodings_match_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    docs = texts(spark, ODD)
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()} == {i: len(x) for i, x in expected.items()}
    assert {r.doc_id: r.ids for r in bpe.encode_texts(docs, vocabulary).collect()} == expected
    with open(vocabulary, encoding="utf-8") as file:
        settings = file.read()
    codec, spliced = bpe.Codec(json.loads(settings)), token_counts.TokenCounter(settings, step=50, overlap=5)
    for i, text in enumerate(ODD):
        assert codec.decode(np.array(expected[i], int)) == (text or "")
        assert spliced.count(text or "") == len(expected[i])


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for label in (1, 2):
        for _ in range(12):
            base = rng.normal(size=16)
            rows += [(base + rng.normal(size=16) * s, label) for s in (0, 0, 0.05, 0.15, 0.25, 0.4)]
    table = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, table[0][1], None), (905, [], 1)]
    unit = np.array([v for v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in table])[:, None] == np.array([r[2] for r in table]))
    got = {r.vec_id: r for r in vector_links.similar_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[i].n_links for i in range(len(table))] == (close.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(close.astype(float), 8) > 0
    assert [got[i].component_id for i in range(len(table))] == reach.argmax(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _, _ in odd)


def test_personal_data(spark):
    # invented numbers: a card and an IBAN that are published as examples, and near misses
    text = "🙂 mail a.b@c-d.org or x@@y, ip 10.0.0.256 and 10.0.0.1, card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (202) 555-0199. IBAN GB82 WEST 1234 5698 7654 32; ssn 123-45-6789"
    rows = texts(spark, [text, None, "", "7" * 50_000])
    found = {r.doc_id: [(s.kind, s.value) for s in r.found] for r in pii.find_personal_data(rows).collect()}
    assert found[0] == [("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0199"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]
    assert found[1] == found[2] == found[3] == []
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(rows).collect()}
    assert "[EMAIL] or x@@y" in clean[0] and "[CARD] not 4111" in clean[0] and clean[1] is None and clean[2] == ""


def test_ibans_before_other_words(spark):
    # numbers that are published as examples, in sentences made up for this test
    ibans = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947", "GB82WEST12345698765432", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    rows = texts(spark, [f"pay {iban}{after}" for iban in ibans for after in ("", " BIC", " BIC ABCD", " 12 times", " 2024 EUR.", ", soon")] + ["pay BE68 5390 0754 7035 BIC"])
    found = [[s.value for s in r.found if s.kind == "iban"] for r in pii.find_personal_data(rows).orderBy("doc_id").collect()]
    assert found == [[iban] for iban in ibans for _ in range(6)] + [[]]
    clean = pii.redact_personal_data(rows.where("doc_id = 1")).first().text
    assert clean == "pay [IBAN] BIC"


def test_near_copies_never_share_a_bin(spark):
    words = [f"word{i}" for i in range(60)]
    near = " ".join([*words[:-1], "other"])
    values = [" ".join(words), near, " ".join(words).upper() + "\n", "ÀÉ Ü", "àé ü\n", "something else"]
    docs = texts(spark, values).withColumn("source", F.col("doc_id").cast("string"))
    bins = {r.doc_id: r.bin_id for r in packing.pack_distinct(docs).collect()}
    assert len(bins) == 6 and len({bins[0], bins[1], bins[2]}) == 3 and bins[3] != bins[4]
    plain = {r.doc_id: r.bin_id for r in packing.pack_texts(docs).collect()}
    assert plain[0] != plain[2] and plain[3] != plain[4]


def test_packing_keeps_everything_apart(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 5, 40, 99, 100, 101, 730]), rng.choice(["hot", "hot", "a", "b", None]), i % 40 if i % 3 else None) for i in range(600)] + [(600, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, length long, source string, copies long")
    packed = packing.pack_documents(docs, 100).collect()
    length, bins = collections.Counter(), collections.defaultdict(list)
    for r in packed:
        length[r.doc_id] += r.length
        bins[r.bin_id].append(r)
    assert length == collections.Counter({i: n or 0 for i, n, _, _ in rows}) and {r.doc_id for r in packed} == set(range(601))
    for held in bins.values():
        assert sum(r.length for r in held) <= 100
        for at in (2, 3):
            values = [rows[r.doc_id][at] for r in held if rows[r.doc_id][at] is not None]
            assert len(values) == len(set(values))


def test_url_rules_and_models(spark):
    rows = [(i, f"https://good{i}.example.net/en/{i}") for i in range(200)] + [(i, f"http://casino-win{i}.net/x") for i in range(200, 400)]
    rows += [(400, "https://nice.example.org/en/good7"), (401, "http://casino-win.example.org/x"), (402, None), (403, "no address"), (404, "HTTP://A.Example.NET/de/#x"), (405, "x://notnet/en/")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), urls.RULES).collect()}
    assert (got[0].rule, got[0].verdict, got[200].rule, got[200].verdict) == ("example.net/en/", "allow", "net/", "block")
    assert got[400].verdict == "allow" and got[401].verdict == "block"
    assert (got[402].host, got[402].path, got[402].rule) == ("", "", None) and got[403].host == "" and got[405].rule is None
    assert (got[404].host, got[404].path, got[404].rule) == ("a.example.net", "/de/", "net/")


def test_outlier_counts_and_verdicts(spark, sf001):
    counts = outliers.text_counts(pa.array(["a b\na b\n\n#x é", "", "p q r s t u v w " * 2 + "z"]))
    assert counts[:, :5].tolist() == [[6, 7, 1, 1, 0], [0, 0, 0, 0, 0], [17, 17, 0, 0, 16]]
    judged = outliers.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    share = {r.quality: r.kept for r in judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.9 and share[0] < 0.1


def test_outlier_limit_on_held_out_labels(spark, sf001):
    large = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{large}/labels.parquet")
    judged = outliers.judge_quality(spark.read.parquet(f"{large}/documents.parquet"), labels.where("doc_id % 4 != 0"))
    held_out = judged.where("not base_failed").join(labels.where("doc_id % 4 = 0"), "doc_id")
    share = {r.quality: r.kept for r in held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1
    assert outliers.calibrated_limit(judged, labels.where("quality = 1"), 38.0) == 38.0


def test_language_and_toxicity_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/labels.parquet")
    more = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/documents.parquet")
    model = toxicity.fit_from_flags(more, labels.where("doc_id % 4 != 0"))
    judged = toxicity.score_severity(more.where("doc_id % 4 = 0"), model).join(labels.withColumnRenamed("toxic", "flag"), "doc_id")
    assert judged.select(F.avg((F.col("toxic") == (F.col("flag") == 1)).cast("int"))).first()[0] > 0.97


def test_languages_need_letters_and_labels(spark):
    sample = pa.table({"text": ["the cat sat on the mat " * 9, "der Hund und die Katze " * 9], "label": ["en", "de"]})
    docs = texts(spark, ["²³", "½ 12", "①", "Ⅷ", "the mat"])
    named = [r.lang_pred for r in language.identify_languages(docs, language.fit_languages(sample)).orderBy("doc_id").collect()]
    assert named == ["und"] * 4 + ["en"]
    nothing = language.fit_languages(sample_texts(docs.withColumn("lang", F.lit(None).cast("string")), "lang", 5, 50))
    assert {(r.lang_pred, r.score, len(r.runs)) for r in language.identify_languages(docs, nothing).collect()} == {("und", 0.0, 0)}
    assert language.keep_identified(docs, nothing).count() == 5


def test_labelled_keys_are_a_repeatable_sample(spark, sf0001):
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    drawn = sample_keys(labels, "toxic", 20)
    counts = {r.toxic: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    assert set(counts) == {0, 1} and max(counts.values()) <= 80
    assert sorted(map(tuple, sample_keys(labels.repartition(5), "toxic", 20).collect())) == sorted(map(tuple, drawn.collect()))


def test_odd_rows_and_empty_tables(spark, vocabulary):
    sample = pa.table({"text": ["the cat sat on the mat " * 9, "der Hund und die Katze " * 9], "label": ["en", "de"]})
    model, calm = language.fit_languages(sample), toxicity.SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([2.0, 4.0]))
    for values in (ODD, []):
        docs = texts(spark, values)
        named = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
        assert len(named) == len(values) and all(named[i] == "und" for i in range(3) if values)
        full = docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string"), "score": F.lit(1), "found": F.lit(2)})
        for result in (toxicity.score_severity(docs, calm), shingle_join.similar_documents(full), outliers.judge_quality(full), pii.find_personal_data(docs), token_counts.count_tokens(full, vocabulary), bpe.digest_encoding(full, vocabulary)):
            assert result.count() == len(values)
        assert language.keep_identified(full, model).columns == full.columns
        assert packing.pack_texts(full).select("doc_id").distinct().count() == len(values)
        assert sample_texts(full, "lang", 5, 50).num_rows == 0
        assert urls.judge_urls(docs.toDF("page_id", "url"), urls.RULES).count() == len(values)


def test_pipeline_drops_copies_and_personal_data(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    groups = shingle_join.similar_documents(docs)
    assert groups.where("doc_id != component_id").count() <= 2  # redaction may make texts alike
    assert pii.find_personal_data(docs).where("size(filter(found, s -> s.kind = 'email')) > 0").count() == 0
    assert corpus_pipeline.run(spark, sf0001).count() > 0
