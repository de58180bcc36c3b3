"""The quality classifier: sums against numpy, held-out labels and odd rows made up for this test."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import quality_scores as qs


def test_sums_match_one_machine(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, len(qs.STATISTICS)))
    y = (np.abs(x[:, 0]) > 0.7).astype(float)  # no straight border parts these
    rows = spark.createDataFrame([(v.tolist(), float(t), i % 4) for i, (v, t) in enumerate(zip(x, y))], "x array<double>, y double, fold int").repartition(7)
    kernel = qs.draw_kernel(rows, 64, 3.0, 1)
    z = kernel.features(x)
    sums = qs.normal_equations(rows, kernel, 4)
    for k in range(4):
        mine = np.arange(500) % 4 == k
        assert np.allclose(sums[k], z[mine].T @ np.column_stack([z[mine], y[mine]]))
    # the cosines stand for a Gaussian kernel
    wide = qs.draw_kernel(rows, 20_000, 3.0, 2).features(x[:40])[:, :-1]
    apart = (((x[:40, None] - x[None, :40]) / x.std(axis=0)) ** 2).sum(axis=2)
    assert np.abs(wide @ wide.T - np.exp(-apart / 18)).max() < 0.05
    model = qs.fit_quality(rows, width=2.0)
    scored = qs.score_quality(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "doc_id long, x array<double>"), model)
    got = np.array([r.score for r in scored.orderBy("doc_id").collect()])
    assert ((got >= 0.5) == (y == 1)).mean() > 0.9 and got.min() >= 0 and got.max() <= 1


def test_held_out_labels(spark, sf001):
    large = sf001.replace("sf0.01", "sf0.1")
    judged = qs.document_quality_scores(spark, large)
    found = judged.join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id").where("held_out")
    right = {r.quality: r.right for r in found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.95 and right[1] > 0.99
    assert judged.count() == spark.read.parquet(f"{large}/documents.parquet").count()


def test_odd_rows_and_missing_labels(spark):
    texts = [None, "", " \n", "é" * 20_000, "a b " * 5_000, "plain words here", "plain words here"]
    docs = spark.createDataFrame([(i, t, 0.0, "x") for i, t in enumerate(texts)], "doc_id long, text string, score double, x string")
    vectors = qs.document_vectors(docs)
    labelled = vectors.select("x", F.lit(1.0).alias("y"), F.lit(0).alias("fold"))
    for rows, chance in ((labelled, 1.0), (labelled.withColumn("y", F.lit(0.0)), 0.0), (labelled.limit(0), 0.5)):
        got = qs.score_quality(vectors, qs.fit_quality(rows)).collect()
        assert sorted((r.doc_id, r.score) for r in got) == [(i, chance) for i in range(len(texts))]
    assert qs.score_quality(vectors.limit(0), qs.fit_quality(labelled)).count() == 0
