"""Row numbers over a whole table."""

from pyspark.sql import functions as F

from tidewater.operators.ranking import number_rows


def test_positions_follow_the_order(spark):
    rows = [(i, None if i % 7 == 0 else i % 5, "hot" if i % 3 else str(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score int, kind string").repartition(13, "kind")
    got = number_rows(df, [F.col("score").desc_nulls_last(), F.col("id")], "place")
    assert got.columns == ["id", "score", "kind", "place"]
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [tuple(r) for r in got.orderBy("place").collect()] == [(*r, i + 1) for i, r in enumerate(ranked)]
    assert number_rows(df.where("id < 0"), [F.col("id")]).count() == 0


def test_no_task_gathers_the_rows_before_a_position(spark):
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark joins small runs otherwise
    before = spark.conf.get(small)
    spark.conf.set(small, False)
    try:
        got = number_rows(spark.range(50_000).repartition(8), [F.col("id").desc()])
        runs = got.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(small, before)
    assert len(runs) > 1 and max(r["count"] for r in runs) < 25_000
