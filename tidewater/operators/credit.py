"""Credit conversions to the traffic source that last brought the visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIRECT = "(direct)"


def credit_last_source(hits: DataFrame) -> DataFrame:
    """Every transaction of ``hits`` with ``credited``, the source and medium it counts for.

    That is the latest hit with a source other than ``(direct)``, of the same client on
    the same view, up to the transaction itself and however long ago; without one, the
    transaction's own. Hits are ordered by ``hit_ts`` and ``hit_id``.

    Rows are ordered within a client's day only. What a day hands on to later ones is
    one row, so a client with very many hits is spread over its days.
    """
    visitor, day = ["view_id", "client_id"], F.to_date("hit_ts").alias("day")
    own = F.struct("source", "medium")
    hits = hits.select("*", day, F.when(~F.col("source").eqNullSafe(DIRECT), own).alias("brought"))

    last_of_day = F.max_by("brought", F.struct("hit_ts", "hit_id"))
    earlier = Window.partitionBy(*visitor).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        hits.withColumn("brings", F.col("brought").isNotNull())
        .groupBy(*visitor, "day", "brings")
        .agg(last_of_day.alias("brought"))
        .groupBy(*visitor, "day")
        .agg(F.max_by("brought", "brings").alias("brought"))
        .select(*visitor, "day", F.last("brought", ignorenulls=True).over(earlier).alias("before"))
    )
    so_far = Window.partitionBy(*visitor, "day").orderBy("hit_ts", "hit_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hits.withColumn("today", F.last("brought", ignorenulls=True).over(so_far))
        .where("hit_type = 'transaction'")
        .join(days, [*visitor, "day"], "left")
        .withColumn("credited", F.coalesce("today", "before", own))
        .drop("day", "brought", "today", "before")
    )
