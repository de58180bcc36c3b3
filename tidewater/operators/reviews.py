"""Review analytics: ratings per business, reviewers below averages, co-reviewers.

Scalar thresholds (global means) stay inside the plan as scalar subqueries, so
each operator is one job and no value is pulled to the driver and pasted back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import real_value


def best_average(reviews: DataFrame, businesses: DataFrame, scale: int = 4) -> DataFrame:
    """``(name, avg_rating, count)`` per business name, best rated first, ties by name.

    Reviews whose business is null or unknown drop out of the inner join. Names are
    grouped exactly as stored, so namesake businesses merge. Reviews are summed per
    business before the join, so a business with very many is one row there.
    """
    stars = F.col("stars")
    sums = reviews.groupBy("business_id").agg(
        F.sum(stars).alias("total"), F.count(stars).alias("rated"), F.count("review_id").alias("n")
    )
    joined = sums.join(businesses.select("business_id", "name"), "business_id")
    return (
        joined.groupBy("name")
        .agg(
            F.round(F.try_divide(F.sum("total"), F.sum("rated")), scale).alias("avg_rating"),
            F.sum("n").alias("count"),
        )
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("name").asc_nulls_last())
    )


def global_average(reviews: DataFrame, col: str = "stars", scale: int = 0):
    """The rounded mean of a column as a scalar-subquery Column (halves round up)."""
    return reviews.select(F.round(F.avg(col), scale)).scalar()


def below_global_average(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Single reviews rated under the rounded global mean, with the reviewer's name.

    Rows without a usable name (null, ``None``, ``Na``) drop out; lowest first.
    """
    threshold = global_average(reviews)
    names = reviewers.select("user_id", "name").filter(real_value("name"))
    return (
        reviews.filter(F.col("stars") < threshold)
        .select("review_id", "user_id", "stars")
        .join(names, "user_id")
        .select("review_id", "user_id", "name", "stars")
        .orderBy("stars", "review_id")
    )


def user_averages(reviews: DataFrame) -> DataFrame:
    """``(user_id, avg)`` over rows with a user and a rating; repeats count each time."""
    return (
        reviews.filter(F.col("user_id").isNotNull() & F.col("stars").isNotNull())
        .groupBy("user_id")
        .agg(F.avg("stars").alias("avg"))
    )


def average_of_averages(reviews: DataFrame) -> DataFrame:
    """One row: users, the unweighted mean of per-user means, and the plain mean."""
    global_mean = reviews.select(F.avg("stars")).scalar()
    return user_averages(reviews).agg(
        F.count("*").alias("users"),
        F.avg("avg").alias("mean_of_means"),
        global_mean.alias("global_mean"),
    )


def negative_users(reviews: DataFrame, reviewers: DataFrame, scale: int = 4) -> DataFrame:
    """Reviewers whose own mean is under the mean of all reviewers' means."""
    per_user = user_averages(reviews)
    mean_of_means = per_user.select(F.avg("avg")).scalar()
    names = reviewers.select("user_id", "name").filter(real_value("name"))
    return (
        per_user.filter(F.col("avg") < mean_of_means)
        .join(names, "user_id")
        .select("user_id", "name", F.round("avg", scale).alias("avg_rating"))
        .orderBy("avg_rating", "name", "user_id")
    )


def co_purchasers(
    reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame, who: str
) -> DataFrame:
    """Distinct other reviewers of any known business that ``who`` reviewed.

    Written as semi joins, so no reviewer list is materialised on the driver.
    """
    pairs = reviews.select("user_id", "business_id").filter(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )
    mine = (
        pairs.filter(F.col("user_id") == who)
        .select("business_id")
        .join(businesses.select("business_id"), "business_id", "left_semi")
        .distinct()
    )
    others = pairs.filter(F.col("user_id") != who).join(mine, "business_id", "left_semi")
    return reviewers.select("user_id", "name").join(
        others.select("user_id"), "user_id", "left_semi"
    )


def top_cities(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most businesses; sentinel and null cities left out."""
    return (
        businesses.filter(real_value("city"))
        .groupBy(F.col("city").alias("name"))
        .agg(F.count("*").alias("num_restaurants"))
        .orderBy(F.col("num_restaurants").desc(), F.col("name"))
        .limit(k)
    )


def current_versions(rows: DataFrame, key: str, time: str) -> DataFrame:
    """One row per ``key``: ``current``, its row with the latest ``time`` (timestamp_ntz)
    as a struct, and ``ambiguous``, whether different rows share that time.

    Both come from a smallest and a largest row, which tasks combine before the
    shuffle, so a key with very many rows is never gathered.
    """
    age = F.expr(f"timestamp_ntz'1970-01-01 00:00:00' - cast({time} as timestamp_ntz)")
    row = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    ends = rows.groupBy(key).agg(F.max(F.struct(F.col(time).alias("at"), row)).alias("last"), F.min(F.struct(age.alias("age"), row)).alias("first"))
    return ends.select(key, F.col("last.row").alias("current"), (~F.col("last.row").eqNullSafe(F.col("first.row"))).alias("ambiguous"))
