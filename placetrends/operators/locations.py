"""Counts per profile location: posts, users, modal time zone and spelling.

The operators accept located posts (one row per post, see
``posts.located_posts``) or their pre-aggregated activity summary
(``location_activity``), which carries an ``n_posts`` weight. Every count is a
partial-then-final aggregate, so a location that holds a large share of all
posts is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrends.functions.text import lower

WEIGHT = "n_posts"


def _weight(df: DataFrame) -> Column:
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)


def location_activity(located: DataFrame) -> DataFrame:
    """Located posts summarised per (user_location, location, user_id,
    user_time_zone) with ``n_posts``: one scan of the posts feeds every
    location count of the standardisation job."""
    return located.groupBy("user_location", "location", "user_id", "user_time_zone").agg(
        F.sum(_weight(located)).cast("long").alias(WEIGHT)
    )


def location_post_counts(located: DataFrame) -> DataFrame:
    """Posts per lower-cased location; repeated posts count each time."""
    return located.groupBy("location").agg(F.sum(_weight(located)).cast("long").alias("post_count"))


def location_user_counts(located: DataFrame) -> DataFrame:
    """Distinct (raw spelling, user) pairs per lower-cased location: a user who
    wrote ``Oak`` and ``OAK`` counts twice under ``oak``."""
    pairs = located.where(F.col("user_id").isNotNull()).select("user_location", "user_id").distinct()
    return pairs.groupBy(lower("user_location").alias("location")).agg(
        F.count(F.lit(1)).alias("user_count")
    )


def folded_location_user_counts(located: DataFrame) -> DataFrame:
    """True distinct users per lower-cased location (case folded first)."""
    return (
        located.where(F.col("user_id").isNotNull())
        .groupBy("location").agg(F.countDistinct("user_id").alias("user_count"))
    )


def approx_location_user_counts(located: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimate of distinct users per location by a sketch whose error is below 1%
    and whose size grows with the users until it has all its registers, so the many
    locations of a few users need a few bytes each."""
    return (
        located.where(F.col("user_id").isNotNull())
        .groupBy("location")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)).alias("user_count"))
    )


def total_users(counts: DataFrame) -> DataFrame:
    """Sum of per-location user counts; 0 for empty input."""
    return counts.agg(F.coalesce(F.sum("user_count"), F.lit(0)).cast("long").alias("total_users"))


def _mode(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Commonest ``value`` per ``key`` by weighted rows; ties to the lowest value.

    Unweighted input uses the built-in ``mode`` aggregate: one shuffle, with a
    per-group map of value counts combined on the map side, so a key holding a
    large share of the rows costs no more than its number of distinct values.
    Weighted input (the activity summary) counts each (key, value) first and
    keeps the best per key.
    """
    rows = df.where(F.col(value).isNotNull())
    if WEIGHT not in df.columns:
        return rows.groupBy(key).agg(F.mode(value, deterministic=True).alias(out))
    counted = rows.groupBy(key, value).agg(F.sum(WEIGHT).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    return counted.groupBy(key).agg(best.alias("_best")).select(key, F.col("_best.v").alias(out))


def modal_time_zone(located_us: DataFrame) -> DataFrame:
    """Commonest time zone per location over US-zone located posts."""
    return _mode(located_us, "location", "user_time_zone", "time_zone")


def modal_display_string(located: DataFrame) -> DataFrame:
    """Commonest original spelling per location over all located posts."""
    return _mode(located, "location", "user_location", "display_string")


def location_long_tail(counts: DataFrame) -> DataFrame:
    """Per user-count value: number of locations, users, and the share of all
    users held by locations with at least that count.

    The histogram has at most sqrt(2 * total users) rows, so its running sum
    over one ordered partition stays small at any input size.
    """
    hist = counts.groupBy("user_count").agg(F.count(F.lit(1)).alias("locations"))
    hist = hist.withColumn("users", F.col("user_count") * F.col("locations"))
    running = Window.orderBy(F.desc("user_count")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    return hist.select(
        "user_count", "locations", "users",
        (F.sum("users").over(running) / F.sum("users").over(whole)).alias("cumulative_share"),
    )
