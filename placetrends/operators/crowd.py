"""Crowd answers about unresolved locations: plurality vote, overrides and worker scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrends.functions.text import is_integer_text, strip_white_space


def crowd_plurality(votes: DataFrame, category: str = "city") -> DataFrame:
    """Per location, the answer given most often among votes of ``category``;
    ties go to the lowest answer as text, a null answer counts as ``''``. A
    winner that is not an integer drops the location; there is no runner-up."""
    answers = votes.where(F.col("answer_category") == category).select(
        F.col("input_location").alias("location"),
        F.coalesce(F.col("answer_geonameid"), F.lit("")).alias("answer"),
    )
    winner = answers.groupBy("location").agg(
        strip_white_space(F.mode("answer", deterministic=True)).alias("_w")
    )
    return winner.where(is_integer_text("_w")).select(
        "location", F.col("_w").try_cast("bigint").alias("geonameid")
    ).where(F.col("geonameid").isNotNull())


def apply_overrides(consensus: DataFrame, overrides: DataFrame) -> DataFrame:
    """Hand-picked ids replace voted ones for exactly equal locations; an
    override of 0 removes the location. Overrides never add locations."""
    o = F.broadcast(overrides.select("location", F.col("geonameid").alias("_o")))
    return (
        consensus.join(o, "location", "left")
        .where(F.col("_o").isNull() | (F.col("_o") != 0))
        .select("location", F.coalesce("_o", "geonameid").alias("geonameid"))
    )


def worker_quality(votes: DataFrame) -> DataFrame:
    """Per crowd worker: assignments, pairs with other workers' assignments for the
    same task, how many of those pairs agree, and the mean working time.

    An answer is its category, for a city with the place id. Pairs are never
    listed: a worker's pairs on a task are its assignments times those of others,
    taken from counts per task, worker and answer."""
    category = F.coalesce("answer_category", F.lit(""))
    place = F.when(category == "city", strip_white_space(F.coalesce("answer_geonameid", F.lit(""))))
    seconds = (F.unix_micros("submit_time") - F.unix_micros("accept_time")) / 1e6
    answers = votes.dropDuplicates(["assignment_id"]).groupBy(
        "hit_id", "worker_id", category.alias("category"), place.alias("place")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(seconds).alias("seconds"))
    total = lambda *keys: F.sum("n").over(Window.partitionBy("hit_id", *keys))
    pairs = answers.select(
        "worker_id", "n", "seconds",
        (F.col("n") * (total() - total("worker_id"))).alias("pairs"),
        (F.col("n") * (total("category", "place") - F.col("n"))).alias("agreeing"))
    sums = pairs.groupBy("worker_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n", "pairs", "agreeing")], F.sum("seconds").alias("seconds"))
    return sums.select(
        "worker_id", F.col("n").alias("assignments"), "pairs", "agreeing",
        F.try_divide("agreeing", "pairs").alias("agreement"), (F.col("seconds") / F.col("n")).alias("mean_seconds"))
