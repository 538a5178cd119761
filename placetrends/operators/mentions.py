"""Which counties talk to each other, from the accounts that posts mention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrends.functions.text import lower, text_or_null
from placetrends.session import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_KEY_ROWS, materialize, skew_safe_join

# An @ that no letter, digit or underscore precedes, so e-mail addresses don't count.
MENTION = r"(?<![a-z0-9_])@([a-z0-9_]+)"


def commonest(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The value that most rows of each key have, ties to the lowest; rows without a key
    or value don't count."""
    counts = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    most = Window.partitionBy(key).orderBy(F.desc("_rows"), F.asc(value))
    return counts.withColumn("_rank", F.row_number().over(most)).where(F.col("_rank") == 1).select(key, value)


def account_counties(geocoded: DataFrame) -> DataFrame:
    """The county (``fips``) that most geocoded posts of each account lie in."""
    return commonest(geocoded.select(lower(text_or_null("user_screen_name")).alias("account"), "fips"), "account", "fips")


def mention_pairs(posts: DataFrame) -> DataFrame:
    """(``author``, ``mentioned``, ``links``): in how many posts an account mentions
    another. Repeated captures of a post count once."""
    found = F.array_distinct(F.regexp_extract_all(lower("tweet_text"), F.lit(MENTION), F.lit(1)))
    links = posts.select("tweet_id", lower(text_or_null("user_screen_name")).alias("author"), F.explode(found).alias("mentioned"))
    links = links.where(F.col("author") != F.col("mentioned")).distinct()
    return links.groupBy("author", "mentioned").agg(F.count(F.lit(1)).alias("links"))


def county_mention_flows(posts: DataFrame, counties: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                         hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Mentions from each county to each other one, or itself: ``links``, distinct
    ``pairs`` of accounts, and ``lift``, how much more often the two meet than if
    mentions ignored geography. Accounts that very many others mention are split off
    the join with their county."""
    pairs = materialize(mention_pairs(posts), "mention_pairs")
    side = lambda account, county: counties.select(F.col("account").alias(account), F.col("fips").alias(county))
    placed = skew_safe_join(pairs, side("author", "from_fips"), "author", max_broadcast_rows, hot_key_rows)
    placed = skew_safe_join(placed, side("mentioned", "to_fips"), "mentioned", max_broadcast_rows, hot_key_rows)
    flows = materialize(placed.groupBy("from_fips", "to_fips").agg(
        F.sum("links").alias("links"), F.count(F.lit(1)).alias("pairs")), "mention_flows")
    total = flows.agg(F.sum("links")).scalar()
    sent, received = (F.sum("links").over(Window.partitionBy(c)) for c in ("from_fips", "to_fips"))
    return flows.withColumn("_sent", sent).withColumn("_received", received).select(
        "from_fips", "to_fips", "links", "pairs", (F.col("links") / F.col("_sent") * (total / F.col("_received"))).alias("lift"))
