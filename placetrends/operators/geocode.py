"""Posts placed on the map through the final location mapping, and the county
counts built on them.

Geocoding joins every US-zone located post to the mapping on the location key.
For batch inputs the join broadcasts the mapping when its checked size allows,
so the posts never shuffle; beyond that size it splits hot locations off
(``session.skew_safe_join``), so a location holding a large share of the posts
never lands in one task. County counts aggregate partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrends.functions.text import is_missing, lower, text_or_null
from placetrends.session import DEFAULT_BROADCAST_ROWS, skew_safe_join
from placetrends.operators.posts import (
    TEMPERATURE_KEYWORDS, US_TIME_ZONES, is_gps_location, keyword_tags, located_posts,
    us_zone_posts, with_post_time,
)

# Profile keywords whose users are counted per county.
PROFILE_KEYWORDS = ("conservative", "liberal")

COVERAGE_CLASSES = ("coordinates", "bounding_box", "missing", "resolved", "unresolved")


def geocode_posts(posts: DataFrame, mapping: DataFrame, zones=US_TIME_ZONES,
                  max_broadcast_rows: int | None = None) -> DataFrame:
    """US-zone located posts joined to mapping rows on ``location``; posts
    without a mapping row drop out, a location with two rows gives two rows.
    Keeps the post's columns and adds ``location``, ``fips``, ``geonameid``.

    With ``max_broadcast_rows`` (batch inputs) the join checks the mapping's
    size and, beyond it, splits hot locations off (``session.skew_safe_join``);
    without it the mapping is joined as given (e.g. a stream-static join)."""
    located = located_posts(us_zone_posts(posts, zones))
    m = mapping.select("location", "fips", "geonameid")
    if max_broadcast_rows is None or posts.isStreaming:
        return located.join(m, "location")
    return skew_safe_join(located, m, "location", max_broadcast_rows)


def standardized_posts(geocoded: DataFrame, gaz: DataFrame) -> DataFrame:
    """Geocoded posts with city, state and coordinates of the resolved place."""
    places = F.broadcast(gaz.select(
        "geonameid", F.col("name").alias("city"), F.col("state_code").alias("state"),
        "latitude", "longitude",
    ))
    t = text_or_null
    return geocoded.join(places, "geonameid").select(
        t("user_screen_name").alias("user_screen_name"), "tweet_id",
        t("tweet_created_at").alias("tweet_created_at"), "city", "state", "fips",
        "latitude", "longitude", t("tweet_text").alias("tweet_text"), "user_id",
        t("user_name").alias("user_name"), t("user_description").alias("user_description"),
        t("user_profile_image_url").alias("user_profile_image_url"), t("user_url").alias("user_url"),
        "user_followers_count", "user_friends_count", "user_statuses_count",
    )


def keyword_county_counts(geocoded: DataFrame, keywords=TEMPERATURE_KEYWORDS) -> DataFrame:
    """Geocoded rows with a county per (keyword, fips); a post counts once per
    keyword it contains."""
    tagged = geocoded.where(F.col("fips").isNotNull()).withColumn(
        "keyword", F.explode(keyword_tags("tweet_text", keywords))
    )
    return (
        tagged.groupBy("keyword", "fips").agg(F.count(F.lit(1)).alias("count"))
        .orderBy("keyword", F.desc("count"), "fips")
    )


def hourly_keyword_counts(geocoded: DataFrame, keywords=TEMPERATURE_KEYWORDS) -> DataFrame:
    """Keyword counts per county and UTC date and hour; unparsable times drop out."""
    tagged = (
        with_post_time(geocoded.where(F.col("fips").isNotNull()))
        .where(F.col("created_ts").isNotNull())
        .withColumn("keyword", F.explode(keyword_tags("tweet_text", keywords)))
    )
    return tagged.groupBy("keyword", "fips", "date", "hour").agg(F.count(F.lit(1)).alias("count"))


def profile_keyword_counts(geocoded: DataFrame, keywords=PROFILE_KEYWORDS) -> DataFrame:
    """Distinct users per (keyword, fips) whose profile description contains the
    keyword on at least one geocoded post."""
    desc = lower(text_or_null("user_description"))
    hits = F.array_compact(F.array(*[F.when(desc.contains(k), F.lit(k)) for k in keywords]))
    tagged = geocoded.where(F.col("fips").isNotNull() & F.col("user_id").isNotNull()).select(
        "fips", "user_id", F.explode(hits).alias("keyword")
    )
    return tagged.groupBy("keyword", "fips").agg(F.countDistinct("user_id").alias("users"))


def county_population(gaz: DataFrame) -> DataFrame:
    """Summed population of the gazetteer places of each county."""
    return gaz.where(F.col("fips").isNotNull()).groupBy("fips").agg(
        F.sum("population").cast("long").alias("population")
    )


def per_capita_counts(county_counts: DataFrame, gaz: DataFrame) -> DataFrame:
    """County user counts per resident of the county's places; null rate when
    the population is 0 or unknown. Population is summed before the join."""
    pop = F.broadcast(county_population(gaz))
    return county_counts.join(pop, "fips", "left").select(
        "fips", "user_count", "population",
        F.when(F.col("population") > 0, F.col("user_count") / F.col("population")).alias("rate"),
    )


def approx_county_user_counts(geocoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per county."""
    return (
        geocoded.where(F.col("fips").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("fips")
        .agg(F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("users"))
    )


def location_coverage(posts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Share of posts by the first way their location can be known:
    coordinates, bounding box, missing, resolved by the mapping, unresolved.

    Posts are first reduced to counts per (early class, location key), so the
    membership test against the mapping joins distinct locations, not posts.
    """
    early = (
        F.when(is_gps_location("user_location"), F.lit("coordinates"))
        .when(~is_missing("place_bounding_box_coordinates"), F.lit("bounding_box"))
        .when(is_missing("user_location"), F.lit("missing"))
    )
    per_loc = posts.select(
        early.alias("class"), lower("user_location").alias("location")
    ).groupBy("class", "location").agg(F.count(F.lit(1)).alias("posts"))
    keys = mapping.select("location").distinct().withColumn("_mapped", F.lit(True))
    classed = per_loc.join(keys, "location", "left").select(
        F.coalesce(
            "class",
            F.when(F.col("_mapped"), F.lit("resolved")).otherwise(F.lit("unresolved")),
        ).alias("class"),
        "posts",
    )
    totals = classed.groupBy("class").agg(F.sum("posts").alias("posts"))
    # The five class names as rows, so classes without posts report 0.
    all_classes = posts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in COVERAGE_CLASSES])).alias("class")
    )
    filled = all_classes.join(F.broadcast(totals), "class", "left").select(
        "class", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")
    )
    # Five rows: the total over one partition is trivial.
    share = F.try_divide(F.col("posts"), F.sum("posts").over(Window.partitionBy()))
    return filled.select("class", "posts", F.coalesce(share, F.lit(0.0)).alias("share"))


def county_users(geocoded: DataFrame) -> DataFrame:
    """Distinct users per county among geocoded posts."""
    return (
        geocoded.where(F.col("fips").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("fips").agg(F.countDistinct("user_id").alias("users"))
    )


def county_keyword_rates(geocoded: DataFrame, keywords=TEMPERATURE_KEYWORDS) -> DataFrame:
    """Keyword posts per thousand geocoded users of the county, so counties of
    different size compare on one scale. Both inputs are per-county aggregates."""
    counts = keyword_county_counts(geocoded, keywords)
    return counts.join(county_users(geocoded), "fips").select(
        "keyword", "fips", "count", "users",
        (F.lit(1000.0) * F.col("count") / F.col("users")).alias("rate_per_thousand"),
    )


def multi_county_users(geocoded: DataFrame) -> DataFrame:
    """Users whose geocoded posts resolve to more than one county in the
    window, with the number of counties and posts: a measure of how stable the
    location mapping is per user."""
    return (
        geocoded.where(F.col("fips").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.countDistinct("fips").alias("counties"), F.count(F.lit(1)).alias("posts"))
        .where(F.col("counties") > 1)
    )
