"""Row-level post operators: typing, location key, US-zone filter, keyword tags,
phone coordinates and the raw location ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import is_missing, location_key, lower, text_or_null
from placetrends.functions.time import created_timestamp, utc_date, utc_hour

# The eight time-zone labels that stand in for "is in the US"; matched exactly.
US_TIME_ZONES = (
    "Central Time (US & Canada)",
    "Pacific Time (US & Canada)",
    "Eastern Time (US & Canada)",
    "Mountain Time (US & Canada)",
    "Hawaii",
    "Alaska",
    "Arizona",
    "Indiana (East)",
)

# Temperature keywords: name -> regular expression searched in lower-cased text.
TEMPERATURE_KEYWORDS = {"cold": "cold", "warm": "warm"}

TEXT_COLUMNS = (
    "user_screen_name", "tweet_created_at", "tweet_text", "user_name",
    "user_description", "user_profile_image_url", "user_url", "user_location",
    "user_lang", "user_time_zone", "place_id", "place_name", "place_full_name",
    "place_type", "place_country_code",
)

# A phone client's location: a marker, then "latitude,longitude".
_NUMBER = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
GPS_LOCATION = r"(?iu)^\s*(ÜT|iPhone): *" + _NUMBER + r", *" + _NUMBER + r"\s*$"


def with_post_time(posts: DataFrame) -> DataFrame:
    """Adds ``created_ts`` (UTC instant, null when the text does not parse) and
    its UTC ``date`` and ``hour``."""
    ts = created_timestamp("tweet_created_at")
    keep = [c for c in posts.columns if c not in ("created_ts", "date", "hour")]
    return posts.select(*keep, ts.alias("created_ts"), utc_date(ts).alias("date"), utc_hour(ts).alias("hour"))


def typed_posts(posts: DataFrame) -> DataFrame:
    """Every post row with missing-text markers as nulls and its UTC time."""
    cols = [text_or_null(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in posts.columns]
    return with_post_time(posts.select(*cols))


def located_posts(posts: DataFrame) -> DataFrame:
    """Posts whose author gave a profile location, with the lower-cased
    ``location`` key. The literal lower-case ``null`` is a real location."""
    return posts.where(~is_missing("user_location")).withColumn(
        "location", location_key("user_location")
    )


def us_zone_posts(posts: DataFrame, zones=US_TIME_ZONES) -> DataFrame:
    """Posts whose time-zone label equals one of ``zones`` exactly."""
    return posts.where(F.col("user_time_zone").isin(list(zones)))


def keyword_tags(text: str | Column, keywords: dict[str, str] = TEMPERATURE_KEYWORDS) -> Column:
    """Array of the keyword names whose pattern occurs in the lower-cased text."""
    t = lower(F.col(text) if isinstance(text, str) else text)
    hits = [F.when(t.rlike(pattern), F.lit(name)) for name, pattern in keywords.items()]
    return F.array_compact(F.array(*hits))


def tag_keywords(posts: DataFrame, keywords: dict[str, str] = TEMPERATURE_KEYWORDS,
                 text: str = "tweet_text") -> DataFrame:
    """One row per (post, keyword it contains), in a single pass over the posts."""
    return posts.withColumn("keyword", F.explode(keyword_tags(text, keywords)))


def gps_coordinates(loc: str | Column = "user_location") -> tuple[Column, Column, Column]:
    """(marker, latitude, longitude) of a phone location; empty or null parts
    when it is not one."""
    c = F.col(loc) if isinstance(loc, str) else loc
    marker = lower(F.regexp_extract(c, GPS_LOCATION, 1))
    marker = F.when(marker == "iphone", F.lit("iphone")).when(marker != "", F.lit("ut"))
    lat = F.regexp_extract(c, GPS_LOCATION, 2).try_cast("double")
    lon = F.regexp_extract(c, GPS_LOCATION, 3).try_cast("double")
    return marker, lat, lon


def is_gps_location(loc: str | Column = "user_location") -> Column:
    """True for a phone location whose coordinates are in range; never null."""
    c = F.col(loc) if isinstance(loc, str) else loc
    _, lat, lon = gps_coordinates(c)
    ok = c.rlike(GPS_LOCATION) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.coalesce(ok, F.lit(False))


def gps_located_posts(posts: DataFrame) -> DataFrame:
    """Posts whose location is a phone marker (``ÜT:`` or ``iPhone:``, any case)
    followed by latitude and longitude in range; adds marker, latitude, longitude."""
    marker, lat, lon = gps_coordinates()
    keep = [c for c in posts.columns if c not in ("marker", "latitude", "longitude")]
    return posts.where(is_gps_location()).select(
        *keep, marker.alias("marker"), lat.alias("latitude"), lon.alias("longitude")
    )


def top_raw_locations(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent location strings exactly as typed, by posts."""
    return (
        posts.where(~is_missing("user_location"))
        .groupBy("user_location").agg(F.count(F.lit(1)).alias("post_count"))
        .orderBy(F.desc("post_count"), F.asc("user_location"))
        .limit(k)
    )
