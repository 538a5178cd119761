"""Streaming queries. Each ``start_*`` function starts a query and returns its
``StreamingQuery``; the caller chooses the trigger.

* ingest: stateless flattening into a file sink (exactly once per line) plus a
  second file sink for rejected lines;
* location user counts: distinct (spelling, user) pairs kept in state, counts
  per location published as a new version after every batch;
* keyword county counts and geocoded posts: stream-static joins to the final
  mapping, which is computed once and held static;
* hourly phrase counts: event-time hour windows with a watermark, emitted once
  each hour closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import lower
from placetrends.functions.time import utc_date, utc_hour
from placetrends.operators import phrases as ph
from placetrends.operators.geocode import geocode_posts
from placetrends.operators.posts import (
    TEMPERATURE_KEYWORDS, US_TIME_ZONES, keyword_tags, located_posts, us_zone_posts,
)
from placetrends.sources import feed
from placetrends.sources.files import Versions

DEFAULT_LATENESS = "72 hours"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_ingest(raw_stream: DataFrame, posts_path: str, rejects_path: str, checkpoint: str,
                 trigger: dict | None = None):
    """Flatten feed lines into ``posts_path`` (partitioned by capture date) and
    rejected lines into ``rejects_path``. Returns the two queries."""
    posts = feed.flatten_posts(raw_stream, keep=["file_name"]).withColumn(
        "capture_date", feed.capture_date()
    ).drop("file_name")
    rejects = feed.rejected_lines(raw_stream)
    q1 = _trigger(
        posts.writeStream.format("parquet").outputMode("append")
        .option("path", posts_path).option("checkpointLocation", f"{checkpoint}/posts")
        .partitionBy("capture_date"),
        trigger,
    ).start()
    q2 = _trigger(
        rejects.writeStream.format("parquet").outputMode("append")
        .option("path", rejects_path).option("checkpointLocation", f"{checkpoint}/rejects"),
        trigger,
    ).start()
    return q1, q2


LOCATION_COUNTS = "location string, user_count long"
KEYWORD_COUNTS = "keyword string, fips string, count long"
GEOCODED_POSTS = "tweet_id long, user_id long, location string, fips string, geonameid long"
HOUR_WINDOWS = "window struct<start: timestamp, end: timestamp>, phrase string, fips string, count long"


def start_location_user_counts(post_stream: DataFrame, out_path: str, checkpoint: str,
                               zones=US_TIME_ZONES, trigger: dict | None = None):
    """User counts per US-zone location. After every batch the full counts are
    published as a new version of ``out_path`` (``sources.files.Versions``), so
    readers always see a whole table. Seen (spelling, user) pairs live in the query state, so
    repeated and late rows never count twice."""
    pairs = (
        located_posts(us_zone_posts(post_stream, zones))
        .where(F.col("user_id").isNotNull())
        .select("user_location", "user_id")
        .dropDuplicates(["user_location", "user_id"])
    )
    counts = pairs.groupBy(lower("user_location").alias("location")).agg(
        F.count(F.lit(1)).alias("user_count")
    )
    return _trigger(
        counts.writeStream.outputMode("complete").foreachBatch(Versions(post_stream.sparkSession, out_path).publish)
        .option("checkpointLocation", checkpoint),
        trigger,
    ).start()


def start_keyword_county_counts(post_stream: DataFrame, mapping: DataFrame, out_path: str,
                                checkpoint: str, keywords=TEMPERATURE_KEYWORDS,
                                zones=US_TIME_ZONES, trigger: dict | None = None):
    """Keyword posts per county against a static mapping. After every batch the full
    counts are published as a new version of ``out_path``, as location counts are;
    the aggregate state is checkpointed."""
    tagged = (
        geocode_posts(post_stream, mapping, zones)
        .where(F.col("fips").isNotNull())
        .withColumn("keyword", F.explode(keyword_tags("tweet_text", keywords)))
    )
    counts = tagged.groupBy("keyword", "fips").agg(F.count(F.lit(1)).alias("count"))
    return _trigger(
        counts.writeStream.outputMode("complete").foreachBatch(Versions(post_stream.sparkSession, out_path).publish)
        .option("checkpointLocation", checkpoint),
        trigger,
    ).start()


def start_geocoded_posts(post_stream: DataFrame, mapping: DataFrame, out_path: str, checkpoint: str,
                         zones=US_TIME_ZONES, trigger: dict | None = None):
    """Geocoded posts appended to a file sink, once per input row."""
    rows = geocode_posts(post_stream, mapping, zones).select("tweet_id", "user_id", "location", "fips", "geonameid")
    return _trigger(
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint),
        trigger,
    ).start()


def hourly_phrase_windows(post_stream: DataFrame, mapping: DataFrame, stopwords: DataFrame,
                          dictionary: DataFrame, lateness: str = DEFAULT_LATENESS,
                          zones=US_TIME_ZONES) -> DataFrame:
    """Dictionary phrase mentions per UTC hour window and county, with a
    watermark ``lateness`` behind the latest event time."""
    tok = ph.tokenized_posts(geocode_posts(post_stream, mapping, zones))
    grams = ph.dictionary_grams(tok, stopwords, dictionary, extra=["created_ts"])
    return (
        grams.where(F.col("fips").isNotNull())
        .withColumnRenamed("ngram", "phrase")
        .withWatermark("created_ts", lateness)
        .groupBy(F.window("created_ts", "1 hour"), "phrase", "fips")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def window_rows(df: DataFrame, window: str = "window") -> DataFrame:
    """(phrase, date, hour, fips, count) from hour-window rows."""
    start = F.col(f"{window}.start")
    return df.select("phrase", utc_date(start).alias("date"), utc_hour(start).alias("hour"), "fips", "count")


def start_hourly_phrase_counts(post_stream: DataFrame, mapping: DataFrame, stopwords: DataFrame,
                               dictionary: DataFrame, out_path: str, checkpoint: str,
                               lateness: str = DEFAULT_LATENESS, zones=US_TIME_ZONES,
                               trigger: dict | None = None):
    """Closed hours appended to a file sink; each hour is written once, when
    the watermark passes its end."""
    windows = hourly_phrase_windows(post_stream, mapping, stopwords, dictionary, lateness, zones)
    return _trigger(
        windows.writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint),
        trigger,
    ).start()


def open_hour_windows(spark, checkpoint: str) -> DataFrame:
    """Hours still open in a stopped hourly phrase query, read from its state:
    at the end of a finite input these are the rows not yet emitted."""
    state = spark.read.format("statestore").load(checkpoint)
    return window_rows(state.select(
        F.col("key.window").alias("window"), F.col("key.phrase").alias("phrase"),
        F.col("key.fips").alias("fips"), F.col("value.count").alias("count"),
    ))
