"""Streaming jobs run over the tables in a folder until the available input is
consumed, returning their output tables. Checkpoints and outputs go to a fresh
folder under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetrends.operators import phrases as ph
from placetrends.plans.geocoding import join_ready_mapping
from placetrends.plans.standardize import Standardization
from placetrends.session import materialize, run_dir
from placetrends.sources.files import read_published, read_stored
from placetrends.sources.schemas import POST_TABLE
from placetrends.sources.tables import Tables
from placetrends.streaming import jobs
from placetrends.streaming.sources import table_stream


def stream_ingest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_ingest_posts")
    raw = table_stream(spark, "raw_posts", base_dir)
    for q in jobs.start_ingest(raw, f"{out}/posts", f"{out}/rejected", f"{out}/checkpoint"):
        q.awaitTermination()
    return read_stored(spark, f"{out}/posts", POST_TABLE)


def stream_location_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_location_user_counts")
    jobs.start_location_user_counts(table_stream(spark, "posts", base_dir), f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return read_published(spark, f"{out}/counts", jobs.LOCATION_COUNTS)


def stream_keyword_county_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_keyword_county_counts")
    mapping = join_ready_mapping(Standardization(spark, base_dir))
    jobs.start_keyword_county_counts(
        table_stream(spark, "posts", base_dir), mapping, f"{out}/counts", f"{out}/checkpoint"
    ).awaitTermination()
    return read_published(spark, f"{out}/counts", jobs.KEYWORD_COUNTS)


def stream_geocoded_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_geocoded_posts")
    mapping = join_ready_mapping(Standardization(spark, base_dir))
    jobs.start_geocoded_posts(table_stream(spark, "posts", base_dir), mapping, f"{out}/geocoded", f"{out}/checkpoint").awaitTermination()
    return read_stored(spark, f"{out}/geocoded", jobs.GEOCODED_POSTS)


def stream_hourly_phrase_counts(spark: SparkSession, base_dir: str, lateness: str = jobs.DEFAULT_LATENESS) -> DataFrame:
    """Runs the hourly count over all posts; hours the watermark has closed
    come from the sink, the hours still open at the end of the input from the
    query's state."""
    out = run_dir(spark, "stream_hourly_phrase_counts")
    t = Tables(spark, base_dir)
    mapping = join_ready_mapping(Standardization(spark, base_dir))
    q = jobs.start_hourly_phrase_counts(
        table_stream(spark, "posts", base_dir), mapping, t.stopwords, materialize(ph.phrase_dictionary(t.titles), "dictionary"),
        f"{out}/hours", f"{out}/checkpoint", lateness,
    )
    q.awaitTermination()
    closed = jobs.window_rows(read_stored(spark, f"{out}/hours", jobs.HOUR_WINDOWS))
    return closed.unionByName(jobs.open_hour_windows(spark, f"{out}/checkpoint"))
