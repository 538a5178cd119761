"""The whole chain from the captured feed to hourly phrase counts per county, kept right
load by load.

A load changes the posts that stand: new ones come, later captures replace earlier ones,
deleted ones go. Where a post lies depends on its own location text, so only the dates of
changed posts are counted anew, and the rest of the fact table stays. One exception: a
location is mapped only while some user with an id has it, so when that changes, dates of
posts there without a user id are counted anew too.

The dates to count are stored before the posts change, and settled once the counts are
written. A load that broke off is made good by repeating it, and loads may be repeated
and come in any order."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.operators import phrases as ph
from placetrends.operators.geocode import geocode_posts
from placetrends.operators.posts import located_posts, us_zone_posts, with_post_time
from placetrends.plans.current_posts import CurrentPosts, captured
from placetrends.plans.ingest import PARTITIONS
from placetrends.plans.phrases import PHRASE_COUNTS
from placetrends.plans.standardize import Standardization
from placetrends.session import DEFAULT_BROADCAST_ROWS, materialize, run_dir, spread
from placetrends.sources import feed
from placetrends.sources.files import Versions, complete_tables, read_published, read_stored, replace_partitions
from placetrends.sources.tables import Tables

MAPPING = "location string, std_location string, user_count bigint, geonameid bigint, population bigint, fips string"
COUNTY_COUNTS = "fips string, user_count bigint"


class FeedTrends:
    """The stored tables under ``folder``, which is new or was left by an earlier run:
    ``posts``, ``rejected`` lines with their reason, the location ``mapping``,
    ``county_counts`` from it, and ``phrase_counts`` partitioned by date. Side tables,
    such as the gazetteer, come from ``tables``."""

    def __init__(self, spark: SparkSession, tables: Tables, folder: str):
        self.spark = spark
        self.tables = tables
        self.folder = folder
        self.posts = CurrentPosts(spark, f"{folder}/posts")
        self._mappings = Versions(spark, f"{folder}/mapping")
        self._county_counts = Versions(spark, f"{folder}/county_counts")

    def phrase_counts(self) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/phrase_counts", PHRASE_COUNTS).select(*ph.PHRASE_COUNT_COLUMNS)

    def county_user_counts(self) -> DataFrame:
        return read_published(self.spark, f"{self.folder}/county_counts", COUNTY_COUNTS)

    def load(self, raw: DataFrame) -> None:
        """Bring further feed lines (``file_name``, ``line_no``, ``value``) into every table."""
        raw = spread(raw, "file_name", "line_no")
        rejected = feed.rejected_lines(raw, "").withColumn("capture_date", feed.capture_date())
        replace_partitions(rejected.select("line_no", "reason", "value", *PARTITIONS), f"{self.folder}/rejected", PARTITIONS)
        rows = materialize(captured(raw), "captured_posts")
        ids = rows.select("tweet_id")
        self._mark_dates(self.posts.posts().join(ids, "tweet_id", "left_semi"))
        self.posts.merge(rows)
        self._mark_dates(self.posts.posts().join(ids, "tweet_id", "left_semi"))
        run = Standardization(self.spark, self.tables, posts=self.posts.posts(), checkpoint=True)
        self._publish_mapping(run)
        self._count_marked_dates(run)

    def _publish_mapping(self, run: Standardization) -> None:
        before = read_published(self.spark, f"{self.folder}/mapping", MAPPING).select("location")
        after = run.mapping.select("location")
        changed = before.join(after, "location", "left_anti").unionByName(after.join(before, "location", "left_anti"))
        unnamed = located_posts(us_zone_posts(run.posts, run.zones)).where(F.col("user_id").isNull())
        self._mark_dates(unnamed.join(changed, "location", "left_semi"))
        self._mappings.publish(run.mapping)
        self._county_counts.publish(run.county_counts)

    def _mark_dates(self, posts: DataFrame) -> None:
        """Store the dates of ``posts`` as ones to count anew."""
        dates = with_post_time(posts).where(F.col("date").isNotNull()).select("date").distinct()
        dates.write.parquet(f"{self.folder}/marked_dates/{uuid.uuid4().hex}")

    def _count_marked_dates(self, run: Standardization) -> None:
        marks = complete_tables(self.spark, f"{self.folder}/marked_dates") - complete_tables(self.spark, f"{self.folder}/settled_dates")
        tables = [self.spark.read.schema("date date").parquet(f"{self.folder}/marked_dates/{name}") for name in sorted(marks)]
        dates = reduce(DataFrame.unionByName, tables).distinct()
        # One row per day of posts.
        names = {str(r["date"]) for r in dates.collect()}
        posts = with_post_time(run.posts).join(F.broadcast(dates), "date", "left_semi").select(*run.posts.columns)
        geocoded = geocode_posts(spread(posts, "tweet_id"), run.mapping, run.zones, DEFAULT_BROADCAST_ROWS)
        counts = ph.count_dictionary_phrases(ph.tokenized_posts(geocoded), self.tables.stopwords, ph.phrase_dictionary(self.tables.titles))
        replace_partitions(counts.hint("rebalance", "date"), f"{self.folder}/phrase_counts", ["date"], lambda partition: partition["date"] in names)
        for name in marks:
            dates.limit(0).write.mode("overwrite").parquet(f"{self.folder}/settled_dates/{name}")


def feed_to_trends(spark: SparkSession, base_dir: str, loads=None, folder: str | None = None) -> DataFrame:
    """Phrase counts of the feed lines in ``base_dir``. ``loads`` splits them: a list of
    lists of file names, loaded one after the other; by default all come in one load."""
    tables = Tables(spark, base_dir)
    trends = FeedTrends(spark, tables, folder or run_dir(spark, "feed_to_trends"))
    for files in loads if loads is not None else [None]:
        trends.load(tables.raw_posts if files is None else tables.raw_posts.where(F.col("file_name").isin(list(files))))
    return trends.phrase_counts()
