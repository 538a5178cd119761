"""The posts that still stand: the latest capture of each, without deleted ones.

The store holds one row per post id that any load named: its latest capture, with
the position of that line in the feed, and whether a delete notice was seen. Merging
two such tables keeps the later capture and either notice, so loads may come in any
order and more than once, and a notice may come before its post. Each load writes a
new version beside the old one; readers see a version only when it is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from placetrends.session import run_dir, spread
from placetrends.sources import feed
from placetrends.sources.files import complete_tables
from placetrends.sources.schemas import POST_COLUMNS, POST_TABLE
from placetrends.sources.tables import Tables

NOTICE = "array<struct<delete:struct<status:struct<id:bigint>>>>"
CAPTURE = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("post", POST_TABLE)])
STORE = StructType([StructField("tweet_id", LongType()), StructField("capture", CAPTURE), StructField("deleted", BooleanType())])
VERSION = "v{:09d}"


def deleted_id(value: str | Column) -> Column:
    """The id of the post that a feed line says was deleted, else null."""
    one = F.from_json(F.concat(F.lit("["), value, F.lit("]")), NOTICE, {"allowSingleQuotes": "false"})
    return F.when(F.size(one) == 1, F.element_at(one, 1)["delete"]["status"]["id"])


def _merged(rows: DataFrame) -> DataFrame:
    """One row per id: the capture of the last line, and whether any row is deleted."""
    last = F.max_by("capture", F.when(F.col("capture").isNotNull(), F.struct("capture.file_name", "capture.line_no")))
    return rows.groupBy("tweet_id").agg(last.alias("capture"), F.bool_or("deleted").alias("deleted"))


def captured(raw: DataFrame) -> DataFrame:
    """The store's rows that feed lines (``file_name``, ``line_no``, ``value``) give."""
    status = feed.line_status(feed.feed_files(raw))
    posts = feed.flatten_lines(status.where(F.col("reason").isNull()), ["file_name", "line_no"]).select(
        "tweet_id", F.struct("file_name", "line_no", F.struct(*POST_COLUMNS).alias("post")).alias("capture"), F.lit(False).alias("deleted"))
    notices = feed.feed_files(raw).select(
        deleted_id(F.col("value")).alias("tweet_id"), F.lit(None).cast(CAPTURE).alias("capture"), F.lit(True).alias("deleted"))
    return _merged(posts.unionByName(notices.where(F.col("tweet_id").isNotNull())))


class CurrentPosts:
    """The stored table under ``folder``, which is new or was left by an earlier run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _latest(self) -> int:
        return max((int(name[1:]) for name in complete_tables(self.spark, self.folder)), default=-1)

    def _stored(self) -> DataFrame:
        latest = self._latest()
        if latest < 0:
            return self.spark.createDataFrame([], STORE)
        return self.spark.read.schema(STORE).parquet(f"{self.folder}/{VERSION.format(latest)}")

    def load(self, raw: DataFrame) -> None:
        """Merge further feed lines into the table."""
        self.merge(captured(raw))

    def merge(self, rows: DataFrame) -> None:
        """Merge what ``captured`` gives for further feed lines into the table."""
        following = _merged(self._stored().unionByName(rows))
        following.write.mode("overwrite").parquet(f"{self.folder}/{VERSION.format(self._latest() + 1)}")

    def posts(self) -> DataFrame:
        return self._stored().where(F.col("capture").isNotNull() & ~F.col("deleted")).select("capture.post.*")


def current_posts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Loads all feed lines in ``base_dir`` into the store in ``folder`` (by default a
    new one) and returns the posts that stand."""
    store = CurrentPosts(spark, folder or run_dir(spark, "current_posts"))
    store.load(spread(Tables(spark, base_dir).raw_posts, "file_name", "line_no"))
    return store.posts()
