"""The ingest job: the captured JSON feed flattened into the 21-column post table.

Each feed line is one JSON document. A line is kept exactly when it is a complete
JSON object with a non-null top-level ``id``; everything else goes to a
quarantine with its reason. Both outputs come from built-in JSON functions, so the
job is a single map-only stage with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from placetrends.functions.text import clean_feed_text
from placetrends.session import spread
from placetrends.sources.schemas import FEED_POST, POST_COLUMNS

FEED_FILE_PREFIX = "posts."
_CAPTURE_DATE = r"^posts\.(\d{4}-\d{2}-\d{2})"

REASON_UNPARSABLE = "unparsable"
REASON_NO_ID = "no_id"


def read_feed_files(spark, path: str, date_prefix: str = "") -> DataFrame:
    """Feed lines straight from JSON-lines files under ``path`` whose name
    starts with ``posts.`` + ``date_prefix``: (file_name, line_no, value).
    Text files carry no line index, so ``line_no`` is null; the Parquet feed
    table keeps it."""
    lines = (
        spark.read.option("pathGlobFilter", f"{FEED_FILE_PREFIX}{date_prefix}*")
        .option("recursiveFileLookup", "true").text(path)
    )
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        "value",
    )


def feed_files(raw: DataFrame, date_prefix: str = "") -> DataFrame:
    """Lines of the feed files whose name starts with ``posts.`` + ``date_prefix``."""
    return raw.where(F.col("file_name").startswith(FEED_FILE_PREFIX + date_prefix))


def capture_date(file_name: str | Column = "file_name") -> Column:
    """The capture date written in a feed file name, e.g. ``posts.2026-02-11.07...``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.regexp_extract(c, _CAPTURE_DATE, 1))


def _parsed(value: Column) -> Column:
    """The line's object, or null when it isn't exactly one complete JSON object:
    as the only element of an array, nothing can follow it."""
    one = F.from_json(F.concat(F.lit("["), value, F.lit("]")), ArrayType(FEED_POST), {"allowSingleQuotes": "false"})
    return F.when(F.size(one) == 1, F.element_at(one, 1))


def line_status(raw: DataFrame) -> DataFrame:
    """Adds ``_post`` (the parsed object) and ``reason`` (null for kept lines)."""
    parsed = raw.withColumn("_post", _parsed(F.col("value")))
    reason = (
        F.when(F.col("_post").isNull(), F.lit(REASON_UNPARSABLE))
        .when(F.col("_post.id").isNull(), F.lit(REASON_NO_ID))
    )
    return parsed.withColumn("reason", reason)


def _counter(name: str) -> Column:
    # 0 when the post has no user at all; null when the user's key is null.
    return F.when(F.col("_post.user").isNull(), F.lit(0)).otherwise(
        F.col(f"_post.user.{name}")
    )


def flatten_lines(status: DataFrame, keep: list[str]) -> DataFrame:
    """The 21 post columns of every line of ``line_status``, rejected ones too,
    with the columns that ``keep`` names."""
    u, p = "_post.user", "_post.place"
    cols = {
        "tweet_id": F.col("_post.id").try_cast("long"),
        "user_screen_name": clean_feed_text(F.col(f"{u}.screen_name")),
        "tweet_created_at": clean_feed_text(F.col("_post.created_at")),
        "tweet_text": clean_feed_text(F.col("_post.text")),
        "user_id": F.col(f"{u}.id"),
        "user_name": clean_feed_text(F.col(f"{u}.name")),
        "user_description": clean_feed_text(F.col(f"{u}.description")),
        "user_profile_image_url": clean_feed_text(F.col(f"{u}.profile_image_url")),
        "user_url": clean_feed_text(F.col(f"{u}.url")),
        "user_followers_count": _counter("followers_count"),
        "user_friends_count": _counter("friends_count"),
        "user_statuses_count": _counter("statuses_count"),
        "user_location": clean_feed_text(F.col(f"{u}.location")),
        "user_lang": clean_feed_text(F.col(f"{u}.lang")),
        "user_time_zone": clean_feed_text(F.col(f"{u}.time_zone")),
        "place_id": clean_feed_text(F.col(f"{p}.id")),
        "place_name": clean_feed_text(F.col(f"{p}.name")),
        "place_full_name": clean_feed_text(F.col(f"{p}.full_name")),
        "place_type": clean_feed_text(F.col(f"{p}.place_type")),
        "place_country_code": clean_feed_text(F.col(f"{p}.country_code")),
        "place_bounding_box_coordinates": F.col(f"{p}.bounding_box.coordinates"),
    }
    return status.select(*[cols[c].alias(c) for c in POST_COLUMNS], *keep)


def flatten_posts(raw: DataFrame, date_prefix: str = "", keep: list[str] | None = None) -> DataFrame:
    """The post table from feed lines: one row per kept line, repeats kept.

    Text fields have tabs, line feeds and carriage returns turned into spaces and
    are stripped; an empty result, absent key or JSON null becomes null. ``keep``
    names raw columns to carry along (e.g. ``file_name``).
    """
    status = line_status(spread(feed_files(raw, date_prefix), "file_name", "line_no"))
    return flatten_lines(status.where(F.col("reason").isNull()), keep or [])


def rejected_lines(raw: DataFrame, date_prefix: str | None = None) -> DataFrame:
    """Feed lines the ingest rejects, with ``unparsable`` or ``no_id`` as reason.
    With ``date_prefix`` None every file is examined."""
    src = spread(raw if date_prefix is None else feed_files(raw, date_prefix), "file_name", "line_no")
    return (
        line_status(src)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "value")
    )
