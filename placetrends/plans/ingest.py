"""The feed ingest jobs: flatten the captured JSON feed into the post table,
quarantine rejected lines, and load capture dates one at a time.

Outputs are partitioned by capture date, those of the ingest also by feed file, so
rerunning a prefix or a date replaces exactly what its files gave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from placetrends.functions.text import WHITE_SPACE
from placetrends.session import materialize, run_dir, spread
from placetrends.sources import feed
from placetrends.sources.files import replace_partitions
from placetrends.sources.schemas import POST_COLUMNS, POST_TABLE
from placetrends.sources.tables import Tables

PARTITIONS = ["capture_date", "file_name"]


def run_ingest(raw: DataFrame, posts_table: str, quarantine_table: str, date_prefix: str = "") -> None:
    """Flatten the feed files of ``date_prefix`` into ``posts_table`` and their
    rejected lines into ``quarantine_table`` (line_no, reason, value), both
    partitioned by ``capture_date`` and ``file_name``. A rerun replaces what the
    files of its prefix gave before and leaves all others untouched. Each line is
    parsed once."""
    status = feed.line_status(feed.feed_files(raw, date_prefix))
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    lines = materialize(
        feed.flatten_lines(status, ["file_name", "line_no", "reason", value]).withColumn("capture_date", feed.capture_date()),
        "parsed_lines",
    )
    covered = lambda partition: partition["file_name"].startswith(feed.FEED_FILE_PREFIX + date_prefix)
    kept = lines.where(F.col("reason").isNull()).select(*POST_COLUMNS, *PARTITIONS)
    replace_partitions(kept, posts_table, PARTITIONS, covered)
    rejected = lines.where(F.col("reason").isNotNull()).select("line_no", "reason", "value", *PARTITIONS)
    replace_partitions(rejected, quarantine_table, PARTITIONS, covered)


def ingest_posts(spark: SparkSession, base_dir: str, date_prefix: str = "") -> DataFrame:
    """Runs the ingest job on the feed lines in ``base_dir`` and returns the post table."""
    out = run_dir(spark, "ingest_posts")
    run_ingest(spread(Tables(spark, base_dir).raw_posts, "file_name", "line_no"), f"{out}/posts", f"{out}/rejected", date_prefix)
    return spark.read.schema(POST_TABLE).parquet(f"{out}/posts").select(*POST_COLUMNS)


def rejected_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed line the ingest rejects, with its reason."""
    return feed.rejected_lines(Tables(spark, base_dir).raw_posts)


def capture_dates(raw: DataFrame) -> list[str]:
    """Distinct capture dates named by the feed files (one per day of capture)."""
    rows = (
        feed.feed_files(raw).select(feed.capture_date().alias("d")).where(F.col("d").isNotNull())
        .distinct().orderBy("d").collect()
    )
    return [str(r["d"]) for r in rows]


def load_capture_dates(raw: DataFrame, table: str, dates) -> None:
    """Load each capture date in turn into ``table``; each load replaces that
    date's partition with the ingest of that date's files, or empties it."""
    for d in dates:
        feed.flatten_posts(raw, str(d)).write.mode("overwrite").parquet(f"{table}/capture_date={d}")


def append_posts_for_date(spark: SparkSession, base_dir: str, dates=None) -> DataFrame:
    """Loads the listed capture dates one after another (default: every date
    the feed names) and returns the resulting table."""
    raw = Tables(spark, base_dir).raw_posts
    dates = list(dates) if dates is not None else capture_dates(raw)
    table = f"{run_dir(spark, 'append_posts_for_date')}/posts"
    schema = StructType([*POST_TABLE, StructField("capture_date", DateType())])
    load_capture_dates(raw, table, dates)
    return spark.read.schema(schema).parquet(table) if dates else spark.createDataFrame([], schema)


# --- reference SQL ---------------------------------------------------------------
# DuckDB statements over the feed table (a view named raw_posts).

_WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def _text(path: str) -> str:
    cleaned = f"trim(translate(json_extract_string(value, '{path}'), chr(9) || chr(10) || chr(13), '   '), {_WS_SQL})"
    return f"nullif({cleaned}, '')"


def _counter(name: str) -> str:
    return (f"CASE WHEN json_extract(value, '$.user') IS NULL OR json_type(json_extract(value, '$.user')) = 'NULL' "
            f"THEN 0 ELSE CAST(json_extract(value, '$.user.{name}') AS INTEGER) END")


_OBJECT_SQL = "coalesce(try(json_valid(value)) AND try(json_type(value)) = 'OBJECT', false)"
_HAS_ID_SQL = "coalesce(try(json_type(json_extract(value, '$.id'))) NOT IN ('NULL'), false)"

_FLAT_COLUMNS_SQL = f"""
  CAST(json_extract(value, '$.id') AS BIGINT) AS tweet_id,
  {_text('$.user.screen_name')} AS user_screen_name,
  {_text('$.created_at')} AS tweet_created_at,
  {_text('$.text')} AS tweet_text,
  CAST(json_extract(value, '$.user.id') AS BIGINT) AS user_id,
  {_text('$.user.name')} AS user_name,
  {_text('$.user.description')} AS user_description,
  {_text('$.user.profile_image_url')} AS user_profile_image_url,
  {_text('$.user.url')} AS user_url,
  {_counter('followers_count')} AS user_followers_count,
  {_counter('friends_count')} AS user_friends_count,
  {_counter('statuses_count')} AS user_statuses_count,
  {_text('$.user.location')} AS user_location,
  {_text('$.user.lang')} AS user_lang,
  {_text('$.user.time_zone')} AS user_time_zone,
  {_text('$.place.id')} AS place_id,
  {_text('$.place.name')} AS place_name,
  {_text('$.place.full_name')} AS place_full_name,
  {_text('$.place.place_type')} AS place_type,
  {_text('$.place.country_code')} AS place_country_code,
  CAST(json_extract(value, '$.place.bounding_box.coordinates') AS DOUBLE[][][]) AS place_bounding_box_coordinates"""

INGEST_POSTS_SQL = f"""
SELECT {_FLAT_COLUMNS_SQL}
FROM raw_posts WHERE starts_with(file_name, 'posts.') AND {_OBJECT_SQL} AND {_HAS_ID_SQL}
"""

APPEND_POSTS_FOR_DATE_SQL = rf"""
SELECT {_FLAT_COLUMNS_SQL},
  CAST(regexp_extract(file_name, '^posts\.(\d{{4}}-\d{{2}}-\d{{2}})', 1) AS DATE) AS capture_date
FROM raw_posts WHERE starts_with(file_name, 'posts.') AND {_OBJECT_SQL} AND {_HAS_ID_SQL}
"""

REJECTED_RAW_LINES_SQL = f"""
SELECT file_name, line_no, CASE WHEN {_OBJECT_SQL} THEN 'no_id' ELSE 'unparsable' END AS reason, value
FROM raw_posts WHERE NOT ({_OBJECT_SQL} AND {_HAS_ID_SQL})
"""
