"""Streaming readers for the post table and the captured feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetrends.sources.tables import TABLE_SCHEMAS


def file_stream(spark: SparkSession, table: str, source_dir: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of the named table arriving in ``source_dir`` (those matching
    ``pattern``), read with the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def post_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, "posts", source_dir, pattern, max_files_per_trigger)


def feed_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, "raw_posts", source_dir, pattern, max_files_per_trigger)


def table_stream(spark: SparkSession, table: str, base_dir: str) -> DataFrame:
    """The stored table ``table`` of ``base_dir``, be it a single file or a folder of
    files, read as a stream."""
    # Spark takes a plain path for a folder. A pattern, here of one name, finds either.
    return file_stream(spark, table, f"{base_dir.rstrip('/')}/{{{table}}}.parquet")
