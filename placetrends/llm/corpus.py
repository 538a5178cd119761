"""Reading the corpus tables and joining small facts back to large tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.session import DEFAULT_BROADCAST_ROWS, fits_broadcast


def read(spark: SparkSession, base_dir: str, table: str, *columns: str) -> DataFrame:
    """A table of the corpus folder, pruned to ``columns`` when given."""
    df = spark.read.parquet(f"{base_dir}/{table}.parquet")
    return df.select(*columns) if columns else df


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds few results
    at a time."""
    for batch in batches:
        for at in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(at, rows)


def attach(df: DataFrame, facts: DataFrame, keys: list[str], how: str = "left",
           max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``facts``, a written table with at most one row per key, to ``df``.

    It is broadcast when its counted rows allow. Beyond that both sides shuffle,
    and since neither side is pre-partitioned, adaptive execution can split a
    key that holds a large share of the rows.
    """
    return df.join(F.broadcast(facts) if fits_broadcast(facts, max_rows) else facts, keys, how)
