"""Where jobs put their files, and how they choose join strategies."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Derived lookups (mapping, dictionary, distinct coordinates) are broadcast only
# when they hold at most this many rows; beyond it the join shuffles both sides
# and adaptive execution splits skewed partitions.
DEFAULT_BROADCAST_ROWS = 2_000_000

# A join key with at least this many rows on the large side is "hot": such keys
# number at most rows / DEFAULT_HOT_KEY_ROWS, so their list is safe to broadcast.
DEFAULT_HOT_KEY_ROWS = 5_000_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream state and side outputs under it, so it must
    be on storage every executor can reach. Only a local-mode session without
    the setting gets a fresh temporary folder, since there every task runs on
    this machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job files")
        d = tempfile.mkdtemp(prefix="placetrends-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark)}/placetrends/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared work
    folder and read it back: the plan runs once, its lineage is cut, and a lost
    executor re-reads the table instead of recomputing the upstream plan."""
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Re-split a batch input that keeps fewer than half the cores busy (e.g.
    one large row group), so per-row work such as JSON parsing and tokenising
    uses every core.

    The input is hash-partitioned on ``keys`` (near-unique row ids; hashing is
    deterministic on retry without the sort a round-robin repartition needs)
    and written as a table under the work folder. Reading that table back gives
    one split per core, and no filter of the later plan can be pushed back
    into the single-task scan. Inputs with enough splits, and streams, pass
    through unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > target:
        return df
    parts = df.repartition(target, *keys) if keys else df.repartition(target)
    return materialize(parts, "spread")


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Stops counting at the
    limit, so the check is cheap on a materialized frame."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its checked size allows, else ``df``
    unchanged so the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def skew_safe_join(big: DataFrame, small: DataFrame, key: str | list[str],
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Inner equi-join on ``key`` of a large input with a smaller table.

    The smaller side is broadcast when its checked size allows. Otherwise keys
    holding at least ``hot_key_rows`` rows of the large side are split off: they
    are few by construction, so their rows meet the matching rows of the small
    side by broadcast, while all other keys join by shuffle. No single key then
    lands in one reduce task, however large its share of the rows.
    """
    if fits_broadcast(small, max_broadcast_rows):
        return big.join(F.broadcast(small), key)
    hot = materialize(
        big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= hot_key_rows).drop("_rows"),
        "hot_keys",
    )
    hot_keys = F.broadcast(hot)
    hot_small = F.broadcast(small.join(hot_keys, key, "left_semi"))
    hot_part = big.join(hot_keys, key, "left_semi").join(hot_small, key)
    cold_part = big.join(hot_keys, key, "left_anti").join(small.join(hot_keys, key, "left_anti"), key)
    return hot_part.unionByName(cold_part)
