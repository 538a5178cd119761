"""Approximate most frequent phrases in bounded memory (Misra-Gries summaries).

Each task folds its weighted rows into at most ``m`` counters. Summaries are then
merged through shuffles of shrinking width (Agarwal et al., "Mergeable summaries",
PODS 2012), each of which combines a bounded number of counters per task. Counters
never overestimate and undercount by at most N / (m + 1), N being the total weight.
Counters that reach zero stay while there is room, so evenly spread counts still
give ``m`` phrases.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "phrase string, count long, part int"

#: Parts that the first merge combines summaries into; the next ones have fewer.
MERGE_PARTS = (256, 16, 1)


def _reduce(counts: pd.Series, m: int) -> pd.Series:
    """The ``m`` largest counters, ties by phrase, less the next one."""
    if len(counts) <= m:
        return counts
    ranked = counts.sort_index().sort_values(ascending=False, kind="stable")
    return ranked.iloc[:m] - ranked.iloc[m]


def _summarize(m: int):
    def fold(batches):
        held = pd.Series(dtype="int64")
        part = 0
        for rows in batches:
            if len(rows):
                part = int(rows["part"].iloc[0])
                held = _reduce(held.add(rows.groupby("phrase")["count"].sum(), fill_value=0).astype("int64"), m)
        yield pd.DataFrame({"phrase": held.index.astype(str), "count": held.to_numpy("int64"), "part": part})

    return fold


def misra_gries(weighted: DataFrame, eps: float = 0.001) -> DataFrame:
    """Counters (phrase, count) with count <= exact and exact - count <= eps * N,
    from rows of (phrase, count): 1 / eps of them, or one for each phrase."""
    m = math.ceil(1 / eps)
    rows = weighted.where(F.col("phrase").isNotNull()).select("phrase", F.col("count").cast("long"), F.spark_partition_id().alias("part"))
    summary = rows.mapInPandas(_summarize(m), SUMMARY_SCHEMA)
    for parts in MERGE_PARTS:
        summary = (
            summary.withColumn("part", F.pmod("part", F.lit(parts)).cast("int"))
            .groupBy("part").applyInPandas(lambda rows: next(_summarize(m)([rows])), SUMMARY_SCHEMA)
        )
    return summary.select("phrase", "count")


def approx_top_phrases(counts: DataFrame, k: int = 100, eps: float = 0.001) -> DataFrame:
    """The ``k`` phrases with the most estimated mentions (fewer only if there are
    fewer phrases), each estimate within ``eps`` of all mentions of its exact
    total; ties by phrase."""
    return misra_gries(counts, min(eps, 1 / k)).orderBy(F.desc("count"), F.asc("phrase")).limit(k)
