"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``. All but the last
return rows of ``docs`` as they are, with all their columns. An empty table
passes through every stage; null and empty texts leave with the first. The stages
set the session's Arrow batches to BATCH_ROWS rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm import benchmark_overlap, languages, sequence_packing
from placetrends.llm.corpus import attach, read
from placetrends.llm.exact_duplicates import exact_duplicates
from placetrends.llm.similar_texts import similar_texts
from placetrends.session import materialize

ROW = "__row"
#: Rows that Spark passes to Python at once. Documents are long, and by default it
#: holds ten thousand of them several times per task.
BATCH_ROWS = 1000


def _in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, base_dir)

    return run_stage


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, the same in each pass: a hash of its
    place in its file. ``doc_id`` won't do, as rows may repeat it or lack it."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW)
    try:
        return docs.select("*", place)
    except AnalysisException:  # not read from files
        return materialize(docs, "documents").select("*", place)


@_in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the languages that ``documents`` has labels for."""
    labelled = read(spark, base_dir, "documents", "doc_id", "text", "lang")
    return languages.in_known_language(docs, languages.learn(labelled))


@_in_small_batches
def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The longest document of those that differ in white space only, then the one
    with the smallest ``doc_id``."""
    rows = _with_row(docs)
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", ROW).alias("doc_id")
    kept = materialize(exact_duplicates(rows.select(key, "text")).where("kept").select(f"doc_id.{ROW}"), "kept_rows")
    return attach(rows, kept, [ROW], "left_semi").drop(ROW)


@_in_small_batches
def distinct_wordings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, with the smallest ``doc_id``, of each group linked by sharing
    80% of their five-word shingles."""
    rows = _with_row(docs)
    classes = similar_texts(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW))
    kept = materialize(rows.select("doc_id", ROW).join(classes, ROW).groupBy("component_id").agg(first[ROW].alias(ROW)).select(ROW), "kept_rows")
    return attach(rows, kept, [ROW], "left_semi").drop(ROW)


@_in_small_batches
def without_test_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return benchmark_overlap.without_benchmark_text(docs, read(spark, base_dir, "benchmark", "item_id", "text"))


@_in_small_batches
def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' pieces in sequences of up to 4,096 tokens."""
    return sequence_packing.pack_corpus(docs)


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_wordings),
    ("benchmark items", without_test_items),
    ("packing", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
