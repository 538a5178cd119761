"""Exact duplicates: texts that are equal apart from white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm.corpus import attach, read
from placetrends.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its class of equal texts stays.

    Needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when they are identical without the characters space and U+0009 to U+000D;
    a null text counts as empty. The longest original text stays, then the
    smallest ``doc_id``, nulls last. Rows that repeat a ``doc_id`` all count in
    their group and share its decision. An empty table gives
    no rows.

    Documents are grouped by a 128-bit hash of their text, with the SHA-256
    digest beside it. Only groups of two or more have their bytes compared. A
    group whose bytes differ is a collision, so all its documents stay. Counts,
    choices and comparisons are aggregates that combine before the shuffle, so a
    group may hold any share of the rows.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.translate("text", WHITE_SPACE, "").alias("body"),
    ).withColumn("content_hash", F.unhex(F.md5("body")))
    rows = materialize(keyed.select("doc_id", "n_chars", "content_hash", F.unhex(F.sha2("body", 256)).alias("digest")),
                       "text_hashes")
    first = F.min(F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id"))
    groups = materialize(
        rows.groupBy("content_hash", "digest")
        .agg(F.count("*").alias("group_size"), first["doc_id"].alias("keep_id"))
        .where("group_size > 1"),
        "equal_hashes",
    )
    equal = (
        attach(keyed, groups.select("content_hash").distinct(), ["content_hash"], "left_semi")
        .groupBy("content_hash", F.unhex(F.sha2("body", 256)).alias("digest"))
        .agg(F.min("body").alias("low"), F.max("body").alias("high"))
        .where("low = high")
        .select("content_hash", "digest")
    )
    classes = materialize(groups.join(equal, ["content_hash", "digest"]), "equal_texts")
    return attach(rows, classes, ["content_hash", "digest"]).select(
        "doc_id",
        F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.isnull("group_size") | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """``exact_duplicates`` of the ``documents`` table."""
    return exact_duplicates(read(spark, base_dir, "documents", "doc_id", "text"))
