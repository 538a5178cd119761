"""Delimited-text readers and writers for exchanging tables with other tools,
and partition-replacing Parquet writes for incremental loads."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from placetrends.sources.schemas import POST_TABLE, POST_TSV

NULL_TEXT = "NULL"


def read_posts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless, unquoted 21-column post TSV (a file, folder or glob) read with
    declared types; ``NULL`` fields are null. Returns the post table layout."""
    df = (
        spark.read.schema(POST_TSV)
        .option("sep", "\t").option("quote", "").option("escape", "")
        .option("nullValue", NULL_TEXT).option("lineSep", "\n")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    bbox = F.from_json("place_bounding_box_coordinates", POST_TABLE["place_bounding_box_coordinates"].dataType)
    return df.withColumn("place_bounding_box_coordinates", bbox).select(*POST_TABLE.fieldNames())


def _as_text(df: DataFrame, c: str):
    t = df.schema[c].dataType
    v = F.to_json(F.col(c)) if isinstance(t, (ArrayType, MapType, StructType)) else F.col(c).cast("string")
    return F.coalesce(v, F.lit(NULL_TEXT))


def write_tsv(df: DataFrame, path: str, order_by: list | None = None, single_file: bool = False) -> None:
    """Replace ``path`` with headerless TSV: nulls as ``NULL``, nested values as
    JSON. ``order_by`` sorts the output across files; ``single_file`` is for
    small results only."""
    line = F.concat_ws("\t", *[_as_text(df, c) for c in df.columns]).alias("value")
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out = out.select(line)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def write_review_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header; fields quoted, inner quotes doubled and
    white space kept, so the file reads back to the same rows. The batch is
    small by construction, so one file is safe."""
    (
        df.coalesce(1).write.mode("overwrite")
        .option("header", True).option("quoteAll", True)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_review_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def complete_tables(spark: SparkSession, folder: str) -> set[str]:
    """Names of the tables directly under ``folder`` whose last write finished."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return {status.getPath().getParent().getName() for status in found or []}


def _stored_files(spark: SparkSession, path: str) -> set[str]:
    try:
        return set(spark.read.parquet(path).inputFiles())
    except AnalysisException:  # no table yet, or one without files
        return set()


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``; no rows when nothing was ever written there."""
    return spark.read.schema(schema).parquet(path) if _stored_files(spark, path) else spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       covered: Callable[[dict[str, str]], bool] = lambda values: False) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing the partitions
    present in ``df``. Stored partitions that ``covered`` holds for, given their
    values by column, but that ``df`` has no rows of, are emptied. Every other
    partition stays as it is."""
    spark = df.sparkSession
    before = _stored_files(spark, path)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    # A file that is still there belongs to a partition that this write left alone.
    for folder in {file.rsplit("/", 1)[0] for file in before & _stored_files(spark, path)}:
        folder = unquote(folder)
        values = dict(part.split("=", 1) for part in folder.split("/")[-len(partition_cols):])
        if covered({name: unquote(value) for name, value in values.items()}):
            df.drop(*partition_cols).limit(0).write.mode("overwrite").parquet(folder)


class Versions:
    """A table that is replaced as a whole while others read it.

    Each version is a numbered folder under ``path``. ``read_published`` takes the
    newest one that was written to its end, so it never sees a part of a table. Of
    the versions written by this object the last ``keep`` stay, for readers that
    started on them; older ones are removed. Versions of earlier runs stay too."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark = spark
        self.path = path
        self.keep = keep
        self.written: list[str] = []

    def publish(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as the next version. A stream may pass this to
        ``foreachBatch``; a batch repeated after a restart is a version again."""
        name = f"{1 + max(map(int, complete_tables(self.spark, self.path)), default=0):020d}"
        df.write.mode("overwrite").parquet(f"{self.path}/{name}")
        self.written.append(name)
        while len(self.written) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{self.written.pop(0)}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)


def read_published(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete version of a table that ``Versions`` writes; no rows before
    the first."""
    complete = complete_tables(spark, path)
    return spark.read.schema(schema).parquet(f"{path}/{max(complete)}") if complete else spark.createDataFrame([], schema)
