"""Delimited text files as they are delivered: posts, place dump, country and state
lists, crowd answers and corrections, each kind with its own dialect.

Files with a header are read by column name, others by position, and every value is
converted to the type that the table declares. Nothing is trimmed, and a lone
carriage return is text: only line feeds end a line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placetrends.sources.schemas import POST_TSV
from placetrends.sources.tables import TABLE_SCHEMAS

#: How unquoted files write an absent value. Text that looks like it has a further
#: backslash in front.
NULL_CELL = "\\N"


@dataclass(frozen=True)
class Dialect:
    """``quoted`` files quote text, double the quotes in it, and may have line feeds
    inside; an empty value is null there unless it is quoted. In other files a value
    can hold neither the separator nor a line feed."""

    separator: str
    header: bool = True
    quoted: bool = False


TAB, TAB_WITH_HEADER, PIPE, QUOTED = Dialect("\t", header=False), Dialect("\t"), Dialect("|"), Dialect(",", quoted=True)

DIALECTS = {"posts": TAB, "places": TAB, "countries": TAB_WITH_HEADER, "states": PIPE, "votes": QUOTED, "overrides": QUOTED, "county_fixes": QUOTED}


def file_schema(table: str) -> StructType:
    """The columns of a table's text files, in order. Posts have the screen name first."""
    return POST_TSV if table == "posts" else StructType.fromDDL(TABLE_SCHEMAS[table])


def _typed(cells: DataFrame, schema: StructType) -> DataFrame:
    return cells.select(*[F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name) for field in schema])


def _read_quoted(spark: SparkSession, path: str, dialect: Dialect, schema: StructType) -> DataFrame:
    reader = (
        spark.read.option("sep", dialect.separator).option("quote", '"').option("escape", '"').option("multiLine", True)
        .option("lineSep", "\n").option("header", dialect.header)
        .option("nullValue", "\0").option("emptyValue", "")  # an empty value is null only without quotes
    )
    if not dialect.header:
        reader = reader.schema(StructType.fromDDL(", ".join(f"`{name}` string" for name in schema.names)))
    return reader.csv(path)


def _read_plain(spark: SparkSession, path: str, dialect: Dialect, schema: StructType) -> DataFrame:
    lines, names = spark.read.option("lineSep", "\n").text(path), schema.names
    if dialect.header:
        first = lines.first()
        header = first.value if first else dialect.separator.join(names)
        lines, names = lines.where(F.col("value") != header), header.split(dialect.separator)
    cells = F.split("value", f"[{dialect.separator}]", -1)
    absent = NULL_CELL.replace("\\", "\\\\")
    value = lambda at: F.when(F.get(cells, F.lit(at)) != NULL_CELL, F.regexp_replace(F.get(cells, F.lit(at)), rf"^\\(\\*{absent})$", "$1"))
    return lines.select(*[value(names.index(name)).alias(name) for name in schema.names])


def read_delimited(spark: SparkSession, path: str, table: str, dialect: Dialect | None = None) -> DataFrame:
    """The named table from a text file, folder or glob, with its declared types. A
    value that doesn't fit its type is null, as are values missing at the end of a
    line. Quoted files are split by file, others anywhere."""
    dialect, schema = dialect or DIALECTS[table], file_schema(table)
    read = _read_quoted if dialect.quoted else _read_plain
    return _typed(read(spark, path, dialect, schema), schema)


class TextTables:
    """The input tables of location standardisation, each read from the text file
    that is named for it: ``TextTables(spark, posts=..., places=..., ...).posts``."""

    def __init__(self, spark: SparkSession, **paths: str):
        self.spark = spark
        self.paths = paths

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.paths:
            raise AttributeError(name)
        table = read_delimited(self.spark, self.paths[name], name)
        setattr(self, name, table)
        return table
