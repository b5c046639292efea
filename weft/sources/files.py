"""Batch readers for text, delimited, JSON, key/value, whole-file, SequenceFile, JDBC and catalog data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weft.functions.text import unescape_field

#: Delimited text that keeps every value: texts are escaped, quotes doubled, times carry microseconds and an offset.
EXACT_FORMAT = {
    "sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_text(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per line (column ``value``); ``recursive`` descends into sub-folders."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False,
                   quote: str | None = None) -> DataFrame:
    """Typed records split on ``sep`` (multi-character separators such as ``::`` work).

    Pass ``quote=""`` to split on every separator, ignoring quotes, like a hand-written split.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if quote is not None:
        reader = reader.option("quote", quote if quote else "\u0000")
    return reader.csv(path)


def read_exact(spark: SparkSession, path: str, schema: str, stream: bool = False, files_per_trigger: int = 1) -> DataFrame:
    """Comma-delimited files that ``write_exact`` wrote, as typed rows or as a stream of them.

    Null, the empty text and the text ``null`` stay apart, and no quote, comma or line break shifts a
    field. Each record is one line, so large files are read by many tasks.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger) if stream else spark.read
    rows = reader.schema(schema).options(**EXACT_FORMAT).option("mode", "FAILFAST").csv(path)
    return rows.select(*[unescape_field(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else f.name
                         for f in StructType.fromDDL(schema)])


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred only when none is given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def split_key_value(lines: DataFrame, sep: str, col: str = "value") -> DataFrame:
    """Key before the first occurrence of the whole separator, value after it (empty if absent)."""
    parts = F.split(F.col(col), _quote(sep), 2)
    return lines.select(F.get(parts, 0).alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def read_key_value_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Text lines split into key and value at the first whole separator."""
    return split_key_value(read_text(spark, path), sep)


def _quote(literal: str) -> str:
    special = set(r"\.[]{}()*+-?^$|")
    return "".join("\\" + ch if ch in special else ch for ch in literal)


def read_whole_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One unsplit record per file: ``(name, path, modified, length, content)``."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(path)
    return df.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name"), "path",
                     F.col("modificationTime").alias("modified"), "length", "content")


def read_sequence_file(spark: SparkSession, path: str, key_class: str = "org.apache.hadoop.io.Text",
                       value_class: str = "org.apache.hadoop.io.Text") -> DataFrame:
    """Key/value records of a Hadoop SequenceFile as ``(key, value)`` rows."""
    return spark.sparkContext.sequenceFile(path, key_class, value_class).toDF(["key", "value"])


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 1, properties: dict | None = None,
              predicate: str | None = None) -> DataFrame:
    """Table scan over JDBC, split into ``partitions`` ranges of ``column`` when given.

    ``predicate`` becomes a WHERE clause the database evaluates; filters written
    on the returned frame are pushed down too.
    """
    props = dict(properties or {})
    source = f"(SELECT * FROM {table} WHERE {predicate}) t" if predicate else table
    if column is not None:
        return spark.read.jdbc(url, source, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, source, properties=props)


def from_rows(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """A small table from literal rows (lookup lists, parameters); never for fact data."""
    return spark.createDataFrame(list(rows), schema)


def load_catalog_table(spark: SparkSession, database: str, name: str, schema: str, path: str,
                       sep: str = ",") -> DataFrame:
    """Create a database and a delimited table over ``path`` in the catalog, then query it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{name} ({schema}) USING csv "
        f"OPTIONS (path '{path}', sep '{sep}')"
    )
    return spark.table(f"{database}.{name}")


def load_table(spark: SparkSession, table: str, schema: str, path: str, location: str) -> DataFrame:
    """Append the delimited files under ``path`` to a typed catalog table, created at ``location`` if it is missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet LOCATION '{location}'")
    read_exact(spark, path, schema).write.insertInto(table)
    return spark.table(table)


def table_exists(spark: SparkSession, qualified: str) -> bool:
    """Whether a catalog table exists."""
    return spark.catalog.tableExists(qualified)


def drop_table(spark: SparkSession, qualified: str) -> None:
    """Drop a catalog table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
