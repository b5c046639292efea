"""Batch writers and file-layout jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import escape_field
from weft.sources.files import EXACT_FORMAT


def to_delimited_lines(df: DataFrame, sep: str = ",", name: str = "value") -> DataFrame:
    """One text line per row: every column as text, null as an empty field, no quoting."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias(name))


def write_text(df: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists") -> None:
    """One line per row of a single string column; fails if the path exists unless ``mode`` says otherwise."""
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = False, mode: str = "errorifexists",
              files: int | None = None) -> None:
    """CSV; ``files`` merges the output into that many files (one only on request)."""
    out = df.coalesce(files) if files else df
    out.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def write_exact(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-delimited text, one line per record, from which ``read_exact`` gets every value back as it was."""
    rows = df.select(*[escape_field(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else f.name for f in df.schema])
    rows.write.mode(mode).options(**EXACT_FORMAT).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines."""
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet files."""
    df.write.mode(mode).parquet(path)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists") -> None:
    """Managed catalog table; ``append`` adds to an existing one."""
    df.write.mode(mode).saveAsTable(name)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet",
                      mode: str = "errorifexists", **options: str) -> None:
    """One folder per value of the ``by`` columns; ``options`` are those of the format.

    Rows are clustered first so that a task writes few folders; a folder with many rows is split over several tasks.
    """
    df.hint("rebalance", *[F.col(c) for c in by]).write.mode(mode).partitionBy(*by).format(fmt).options(**options).save(path)


def write_sequence_file(df: DataFrame, path: str, key: str, value: str,
                        codec: str | None = "org.apache.hadoop.io.compress.DefaultCodec") -> None:
    """(key, value) records as a Hadoop SequenceFile, one part file per task."""
    df.select(key, value).rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path, codec)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: dict | None = None, string_type: str | None = "VARCHAR(4000)") -> None:
    """Append or overwrite a database table in batches; each task uses its own connection."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if string_type:
        cols = ", ".join(f"{f.name} {string_type}" for f in df.schema.fields if f.dataType.typeName() == "string")
        if cols:
            props.setdefault("createTableColumnTypes", cols)
    df.write.jdbc(url, table, mode=mode, properties=props)
