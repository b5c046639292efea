"""Projections, filters and predicates over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, *exprs: Column | str, drop: Sequence[str] = (), **computed: Column) -> DataFrame:
    """Select, rename (via ``alias``), compute and drop columns in one projection."""
    out = df.select(*exprs) if exprs else df
    if computed:
        out = out.withColumns(computed)
    return out.drop(*drop) if drop else out


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose column contains ``needle`` (case-sensitive); null never matches."""
    return df.where(F.coalesce(F.col(col).contains(F.lit(needle)), F.lit(False)))


def filter_blocklist(df: DataFrame, col: str, words: Sequence[str] = ("delete", "drop", "alter")) -> DataFrame:
    """Drop rows whose text contains any blocked word, case-sensitive, also inside longer words."""
    hit = F.lit(False)
    for w in words:
        hit = hit | F.coalesce(F.col(col).contains(F.lit(w)), F.lit(False))
    return df.where(~hit)


def filter_well_formed(df: DataFrame, col: str, sep: str | None = None, min_fields: int | None = None,
                       pattern: str | None = None) -> DataFrame:
    """Keep lines with at least ``min_fields`` fields split on the literal ``sep``, and/or matching ``pattern``."""
    cond = F.col(col).isNotNull()
    if sep is not None and min_fields is not None:
        from weft.functions.text import split_keep_inner

        cond = cond & (F.size(split_keep_inner(F.col(col), sep)) >= min_fields)
    if pattern is not None:
        cond = cond & F.col(col).rlike(pattern)
    return df.where(cond)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames passed by name; ``{name}`` in the query refers to a table."""
    return spark.sql(query, **tables)
