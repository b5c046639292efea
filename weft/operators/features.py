"""Feature-engineering operators: cleaning quoted exports, scaling, category indexes, one-hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.joins import broadcast_if_small


def drop_missing(df: DataFrame, cols: Sequence[str], sentinel: str = "null") -> DataFrame:
    """Drop rows where any listed column is null or equals the stand-in text ``sentinel``."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & (F.col(c).cast("string") != F.lit(sentinel))
        cond = ok if cond is None else (cond & ok)
    return df.where(cond) if cond is not None else df


def strip_quotes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Delete every double-quote character from the listed text columns."""
    return df.withColumns({c: F.replace(F.col(c), F.lit('"'), F.lit("")) for c in cols})


def min_max_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Scale each column to [0, 1] over the whole table; a constant column gives 0.5.

    One aggregate computes every minimum and maximum; that single row of
    scalars is read back and applied as literals, so the rows never move.
    """
    stats = df.agg(*[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols]).first()
    scaled = {}
    for c in cols:
        lo, hi = stats[f"_min_{c}"], stats[f"_max_{c}"]
        if lo is None:
            scaled[f"{c}{suffix}"] = F.lit(None).cast("double")
        elif hi == lo:
            scaled[f"{c}{suffix}"] = F.when(F.col(c).isNotNull(), F.lit(0.5))
        else:
            scaled[f"{c}{suffix}"] = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
    return df.withColumns(scaled)


def category_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index the values of each column from 0, most frequent first, ties by value ascending.

    Returns ``(column, category, index, rows)``. Nulls are not categories.
    The ranking window is partitioned by column name, so each task ranks the
    distinct values of one column (a dimension, not the fact rows).
    """
    parts = [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("category")).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("column", F.lit(c))
        for c in cols
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    w = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("category").asc())
    return counts.select(
        "column", "category", (F.row_number().over(w) - 1).cast("int").alias("index"), F.col("rows").cast("bigint")
    )


def one_hot_long(df: DataFrame, keys: Sequence[str], cols: Sequence[str], index: DataFrame) -> DataFrame:
    """One-hot entries in long form: ``(*keys, column, position, width, value=1.0)``; no category dropped."""
    widths = index.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("width"))
    lookup = broadcast_if_small(index.join(widths, "column").select("column", "category", "index", "width"))
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("category")) for c in cols
    ])).alias("_kv")).select(*keys, "_kv.column", "_kv.category")
    return long.join(lookup, ["column", "category"]).select(
        *keys, "column", F.col("index").alias("position"), "width", F.lit(1.0).alias("value")
    )
