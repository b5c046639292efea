"""Aggregation operators: counts per key, skew-salted two-stage aggregation, distinct rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one (arbitrary) row per key."""
    return df.dropDuplicates(list(keys))


def copies_once(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of whole-row copies, over ``cols`` (all columns by default).

    Where re-sent rows repeat the whole row under the same key, this equals one
    row per key. It runs as a hash aggregate on the projected columns, so the
    shuffle carries only what the caller uses, whereas a first-value dedup of
    text columns would fall back to a sort-based aggregate.
    """
    return (df.select(*cols) if cols else df).distinct()


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key (partial counts are combined map-side before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def salted_aggregate(df: DataFrame, keys: Sequence[str], sums: dict[str, str],
                     salts: int = 10, salt_source: Sequence[str] | None = None) -> DataFrame:
    """Two-stage sum for hot keys: sum per (key, salt), then per key.

    The salt is a deterministic hash of ``salt_source`` columns (all columns by
    default) modulo ``salts``, kept in its own column so keys are never cut apart
    again. A recomputed task gives the same salt, so results do not depend on retries.
    ``sums`` maps output name to input column.
    """
    source = [F.col(c) for c in (salt_source or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*source), F.lit(salts)))
    stage1 = salted.groupBy(*keys, "_salt").agg(
        *[F.sum(F.col(src)).alias(out) for out, src in sums.items()],
        F.count(F.lit(1)).alias("_rows"),
    )
    return stage1.groupBy(*keys).agg(
        *[F.sum(F.col(out)).alias(out) for out in sums],
        F.sum("_rows").alias("rows"),
    )


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values or tuples of ``cols``; null is a value of its own."""
    return df.select(*cols).distinct()


def observe_counts(df: DataFrame, name: str, **metrics: Column):
    """Pass ``df`` through unchanged while collecting metrics on the rows that flow by.

    Returns ``(df_observed, observation)``; the observation's ``get`` is filled
    once an action has run over ``df_observed``.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs
