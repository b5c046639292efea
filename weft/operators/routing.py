"""Routing operators: route columns by prefix, predicate or key hash; partition profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import java_string_hash, shard_abs, shard_mask


def route_by_prefix(df: DataFrame, col: str, prefixes: Sequence[str], name: str = "route") -> DataFrame:
    """Route i for the first prefix i the value starts with, ``len(prefixes)`` for anything else."""
    expr = F.lit(len(prefixes))
    for i in reversed(range(len(prefixes))):
        expr = F.when(F.col(col).startswith(prefixes[i]), F.lit(i)).otherwise(expr)
    return df.withColumn(name, expr.cast("int"))


def route_by_predicate(df: DataFrame, predicate: Column, name: str = "route") -> DataFrame:
    """Route 0 for rows satisfying ``predicate``, 1 for all others (null included)."""
    return df.withColumn(name, F.when(predicate, F.lit(0)).otherwise(F.lit(1)))


def partition_by_route(df: DataFrame, route: str, n: int) -> DataFrame:
    """Place each row in the partition numbered by its route column (0..n-1), with no re-hash."""
    return df.repartitionById(n, F.col(route))


def route_by_key_hash(df: DataFrame, key: str, n: int, style: str = "abs", name: str = "shard") -> DataFrame:
    """Shard by the Java string hash of ``key``: ``abs(h % n)`` or ``(h & MAX_INT) % n``."""
    h = java_string_hash(key)
    return df.withColumn(name, shard_abs(h, n) if style == "abs" else shard_mask(h, n))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin redistribution into ``n`` partitions, e.g. after a selective filter."""
    return df.repartition(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition: a skew report."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
