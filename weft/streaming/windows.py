"""Event-time windows, changelogs and per-batch audits on streaming DataFrames.

These use Spark's own watermark, which advances between micro-batches:
windows are emitted once (append mode) when the watermark passes their end,
and state for closed windows is dropped. Jobs that need the per-record
watermark of a record-at-a-time stream use ``weft.plans.orders.classify_lateness``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_time_window_counts(stream: DataFrame, keys: Sequence[str], time_col: str, size: str,
                             delay: str, slide: str | None = None) -> DataFrame:
    """Count, first and last event time per key and window, emitted once the window closes."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    agg = stream.withWatermark(time_col, delay).groupBy(w.alias("w"), *keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.min(time_col).alias("first_event"), F.max(time_col).alias("last_event"))
    return agg.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "events", "first_event", "last_event")


def windowed_distinct_count(stream: DataFrame, time_col: str, value: str, size: str, slide: str,
                            delay: str) -> DataFrame:
    """Exact distinct values per sliding window in a stream (``collect_set`` inside the window state)."""
    w = F.window(time_col, size, slide)
    agg = stream.withWatermark(time_col, delay).groupBy(w.alias("w")).agg(
        F.size(F.collect_set(value)).cast("bigint").alias("distinct_values"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "distinct_values")


def to_changelog(df: DataFrame) -> DataFrame:
    """Rows of an append-only result as changelog inserts; a filter or projection never retracts."""
    return df.withColumn("is_insert", F.lit(True))


def offset_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """Offsets consumed by one micro-batch per topic partition: from (inclusive) and until (exclusive)."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").cast("bigint").alias("records"),
    ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name (batch or stream); duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def split_stream(df: DataFrame, predicate, route: str = "route") -> DataFrame:
    """Tag rows ``main`` when ``predicate`` holds and ``side`` otherwise (null included)."""
    return df.withColumn(route, F.when(F.coalesce(predicate, F.lit(False)), F.lit("main")).otherwise(F.lit("side")))


def write_routes(batch: DataFrame, batch_id: int, root: str, route: str = "route") -> None:
    """``foreachBatch`` body writing each route of a batch to its own folder (rewritten on retry)."""
    for r in ("main", "side"):
        batch.where(F.col(route) == r).drop(route).write.mode("overwrite").parquet(f"{root}/{r}/batch_id={batch_id}")
