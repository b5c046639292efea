"""Ordered per-key computations that stay parallel under skewed keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to
one task; a key holding a third of the rows would then sort a third of the table
in one task. These operators cut the order column into contiguous buckets,
run the window inside (key, bucket) groups, and carry per-bucket totals forward
with a window over the small (key, bucket) summary table. Results equal the
single-window form exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000  # target rows per order bucket when no bucket count is given


def order_stats(df: DataFrame, order: str) -> tuple[int | None, int | None, int]:
    """``(min, max, rows)`` of an order column in one pass."""
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return row["lo"], row["hi"], int(row["n"])


def _bucketed(df: DataFrame, order: str, buckets: int | None,
              stats: tuple[int | None, int | None, int] | None = None) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of the numeric ``order`` column.

    Without an explicit count, buckets are sized from one statistics pass
    (min, max, rows), or from ``stats`` when the caller already has them, to
    hold about ``ROWS_PER_BUCKET`` rows each, so the number of parallel window
    tasks grows with the data.
    """
    lo_v, hi_v, n = stats if stats is not None else order_stats(df, order)
    lo = int(lo_v) if lo_v is not None else 0
    hi = int(hi_v) if hi_v is not None else 0
    if buckets is None:
        buckets = max(1, -(-n // ROWS_PER_BUCKET))
    width = max(1, -(-(hi - lo + 1) // max(1, buckets)))
    return df.withColumn("_bucket", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("bigint"))


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str,
                  buckets: int | None = None) -> DataFrame:
    """Per key, the sum of ``value`` over rows up to and including this one in ``order``.

    Nulls add nothing; ``order`` must be unique within a key.
    """
    b = _bucketed(df, order, buckets)
    local = b.withColumn(
        "_local",
        F.sum(F.coalesce(F.col(value).cast("bigint"), F.lit(0))).over(
            Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    sums = b.groupBy(*keys, "_bucket").agg(F.sum(F.coalesce(F.col(value).cast("bigint"), F.lit(0))).alias("_s"))
    carry = sums.withColumn(
        "_carry",
        F.coalesce(F.sum("_s").over(Window.partitionBy(*keys).orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_s")
    return local.join(carry, [*keys, "_bucket"]).withColumn(name, F.col("_local") + F.col("_carry")).drop(
        "_local", "_carry", "_bucket"
    )


def rank_within_key(df: DataFrame, keys: Sequence[str], order: str, name: str,
                    buckets: int | None = None) -> DataFrame:
    """Row number from 1 per key in ascending ``order`` (unique within a key)."""
    b = _bucketed(df, order, buckets)
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order)))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    carry = counts.withColumn(
        "_carry",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    return local.join(carry, [*keys, "_bucket"]).withColumn(
        name, (F.col("_local") + F.col("_carry")).cast("bigint")
    ).drop("_local", "_carry", "_bucket")


def prefix_max_before(df: DataFrame, order: str, value: str, name: str,
                      buckets: int | None = None, stats: tuple | None = None) -> DataFrame:
    """Largest ``value`` over all rows strictly earlier in ``order`` (null for the first row).

    This is the per-record watermark of an event-time stream read in arrival
    order: the global running maximum, computed per order bucket and carried
    forward from the (small) table of bucket maxima.
    """
    b = _bucketed(df, order, buckets, stats)
    local = b.withColumn(
        "_local",
        F.max(value).over(Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
    )
    maxima = b.groupBy("_bucket").agg(F.max(value).alias("_m"))
    carry = maxima.withColumn(
        "_carry", F.max("_m").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_m")
    return local.join(F.broadcast(carry), "_bucket").withColumn(
        name, F.greatest(F.col("_local"), F.col("_carry"))
    ).drop("_local", "_carry", "_bucket")


def sessionize(df: DataFrame, key: str, time_col: str, tiebreak: str, idle_seconds: int,
               buckets: int | None = None) -> DataFrame:
    """Gaps-and-islands sessions per key: a row more than ``idle_seconds`` after the key's
    previous row (in time, then ``tiebreak`` order) starts a new session.

    Returns ``(key, session_start, session_end, views)``. The previous row of
    the first row in a (key, time bucket) group comes from the small table of
    per-bucket latest times, and session numbers are carried across buckets the
    same way, so a key holding a large share of the rows still spreads over
    many tasks.
    """
    idle_us = idle_seconds * 1_000_000
    timed = df.withColumn("_t", F.unix_micros(F.col(time_col)))
    b = _bucketed(timed, "_t", buckets)
    within = Window.partitionBy(key, "_bucket").orderBy("_t", tiebreak)
    last_per_bucket = b.groupBy(key, "_bucket").agg(F.max("_t").alias("_last"))
    carry = last_per_bucket.withColumn(
        "_carry_t", F.max("_last").over(Window.partitionBy(key).orderBy("_bucket")
                                        .rowsBetween(Window.unboundedPreceding, -1)))
    prev = b.withColumn("_prev", F.lag("_t").over(within)).join(carry.drop("_last"), [key, "_bucket"])
    prev = prev.withColumn("_prev", F.coalesce("_prev", "_carry_t"))
    starts = prev.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > idle_us), 1)
                             .otherwise(0))
    local = starts.withColumn("_local", F.sum("_start").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = starts.groupBy(key, "_bucket").agg(F.sum("_start").alias("_s"))
    offsets = per_bucket.withColumn(
        "_off", F.coalesce(F.sum("_s").over(Window.partitionBy(key).orderBy("_bucket")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_s")
    numbered = local.join(offsets, [key, "_bucket"]).withColumn("_session", F.col("_local") + F.col("_off"))
    return numbered.groupBy(key, "_session").agg(
        F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("views"),
    ).select(key, "session_start", "session_end", "views")


def last_known(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
               next_time: str | None = None, buckets: int | None = None) -> DataFrame:
    """Replace each of ``columns`` by its last non-null value up to and including the row, per key in ``order``.

    The first column of ``order`` is a time or a number. With ``next_time``, a column of that name
    holds the value of it in the key's next row, null for the last one. What earlier and
    later buckets of a key hold comes from the small table of one row per key and bucket. Rows whose
    time is null form a sequence of their own; those with a null key are carried within a bucket only.
    """
    first = order[0]
    micros = F.unix_micros(first) if df.schema[first].dataType.typeName() == "timestamp" else F.col(first).cast("bigint")
    timed = df.withColumn("_t", micros)
    stats = order_stats(timed, "_t")
    if buckets is None:
        buckets = max(1, -(-stats[2] // ROWS_PER_BUCKET))
    b = _bucketed(timed, "_t", buckets, stats).drop("_t")
    rows = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    upto = rows.rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in columns}
                          | ({next_time: F.lead(first).over(rows)} if next_time else {}))
    if buckets == 1:
        return local.drop("_bucket")
    held = b.groupBy(*keys, "_bucket").agg(
        F.min(first).alias("_first"),
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("_value")))).alias(f"_last_{c}") for c in columns])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    carry = held.select(*keys, "_bucket", F.min("_first").over(after).alias("_later"),
                        *[F.last(f"_last_{c}", ignorenulls=True).over(before).getField("_value").alias(f"_last_{c}") for c in columns])
    known = {c: F.coalesce(c, f"_last_{c}") for c in columns} | ({next_time: F.coalesce(next_time, "_later")} if next_time else {})
    return local.join(carry, [*keys, "_bucket"], "left").withColumns(known).drop("_bucket", "_later", *[f"_last_{c}" for c in columns])
