"""Join operators: size-checked broadcast joins, lookups, outer joins and range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.sequences import last_known

# A side is broadcast only when it is proven to hold at most this many rows.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it holds at most ``max_rows`` rows.

    The count reads only the dimension side. Beyond the bound the side is left to
    a shuffle join, whose skewed partitions AQE splits at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Map-side equi-join: unmatched big rows are dropped (inner) or kept (left)."""
    return big.join(broadcast_if_small(small, max_rows), on, how)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (a per-key top-1, no global sort)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def lookup_join(facts: DataFrame, dim: DataFrame, on: str, dim_order: Sequence[Column],
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join that yields exactly one output row per fact row.

    The dimension is first reduced to one row per key (the first under
    ``dim_order``), so duplicate dimension keys cannot multiply facts.
    """
    one = latest_per_key(dim, [on], dim_order)
    return facts.join(broadcast_if_small(one, max_rows), on, "left")


def outer_join(left: DataFrame, right: DataFrame, on: str, how: str = "full", fill: dict | None = None) -> DataFrame:
    """Left, right or full outer join on one key; the output key comes from whichever side has it.

    ``fill`` gives the values that columns take in rows to which their side adds nothing; a null that
    a side does hold stays null. A full join is a left join and the right rows without a match:
    Spark splits the rows of a hot key on the left of such a join over many tasks, which it cannot in a full one.
    """
    if how == "full":
        fill = fill or {}
        alone = right.join(left.select(on).distinct(), on, "left_anti")
        missing = [F.lit(fill.get(f.name)).cast(f.dataType).alias(f.name) for f in left.schema if f.name != on]
        return outer_join(left, right, on, "left", fill).union(alone.select(on, *missing, *[c for c in right.columns if c != on]))
    sides = {"l": left.withColumn("_here", F.lit(True)), "r": right.withColumn("_here", F.lit(True))}
    joined = sides["l"].alias("l").join(sides["r"].alias("r"), F.col(f"l.{on}") == F.col(f"r.{on}"), how)
    filled = lambda side, c: F.when(F.col(f"{side}._here").isNull(), F.lit(fill[c])).otherwise(F.col(f"{side}.{c}")).alias(c)
    others = [filled(side, c) if fill and c in fill else F.col(f"{side}.{c}")
              for side, df in (("l", left), ("r", right)) for c in df.columns if c != on]
    return joined.select(F.coalesce(F.col(f"l.{on}"), F.col(f"r.{on}")).alias(on), *others)


def range_join(points: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
               bin_bits: Sequence[int] = (16, 24, 32), max_bins: int = 64,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner join of each point to every range with ``lo <= value <= hi`` (bounds inclusive).

    Ranges are cut into fixed-width bins and the join is an equi-join on the bin,
    followed by the exact ``between`` test, so Spark never plans a nested loop.
    To keep the copies of a wide range bounded, each range is placed on the
    finest level of ``bin_bits`` where it spans at most ``max_bins`` bins (the
    coarsest level always takes it). A point gets one bin per level, so a
    (point, range) pair meets on exactly one bin and is never duplicated.
    Overlapping ranges all match. Values and bounds must be non-negative.
    """
    levels = list(bin_bits)
    level_of = None
    for bits in reversed(levels):
        span = F.shiftright(F.col(hi), bits) - F.shiftright(F.col(lo), bits) + 1
        level_of = F.when(span <= max_bins, F.lit(bits)) if level_of is None else F.when(
            span <= max_bins, F.lit(bits)).otherwise(level_of)
    level_of = F.coalesce(level_of, F.lit(levels[-1]))
    binned_ranges = (
        ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
        .withColumn("_level", level_of)
        .withColumn(
            "_bin",
            F.explode(F.sequence(F.expr(f"shiftright(`{lo}`, _level)"),
                                 F.expr(f"shiftright(`{hi}`, _level)"))),
        )
    )
    # Points are copied only to the levels some range uses (a tiny distinct over the ranges).
    used = sorted(r[0] for r in ranges.select(level_of.alias("_level")).distinct().collect()) or levels[:1]
    binned_points = (
        points.where(F.col(value).isNotNull())
        .withColumn("_level", F.explode(F.array(*[F.lit(b) for b in used])))
        .withColumn("_bin", F.expr(f"shiftright(`{value}`, _level)"))
    )
    right = broadcast_if_small(binned_ranges, max_broadcast_rows)
    joined = binned_points.join(right, ["_level", "_bin"], "inner").where(
        F.col(value).between(F.col(lo), F.col(hi))
    )
    return joined.drop("_level", "_bin")


def shuffle_join(left: DataFrame, right: DataFrame, on, how: str = "full") -> DataFrame:
    """Reduce-side (sort-merge) join of two large inputs on their key."""
    return left.join(right.hint("merge"), on, how)


def asof_join(facts: DataFrame, events: DataFrame, key: str, fact_time: str, event_time: str, tiebreak: str,
              values: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Every row of ``facts`` with ``values`` of the key's last event that is not later than the row.

    Of events at the same time the one with the greatest ``tiebreak`` counts; ``values`` are null
    where there is none, and for facts without a key or time. Facts and events are put in one order
    of time and each event is carried forward to the facts after it, so nothing is paired that does not
    belong together, and a key with any share of the rows is spread over buckets of time.
    """
    fact, event = F.struct(*[F.col(c) for c in facts.columns]), F.struct(*[F.col(c) for c in values])
    # At equal times events come first, so a fact finds them.
    left = facts.select(F.col(key).alias("_key"), F.col(fact_time).alias("_at"), F.lit(1).alias("_kind"), fact.alias("_fact"))
    right = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_time).alias("_at"), F.lit(0).alias("_kind"), F.col(tiebreak).alias("_tie"), event.alias("_event"))
    rows = left.unionByName(right, allowMissingColumns=True)
    known = last_known(rows, ["_key"], ["_at", "_kind", "_tie"], ["_event"], buckets=buckets)
    return known.where(F.col("_fact").isNotNull()).select("_fact.*", *[F.col(f"_event.{v}").alias(v) for v in values])
