"""Event-time windows under a per-record watermark, run as an exactly-once micro-batch stream.

A record-at-a-time engine moves its watermark after every record: a row is
late when its window (plus any grace) closed before the row arrived, judged
against the largest event time of all earlier rows. Spark moves its own
watermark only between micro-batches, so this sink reproduces the per-record
rule inside ``foreachBatch``: the running maximum of event time is carried
from batch to batch in each batch's commit marker, and within a batch it is the
parallel prefix maximum in arrival order. Every batch then

* writes the rows that came too late, the side output,
* adds the accepted rows to the counts of the windows that are still open,
* appends the windows that the new watermark closes (each window once), and,
  with a grace period, re-emits closed windows that accepted rows updated,
* stores the windows that can still change for the next batch,

all under its batch id and a commit marker, so a replayed batch does nothing.
A batch reads the open windows of the one before and nothing older. The final
emitted counts equal the batch computation over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.streaming.sinks import committed_batches, path_exists, read_marker, write_marker


def windows_sink(root: str, size_ms: int, delay_ms: int, grace_ms: int = 0,
                 key: str = "product_id") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for keyed event-time window counts with late-row side output.

    Batches must carry ``seq`` (arrival order), ``key`` and ``event_time`` and
    arrive in ``seq`` order. Outputs under ``root``: ``late/`` (late rows with
    the watermark they met), ``emitted/`` (one row per window emission),
    ``open/`` (counts of the windows that later rows can still change) and
    ``_commits/`` (one marker per batch holding the running maximum event time).
    """
    from weft.plans.orders import classify_lateness

    commits = f"{root}/_commits"
    window = [key, "window_start", "window_end"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, f"{commits}/{batch_id}"):
            return
        done = [i for i in committed_batches(spark, commits) if i < batch_id]
        carried = read_marker(spark, f"{commits}/{done[-1]}") if done else ""
        before = int(carried) if carried else None
        rows = batch.select("seq", key, "event_time")
        st = rows.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n"),
                      F.max(F.unix_micros("event_time")).alias("latest")).first()
        if st["n"]:
            earlier = None if before is None else F.timestamp_micros(F.lit(before))
            c = classify_lateness(rows, size_ms, delay_ms, grace_ms, earlier_max=earlier,
                                  seq_stats=(st["lo"], st["hi"], int(st["n"]))).persist()
            try:
                c.where("late").drop("late").write.mode("overwrite").parquet(f"{root}/late/batch_id={batch_id}")
                counts = c.where(~F.col("late") & F.col(key).isNotNull()).groupBy(*window).agg(
                    F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"),
                    F.max("event_time").alias("last_event"), F.lit(True).alias("touched"))
                latest = max(x for x in (before, st["latest"]) if x is not None)
                _advance(spark, root, counts, window, done, batch_id, before, latest, delay_ms, grace_ms)
            finally:
                c.unpersist()
        else:
            latest = before
        # Written last: the marker commits the batch and carries the running maximum event time.
        write_marker(spark, f"{commits}/{batch_id}", "" if latest is None else str(latest))

    return write


def _advance(spark: SparkSession, root: str, counts: DataFrame, window: list[str], done: list[int], batch_id: int,
             before: int | None, latest: int, delay_ms: int, grace_ms: int) -> None:
    """Merge a batch's counts into the open windows; emit those that close or change, keep those that still can."""
    stored = next((f"{root}/open/batch_id={i}" for i in reversed(done) if path_exists(spark, f"{root}/open/batch_id={i}")), None)
    if stored:
        counts = counts.unionByName(spark.read.schema(counts.schema).parquet(stored))
    merged = counts.groupBy(*window).agg(
        F.sum("events").alias("events"), F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        F.bool_or("touched").alias("touched")).persist()
    last = F.unix_micros("window_end") - 1000
    watermark = latest - delay_ms * 1000
    due = last <= watermark
    if before is not None:
        # A window closes once; within the grace, rows accepted now emit it again.
        due = due & ((last > before - delay_ms * 1000) | F.col("touched"))
    try:
        merged.where(due).drop("touched").withColumn("emitted_in", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite").parquet(f"{root}/emitted/batch_id={batch_id}")
        merged.where(last + grace_ms * 1000 > watermark).withColumn("touched", F.lit(False)).write.mode(
            "overwrite").parquet(f"{root}/open/batch_id={batch_id}")
    finally:
        merged.unpersist()


def final_windows(spark: SparkSession, root: str, key: str = "product_id") -> DataFrame:
    """The last emission of every window from committed batches."""
    emitted = _committed(spark, root, "emitted")
    latest = emitted.groupBy(key, "window_start").agg(F.max("emitted_in").alias("emitted_in"))
    return emitted.join(latest, [key, "window_start", "emitted_in"]).drop("emitted_in")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The side output: rows that met a watermark past their window's close (plus grace)."""
    return _committed(spark, root, "late")


def _committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    paths = [f"{root}/{name}/batch_id={i}" for i in committed_batches(spark, f"{root}/_commits")]
    return spark.read.parquet(*[p for p in paths if path_exists(spark, p)])
