"""Clickstream jobs over ``page_views``: event-time windows, sessions, and streaming state.

Batch reports read the table directly. Streaming jobs read the views as a
stream of landed files in arrival order (``arrived_at``, then ``view_id``),
keep their state and read position in a checkpoint, and write through
exactly-once sinks, so a retried or restarted batch changes nothing. Re-sent
views repeat the whole row and count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.time import utc_date, utc_text
from weft.operators.aggregates import copies_once
from weft.operators.sequences import sessionize
from weft.session import scratch_path
from weft.sources.tables import read_table, schema_of
from weft.streaming.replay import end_stream, files_per_batch, land_in_order, read_landed, run_available
from weft.streaming.sinks import (append_rows, appended_rows, committed_batches, first_deliveries, latest_snapshot, path_exists,
                                 read_committed, touch, upsert_totals)
from weft.streaming.state import expiring_totals

ARRIVAL = ["arrived_at", "view_id"]
VIEW_KEYS = ["view_id", "arrived_at"]  # copies of a view share both
DEDUP_DELAY = "1 hour"  # how long after arrival a re-sent view can still show up


def views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views, one row per view_id."""
    return copies_once(read_table(spark, base_dir, "page_views"))


# ---------------------------------------------------------------- batch reports

def page_view_time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report time columns of each view: previous day, minute and month labels, epoch milliseconds."""
    v = views(spark, base_dir)
    return v.select(
        "view_id", "ts", F.date_sub(utc_date("ts"), 1).alias("prev_day"),
        utc_text("ts", "yyyy-MM-dd HH:mm").alias("minute"), utc_text("ts", "yyyyMM").alias("month"),
        F.unix_millis("ts").alias("epoch_ms"),
    )


def _pane_windows(df: DataFrame, ts: str, size_s: int, slide_s: int) -> tuple[DataFrame, int]:
    """Add ``_pane``: the start (epoch microseconds) of the row's pane.

    Panes are the common refinement of all sliding windows (width =
    gcd(size, slide)); each pane lies wholly inside ``size/slide`` windows.
    Aggregating per pane first and then per window means the per-window
    fan-out multiplies pane rows, not input rows.
    """
    from math import gcd

    pane_us = gcd(size_s, slide_s) * 1_000_000
    us = F.unix_micros(F.col(ts))
    return df.withColumn("_pane", us - F.pmod(us, F.lit(pane_us))), pane_us


def _window_starts(pane_us: int, size_s: int, slide_s: int) -> F.Column:
    """Starts (epoch microseconds) of every window ``[s, s + size)`` that contains the pane."""
    size_us, slide_us = size_s * 1_000_000, slide_s * 1_000_000
    x = F.col("_pane") + F.lit(pane_us - size_us)
    first = x + F.pmod(-x, F.lit(slide_us))
    last = F.col("_pane") - F.pmod(F.col("_pane"), F.lit(slide_us))
    return F.explode(F.sequence(first, last, F.lit(slide_us)))


def _bounds(size_s: int) -> list[F.Column]:
    return [F.timestamp_micros("_ws").alias("window_start"),
            F.timestamp_micros(F.col("_ws") + F.lit(size_s * 1_000_000)).alias("window_end")]


def sliding_counts(df: DataFrame, keys: list[str], size_s: int, slide_s: int) -> DataFrame:
    """Rows per key over sliding event-time windows ``[start, end)`` aligned to the epoch, via panes."""
    paned, pane_us = _pane_windows(df, "ts", size_s, slide_s)
    per_pane = paned.groupBy("_pane", *keys).agg(F.count(F.lit(1)).alias("_n"))
    per_window = per_pane.withColumn("_ws", _window_starts(pane_us, size_s, slide_s)).groupBy("_ws", *keys).agg(
        F.sum("_n").cast("bigint").alias("views"))
    return per_window.select(*_bounds(size_s), *keys, "views")


def sliding_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per URL over 10 s windows sliding every 2 s; no row is dropped for lateness."""
    return sliding_counts(views(spark, base_dir).select("ts", "url"), ["url"], 10, 2)


def error_rate(df: DataFrame, key: str, size_s: int, slide_s: int, threshold: float = 0.05) -> DataFrame:
    """Share of non-200 responses per key and sliding window, flagged strictly above ``threshold``."""
    paned, pane_us = _pane_windows(df, "ts", size_s, slide_s)
    per_pane = paned.groupBy("_pane", key).agg(
        F.count(F.lit(1)).alias("_v"), F.count_if(F.coalesce(F.col("status") != 200, F.lit(True))).alias("_e"))
    agg = per_pane.withColumn("_ws", _window_starts(pane_us, size_s, slide_s)).groupBy("_ws", key).agg(
        F.sum("_v").cast("bigint").alias("views"), F.sum("_e").cast("bigint").alias("errors"))
    rate = F.col("errors").cast("double") / F.col("views").cast("double")
    return agg.select(*_bounds(size_s), key, "views", "errors", rate.alias("error_rate"),
                      (rate > F.lit(threshold)).alias("flagged"))


def zip_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-200 share per zip code over 30 s windows every 2 s, flagged strictly above 5%."""
    v = views(spark, base_dir).where(F.col("zip_code").isNotNull()).select("ts", "zip_code", "status")
    return error_rate(v, "zip_code", 30, 2)


def active_users(df: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """Exact distinct users per sliding window: distinct (pane, user), then (window, user), then count."""
    paned, pane_us = _pane_windows(df, "ts", size_s, slide_s)
    per_pane = paned.select("_pane", "user_id").distinct()
    per_window = per_pane.withColumn("_ws", _window_starts(pane_us, size_s, slide_s)).select("_ws", "user_id").distinct()
    return per_window.groupBy("_ws").agg(F.count(F.lit(1)).cast("bigint").alias("active_users")).select(
        *_bounds(size_s), "active_users")


def sliding_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users over 15 s windows sliding every 2 s."""
    return active_users(views(spark, base_dir).select("ts", "user_id"), 15, 2)


def sessions(df: DataFrame, key: str, time_col: str, idle_seconds: int) -> DataFrame:
    """Gaps-and-islands sessions: a row more than ``idle_seconds`` after the key's previous row starts a new one.

    Spark merges a row into the open session when it starts at or before the
    session's end, so a gap of exactly ``idle`` seconds continues the session
    and any larger gap starts a new one.
    """
    gap = f"{idle_seconds} seconds"
    sw = F.session_window(time_col, gap)
    agg = df.groupBy(key, sw.alias("s")).agg(
        F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("views"),
    )
    return agg.select(key, "session_start", "session_end", "views")


def user_view_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user view sessions that restart after 30 idle seconds, over the whole table (skew-safe).

    ``user_view_sessions_stream`` runs the same rule as a live stream whose
    per-user state expires after 30 idle seconds.
    """
    return sessionize(views(spark, base_dir).select("user_id", "view_id", "arrived_at"), "user_id", "arrived_at",
                      "view_id", 30)


def split_views(df: DataFrame) -> DataFrame:
    """``route`` = main for status 200, side for anything else (null included)."""
    return df.withColumn("route", F.when(F.col("status") == 200, F.lit("main")).otherwise(F.lit("side")))


def split_error_views(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write successful views and all other views to separate outputs; return both routes."""
    routed = split_views(views(spark, base_dir))
    root = out_root or scratch_path(spark, "split-views")
    routed.where(F.col("route") == "main").write.mode("overwrite").parquet(f"{root}/main")
    routed.where(F.col("route") == "side").write.mode("overwrite").parquet(f"{root}/side")
    main = spark.read.parquet(f"{root}/main")
    side = spark.read.parquet(f"{root}/side")
    return main.unionByName(side).select("view_id", "status", "route")


# ---------------------------------------------------------------- streaming jobs

def user_view_sessions_stream(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Live per-user view counts that expire after 30 idle seconds, run as a stream.

    Each user's state is one open session (start, end, count); a view more
    than 30 s after the previous one closes it and restarts the count, and an
    event-time timeout frees the state of users idle for 30 s. Every emitted
    session row is upserted into a keyed snapshot by (user_id, session_start).
    """
    from weft.streaming.state import expiring_sessions

    root = scratch_path(spark, "view-sessions")
    landing = land_views(spark, base_dir, n_files, f"{root}/landing")
    live = expiring_sessions(view_stream(spark, landing), "user_id", "arrived_at", "view_id", 30)
    target = f"{root}/target"
    keys = ["user_id", "session_start"]
    q = (live.writeStream.outputMode("update")
         .foreachBatch(upsert_totals(target, f"{target}/_commits", keys, _latest_session))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_available(q)
    return _snapshot(spark, target, "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, views BIGINT").select(
        "user_id", "session_start", "session_end", "views")


def _latest_session(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
    rows = batch.select("user_id", "session_start", "session_end", "views")
    if previous is not None:
        rows = rows.unionByName(previous.select("user_id", "session_start", "session_end", "views"))
    best = rows.groupBy("user_id", "session_start").agg(F.max(F.struct("views", "session_end")).alias("_b"))
    return best.select("user_id", "session_start", "_b.session_end", "_b.views")


def live_view_sessions(spark: SparkSession, landing: str, target: str, checkpoint: str, idle_seconds: int = 30) -> DataFrame:
    """Add the landed views to the live sessions; returns the sessions that have ended so far.

    Views come in order of arrival, and a view that is sent again repeats its time, so a second of watermark
    is enough to count it once and to free users as soon as they are idle for ``idle_seconds``.
    """
    arrived = read_landed(spark, landing, schema_of("page_views")).select(*VIEW_KEYS, "user_id")
    once = arrived.withWatermark("arrived_at", "1 second").dropDuplicates(VIEW_KEYS).withColumn("views", F.lit(1))
    append_rows(expiring_totals(once, "user_id", "arrived_at", "views", idle_seconds), target, checkpoint)
    ended = appended_rows(spark, target, "user_id BIGINT, run_start TIMESTAMP, run_end TIMESTAMP, total BIGINT")
    return ended.toDF("user_id", "session_start", "session_end", "views")


def user_view_sessions_live(spark: SparkSession, base_dir: str, n_files: int = 3) -> DataFrame:
    """Per-user view sessions kept by a live stream that frees the state of users idle for 30 seconds."""
    table = read_table(spark, base_dir, "page_views")
    last = table.agg(F.max("arrived_at")).first()[0]
    root = scratch_path(spark, "live-sessions")
    landing = land_views(spark, base_dir, n_files, f"{root}/landing")
    if last is not None:
        end = F.timestamp_micros(F.unix_micros(F.lit(last)) + 86_400_000_000)
        columns = sorted(table.schema, key=lambda f: f.name != "arrived_at")
        end_stream(spark.range(1).select(*[(end if f.name == "arrived_at" else F.lit(None).cast(f.dataType)).alias(f.name) for f in columns]), landing)
    return live_view_sessions(spark, landing, f"{root}/sessions", f"{root}/checkpoint")


LIVE_COUNTS = "view_id BIGINT, user_id BIGINT, arrived_at TIMESTAMP, live_count BIGINT"


def live_count_sink(root: str, idle_seconds: int = 30) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function giving every view its user's count, which restarts after ``idle_seconds`` without views.

    Between batches only the users seen in the last ``idle_seconds`` are kept, each with one count. Views come in
    order of arrival. Counts and state are written under the batch id and committed by one marker, so a
    batch that is tried again gives the same.
    """
    commits = f"{root}/_commits"
    per_user = Window.partitionBy("user_id").orderBy("arrived_at", F.col("view_id").asc_nulls_first())

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, f"{commits}/{batch_id}"):
            return
        rows = batch.select("view_id", "user_id", "arrived_at", F.lit(1).cast("bigint").alias("live_count"))
        done = [i for i in committed_batches(spark, commits) if i < batch_id]
        if done:
            # An earlier count stands before the user's new views like a view that counts as many.
            rows = rows.unionByName(spark.read.schema(LIVE_COUNTS).parquet(f"{root}/users/batch_id={done[-1]}"))
        idle = F.unix_micros("arrived_at") - F.unix_micros(F.lag("arrived_at").over(per_user)) > idle_seconds * 1_000_000
        runs = rows.withColumn("fresh", F.coalesce(idle, F.lit(False)).cast("int")).withColumn("run", F.sum("fresh").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
        upto = Window.partitionBy("user_id", "run").orderBy("arrived_at", F.col("view_id").asc_nulls_first())
        counted = runs.withColumn("live_count", F.sum("live_count").over(upto.rowsBetween(Window.unboundedPreceding, 0))).drop("run", "fresh").persist()
        try:
            counted.where("view_id is not null").write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")
            latest = counted.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
            last = counted.where(F.unix_micros("arrived_at") >= latest - idle_seconds * 1_000_000).groupBy("user_id").agg(
                F.max(F.struct("arrived_at", "live_count")).alias("last"))
            last.select(F.lit(None).cast("bigint").alias("view_id"), "user_id", "last.arrived_at", "last.live_count").write.mode(
                "overwrite").parquet(f"{root}/users/batch_id={batch_id}")
        finally:
            counted.unpersist()
        touch(spark, f"{commits}/{batch_id}")

    return write


def live_view_counts(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Count the landed views per user as they arrive, each view once; returns all counts so far."""
    arrived = read_landed(spark, landing, schema_of("page_views"), files_per_trigger).select(*VIEW_KEYS, "user_id")
    once = arrived.withWatermark("arrived_at", "1 second").dropDuplicates(VIEW_KEYS)
    run_available(once.writeStream.foreachBatch(live_count_sink(root)).option("checkpointLocation", f"{root}/checkpoint")
                  .trigger(availableNow=True).start())
    return read_committed(spark, f"{root}/counts", f"{root}/_commits", LIVE_COUNTS)


def stream_expiring_counts(spark: SparkSession, base_dir: str, n_files: int = 3) -> DataFrame:
    """Live view count per user, given with every view, that expires after thirty idle seconds."""
    root = scratch_path(spark, "live-counts")
    landing = land_views(spark, base_dir, n_files, f"{root}/landing")
    return live_view_counts(spark, landing, root, files_per_batch(spark, landing, n_files))


def land_views(spark: SparkSession, base_dir: str, n_files: int, root: str) -> str:
    """Land the page views as a replayable stream (arrival order) under ``root``."""
    return land_in_order(read_table(spark, base_dir, "page_views"), ARRIVAL, n_files, root)


def view_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The landed views as a stream without repeats, for jobs whose state expires with the arrival watermark.

    Views that arrive behind the watermark are dropped, since the sessions they belong to are gone.
    """
    s = read_landed(spark, landing, schema_of("page_views"))
    return s.withWatermark("arrived_at", DEDUP_DELAY).dropDuplicates(VIEW_KEYS)


def _add_views(key: str) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
    """Snapshot merge that adds the batch's views per ``key`` to the totals so far."""

    def merge(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
        counts = batch.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("views"))
        if previous is None:
            return counts
        return counts.unionByName(previous).groupBy(key).agg(F.sum("views").alias("views"))

    return merge


def running_counts(spark: SparkSession, landing: str, key: str, target: str, checkpoint: str) -> None:
    """Cumulative distinct views per key since the stream started, upserted as absolute totals.

    Re-sent views count once; a view that arrives for the first time counts however late it is.
    """
    totals = upsert_totals(target, f"{target}/_commits", [key], _add_views(key))
    q = (read_landed(spark, landing, schema_of("page_views")).writeStream
         .foreachBatch(first_deliveries(totals, VIEW_KEYS, "arrived_at", f"{target}/_seen"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)


def _snapshot(spark: SparkSession, target: str, schema: str) -> DataFrame:
    snap = latest_snapshot(spark, target, f"{target}/_commits")
    return snap if snap is not None else spark.createDataFrame([], schema)


def running_url_counts(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Replay views as a stream and keep cumulative distinct views per URL; returns the final snapshot."""
    root = scratch_path(spark, "url-counts")
    landing = land_views(spark, base_dir, n_files, f"{root}/landing")
    running_counts(spark, landing, "url", f"{root}/target", f"{root}/checkpoint")
    return _snapshot(spark, f"{root}/target", "url STRING, views BIGINT").select("url", "views")


def status_count_upsert(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Replay views as a stream and upsert absolute views per status after every batch."""
    root = scratch_path(spark, "status-counts")
    landing = land_views(spark, base_dir, n_files, f"{root}/landing")
    running_counts(spark, landing, "status", f"{root}/target", f"{root}/checkpoint")
    return _snapshot(spark, f"{root}/target", "status INT, views BIGINT").select("status", "views")


def _latest_merge(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
    cand = batch.groupBy("user_id").agg(F.max(F.struct("ts", "view_id", "url")).alias("_b"))
    if previous is not None:
        cand = cand.unionByName(previous.select("user_id", F.struct("ts", "view_id", "url").alias("_b")))
        cand = cand.groupBy("user_id").agg(F.max("_b").alias("_b"))
    return cand.select("user_id", "_b.url", "_b.ts", "_b.view_id")


def latest_page_per_user(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Keyed snapshot of each user's newest view (greatest ts, then view_id); late rows never win."""
    root = scratch_path(spark, "latest-page")
    landing = land_views(spark, base_dir, n_files, f"{root}/landing")
    s = read_landed(spark, landing, schema_of("page_views"))
    target = f"{root}/target"
    q = (s.writeStream.foreachBatch(upsert_totals(target, f"{target}/_commits", ["user_id"], _latest_merge))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_available(q)
    return _snapshot(spark, target, "user_id BIGINT, url STRING, ts TIMESTAMP, view_id BIGINT").select(
        "user_id", "url", "ts", "view_id")


def per_batch(spark: SparkSession, landing: str, fn: Callable[[DataFrame], DataFrame], target: str,
              checkpoint: str) -> DataFrame:
    """Run ``fn`` on every micro-batch (nothing carried over) and keep each result under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fn(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{target}/batch_id={batch_id}")

    q = (read_landed(spark, landing, schema_of("page_views")).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)
    return spark.read.option("basePath", target).parquet(target)


def _per_batch_job(spark: SparkSession, base_dir: str, name: str, fn, n_files: int) -> DataFrame:
    root = scratch_path(spark, name)
    landing = land_views(spark, base_dir, n_files, f"{root}/landing")
    return per_batch(spark, landing, fn, f"{root}/target", f"{root}/checkpoint")


def page_view_batch_counts(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Views per URL within each micro-batch."""
    out = _per_batch_job(spark, base_dir, "batch-url-counts",
                         lambda b: b.groupBy("url").agg(F.count(F.lit(1)).cast("bigint").alias("views")), n_files)
    return out.select("batch_id", "url", "views")


def batch_view_totals(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Number of views received in each micro-batch."""
    out = _per_batch_job(spark, base_dir, "batch-totals",
                         lambda b: b.agg(F.count(F.lit(1)).cast("bigint").alias("views")), n_files)
    return out.select("batch_id", "views")


def _top_urls(batch: DataFrame, k: int = 3) -> DataFrame:
    counts = batch.groupBy("url").agg(F.count(F.lit(1)).cast("bigint").alias("views"))
    order = [F.col("views").desc(), F.col("url").asc()]
    return counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def batch_top_urls(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Top three URLs by views within each micro-batch."""
    return _per_batch_job(spark, base_dir, "batch-top-urls", _top_urls, n_files).select(
        "batch_id", "rank", "url", "views")


DEFAULT_BATCH_SQL = "SELECT status, count(*) AS views FROM page_views_batch GROUP BY status"


def batch_sql(query: str, view: str = "page_views_batch") -> Callable[[DataFrame], DataFrame]:
    """A per-batch function running ``query`` over the batch registered as the temporary view ``view``."""

    def run(batch: DataFrame) -> DataFrame:
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(query)

    return run


def batch_sql_over_views(spark: SparkSession, base_dir: str, query: str = DEFAULT_BATCH_SQL,
                         n_files: int = 4) -> DataFrame:
    """Run a caller's SQL over each micro-batch registered as the view ``page_views_batch``."""
    return _per_batch_job(spark, base_dir, "batch-sql", batch_sql(query), n_files)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_V = "WITH v AS (SELECT DISTINCT * FROM page_views)"


def _sliding(size_s: int, slide_s: int) -> str:
    k = size_s // slide_s
    return f"""
w AS (SELECT v.*, to_timestamp((epoch_us(ts) // {slide_s * 1000000} - i) * {slide_s}) AS window_start
      FROM v, range({k}) r(i))
"""


PAGE_VIEW_TIME_COLUMNS_SQL = _V + """
SELECT view_id, ts, (CAST(ts AT TIME ZONE 'UTC' AS DATE) - INTERVAL 1 DAY)::DATE AS prev_day,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute, strftime(ts AT TIME ZONE 'UTC', '%Y%m') AS month,
       (epoch_us(ts) // 1000)::BIGINT AS epoch_ms
FROM v
"""

SLIDING_URL_COUNTS_SQL = _V + "," + _sliding(10, 2) + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, url, count(*)::BIGINT AS views
FROM w GROUP BY ALL
"""

ZIP_ERROR_RATE_SQL = _V.replace("page_views)", "page_views WHERE zip_code IS NOT NULL)") + "," + _sliding(30, 2) + """
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, zip_code, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS errors,
       (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) AS error_rate,
       (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) > 0.05 AS flagged
FROM w GROUP BY window_start, zip_code
"""

SLIDING_ACTIVE_USERS_SQL = _V + "," + _sliding(15, 2).replace("range(7)", "range(8)") + """
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, count(DISTINCT user_id)::BIGINT AS active_users
FROM w WHERE ts < window_start + INTERVAL 15 SECOND GROUP BY ALL
"""

USER_VIEW_SESSIONS_SQL = _V + """,
g AS (SELECT user_id, arrived_at,
        CASE WHEN arrived_at - lag(arrived_at) OVER (PARTITION BY user_id ORDER BY arrived_at, view_id) > INTERVAL 30 SECOND
             THEN 1 ELSE 0 END AS brk,
        view_id FROM v),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY arrived_at, view_id) AS sid FROM g)
SELECT user_id, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*)::BIGINT AS views
FROM s GROUP BY user_id, sid
"""

SPLIT_ERROR_VIEWS_SQL = _V + """
SELECT view_id, status, CASE WHEN status = 200 THEN 'main' ELSE 'side' END AS route FROM v
"""

RUNNING_URL_COUNTS_SQL = "SELECT url, count(DISTINCT view_id)::BIGINT AS views FROM page_views GROUP BY url"

STATUS_COUNT_UPSERT_SQL = "SELECT status, count(DISTINCT view_id)::BIGINT AS views FROM page_views GROUP BY status"

LATEST_PAGE_PER_USER_SQL = _V + """
SELECT user_id, arg_max(url, (ts, view_id)) AS url, max(ts) AS ts, arg_max(view_id, (ts, view_id)) AS view_id
FROM v GROUP BY user_id
"""

STREAM_EXPIRING_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT view_id, user_id, arrived_at FROM page_views),
g AS (SELECT *, CASE WHEN arrived_at - lag(arrived_at) OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS fresh FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at, view_id)),
r AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY arrived_at, view_id) AS run FROM g)
SELECT view_id, user_id, arrived_at, row_number() OVER (PARTITION BY user_id, run ORDER BY arrived_at, view_id) AS live_count FROM r
"""
