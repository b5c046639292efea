"""Order-stream jobs over ``order_events`` and ``goods``: joins, windows, late data, state, sinks.

``order_events`` rows arrive in ``seq`` order; a re-sent row repeats the whole
row under the same ``seq``, so every job keeps one row per ``seq`` first.
Event-time jobs follow the per-record watermark of a record stream: the
watermark a row meets is the largest event time of all rows that arrived before
it, minus the allowed delay. That running maximum is computed in parallel by
``prefix_max_before`` instead of replaying rows one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.time import utc_date, utc_text
from weft.operators.aggregates import copies_once
from weft.operators.joins import asof_join, broadcast_if_small, latest_per_key, lookup_join, outer_join
from weft.operators.pairs import bought_together, co_purchase, dense_adjacency, sparse_adjacency
from weft.operators.sequences import prefix_max_before, rank_within_key, running_total
from weft.session import scratch_path
from weft.sinks.files import write_partitioned
from weft.sources.tables import read_table, schema_of
from weft.streaming.replay import enough_files, files_per_batch, land_in_order, read_landed, run_available
from weft.streaming.lateness import final_windows, late_rows, windows_sink
from weft.streaming.sinks import append_rows, appended_rows, first_deliveries, insert_new_rows, read_committed
from weft.streaming.windows import event_time_window_counts as closed_window_counts

ORDER_COLUMNS = ["seq", "order_id", "user_id", "product_id", "amount", "price", "event_time", "arrived_at"]


def order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows, one per seq."""
    return copies_once(read_table(spark, base_dir, "order_events"))


def latest_goods(spark: SparkSession, base_dir: str) -> DataFrame:
    """One goods row per product: the latest updated_at, ties to the smallest product_name."""
    g = read_table(spark, base_dir, "goods")
    return latest_per_key(g, ["product_id"], [F.col("updated_at").desc(), F.col("product_name").asc()])


# ---------------------------------------------------------------- batch jobs

def top_price_per_order(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Highest non-null item price per order, written as delimited text and returned from it."""
    items = order_items(spark, base_dir)
    best = items.groupBy("order_id").agg(F.max("price").alias("price"))
    path = out_path or scratch_path(spark, "top-price")
    best.write.mode("overwrite").option("sep", "\t").csv(path)
    return spark.read.schema("order_id BIGINT, price DOUBLE").option("sep", "\t").csv(path)


def order_goods_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item with its product's attributes; exactly one row per item, misses kept."""
    items = order_items(spark, base_dir).select("seq", "order_id", "product_id", "amount", "price")
    dim = read_table(spark, base_dir, "goods").select("product_id", "product_name", "type", "manufacturer", "updated_at")
    joined = lookup_join(items, dim, "product_id", [F.col("updated_at").desc(), F.col("product_name").asc()])
    return joined.select("seq", "order_id", "product_id", "amount", "price", "product_name", "type", "manufacturer")


def order_goods_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items joined to every goods row of their product (duplicate product rows multiply)."""
    items = order_items(spark, base_dir).select("seq", "product_id", "amount")
    g = read_table(spark, base_dir, "goods").select(
        "product_id", "updated_at", "product_name", F.col("price").alias("price_text")
    )
    joined = items.join(broadcast_if_small(g), "product_id", "inner")
    return joined.select("seq", "product_id", "updated_at", "amount", "product_name", "price_text")


def order_goods_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of items and products; unmatched rows of both sides kept."""
    items = order_items(spark, base_dir).select("seq", "order_id", "product_id", "amount")
    products = latest_goods(spark, base_dir).select("product_id", "product_name", "type")
    return outer_join(items, products, "product_id").select("seq", "order_id", "product_id", "amount", "product_name", "type")


def union_filtered_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union of items with amount above 2 and items with amount below 2."""
    items = order_items(spark, base_dir).select("seq", "user_id", "product_id", "amount")
    return items.where(F.col("amount") > 2).unionByName(items.where(F.col("amount") < 2))


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (user_id, product_id) pairs with a product."""
    return (read_table(spark, base_dir, "order_events").where(F.col("product_id").isNotNull())
            .select("user_id", "product_id").distinct())


def co_purchase_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two different users who bought the same product, in both directions."""
    return co_purchase(purchases(spark, base_dir), "user_id", "product_id")


def sparse_user_adjacency(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Sparse co-purchase matrix rows ``(i, user_id, neighbors)``, also written as text lines."""
    rows = sparse_adjacency(purchases(spark, base_dir), "user_id", "product_id")
    path = out_path or scratch_path(spark, "sparse-adjacency")
    rows.select(F.concat_ws(" ", F.col("i").cast("string"), F.array_join(F.col("neighbors").cast("array<string>"), ","))
                ).write.mode("overwrite").text(path)
    return rows


def dense_user_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0/1 co-purchase rows per buyer, zero diagonal, zero rows for isolated buyers.

    A buyer's row comes in parts of 20,000 entries; ``first_column`` says where a part starts.
    """
    return dense_adjacency(purchases(spark, base_dir), "user_id", "product_id")


def order_last_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the last page that its buyer viewed before it, to credit pages with sales.

    An order is placed when its first item is. Views count by the time they happened, however late they arrived.
    """
    placed = read_table(spark, base_dir, "order_events").groupBy("order_id", "user_id").agg(F.min("event_time").alias("ordered_at"))
    views = read_table(spark, base_dir, "page_views").select("user_id", "view_id", "url", F.col("ts").alias("viewed_at"))
    return asof_join(placed, views, "user_id", "ordered_at", "viewed_at", "view_id", ["view_id", "url", "viewed_at"])


def goods_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs that are ordered together, with how much more often than by chance, for cross-selling."""
    found = bought_together(read_table(spark, base_dir, "order_events"), "product_id", "order_id")
    return found.toDF("product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")


def tumbling_amount_sum(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Items and summed amount per product and tumbling event-time window; nothing dropped."""
    items = order_items(spark, base_dir).where(F.col("product_id").isNotNull())
    w = F.window("event_time", size)
    agg = items.groupBy(w.alias("w"), "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("amount").cast("bigint")).alias("amount")
    )
    return agg.select("product_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "items", "amount")


def count_window_average(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Mean amount of each complete run of ``n`` consecutive rows per product (arrival order)."""
    items = order_items(spark, base_dir).where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
    ranked = rank_within_key(items.select("product_id", "seq", "amount"), ["product_id"], "seq", "_rn")
    runs = ranked.withColumn("run", (F.floor((F.col("_rn") - 1) / n) + 1).cast("bigint"))
    agg = runs.groupBy("product_id", "run").agg(
        F.count(F.lit(1)).alias("_k"), F.avg("amount").alias("avg_amount"), F.max("seq").alias("last_seq")
    )
    return agg.where(F.col("_k") == n).select("product_id", "run", "avg_amount", "last_seq")


def rolling_amount_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the running total of amount after each row in arrival order."""
    items = order_items(spark, base_dir).select("seq", "user_id", "amount")
    return running_total(items, ["user_id"], "seq", "amount", "running_amount").select(
        "seq", "user_id", "amount", "running_amount"
    )


# ---------------------------------------------------------------- event time and late data

def _window_start(ts: F.Column, size_ms: int) -> F.Column:
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


#: Rows whose running maximum one task finds, about.
WATERMARK_ROWS = 100_000


def with_record_watermark(items: DataFrame, delay_ms: int, earlier_max=None, seq_stats=None) -> DataFrame:
    """Add ``watermark``: largest event_time of earlier-arriving rows minus the delay.

    ``earlier_max`` is the largest event time of rows that arrived before
    ``items`` (a column, carried between micro-batches), or None at the start;
    ``seq_stats`` are ``(min, max, rows)`` of ``seq`` when already known.
    """
    buckets = seq_stats[2] // WATERMARK_ROWS + 1 if seq_stats else None
    prev = prefix_max_before(items, "seq", "event_time", "_prev_max", buckets, seq_stats)
    if earlier_max is not None:
        prev = prev.withColumn("_prev_max", F.greatest("_prev_max", earlier_max))
    return prev.withColumn(
        "watermark", F.timestamp_micros(F.unix_micros("_prev_max") - F.lit(delay_ms * 1000))
    ).drop("_prev_max")


def classify_lateness(items: DataFrame, size_ms: int, delay_ms: int, grace_ms: int = 0,
                      earlier_max=None, seq_stats=None) -> DataFrame:
    """Add window bounds, the watermark met and ``late``: the window closed (plus grace) before arrival."""
    w = with_record_watermark(items, delay_ms, earlier_max, seq_stats)
    start = _window_start(F.col("event_time"), size_ms)
    w = w.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_millis(F.unix_millis(start) + F.lit(size_ms))
    )
    last_ms = F.unix_millis("window_end") - 1 + grace_ms
    late = F.col("watermark").isNotNull() & (last_ms <= F.unix_millis("watermark"))
    return w.withColumn("late", F.coalesce(late, F.lit(False)))


def _final_watermark(items: DataFrame, delay_ms: int):
    """The last watermark in milliseconds (largest event time minus the delay), read as one scalar."""
    return items.agg((F.unix_millis(F.max("event_time")) - F.lit(delay_ms)).alias("_final_ms")).first()[0]


def late_order_rows_batch(spark: SparkSession, base_dir: str, size_ms: int = 3000, delay_ms: int = 10000) -> DataFrame:
    """Side output: rows whose 3 s window had closed when they arrived (whole table at once)."""
    items = order_items(spark, base_dir).select("seq", "product_id", "event_time")
    c = classify_lateness(items, size_ms, delay_ms)
    return c.where("late").select("seq", "product_id", "event_time", "window_start", "watermark")


def _closed_window_counts(accepted: DataFrame, final: DataFrame, extra=()) -> DataFrame:
    agg = accepted.groupBy("product_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), *extra
    )
    if final is None:
        return agg.limit(0)
    return agg.where(F.unix_millis("window_end") - 1 <= F.lit(final))


def event_time_window_counts_batch(spark: SparkSession, base_dir: str, size_ms: int = 10000,
                                   delay_ms: int = 10000) -> DataFrame:
    """Per product and closed 10 s window: accepted rows, first and last event time (whole table at once)."""
    items = order_items(spark, base_dir).where(F.col("product_id").isNotNull()).select(
        "seq", "product_id", "event_time")
    c = classify_lateness(items, size_ms, delay_ms)
    out = _closed_window_counts(
        c.where(~F.col("late")), _final_watermark(items, delay_ms),
        extra=(F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")),
    )
    return out.select("product_id", "window_start", "window_end", "events", "first_event", "last_event")


def allowed_lateness_counts_batch(spark: SparkSession, base_dir: str, size_ms: int = 3000, delay_ms: int = 10000,
                                  grace_ms: int = 2000) -> DataFrame:
    """Final per-product counts of 3 s windows accepting rows up to 2 s past their close (whole table)."""
    items = order_items(spark, base_dir).select("seq", "product_id", "event_time")
    c = classify_lateness(items, size_ms, delay_ms, grace_ms)
    accepted = c.where(~F.col("late") & F.col("product_id").isNotNull())
    out = _closed_window_counts(accepted, _final_watermark(items, delay_ms))
    return out.select("product_id", "window_start", "window_end", "events")


def run_window_stream(spark: SparkSession, base_dir: str, name: str, size_ms: int, delay_ms: int, grace_ms: int,
                      drop_unkeyed: bool, n_files: int = 4) -> str:
    """Replay order rows in arrival order through the per-record-watermark window sink; returns its root."""
    root = scratch_path(spark, name)
    arrived = read_table(spark, base_dir, "order_events")
    landing = land_in_order(arrived, "seq", enough_files(arrived.count(), n_files), f"{root}/landing")
    stream = read_landed(spark, landing, schema_of("order_events"), files_per_batch(spark, landing, n_files))
    if drop_unkeyed:
        stream = stream.where(F.col("product_id").isNotNull())
    # Re-sent rows repeat the whole row, arrival time included. Lateness is judged by the sink alone.
    write = first_deliveries(windows_sink(f"{root}/out", size_ms, delay_ms, grace_ms), ["seq", "arrived_at"],
                             "arrived_at", f"{root}/seen")
    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_available(q)
    return f"{root}/out"


def event_time_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and 10 s window, emitted once when the per-record watermark closes it (streamed)."""
    out = run_window_stream(spark, base_dir, "window-counts", 10000, 10000, 0, drop_unkeyed=True)
    return final_windows(spark, out).select(
        "product_id", "window_start", "window_end", "events", "first_event", "last_event")


def late_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of rows arriving after their 3 s window closed (streamed)."""
    out = run_window_stream(spark, base_dir, "late-rows", 3000, 10000, 0, drop_unkeyed=False)
    return late_rows(spark, out).select("seq", "product_id", "event_time", "window_start", "watermark")


def allowed_lateness_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-product 3 s window counts with a 2 s grace; updated windows are re-emitted (streamed)."""
    out = run_window_stream(spark, base_dir, "grace-counts", 3000, 10000, 2000, drop_unkeyed=False)
    return final_windows(spark, out).select("product_id", "window_start", "window_end", "events")


def window_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """Default per-window code: row count, first and last event time and median amount.

    It receives whole windows (possibly several in one frame) and summarises
    each ``(product_id, window_start)`` group with vectorised pandas.
    """
    g = pdf.groupby(["product_id", "window_start"], sort=False)
    out = g.agg(
        window_end=("window_end", "first"), events=("event_time", "size"), first_event=("event_time", "min"),
        last_event=("event_time", "max"), median_amount=("amount", "median"),
    ).reset_index()
    return out


WINDOW_SUMMARY_SCHEMA = (
    "product_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, events BIGINT, "
    "first_event TIMESTAMP, last_event TIMESTAMP, median_amount DOUBLE"
)


def live_window_counts(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Ten-second counts per product over the landed order rows; returns the windows closed so far.

    Spark's watermark follows the largest event time by ten seconds and moves between batches only. A window is
    appended once, when the watermark passes its end, and its state is freed.
    """
    rows = read_landed(spark, landing, schema_of("order_events")).where("product_id is not null")
    counts = closed_window_counts(rows, ["product_id"], "event_time", "10 seconds", "10 seconds")
    append_rows(counts, target, checkpoint)
    return appended_rows(spark, target, counts.schema)


def event_time_window_stream(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Ten-second counts per product from a live stream of order rows, each window emitted once when it closes."""
    root = scratch_path(spark, "window-stream")
    land_in_order(order_items(spark, base_dir), "seq", n_files, f"{root}/landing")
    return live_window_counts(spark, f"{root}/landing", f"{root}/windows", f"{root}/checkpoint")


def apply_per_window(items: DataFrame, size_ms: int, delay_ms: int,
                     fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, whole_groups: bool = False) -> DataFrame:
    """Run ``fn`` over all accepted rows of each closed (product, window) group.

    Groups are bounded by the window length, so each call sees one window's rows.
    Built-in aggregates should be preferred where they suffice; this is for
    logic they cannot express.
    """
    c = classify_lateness(items, size_ms, delay_ms).where(~F.col("late"))
    final = _final_watermark(items, delay_ms)
    closed = c.where(F.unix_millis("window_end") - 1 <= F.lit(final if final is not None else -(2**62)))
    return apply_per_group(closed, ["product_id", "window_start"], fn, schema, whole_groups=whole_groups)


def apply_per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                    buckets: int | None = None, whole_groups: bool = False) -> DataFrame:
    """Call ``fn`` once per group of ``keys``, shipping many small groups per Arrow batch.

    With ``whole_groups`` the function is instead called once per bucket with
    a frame of complete groups, for code that is vectorised over groups.

    Groups are hashed into ``buckets`` (the shuffle partition count by default);
    each bucket reaches Python once and is split into its groups there, which
    avoids a Python round trip per tiny group. Every group stays whole.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out_cols = [f.split()[0] for f in schema.split(",")]

    def run_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns=["_bucket"])
        if whole_groups:
            return fn(pdf)[out_cols]
        parts = [fn(g) for _, g in pdf.groupby(keys, sort=False)]
        if not parts:
            return pd.DataFrame({c: [] for c in out_cols})
        return pd.concat(parts, ignore_index=True)[out_cols]

    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(n)))
    return bucketed.groupBy("_bucket").applyInPandas(run_bucket, schema)


def apply_per_window_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default per-window summary over every closed (product, 10 s) window of order rows."""
    items = order_items(spark, base_dir).where(F.col("product_id").isNotNull()).select(
        "seq", "product_id", "event_time", "amount")
    return apply_per_window(items, 10000, 10000, window_summary, WINDOW_SUMMARY_SCHEMA, whole_groups=True)


# ---------------------------------------------------------------- publishing, ingest, sinks

def order_messages(rows: DataFrame) -> DataFrame:
    """Keyed JSON messages, one per order row; null fields are written as JSON null."""
    body = F.struct(
        "seq", "order_id", "user_id", "product_id", "amount", "price",
        utc_text("event_time", "iso").alias("event_time"),
    )
    return rows.select(
        "seq", F.col("user_id").cast("string").alias("msg_key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def publish_orders(spark: SparkSession, landing: str, topic: str, checkpoint: str) -> DataFrame:
    """Append a message for every landed order row to the topic's files; returns what a consumer reads.

    A row that is delivered again is published again, so consumers drop repeats by ``seq``.
    """
    messages = order_messages(read_landed(spark, landing, schema_of("order_events")))
    append_rows(messages, topic, checkpoint)
    return copies_once(appended_rows(spark, topic, messages.schema))


def orders_to_topic_json(spark: SparkSession, base_dir: str, n_files: int = 2) -> DataFrame:
    """Publish the order stream to a topic as keyed JSON messages and read them back as a consumer."""
    root = scratch_path(spark, "order-topic")
    land_in_order(read_table(spark, base_dir, "order_events"), "seq", n_files, f"{root}/landing")
    return publish_orders(spark, f"{root}/landing", f"{root}/topic", f"{root}/checkpoint")


#: Times in the archive keep their microseconds.
ARCHIVE_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_orders(rows: DataFrame, path: str) -> None:
    """Write order rows as JSON lines, one folder per UTC day of ``event_time``."""
    write_partitioned(rows.withColumn("order_day", utc_date("event_time")), path, ["order_day"], "json", **ARCHIVE_FORMAT)


def restore_orders(spark: SparkSession, path: str) -> DataFrame:
    """The archived rows with the types they had; a column that is null all day is there too."""
    return spark.read.schema(schema_of("order_events") + ", order_day DATE").options(**ARCHIVE_FORMAT).json(path)


def order_archive_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the order rows by day and restore them from the archive alone."""
    path = scratch_path(spark, "order-archive")
    archive_orders(order_items(spark, base_dir), path)
    return restore_orders(spark, path)


def connect_activity(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Merge page views and order items, different in type, into one activity shape (batch or stream)."""
    v = views.select(F.lit("view").alias("kind"), F.col("view_id").alias("source_id"), "user_id",
                     F.col("ts").alias("at"), F.col("url").alias("ref"), F.lit(None).cast("int").alias("amount"))
    o = orders.select(F.lit("order").alias("kind"), F.col("seq").alias("source_id"), "user_id",
                      F.col("event_time").alias("at"), F.col("product_id").alias("ref"), "amount")
    return v.unionByName(o)


def connect_activity_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and order items merged into one user-activity table."""
    views = copies_once(read_table(spark, base_dir, "page_views"))
    return connect_activity(views, order_items(spark, base_dir))


def _read_cursor(spark: SparkSession, cursor_dir: str, source: str, start_from: int) -> int:
    from weft.streaming.sinks import path_exists

    path = f"{cursor_dir}/source={source}"
    if not path_exists(spark, path):
        return start_from
    row = spark.read.parquet(path).agg(F.max("cursor")).first()
    return start_from if row[0] is None else int(row[0])


def ingest_incremental(spark: SparkSession, source: DataFrame, source_name: str, id_col: str,
                       target: str, cursor_dir: str, start_from: int = -1) -> DataFrame:
    """Load rows with ``cursor < id <= max(id at start)`` into ``target``, then advance the cursor.

    The upper bound is fixed when the run starts, so rows landing meanwhile wait
    for the next run. Each id is loaded once. A wave's folder is named by the
    cursor it starts from, and the new cursor is added only after the rows are
    written: a run that fails in between is retried from the old cursor and
    replaces its own rows. Returns the rows this run loaded.
    """
    cursor = _read_cursor(spark, cursor_dir, source_name, start_from)
    upper = source.where(F.col(id_col) > cursor).agg(F.max(id_col)).first()[0]
    if upper is None:
        return spark.createDataFrame([], source.schema)
    wave = source.where((F.col(id_col) > cursor) & (F.col(id_col) <= upper)).dropDuplicates([id_col])
    wave_path = f"{target}/wave={cursor}"
    wave.write.mode("overwrite").parquet(wave_path)
    spark.createDataFrame([(source_name, int(upper))], "source STRING, cursor BIGINT").write.mode(
        "append").parquet(f"{cursor_dir}/source={source_name}")
    return spark.read.parquet(wave_path)


def poll_incremental(spark: SparkSession, read_source: Callable[[], DataFrame], source_name: str, id_col: str,
                     target: str, cursor_dir: str, interval_s: float = 10.0, runs: int | None = None) -> None:
    """Run ``ingest_incremental`` on a fixed interval (forever when ``runs`` is None)."""
    import time

    done = 0
    while runs is None or done < runs:
        ingest_incremental(spark, read_source(), source_name, id_col, target, cursor_dir)
        done += 1
        if runs is None or done < runs:
            time.sleep(interval_s)


def incremental_order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ingest run of order rows from cursor -1 into a fresh target."""
    root = scratch_path(spark, "order-ingest")
    source = read_table(spark, base_dir, "order_events")
    return ingest_incremental(spark, source, "order_events", "seq", f"{root}/target", f"{root}/cursors").select(
        *ORDER_COLUMNS)


def stream_orders_exactly_once(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Append the landed order stream to ``target`` with one committed folder per batch id."""
    stream = read_landed(spark, landing, schema_of("order_events"))
    q = (stream.writeStream.foreachBatch(insert_new_rows(target, f"{target}/_commits", ["seq"]))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)


def order_sink_exactly_once(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    """Replay order rows as a stream into an exactly-once target and return the target."""
    root = scratch_path(spark, "order-sink")
    landing = land_in_order(read_table(spark, base_dir, "order_events"), "seq", n_files, f"{root}/landing")
    stream_orders_exactly_once(spark, landing, f"{root}/target", f"{root}/checkpoint")
    return read_committed(spark, f"{root}/target", f"{root}/target/_commits", schema_of("order_events")).select(
        *ORDER_COLUMNS)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_ITEMS = "WITH o AS (SELECT DISTINCT * FROM order_events)"
_LATEST_GOODS = """
lg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, product_name) AS rn
                      FROM goods) WHERE rn = 1)
"""

TOP_PRICE_PER_ORDER_SQL = _ITEMS + " SELECT order_id, max(price) AS price FROM o GROUP BY order_id"

ORDER_GOODS_LOOKUP_SQL = _ITEMS + "," + _LATEST_GOODS + """
SELECT o.seq, o.order_id, o.product_id, o.amount, o.price, lg.product_name, lg.type, lg.manufacturer
FROM o LEFT JOIN lg ON o.product_id = lg.product_id
"""

ORDER_GOODS_INNER_JOIN_SQL = _ITEMS + """
SELECT o.seq, o.product_id, g.updated_at, o.amount, g.product_name, g.price AS price_text
FROM o JOIN goods g ON o.product_id = g.product_id
"""

ORDER_GOODS_FULL_JOIN_SQL = _ITEMS + "," + _LATEST_GOODS + """
SELECT o.seq, o.order_id, coalesce(o.product_id, lg.product_id) AS product_id, o.amount, lg.product_name, lg.type
FROM o FULL OUTER JOIN lg ON o.product_id = lg.product_id
"""

UNION_FILTERED_ORDERS_SQL = _ITEMS + """
SELECT seq, user_id, product_id, amount FROM o WHERE amount > 2
UNION ALL SELECT seq, user_id, product_id, amount FROM o WHERE amount < 2
"""

CO_PURCHASE_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM order_events WHERE product_id IS NOT NULL)
SELECT a.user_id AS user_a, b.user_id AS user_b, a.product_id FROM p a JOIN p b
ON a.product_id = b.product_id AND a.user_id <> b.user_id
"""

SPARSE_USER_ADJACENCY_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM order_events WHERE product_id IS NOT NULL),
u AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::BIGINT AS i FROM (SELECT DISTINCT user_id FROM p)),
e AS (SELECT DISTINCT a.user_id AS ua, b.user_id AS ub FROM p a JOIN p b ON a.product_id = b.product_id AND a.user_id <> b.user_id),
ij AS (SELECT ua_i.i AS i, ua_i.user_id, ub_i.i AS j FROM e JOIN u ua_i ON e.ua = ua_i.user_id JOIN u ub_i ON e.ub = ub_i.user_id)
SELECT i, user_id, list_sort(list(j)) AS neighbors FROM ij GROUP BY i, user_id
"""

TUMBLING_AMOUNT_SUM_SQL = _ITEMS + """
SELECT product_id, time_bucket(INTERVAL 5 SECOND, event_time AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 5 SECOND, event_time AT TIME ZONE 'UTC') + INTERVAL 5 SECOND AS window_end,
       count(*)::BIGINT AS items, sum(amount)::BIGINT AS amount
FROM o WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
"""

COUNT_WINDOW_AVERAGE_SQL = _ITEMS + """,
r AS (SELECT product_id, seq, amount, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS rn
      FROM o WHERE product_id IS NOT NULL AND amount IS NOT NULL),
g AS (SELECT product_id, ((rn - 1) // 3 + 1)::BIGINT AS run, count(*) AS k, avg(amount)::DOUBLE AS avg_amount,
             max(seq) AS last_seq FROM r GROUP BY 1, 2)
SELECT product_id, run, avg_amount, last_seq FROM g WHERE k = 3
"""

ROLLING_AMOUNT_SUM_SQL = _ITEMS + """
SELECT seq, user_id, amount,
       coalesce(sum(amount) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT
         AS running_amount
FROM o
"""

_LATE_BASE = """
w AS (SELECT seq, product_id, event_time AT TIME ZONE 'UTC' AS et,
             max(event_time AT TIME ZONE 'UTC') OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 SECOND AS watermark
      FROM o {where}),
c AS (SELECT *, to_timestamp(((epoch_us(et) // 1000) - ((epoch_us(et) // 1000) % {size})) / 1000.0) AT TIME ZONE 'UTC' AS window_start FROM w)
"""

LATE_ORDER_ROWS_SQL = _ITEMS + "," + _LATE_BASE.format(where="", size=3000) + """
SELECT seq, product_id, et AS event_time, window_start, watermark FROM c
WHERE watermark IS NOT NULL AND window_start + INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND <= watermark
"""

EVENT_TIME_WINDOW_COUNTS_SQL = _ITEMS + "," + _LATE_BASE.format(where="WHERE product_id IS NOT NULL", size=10000) + """,
f AS (SELECT max(event_time AT TIME ZONE 'UTC') - INTERVAL 10 SECOND AS fw FROM o WHERE product_id IS NOT NULL),
a AS (SELECT * FROM c WHERE NOT (watermark IS NOT NULL AND window_start + INTERVAL 10 SECOND - INTERVAL 1 MILLISECOND <= watermark))
SELECT product_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS events,
       min(et) AS first_event, max(et) AS last_event
FROM a, f GROUP BY product_id, window_start, fw
HAVING window_start + INTERVAL 10 SECOND - INTERVAL 1 MILLISECOND <= fw
"""

ALLOWED_LATENESS_COUNTS_SQL = _ITEMS + "," + _LATE_BASE.format(where="", size=3000) + """,
f AS (SELECT max(event_time AT TIME ZONE 'UTC') - INTERVAL 10 SECOND AS fw FROM o),
a AS (SELECT * FROM c WHERE product_id IS NOT NULL AND NOT (watermark IS NOT NULL
      AND window_start + INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND + INTERVAL 2 SECOND <= watermark))
SELECT product_id, window_start, window_start + INTERVAL 3 SECOND AS window_end, count(*)::BIGINT AS events
FROM a, f GROUP BY product_id, window_start, fw
HAVING window_start + INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND <= fw
"""

INCREMENTAL_ORDER_INGEST_SQL = "SELECT DISTINCT seq, order_id, user_id, product_id, amount, price, event_time, arrived_at FROM order_events"

ORDER_SINK_EXACTLY_ONCE_SQL = INCREMENTAL_ORDER_INGEST_SQL

CONNECT_ACTIVITY_STREAMS_SQL = """
SELECT 'view' AS kind, view_id AS source_id, user_id, ts AS at, url AS ref, NULL::INTEGER AS amount
FROM (SELECT DISTINCT * FROM page_views)
UNION ALL
SELECT 'order', seq, user_id, event_time, product_id, amount FROM (SELECT DISTINCT * FROM order_events)
"""

ORDER_LAST_PAGE_SQL = """
WITH o AS (SELECT order_id, user_id, min(event_time) AS ordered_at FROM order_events GROUP BY ALL),
m AS (SELECT o.order_id, o.user_id, v.view_id, v.url, v.ts,
        row_number() OVER (PARTITION BY o.order_id, o.user_id ORDER BY v.ts DESC, v.view_id DESC) AS rn
      FROM o JOIN (SELECT DISTINCT * FROM page_views) v ON v.user_id = o.user_id AND v.ts <= o.ordered_at)
SELECT o.order_id, o.user_id, o.ordered_at, m.view_id, m.url, m.ts AS viewed_at
FROM o LEFT JOIN m ON m.order_id = o.order_id AND m.user_id = o.user_id AND m.rn = 1
"""

GOODS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_events WHERE product_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS n FROM h GROUP BY ALL),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN c a ON a.product_id = product_a JOIN c b ON b.product_id = product_b
"""

ORDER_ARCHIVE_RESTORE_SQL = "SELECT DISTINCT *, event_time::DATE AS order_day FROM order_events"
