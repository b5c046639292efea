"""Streams run as real streams over landed files and must equal their batch forms."""

import datetime as dt

from pyspark.sql import functions as F

from weft.operators.sequences import running_total
from weft.plans import clickstream
from weft.session import scratch_path
from weft.sources.tables import read_table, schema_of
from weft.streaming.replay import FILE_ROWS, enough_files, land_in_order, read_landed, run_available
from weft.streaming.sinks import first_deliveries, insert_new_rows, last_value_per_key, latest_snapshot, read_committed, upsert_totals
from weft.streaming.state import count_window_average, expiring_sessions, rolling_sum


def _memory(df, name, mode="append"):
    q = df.writeStream.format("memory").queryName(name).outputMode(mode).trigger(availableNow=True).start()
    run_available(q)
    return df.sparkSession.table(name)


def test_running_counts_survive_a_restart(spark, sf001):
    root = scratch_path(spark, "t-restart")
    views = read_table(spark, sf001, "page_views")
    cut = views.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    land_in_order(views.where(F.col("arrived_at") <= cut), clickstream.ARRIVAL, 2, f"{root}/landing")
    clickstream.running_counts(spark, f"{root}/landing", "url", f"{root}/target", f"{root}/ckpt")
    land_in_order(views.where(F.col("arrived_at") > cut), clickstream.ARRIVAL, 2, f"{root}/landing")
    clickstream.running_counts(spark, f"{root}/landing", "url", f"{root}/target", f"{root}/ckpt")
    got = {r.url: r.views for r in clickstream._snapshot(spark, f"{root}/target", "url STRING, views BIGINT").collect()}
    want = {r.url: r.v for r in views.groupBy("url").agg(F.count_distinct("view_id").alias("v")).collect()}
    assert got == want


def test_rows_that_first_arrive_hours_late_count_once(spark):
    root = scratch_path(spark, "t-late")
    at = dt.datetime(2025, 3, 2, 3)
    view = lambda i, hours: (i, at + dt.timedelta(hours=hours))
    for wave in ([view(1, 0), view(1, 0)], [view(2, 5)], [view(3, -6), view(1, 0), view(2, 5)]):
        rows = spark.createDataFrame(wave, "view_id BIGINT, arrived_at TIMESTAMP")
        land_in_order(rows.select("*", F.lit("/a").alias("url")), "view_id", 1, f"{root}/landing")
    clickstream.running_counts(spark, f"{root}/landing", "url", f"{root}/target", f"{root}/ckpt")
    got = clickstream._snapshot(spark, f"{root}/target", "url STRING, views BIGINT").collect()
    assert [tuple(r) for r in got] == [("/a", 3)]


def test_first_deliveries_survive_a_retry(spark):
    root = scratch_path(spark, "t-first")
    got = {}
    write = first_deliveries(lambda b, i: got.update({i: {r.k for r in b.collect()}}), ["k", "at"], "at", f"{root}/seen")
    rows = lambda *ks: spark.createDataFrame([(k,) for k in ks], "k BIGINT").selectExpr("k", "timestamp'2025-03-01' AS at")
    for batch_id, keys in ((0, (1, 1, None)), (1, (1, 2, None)), (1, (1, 2, None)), (2, (2, 3))):
        write(rows(*keys), batch_id)
    assert got == {0: {1, None}, 1: {2}, 2: {3}}


def test_snapshot_batches_rewrite_only_the_parts_of_their_keys(spark):
    root = scratch_path(spark, "t-parts")
    write = upsert_totals(f"{root}/t", f"{root}/c", ["k"], last_value_per_key(["k"], ["at"], ["v"]), parts=16)
    rows = lambda *r: spark.createDataFrame(r, "k BIGINT, at BIGINT, v STRING")
    state = lambda: {r.k: r.v for r in latest_snapshot(spark, f"{root}/t", f"{root}/c").collect()}
    write(rows(), 0)
    assert latest_snapshot(spark, f"{root}/t", f"{root}/c") is None
    write(rows(*[(k, 1, "old") for k in range(200)], (None, 1, "old")), 1)
    write(rows((7, 2, "new"), (8, 0, "late"), (None, 2, "new")), 2)
    write(rows((7, 3, "again")), 2)  # committed already
    assert state() == {**dict.fromkeys(range(200), "old"), 7: "new", None: "new"}
    written = spark.read.parquet(f"{root}/t/batch_id=2").select("snapshot_part").distinct().count()
    assert 1 <= written <= 3
    write(rows((500, 1, "first")), 3)
    assert state() == {**dict.fromkeys(range(200), "old"), 7: "new", None: "new", 500: "first"}


def test_exactly_once_sink_ignores_a_replayed_batch(spark):
    root = scratch_path(spark, "t-eo")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "seq BIGINT, v STRING")
    write = insert_new_rows(f"{root}/t", f"{root}/c", ["seq"])
    write(rows, 0)
    write(rows, 0)
    write(rows.union(spark.createDataFrame([(3, "c")], "seq BIGINT, v STRING")), 1)
    got = sorted(tuple(r) for r in read_committed(spark, f"{root}/t", f"{root}/c", "seq BIGINT, v STRING").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_stateful_rolling_sum_and_runs_equal_batch(spark, sf001):
    root = scratch_path(spark, "t-state")
    orders = read_table(spark, sf001, "order_events").dropDuplicates(["seq"])
    land_in_order(orders, "seq", 3, f"{root}/landing")
    stream = read_landed(spark, f"{root}/landing", schema_of("order_events"))
    got = {r.seq: r.running_amount for r in _memory(rolling_sum(stream, "user_id", "amount", "seq"), "t_roll").collect()}
    want = {r.seq: r.run for r in running_total(orders, ["user_id"], "seq", "amount", "run").collect()}
    assert got == want
    kept = stream.where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
    runs = _memory(count_window_average(kept, "product_id", "amount", "seq", 3), "t_runs")
    from weft.plans.orders import count_window_average as batch_runs
    want_runs = {(r.product_id, r.run): (r.avg_amount, r.last_seq) for r in batch_runs(spark, sf001).collect()}
    assert {(r.product_id, r.run): (r.avg_amount, r.last_seq) for r in runs.collect()} == want_runs


def test_expiring_sessions_equal_gaps_and_islands(spark):
    base = dt.datetime(2025, 3, 1)
    offs = {1: [0, 10, 45, 46, 200], 2: [5, 35, 66]}  # seconds; gaps over 30 s start a new session
    rows = [(u, i, base + dt.timedelta(seconds=o)) for u, os_ in offs.items() for i, o in enumerate(os_)]
    df = spark.createDataFrame(rows, "user_id BIGINT, view_id BIGINT, arrived_at TIMESTAMP")
    root = scratch_path(spark, "t-sessions")
    land_in_order(df, ["arrived_at", "view_id"], 2, f"{root}/landing")
    stream = read_landed(spark, f"{root}/landing", "user_id BIGINT, view_id BIGINT, arrived_at TIMESTAMP")
    out = expiring_sessions(stream.withWatermark("arrived_at", "1 hour"), "user_id", "arrived_at", "view_id", 30)
    got = _memory(out, "t_sess", "update").groupBy("user_id", "session_start").agg(F.max("views").alias("v"))
    want = clickstream.sessions(df, "user_id", "arrived_at", 30)
    assert sorted((r.user_id, r.session_start, r.v) for r in got.collect()) == sorted(
        (r.user_id, r.session_start, r.views) for r in want.collect())


def test_streamed_windows_equal_whole_table_forms(spark, odd_dir):
    from weft.plans import orders

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(orders.late_order_rows(spark, odd_dir)) == rows(orders.late_order_rows_batch(spark, odd_dir))
    assert rows(orders.event_time_window_counts(spark, odd_dir)) == rows(
        orders.event_time_window_counts_batch(spark, odd_dir))
    assert rows(orders.allowed_lateness_counts(spark, odd_dir)) == rows(
        orders.allowed_lateness_counts_batch(spark, odd_dir))


def test_live_sessions_equal_whole_table_sessions(spark, odd_dir):
    from weft.plans import clickstream

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(clickstream.user_view_sessions_stream(spark, odd_dir)) == rows(
        clickstream.user_view_sessions(spark, odd_dir))


def test_large_tables_land_in_more_files():
    assert enough_files(5, 4) == 4
    assert enough_files(10 * FILE_ROWS, 4) == 10


def test_seen_keys_take_one_file_a_day(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select("id", F.timestamp_seconds(F.col("id") % 5 * 86400).alias("at"))
    counts = []
    write = first_deliveries(lambda batch, batch_id: counts.append(batch.count()), ["id"], "at", f"{tmp_path}/seen")
    write(rows, 0)
    write(rows.union(rows.select(F.col("id") + 300, "at")), 1)
    assert counts == [400, 300]
    assert len(list((tmp_path / "seen/batch_id=0").rglob("part-*.parquet"))) == 5
