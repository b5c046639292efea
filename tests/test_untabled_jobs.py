"""Jobs whose results depend on batches, files or sketches: checked by what must hold for them."""

import json

from pyspark.sql import functions as F

from weft.plans import clickstream, goods, orders, weblogs
from weft.sources.tables import read_table


def test_approximate_visitors_are_close_to_the_exact_number(spark, sf001):
    exact = {r.log_date: r.uv for r in weblogs.daily_pv_uv(spark, sf001).collect()}
    got = {r.log_date: r.approx_uv for r in weblogs.approx_daily_visitors(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_record_file_holds_every_goods_line(spark, odd_dir):
    got = goods.export_sequence_file(spark, odd_dir)
    lines = goods.export_goods_lines(spark, odd_dir).select("product_id", "line")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, lines.collect()))


def test_code_per_window_sees_all_rows_of_each_closed_window(spark, sf001):
    got = {(r.product_id, r.window_start): r for r in orders.apply_per_window_function(spark, sf001).collect()}
    want = orders.event_time_window_counts_batch(spark, sf001).collect()
    assert len(got) == len(want)
    assert all((got[r.product_id, r.window_start].events, got[r.product_id, r.window_start].last_event) == (r.events, r.last_event) for r in want)


def test_published_messages_decode_to_the_order_rows(spark, odd_dir):
    rows = {r.seq: r for r in read_table(spark, odd_dir, "order_events").collect()}
    got = orders.orders_to_topic_json(spark, odd_dir).collect()
    assert sorted(r.seq for r in got) == sorted(rows)
    for r in got:
        body, row = json.loads(r.msg_value), rows[r.seq]
        assert r.msg_key == str(row.user_id) and list(body) == ["seq", "order_id", "user_id", "product_id", "amount", "price", "event_time"]
        assert all(body[c] == row[c] for c in ("seq", "order_id", "user_id", "product_id", "amount", "price"))


def test_batch_reports_agree_with_each_other(spark, odd_dir):
    # Each job lands the views anew, and where the batches are cut may differ a little.
    every = read_table(spark, odd_dir, "page_views").count()
    per_url = clickstream.page_view_batch_counts(spark, odd_dir).toPandas()
    totals = clickstream.batch_view_totals(spark, odd_dir).toPandas()
    top = clickstream.batch_top_urls(spark, odd_dir).toPandas().sort_values(["batch_id", "rank"])
    by_status = clickstream.batch_sql_over_views(spark, odd_dir).toPandas()
    assert per_url.views.sum() == totals.drop(columns="batch_id").sum().sum() == by_status.views.sum() <= every
    assert totals.batch_id.is_unique and not per_url.duplicated(["batch_id", "url"]).any()
    for _, rows in top.groupby("batch_id"):
        assert rows["rank"].tolist() == [1, 2, 3] and rows.views.is_monotonic_decreasing and rows.url.is_unique
