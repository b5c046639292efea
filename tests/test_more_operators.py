"""The remaining operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from weft.operators import cells as C
from weft.operators import feeds as G
from weft.operators.aggregates import count_by_key, distinct_rows, observe_counts
from weft.operators.cleaning import add_time_columns, clean_quoted_columns, normalize_case
from weft.operators.documents import delete_documents, get_documents, update_documents, upsert_documents
from weft.operators.joins import broadcast_join, outer_join, shuffle_join
from weft.operators.routing import partition_by_route, partition_profile, rebalance, route_by_key_hash, route_by_predicate
from weft.plans.goods import feature_table
from weft.plans.orders import ingest_incremental
from weft.session import scratch_path
from weft.sources.files import from_rows, load_catalog_table, read_json, table_exists
from weft.sinks.files import write_json
from weft.streaming.text import to_topic_messages
from weft.streaming.windows import event_time_window_counts, offset_ranges, to_changelog, union_all
from weft.streaming.replay import land_in_order, read_landed, run_available


def test_joins(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k INT, l STRING")
    right = spark.createDataFrame([(2, "x"), (3, "y")], "k INT, r STRING")
    assert sorted(tuple(r) for r in broadcast_join(left, right, "k").collect()) == [(2, "b", "x")]
    full = sorted((r.k, r.l, r.r) for r in outer_join(left, right, "k", "full").collect() if r.k is not None)
    assert full == [(1, "a", None), (2, "b", "x"), (3, None, "y")]
    assert outer_join(left, right, "k", "left").count() == 3
    assert outer_join(left, right, "k", "right").count() == 2
    assert shuffle_join(left, right, "k", "inner").count() == 1


def test_routing_and_profiles(spark):
    df = spark.createDataFrame([("has error",), ("fine",), (None,)], "k STRING")
    routed = route_by_predicate(df, F.col("k").contains("error"))
    assert [r.route for r in routed.collect()] == [0, 1, 1]
    placed = partition_by_route(routed, "route", 2).withColumn("p", F.spark_partition_id())
    assert all(r.p == r.route for r in placed.collect())
    assert sum(r.rows for r in partition_profile(rebalance(df, 3)).collect()) == 3
    shards = route_by_key_hash(df.where("k is not null"), "k", 3, style="mask").collect()
    assert all(0 <= r.shard < 3 for r in shards)


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([('"41"', "Ab", dt.datetime(2025, 3, 1, 0, 0, 0, 1500))], "size STRING, t STRING, ts TIMESTAMP")
    row = add_time_columns(normalize_case(clean_quoted_columns(df, {"size": "double"}), ["t"]), "ts").first()
    assert (row.size, row.t, row.prev_day, row.minute, row.month, row.epoch_ms) == (
        41.0, "ab", dt.date(2025, 2, 28), "2025-03-01 00:00", "202503", 1740787200001)


def test_document_changes(spark):
    docs = spark.createDataFrame([("d1", "a", 1), ("d2", "b", 2)], "doc_id STRING, name STRING, age INT")
    new = spark.createDataFrame([("d2", "B", None), ("d3", "c", 3)], "doc_id STRING, name STRING, age INT")
    up = upsert_documents(docs, new, "doc_id")
    assert sorted(tuple(r) for r in up.collect()) == [("d1", "a", 1), ("d2", "B", None), ("d3", "c", 3)]
    patch = spark.createDataFrame([("d1", None, 9)], "doc_id STRING, name STRING, age INT")
    assert update_documents(docs, patch, "doc_id").where("doc_id = 'd1'").first().asDict() == {
        "doc_id": "d1", "name": "a", "age": 9}
    ids = spark.createDataFrame([("d1",)], "doc_id STRING")
    assert [r.doc_id for r in delete_documents(docs, ids, "doc_id").collect()] == ["d2"]
    assert [r.doc_id for r in get_documents(docs, ids, "doc_id").collect()] == ["d1"]


def test_cell_puts_copies_and_layout(spark):
    schema = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"
    cells = spark.createDataFrame([("r1", "f1", "name", 1, "a"), ("r2", "f1", "age", 1, "3")], schema)
    puts = spark.createDataFrame([("r1", "f1", "name", 1, "A"), ("r1", "f1", "name", 2, "b")], schema)
    put = C.put_cells(cells, puts)
    assert sorted((r.row_key, r.ts, r.value) for r in put.collect()) == [("r1", 1, "A"), ("r1", 2, "b"), ("r2", 1, "3")]
    keys = spark.createDataFrame([("r1",), ("zz",)], "row_key STRING")
    assert [r.value for r in C.get_rows(put, keys, columns=[("f1", "name")]).collect()] == ["b"]
    copied = C.copy_columns(put, [("f1", "age")], spark.createDataFrame([], schema))
    assert [r.row_key for r in copied.collect()] == ["r2"]
    laid = C.bulk_load_layout(put, 2).withColumn("p", F.spark_partition_id()).collect()
    assert [r.row_key for r in laid] == sorted(r.row_key for r in laid)


def test_apply_follows_back_fills(spark):
    t = dt.datetime(2025, 3, 1)
    posts = spark.createDataFrame([(i, 7, t + dt.timedelta(minutes=i), "x") for i in range(3)],
                                  "post_id BIGINT, author BIGINT, ts TIMESTAMP, content STRING")
    empty = spark.createDataFrame([], "reader BIGINT, author BIGINT, post_id BIGINT, ts TIMESTAMP")
    added = spark.createDataFrame([(1, 7)], "follower BIGINT, followee BIGINT")
    assert G.apply_follows(empty, added, posts).count() == 3


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k STRING, v INT")
    assert {r.k: r["count"] for r in count_by_key(df, ["k"]).collect()} == {"a": 2, "b": 1}
    assert distinct_rows(df, ["k"]).count() == 2
    observed, obs = observe_counts(df, "m", rows=F.count(F.lit(1)), big=F.count_if(F.col("v") > 1))
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get == {"rows": 3, "big": 2}


def test_catalog_json_and_messages(spark):
    root = scratch_path(spark, "t-cat")
    rows = from_rows(spark, [(1, "a,b"), (2, None)], "id INT, name STRING")
    write_json(rows, f"{root}/json")
    assert read_json(spark, f"{root}/json", "id INT, name STRING").count() == 2
    rows.write.csv(f"{root}/csv")
    t = load_catalog_table(spark, "weft_test", "people", "id INT, name STRING", f"{root}/csv")
    assert t.count() == 2 and table_exists(spark, "weft_test.people")
    msgs = to_topic_messages(rows, "id", ["id"]).collect()
    assert msgs[1].value == '{"id":2,"name":null}' and len({m.msg_id for m in msgs}) == 2


def test_incremental_ingest_waves_equal_one_run(spark):
    root = scratch_path(spark, "t-ingest")
    src = spark.createDataFrame([(i, f"v{i}") for i in range(10)] + [(3, "v3")], "seq BIGINT, v STRING")
    first = ingest_incremental(spark, src.where("seq < 6"), "s", "seq", f"{root}/t", f"{root}/c")
    second = ingest_incremental(spark, src, "s", "seq", f"{root}/t", f"{root}/c")
    third = ingest_incremental(spark, src, "s", "seq", f"{root}/t", f"{root}/c")
    assert first.count() == 6 and second.count() == 4 and third.count() == 0


def test_ingest_stopped_before_its_cursor_is_retried_without_copies(spark):
    root = scratch_path(spark, "t-ingest-retry")
    src = spark.range(8).withColumnRenamed("id", "seq")
    ingest_incremental(spark, src.where("seq < 5"), "s", "seq", f"{root}/t", f"{root}/lost-cursors")
    ingest_incremental(spark, src, "s", "seq", f"{root}/t", f"{root}/c")
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/t").collect()) == [*range(8)]


def test_feature_table_has_one_entry_per_category(spark):
    rows = [(1, "a", "x", 1.0), (2, "a", "y", 2.0), (3, "b", None, 3.0)]
    df = spark.createDataFrame(rows, "product_id BIGINT, brand STRING, type STRING, size DOUBLE").selectExpr(
        "*", "timestamp'2025-03-01' AS updated_at", "size AS price")
    got = {r.product_id: (r.size_scaled, r.brand_is, r.type_is) for r in feature_table(df).collect()}
    assert got == {1: (0.0, [1, 0], [1, 0]), 2: (0.5, [1, 0], [0, 1]), 3: (1.0, [0, 1], [0, 0])}


def test_streaming_window_helpers(spark):
    base = dt.datetime(2025, 3, 1)
    rows = [(i, "p" if i % 2 else "q", base + dt.timedelta(seconds=i * 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "seq BIGINT, product_id STRING, event_time TIMESTAMP")
    root = scratch_path(spark, "t-win")
    land_in_order(df, "seq", 2, f"{root}/landing")
    stream = read_landed(spark, f"{root}/landing", "seq BIGINT, product_id STRING, event_time TIMESTAMP")
    counts = event_time_window_counts(stream, ["product_id"], "event_time", "10 seconds", "5 seconds")
    q = counts.writeStream.format("memory").queryName("t_win").outputMode("append").trigger(availableNow=True).start()
    run_available(q)
    got = spark.table("t_win")
    assert got.count() > 0 and got.agg(F.sum("events")).first()[0] <= 40
    changes = to_changelog(union_all(df, df)).collect()
    assert len(changes) == 80 and all(r.is_insert for r in changes)
    recs = spark.createDataFrame([("t", 0, 5), ("t", 0, 7), ("t", 1, 2)], "topic STRING, partition INT, offset BIGINT")
    ranges = {r.partition: (r.from_offset, r.until_offset) for r in offset_ranges(recs, 3).collect()}
    assert ranges == {0: (5, 8), 1: (2, 3)}
