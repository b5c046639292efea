"""Streams that stop and go on: state, read position and outputs must come out the same for any split into batches."""

import datetime as dt

from pyspark.sql import functions as F

from weft.plans import orders, posts, profiles
from weft.session import scratch_path
from weft.sinks.files import write_exact
from weft.sources.files import load_table, read_exact
from weft.sources.tables import read_table, schema_of
from weft.streaming.replay import end_stream, land_in_order
from weft.streaming.sinks import read_committed, write_together

T = dt.datetime(2025, 3, 8)


def at(s):
    return T + dt.timedelta(seconds=s)


def test_word_totals_are_the_same_for_any_split_and_restart(spark):
    # "a" has an earlier total of 5; gaps of exactly 30 s keep a word, longer ones restart it.
    texts = [(0, "b b"), (30, "a"), (30, "b,c"), (61, "a b"), (61, None), (91, "b"), (200, "a;a")]
    rows = [(at(0), None, "a", 5), (at(0), None, "old", 2)] + [(at(s), t, None, None) for s, t in texts]
    want = {("a", at(0), at(30), 6), ("a", at(61), at(61), 1), ("a", at(200), at(200), 2), ("old", at(0), at(0), 2),
            ("b", at(0), at(30), 3), ("b", at(61), at(91), 2), ("c", at(30), at(30), 1)}
    for cuts in ([9], [1, 4, 5, 9]):
        root, start = scratch_path(spark, "t-words"), 0
        run = lambda: posts.live_word_totals(spark, f"{root}/landing", f"{root}/totals", f"{root}/checkpoint")
        for cut in cuts:
            land_in_order(spark.createDataFrame(rows[start:cut], posts.WORD_RECORDS), "ts", 1, f"{root}/landing")
            start = cut
            if cut != 4:  # two files wait for the same run here
                assert {tuple(r) for r in run().collect()} <= want
        end_stream(spark.createDataFrame([(at(9999), None, None, None)], posts.WORD_RECORDS), f"{root}/landing")
        assert sorted(map(tuple, run().collect())) == sorted(want)
        assert run().count() == len(want)


def test_live_windows_drop_only_rows_behind_the_watermark(spark, sf001):
    root = scratch_path(spark, "t-windows")
    rows = orders.order_items(spark, sf001)
    half = rows.agg(F.expr("median(seq)")).first()[0]
    run = lambda: orders.live_window_counts(spark, f"{root}/landing", f"{root}/windows", f"{root}/checkpoint")
    land_in_order(rows.where(F.col("seq") <= half), "seq", 2, f"{root}/landing")
    early = {(r.product_id, r.window_start) for r in run().collect()}
    land_in_order(rows.where(F.col("seq") > half), "seq", 2, f"{root}/landing")
    got = run().toPandas()
    assert early and not got.duplicated(["product_id", "window_start"]).any()
    data = rows.where("product_id is not null").select("seq", "product_id", "event_time").toPandas().sort_values("seq")
    latest = data.event_time.cummax().shift()
    data["window_start"] = data.event_time.dt.floor("10s")
    end = data.window_start + dt.timedelta(seconds=10)
    data["sure"] = ~(end <= latest - dt.timedelta(seconds=10))
    closed = data[end <= data.event_time.max() - dt.timedelta(seconds=10)]
    bounds = closed.groupby(["product_id", "window_start"]).agg(sure=("sure", "sum"), every=("sure", "size"))
    both = bounds.join(got.set_index(["product_id", "window_start"]).events, how="outer")
    assert (both.events.fillna(0) >= both.sure).all() and (both.events.fillna(0) <= both.every).all()
    assert (both.events > 0).sum() == len(got)


def test_puts_and_their_names_are_committed_together(spark):
    person = lambda i, op, name, age=None: (i, f"d{i % 2}", op, at(i), None, name, None, None, None, None, age, None)
    ops = [person(0, "index", "Ann"), person(1, "update", None, 3), person(2, "delete", None), person(3, "update", ""), person(4, "update", "Ann")]
    root = scratch_path(spark, "t-puts")
    for wave in (ops[:2], ops[2:]):
        land_in_order(spark.createDataFrame(wave, schema_of("profile_docs")), ["ts", "op_id"], 1, f"{root}/landing")
        names = profiles.store_puts(spark, f"{root}/landing", root)
    assert sorted((r.op_id, r.row_key, r.name) for r in names.collect()) == [(0, "d0", "Ann"), (3, "d1", ""), (4, "d0", "Ann")]
    cells = read_committed(spark, f"{root}/cells", f"{root}/_commits", "row_key STRING, qualifier STRING, value STRING")
    assert sorted(map(tuple, cells.collect())) == [("d0", "name", "Ann"), ("d0", "name", "Ann"), ("d1", "age", "3"), ("d1", "name", "")]


def test_a_batch_that_fails_between_two_tables_leaves_no_trace(spark):
    root = scratch_path(spark, "t-together")
    rows = spark.createDataFrame([(1,), (2,)], "k BIGINT")
    broken = lambda batch: batch.select(F.raise_error(F.lit("stopped by the test")).alias("k"))
    try:
        write_together(root, {"a": lambda b: b, "b": broken})(rows, 0)
        raise AssertionError("the second table should have failed")
    except Exception as e:
        assert "stopped by the test" in str(e)
    assert read_committed(spark, f"{root}/a", f"{root}/_commits", "k BIGINT").count() == 0
    for _ in range(2):
        write_together(root, {"a": lambda b: b, "b": lambda b: b.where("k > 1")})(rows, 0)
    assert [read_committed(spark, f"{root}/{t}", f"{root}/_commits", "k BIGINT").count() for t in "ab"] == [2, 1]


#: Texts that delimited files are known to lose, made up for the test.
ODD_TEXTS = [None, "", "null", "\\N", '"', '""', "a,b", "\\", "\\n", "\\b", "\\\\n", "a\nb", "a\r\nb", "\r", " lead", "tail ", "\ttab", "#x", "漢字 é", "'", '"a","b"', "\u0000", " "]


def test_people_are_selected_once_across_a_restart(spark):
    root = scratch_path(spark, "t-people")
    people = [(i, i, name, age) for i, (name, age) in enumerate((n, a) for n in ODD_TEXTS for a in (20, 21, None))]
    run = lambda: profiles.select_people(spark, f"{root}/landing/*", f"{root}/chosen", f"{root}/checkpoint")
    for wave, rows in enumerate((people[:30], people[30:])):
        write_exact(spark.createDataFrame(rows, profiles.PERSON_RECORDS).repartition(2), f"{root}/landing/{wave}")
        got = run()
    assert sorted(map(tuple, got.collect())) == [p for p in people if p[3] == 21]


def test_exact_files_and_a_table_loaded_twice(spark):
    root = scratch_path(spark, "t-exact")
    schema = "t STRING, n BIGINT, x DOUBLE, at TIMESTAMP, u STRING"
    rows = [(t, None if i % 3 else 2**60 + i, [None, 0.1, float("inf")][i % 3], None if i % 4 == 1 else T + dt.timedelta(microseconds=i), ODD_TEXTS[-i]) for i, t in enumerate(ODD_TEXTS)]
    write_exact(spark.createDataFrame(rows, schema), f"{root}/files")
    assert sorted(map(tuple, read_exact(spark, f"{root}/files", schema).collect()), key=repr) == sorted(rows, key=repr)
    name = "t_exact_" + root.rsplit("-", 1)[-1]
    for times in (1, 2):
        table = load_table(spark, name, schema, f"{root}/files", f"{root}/table")
        assert table.count() == times * len(rows) and table.dtypes == spark.createDataFrame([], schema).dtypes
    assert {r.t for r in spark.sql(f"SELECT t FROM {name}").collect()} == set(ODD_TEXTS)


def test_a_late_batch_reads_no_closed_history(spark):
    """Only the open windows of the batch before are read: without older files, results stay the same."""
    import glob
    import os

    from weft.streaming.lateness import final_windows, late_rows, windows_sink

    root = scratch_path(spark, "t-open")
    write = windows_sink(root, size_ms=3000, delay_ms=10_000, grace_ms=2000)
    waves = [[(1, 0), (2, 1), (3, 13)], [(4, 2), (5, 14), (6, 40)], [(7, 1), (8, 41), (9, 60)]]
    for i, wave in enumerate(waves):
        write(spark.createDataFrame([(s, "p", at(t)) for s, t in wave], "seq BIGINT, product_id STRING, event_time TIMESTAMP"), i)
        for old in glob.glob(f"{root}/open/batch_id={i - 1}/*.parquet"):
            os.truncate(old, 0)  # reading it again would fail
    # Row 4 comes 2 s past its window's close, within the grace; row 7 comes after it.
    assert {(r.window_start, r.events) for r in final_windows(spark, root).collect()} == {(at(0), 3), (at(12), 2), (at(39), 2)}
    assert [r.seq for r in late_rows(spark, root).collect()] == [7]


def test_live_counts_are_the_same_for_any_split(spark):
    from weft.plans.clickstream import LIVE_COUNTS, live_count_sink

    views = [(1, 7, 0), (2, 7, 30), (3, 8, 30), (4, 7, 30), (5, 8, 60), (6, 7, 61), (7, 7, 62)]
    want = {1: 1, 2: 2, 3: 1, 4: 3, 5: 2, 6: 1, 7: 2}
    for cuts in ([7], [1, 3, 5, 7]):
        root, start = scratch_path(spark, "t-live-counts"), 0
        write = live_count_sink(root)
        for i, cut in enumerate(cuts):
            rows = spark.createDataFrame([(v, u, at(s)) for v, u, s in views[start:cut]], "view_id BIGINT, user_id BIGINT, arrived_at TIMESTAMP")
            write(rows, i)
            write(rows, i)
            start = cut
        got = read_committed(spark, f"{root}/counts", f"{root}/_commits", LIVE_COUNTS)
        assert {r.view_id: r.live_count for r in got.collect()} == want and got.count() == len(want)
