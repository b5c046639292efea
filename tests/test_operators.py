"""Edge cases of the operators on small rows built here, including odd rows (nulls, repeats, ties)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from weft.functions.net import ip_to_number
from weft.functions.text import java_string_hash, shard_abs, shard_mask, split_keep_inner
from weft.operators import cells as C
from weft.operators import feeds as G
from weft.operators.aggregates import salted_aggregate
from weft.operators.cleaning import flatten_json_records, mask_fields
from weft.operators.joins import range_join
from weft.operators.sequences import prefix_max_before, rank_within_key, running_total
from weft.plans.clickstream import error_rate, sessions
from weft.plans.orders import classify_lateness
from weft.plans.videos import clean_video_records
from weft.plans.weblogs import split_access_lines


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_split_keeps_inner_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",)], "line STRING")
    out = [r[0] for r in df.select(split_keep_inner("line", ",", trailing=",")).collect()]
    assert out[0] == ["a", "", "b"]
    assert out[1] == [""]


def test_salted_sum_equals_plain_sum_and_keeps_underscores(spark):
    rows = [("a_b", 1), ("a_b", 1), ("a", 1)] + [("hot", i) for i in range(200)]
    df = spark.createDataFrame(rows, "k STRING, v INT")
    salted = {r["k"]: (r["total"], r["rows"]) for r in salted_aggregate(df, ["k"], {"total": "v"}, salts=7).collect()}
    assert salted["a_b"] == (2, 2) and salted["a"] == (1, 1)
    assert salted["hot"] == (sum(range(200)), 200)


def test_access_line_with_dash_size_is_rejected(spark):
    lines = [  # made-up log lines for the test
        (1, '1.2.3.4 - - [01/Mar/2025:08:07:19 +0800] "GET / HTTP/1.1" 200 - "-" "agent"'),
        (2, '1.2.3.4 - - [01/Mar/2025:08:07:19 +0800] "GET / HTTP/1.1" 200 512 "-" "agent"'),
        (3, ""),
        (4, '1.2.3.4 - - [01/Mar/2025:08:07:19 +0800] "GET / HTTP/1.1" 200 99999999999999999999 "-" "a"'),
        (5, '1.2.3.4 - - [01/Mar/2025:00:30:00 +0800] "GET /a\u0000b HTTP/1.1" 200 7 "-" "nul"'),
    ]
    df = spark.createDataFrame(lines, "line_id BIGINT, line STRING").withColumn("arrived_at", F.current_timestamp())
    parsed, rejects = split_access_lines(df)
    assert sorted(r.line_id for r in parsed.collect()) == [2, 5]
    assert sorted(r.line_id for r in rejects.collect()) == [1, 3, 4]
    row5 = parsed.where("line_id = 5").first()
    assert row5.endpoint == "/a\u0000b" and row5.content_size == 7
    assert row5.log_date == dt.date(2025, 3, 1)
    assert row5.log_time == dt.datetime(2025, 2, 28, 16, 30)


def test_ip_numbers(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("1.2.3",), ("256.1.1.1",), (" 1.2.3.4",),
                                ("001.002.003.004",), (None,), ("1.2.3.4\n",)], "ip STRING")
    got = [r[0] for r in df.select(ip_to_number("ip")).collect()]
    assert got == [16909060, 4294967295, None, None, None, 16909060, None, None]


def test_range_join_matches_inclusive_bounds(spark):
    ranges = spark.createDataFrame([(1, 10, 19), (2, 30, 39)], "id INT, lo BIGINT, hi BIGINT")
    points = spark.createDataFrame([(10,), (19,), (20,), (39,)], "v BIGINT")
    got = sorted((r.v, r.id) for r in range_join(points, ranges, "v", "lo", "hi").collect())
    assert got == [(10, 1), (19, 1), (39, 2)]


def test_range_join_equals_naive_join_with_wide_and_nested_ranges(spark):
    rnd = random.Random(7)
    ranges = []
    for i in range(60):
        lo = rnd.randrange(0, 2**32 - 1)
        width = rnd.choice([1, 10, 2**16, 2**20, 2**26, 2**31])
        ranges.append((i, lo, min(lo + width, 2**32 - 1)))
    points = [(rnd.randrange(0, 2**32),) for _ in range(400)] + [(r[1],) for r in ranges] + [(r[2],) for r in ranges]
    rdf = spark.createDataFrame(ranges, "id INT, lo BIGINT, hi BIGINT")
    pdf = spark.createDataFrame(points, "v BIGINT")
    got = sorted((r.v, r.id) for r in range_join(pdf, rdf, "v", "lo", "hi", max_bins=8).collect())
    want = sorted((p[0], r[0]) for p in points for r in ranges if r[1] <= p[0] <= r[2])
    assert got == want


def test_video_cleaning_joins_every_related_id(spark):
    line = "\t".join(["v1", "u", "3", "A & B", "10", "20", "4.5", "6", "7", "r1", "r2"]) + "\t"
    short = "\t".join(["v2", "u", "3", "C"])
    df = spark.createDataFrame([(1, line), (2, short), (3, "")], "line_id BIGINT, line STRING")
    rows = clean_video_records(df).collect()
    assert len(rows) == 1
    assert rows[0].category == "A&B" and rows[0].related_ids == ["r1", "r2"]
    assert rows[0].cleaned_line.endswith("A&B\t10\t20\t4.5\t6\t7\tr1&r2")


def test_mask_fields_hashes_then_drops(spark):
    df = spark.createDataFrame([("abc,x,y",)], "rec STRING")
    assert mask_fields(df, "rec", 0, 1).first().masked == "900150983cd24fb0d6963f7d28e17f72,y"
    assert mask_fields(df, "rec", 1, 1).first().masked.split(",")[0] == "abc"
    with pytest.raises(ValueError):
        mask_fields(df, "rec", -1, 0)


def test_java_string_hash_and_shards(spark):
    words = ["polygenelubricants", "", "abc", "13800138000", "中文", "emoji\U0001F600", "Aa", "BB"]
    df = spark.createDataFrame([(w,) for w in words], "w STRING")
    out = df.select("w", java_string_hash("w").alias("h")).collect()
    for r in out:
        assert r.h == java_hash(r.w)
    h = F.lit(-2147483648)
    row = spark.range(1).select(shard_abs(h, 3).alias("a"), shard_mask(h, 3).alias("m")).first()
    assert (row.a, row.m) == (2, 0)


def test_error_rate_of_exactly_five_percent_is_not_flagged(spark):
    base = dt.datetime(2025, 3, 1, 0, 0, 0)
    rows = [(base, 1, 500 if i == 0 else 200) for i in range(20)]
    df = spark.createDataFrame(rows, "ts TIMESTAMP, zip_code INT, status INT")
    out = error_rate(df, "zip_code", 30, 2).collect()
    assert all(r.error_rate == 0.05 and r.flagged is False for r in out)


def test_lateness_follows_the_per_record_watermark(spark):
    base = dt.datetime(2025, 3, 1, 0, 0, 0)
    rows = [(1, "p", base + dt.timedelta(seconds=1)), (2, "p", base + dt.timedelta(seconds=20)),
            (3, "p", base + dt.timedelta(seconds=2)), (4, "p", base + dt.timedelta(seconds=9))]
    df = spark.createDataFrame(rows, "seq BIGINT, product_id STRING, event_time TIMESTAMP")
    late = [r.seq for r in classify_lateness(df, 3000, 10000).where("late").collect()]
    assert late == [3]


def test_sessions_split_strictly_after_the_idle_gap(spark):
    base = dt.datetime(2025, 3, 1, 0, 0, 0)
    offs = [0, 30, 60.000001, 200]
    rows = [(1, base + dt.timedelta(seconds=o)) for o in offs]
    df = spark.createDataFrame(rows, "user_id BIGINT, arrived_at TIMESTAMP")
    got = sorted((r.views, r.session_start) for r in sessions(df, "user_id", "arrived_at", 30).collect())
    assert [g[0] for g in got] == [1, 1, 2]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING")


def test_rows_by_column_keep_rows_without_the_column(spark):
    cells = _cells(spark, [("r1", "f1", "name", 1, "alice"), ("r1", "f1", "age", 1, "3"),
                           ("r2", "f1", "name", 1, "bob"), ("r3", "f1", "age", 1, "5")])
    out = C.filter_rows_by_column(cells, "f1", "name", F.col("value") == "alice").collect()
    assert sorted({r.row_key for r in out}) == ["r1", "r3"]
    assert len(out) == 3


def test_retention_minimum_outlives_ttl(spark):
    rows = [("r", "f", "q", t, str(t)) for t in range(1, 7)]
    cells = _cells(spark, rows)
    assert C.retain_versions(cells, 3, 5, ttl_ms=1, as_of=1000).count() == 3
    assert C.retain_versions(cells, 3, 5, ttl_ms=10_000, as_of=1000).count() == 5


def test_same_timestamp_versions_resolve_to_greater_value(spark):
    cells = _cells(spark, [("r", "f", "q", 5, "a"), ("r", "f", "q", 5, "b"), ("r", "f", "q", 4, "z")])
    newest = C.newest_versions(cells).first()
    assert (newest.ts, newest.value) == (5, "b")
    after = C.delete_cells(cells, newest_of=cells.select("row_key", "family", "qualifier").distinct())
    assert [(r.ts, r.value) for r in after.collect()] == [(4, "z")]


def test_unfollow_removes_only_that_author(spark):
    t = dt.datetime(2025, 3, 1)
    log = spark.createDataFrame([
        (1, 100, 1, "follow", t), (2, 100, 2, "follow", t + dt.timedelta(seconds=1)),
        (3, 100, 1, "unfollow", t + dt.timedelta(seconds=2)), (4, 100, 9, "unfollow", t),
        (5, 100, 2, "follow", t + dt.timedelta(seconds=3)),
    ], "event_id BIGINT, follower BIGINT, followee BIGINT, action STRING, ts TIMESTAMP")
    edges = G.follow_state(log).collect()
    assert [(e.followee, e.since) for e in edges] == [(2, t + dt.timedelta(seconds=1))]
    posts = spark.createDataFrame([(i, 1 if i < 3 else 2, t + dt.timedelta(minutes=i), "x") for i in range(5)],
                                  "post_id BIGINT, author BIGINT, ts TIMESTAMP, content STRING")
    inbox = G.fan_out(posts, G.follow_state(log))
    assert sorted(r.post_id for r in inbox.collect()) == [3, 4]
    full = G.fan_out(posts, spark.createDataFrame([(100, 1), (100, 2)], "follower BIGINT, followee BIGINT"))
    removed = G.apply_unfollows(full, spark.createDataFrame([(100, 1)], "follower BIGINT, followee BIGINT"))
    assert sorted(r.post_id for r in removed.collect()) == [3, 4]


def test_timelines_keep_five_per_author(spark):
    t = dt.datetime(2025, 3, 1)
    posts = spark.createDataFrame(
        [(i, 1, t + dt.timedelta(minutes=i), f"p{i}") for i in range(7)]
        + [(10 + i, 2, t + dt.timedelta(minutes=i), None) for i in range(2)],
        "post_id BIGINT, author BIGINT, ts TIMESTAMP, content STRING")
    edges = spark.createDataFrame([(5, 1), (5, 2)], "follower BIGINT, followee BIGINT")
    rows = G.timelines(posts, edges).collect()
    assert len(rows) == 7
    assert [r.post_id for r in sorted(rows, key=lambda r: (r.author, r.rank)) if r.author == 1] == [6, 5, 4, 3, 2]


def test_newest_posts_per_author_equals_single_window(spark):
    rnd = random.Random(3)
    t = dt.datetime(2025, 3, 1)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3]), t + dt.timedelta(seconds=rnd.randrange(50)), "c") for i in range(500)]
    posts = spark.createDataFrame(rows, "post_id BIGINT, author BIGINT, ts TIMESTAMP, content STRING")
    got = sorted((r.author, r.rank, r.post_id) for r in G.newest_posts_per_author(posts, 7, salts=5).collect())
    want = []
    for a in {r[1] for r in rows}:
        mine = sorted([r for r in rows if r[1] == a], key=lambda r: (r[2], r[0]), reverse=True)[:7]
        want += [(a, i + 1, r[0]) for i, r in enumerate(mine)]
    assert got == sorted(want)


def test_ordered_sequences_equal_single_windows(spark):
    rnd = random.Random(5)
    rows = [(s, rnd.choice([1, 1, 1, 1, 2, 3]), rnd.choice([None, 1, 2, 5]), rnd.randrange(1000)) for s in range(700)]
    df = spark.createDataFrame(rows, "seq BIGINT, k BIGINT, v INT, t BIGINT")
    rt = {r.seq: r.run for r in running_total(df, ["k"], "seq", "v", "run", buckets=9).collect()}
    rk = {r.seq: r.rank for r in rank_within_key(df, ["k"], "seq", "rank", buckets=9).collect()}
    pm = {r.seq: r.pm for r in prefix_max_before(df, "seq", "t", "pm", buckets=9).collect()}
    tot, cnt, best = {}, {}, None
    for s, k, v, t in rows:
        tot[k] = tot.get(k, 0) + (v or 0)
        cnt[k] = cnt.get(k, 0) + 1
        assert rt[s] == tot[k] and rk[s] == cnt[k] and pm[s] == best
        best = t if best is None else max(best, t)


def test_flattened_json_keeps_values_only(spark):
    df = spark.createDataFrame([('{"user_id": 1, "page_id": "a,b:c", "status": null}',), ("{bad",), ("[1]",)], "v STRING")
    got = [r.line for r in flatten_json_records(df, "v", ["user_id", "page_id", "status"]).collect()]
    assert got == ["1\ta,b:c\t", None, None]


def test_sessionize_equals_session_windows_across_buckets(spark):
    rnd = random.Random(9)
    base = dt.datetime(2025, 3, 1)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, base + dt.timedelta(seconds=rnd.choice([0, 30, 31, 5]) * 1 + i * 7))
            for i in range(600)]
    df = spark.createDataFrame(rows, "user_id BIGINT, view_id BIGINT, arrived_at TIMESTAMP")
    from weft.operators.sequences import sessionize

    got = sorted(tuple(r) for r in sessionize(df, "user_id", "arrived_at", "view_id", 30, buckets=7).collect())
    want = sorted(tuple(r) for r in sessions(df, "user_id", "arrived_at", 30).collect())
    assert got == want
