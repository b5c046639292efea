"""Properties over generated inputs, and checks that hot keys are spread over many tasks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weft.operators.aggregates import salted_aggregate
from weft.operators.joins import range_join
from weft.operators.sequences import running_total
from weft.streaming.windows import split_stream

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "a_b", "", "hot"]), st.integers(-5, 5)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_salted_equals_plain(spark, rows, salts):
    df = spark.createDataFrame(rows, "k STRING, v INT")
    got = {r.k: (r.total, r.rows) for r in salted_aggregate(df, ["k"], {"total": "v"}, salts=salts).collect()}
    want = {}
    for k, v in rows:
        t, n = want.get(k, (0, 0))
        want[k] = (t + v, n + 1)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2**20), st.integers(0, 2**18)), min_size=1, max_size=20),
       st.lists(st.integers(0, 2**21), min_size=1, max_size=40))
def test_binned_range_join_equals_naive(spark, spans, points):
    ranges = [(i, lo, lo + w) for i, (lo, w) in enumerate(spans)]
    got = sorted((r.v, r.id) for r in range_join(
        spark.createDataFrame([(p,) for p in points], "v BIGINT"),
        spark.createDataFrame(ranges, "id INT, lo BIGINT, hi BIGINT"), "v", "lo", "hi",
        bin_bits=(8, 12, 32), max_bins=4).collect())
    assert got == sorted((p, i) for p in points for i, lo, hi in ranges if lo <= p <= hi)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from([200, 404, 500])), min_size=0, max_size=30))
def test_main_and_side_cover_the_input(spark, statuses):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(statuses)], "view_id BIGINT, status INT")
    routed = split_stream(df, F.col("status") == 200).collect()
    assert sorted(r.view_id for r in routed) == list(range(len(statuses)))
    assert all((r.route == "main") == (r.status == 200) for r in routed)


def _uncoalesced(spark):
    """Keep every shuffle partition: tiny test inputs would otherwise be merged into one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _restore(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_hot_key_running_total_is_spread_over_buckets(spark):
    base = dt.datetime(2025, 3, 1)
    rows = [(s, 1 if s % 10 else 2, 1, base) for s in range(5000)]
    df = spark.createDataFrame(rows, "seq BIGINT, user_id BIGINT, amount INT, ts TIMESTAMP")
    _uncoalesced(spark)
    try:
        out = running_total(df, ["user_id"], "seq", "amount", "run", buckets=8)
        tasks = out.where("user_id = 1").select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks > 1
        assert out.where("user_id = 1").agg(F.max("run")).first()[0] == 4500
    finally:
        _restore(spark)


def test_popular_author_fan_out_is_produced_by_many_tasks(spark):
    from weft.operators.feeds import fan_out

    t = dt.datetime(2025, 3, 1)
    posts = spark.createDataFrame([(i, 7, t + dt.timedelta(minutes=i), "x") for i in range(20)],
                                  "post_id BIGINT, author BIGINT, ts TIMESTAMP, content STRING")
    edges = spark.createDataFrame([(r, 7) for r in range(3000)], "follower BIGINT, followee BIGINT")
    _uncoalesced(spark)
    try:
        inbox = fan_out(posts, edges).select(F.spark_partition_id().alias("p"))
        assert inbox.count() == 3000 * 20
        assert inbox.distinct().count() > 1
    finally:
        _restore(spark)
