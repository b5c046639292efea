"""Readers, writers, SQL functions, vector columns, side files, key-value merges and stream SQL."""

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from weft.functions.udfs import map_with_side_file, register_python_function, register_sql_function, vector_columns
from weft.session import scratch_path
from weft.sinks.files import to_delimited_lines, write_csv, write_partitioned, write_sequence_file, write_text
from weft.sources.files import (read_delimited, read_key_value_text, read_sequence_file, read_text,
                                read_whole_files)
from weft.streaming.sinks import last_value_per_key
from weft.streaming.text import stream_json_table, stream_sql


def test_sql_functions_run_from_sql(spark):
    register_sql_function(spark, "upper_text", "s STRING", "STRING", "upper(s)")
    register_python_function(spark, "lower_text", lambda s: s.str.lower(), "string")
    row = spark.sql("SELECT upper_text('aB') AS u, lower_text('aB') AS l").first()
    assert (row.u, row.l) == ("AB", "ab")


def test_a_folder_with_most_rows_is_written_by_several_tasks(spark):
    root = scratch_path(spark, "hot-folder")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100000")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 50 == 0, "rare").otherwise("hot").alias("part"), F.rand(1).alias("x"))
        write_partitioned(rows, root, ["part"])
    finally:
        spark.conf.set(size, before)
    assert len([f for f in os.listdir(f"{root}/part=hot") if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(root).groupBy("part").count().orderBy("part").collect() == [("hot", 196_000), ("rare", 4_000)]


def test_vector_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None)], "a DOUBLE, b DOUBLE")
    rows = vector_columns(df, ["a", "b"]).collect()
    assert rows[0].features == [1.0, 2.0] and rows[0].features_text == "[1.0,2.0]"


def test_side_file_is_loaded_per_task(spark):
    side = os.path.join(tempfile.mkdtemp(prefix="run-side-"), "codes.csv")
    pd.DataFrame({"k": [1, 2], "name": ["one", "two"]}).to_csv(side, index=False)

    def attach(batch, path):
        codes = dict(pd.read_csv(path).values.tolist())
        return batch.assign(name=batch["k"].map(codes))

    out = map_with_side_file(spark.createDataFrame([(1,), (2,), (3,)], "k BIGINT"), side, attach, "k BIGINT, name STRING")
    assert sorted((r.k, r.name) for r in out.collect()) == [(1, "one"), (2, "two"), (3, None)]


def test_text_round_trips_and_key_value_split(spark):
    root = scratch_path(spark, "t-io")
    lines = spark.createDataFrame([("hello@sep@world",), ("count@sep@",), ("hello",), ("a@sep@b@sep@c",)], "value STRING")
    write_text(lines, f"{root}/kv/nested")
    back = read_key_value_text(spark, f"{root}/kv/nested", "@sep@").collect()
    assert sorted((r.key, r.value) for r in back) == [("a", "b@sep@c"), ("count", ""), ("hello", ""), ("hello", "world")]
    assert read_text(spark, f"{root}/kv", recursive=True).count() == 4


def test_delimited_files_and_partitions(spark):
    root = scratch_path(spark, "t-csv")
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.5)], "id INT, s STRING, d DOUBLE")
    write_csv(df, f"{root}/pipe", sep="::")
    back = read_delimited(spark, f"{root}/pipe", "id INT, s STRING, d DOUBLE", sep="::")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", None), (2, None, 3.5)]
    assert sorted(r.value for r in to_delimited_lines(df).collect()) == ["1,a,", "2,,3.5"]
    write_partitioned(df, f"{root}/parts", ["id"])
    assert sorted(d for d in os.listdir(f"{root}/parts") if d.startswith("id=")) == ["id=1", "id=2"]


def test_sequence_and_whole_files(spark):
    root = scratch_path(spark, "t-seq")
    df = spark.createDataFrame([("k1", "v1"), ("k2", "v2")], "k STRING, v STRING")
    write_sequence_file(df, f"{root}/seq", "k", "v")
    assert sorted(tuple(r) for r in read_sequence_file(spark, f"{root}/seq").collect()) == [("k1", "v1"), ("k2", "v2")]
    files = read_whole_files(spark, f"{root}/seq")
    assert files.where(F.col("name").startswith("part-")).count() >= 1


def test_last_value_per_key_ignores_older_rows(spark):
    t = dt.datetime(2025, 3, 1)
    merge = last_value_per_key(["user_id"], ["ts", "view_id"], ["url"])
    first = spark.createDataFrame([(1, t, 5, "/a"), (1, t, 6, "/b")], "user_id BIGINT, ts TIMESTAMP, view_id BIGINT, url STRING")
    snap = merge(first, None)
    late = spark.createDataFrame([(1, t - dt.timedelta(1), 9, "/old")], "user_id BIGINT, ts TIMESTAMP, view_id BIGINT, url STRING")
    assert [r.url for r in merge(late, snap).collect()] == ["/b"]


def test_stream_sql_and_json_table(spark):
    root = scratch_path(spark, "t-ssql")
    spark.createDataFrame([('{"user_id": 1, "status": "success", "extra": 1}',), ('{"user_id": 2}',)],
                          "value STRING").write.text(f"{root}/in")
    stream = spark.readStream.schema("value STRING").text(f"{root}/in")
    decoded = stream_json_table(stream, "value", "user_id BIGINT, status STRING")
    kept = stream_sql(decoded, "statuses", "SELECT user_id FROM statuses WHERE status = 'success'")
    q = kept.writeStream.format("memory").queryName("t_ssql").trigger(availableNow=True).start()
    q.awaitTermination()
    assert [r.user_id for r in spark.table("t_ssql").collect()] == [1]
