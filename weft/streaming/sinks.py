"""Exactly-once micro-batch sinks built on ``foreachBatch``.

``foreachBatch`` may run a batch again after a failure. Every sink here makes
that harmless: a batch writes into a folder named by its batch id (overwritten
on a retry) and is committed by a marker file written last; a batch id already
committed is skipped. Readers see committed batches only.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.streaming.replay import run_available


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a marker file that holds ``text``; it appears under its name when it is complete."""
    fs, p = _fs(spark, f"{path}.part")
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(p, _fs(spark, path)[1])


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a marker file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def committed_batches(spark: SparkSession, commit_dir: str) -> list[int]:
    """Batch ids whose commit marker exists."""
    if not path_exists(spark, commit_dir):
        return []
    fs, p = _fs(spark, commit_dir)
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())


def read_committed(spark: SparkSession, target: str, commit_dir: str, schema) -> DataFrame:
    """The rows of committed batches of an exactly-once target."""
    ids = committed_batches(spark, commit_dir)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{target}/batch_id={i}" for i in ids])


def first_deliveries(write: Callable[[DataFrame, int], None], keys: Sequence[str], time_col: str,
                     seen: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function passing ``write`` only the rows that no earlier batch delivered.

    A row delivered again repeats its whole content, so its copies share ``keys`` and the day of
    ``time_col``. The keys of each batch are kept under ``seen`` by batch and day, and a batch is
    compared with the days it holds only. No watermark is involved: a row that comes for the first
    time counts, however late it is. A retried batch ignores what its first try left behind.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(F.floor(F.unix_seconds(F.col(time_col).cast("timestamp")) / 86400), F.lit(-1)).cast("long")
        rows = batch.dropDuplicates(list(keys)).withColumn("seen_day", day)
        if path_exists(spark, seen):
            days = [r[0] for r in batch.select(day).distinct().collect()]
            schema = rows.select(*keys, "seen_day", F.lit(0).cast("long").alias("batch_id")).schema
            earlier = spark.read.schema(schema).parquet(seen).where(
                (F.col("batch_id") < batch_id) & F.col("seen_day").isin(days)).select(*keys)
            rows = rows.join(earlier, [rows[k].eqNullSafe(earlier[k]) for k in keys], "left_anti")
        rows = rows.persist()
        try:
            # A day's keys go to one task, or to several if they are many: else every task would write a file for every day.
            rows.select(*keys, "seen_day").hint("rebalance", F.col("seen_day")).write.mode("overwrite").partitionBy("seen_day").parquet(
                f"{seen}/batch_id={batch_id}")
            write(rows.drop("seen_day"), batch_id)
        finally:
            rows.unpersist()

    return run


def insert_new_rows(target: str, commit_dir: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows whose keys the target lacks.

    Rows repeated within a batch, or already stored by an earlier batch, are
    stored once. A retried batch id that was committed is skipped; one that was
    not is rewritten from scratch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{commit_dir}/{batch_id}"
        if path_exists(spark, marker):
            return
        rows = batch.dropDuplicates(list(keys))
        done = [i for i in committed_batches(spark, commit_dir) if i < batch_id]
        if done:
            stored = spark.read.parquet(*[f"{target}/batch_id={i}" for i in done]).select(*keys)
            rows = rows.join(stored, list(keys), "left_anti")
        rows.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        touch(spark, marker)

    return write


#: Parts that a keyed snapshot is stored in. A target keeps the number it began with.
SNAPSHOT_PARTS = 64


def upsert_totals(target: str, commit_dir: str, keys: Sequence[str],
                  merge: Callable[[DataFrame, DataFrame | None], DataFrame],
                  parts: int = SNAPSHOT_PARTS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping a keyed snapshot of absolute totals.

    ``merge(batch, previous_rows)`` returns the new rows of the batch's keys and of all keys in
    ``previous_rows``. Keys are hashed into ``parts``, and a batch reads and writes only the parts that
    its keys fall in, in a folder named by its batch id. The commit marker says which batch wrote each
    part last. So stored rows are never overwritten, and reapplying a committed batch does nothing.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, f"{commit_dir}/{batch_id}"):
            return
        wrote = _last_writers(spark, commit_dir, before=batch_id)
        rows = merge(batch, None)
        if wrote:
            touched = {r[0] for r in rows.select(part).distinct().collect()}
            stored = [_part_path(target, b, p) for p, b in wrote.items() if p in touched]
            if stored:
                rows = merge(batch, spark.read.schema(rows.schema).parquet(*stored))
        folder = f"{target}/batch_id={batch_id}"
        rows.withColumn("snapshot_part", part).repartition("snapshot_part").write.mode("overwrite").partitionBy(
            "snapshot_part").parquet(folder)
        fs, p = _fs(spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        wrote |= {int(n.partition("=")[2]): batch_id for n in names if n.startswith("snapshot_part=")}
        write_marker(spark, f"{commit_dir}/{batch_id}", json.dumps(wrote))

    return write


def _part_path(target: str, batch_id: int, part: int) -> str:
    return f"{target}/batch_id={batch_id}/snapshot_part={part}"


def _last_writers(spark: SparkSession, commit_dir: str, before: int | None = None) -> dict[int, int]:
    """For each part of a snapshot the last committed batch that wrote it."""
    ids = [i for i in committed_batches(spark, commit_dir) if before is None or i < before]
    return {int(p): b for p, b in json.loads(read_marker(spark, f"{commit_dir}/{ids[-1]}")).items()} if ids else {}


def latest_snapshot(spark: SparkSession, target: str, commit_dir: str) -> DataFrame | None:
    """The snapshot after the last committed batch, or None while it has no rows."""
    stored = [_part_path(target, b, p) for p, b in _last_writers(spark, commit_dir).items()]
    return spark.read.parquet(*stored) if stored else None


def tag_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch id as a column."""
    return batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def last_value_per_key(keys: Sequence[str], order: Sequence[str], values: Sequence[str]):
    """Snapshot merge for a key-value sink: per key the row with the greatest ``order`` wins.

    Late rows with a smaller order never replace a stored value.
    """

    def merge(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
        cols = [*order, *values]
        best = batch.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_b"))
        if previous is not None:
            best = best.unionByName(previous.select(*keys, F.struct(*cols).alias("_b")))
            best = best.groupBy(*keys).agg(F.max("_b").alias("_b"))
        return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])

    return merge


def to_jdbc_per_batch(url: str, table: str, properties: dict | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to a database table, tagged with its batch id.

    A retried batch is written again, so readers deduplicate on ``(batch_id, key)``,
    or the table carries a unique key on them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tag_batch(batch, batch_id).write.jdbc(url, table, mode="append", properties=dict(properties or {}))

    return write


def append_rows(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Process all input that has landed and append the rows to Parquet files under ``target``.

    Spark's log in the target names the files of every batch, so after a stop or a failure no row is
    lost and none is there twice.
    """
    run_available(stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
                  .outputMode("append").trigger(availableNow=True).start())


def appended_rows(spark: SparkSession, target: str, schema) -> DataFrame:
    """What ``append_rows`` has written so far."""
    return spark.read.schema(schema).parquet(target)


def write_together(root: str, tables: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes several tables from each batch, all or none of them.

    ``tables`` maps a name to what its table gets of a batch. One marker under ``root/_commits``
    commits the batch in all tables, so ``read_committed`` never sees a row in one that another lacks.
    """
    commits = f"{root}/_commits"

    def write(batch: DataFrame, batch_id: int) -> None:
        if path_exists(batch.sparkSession, f"{commits}/{batch_id}"):
            return
        rows = batch.persist()
        try:
            for name, part in tables.items():
                part(rows).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
        finally:
            rows.unpersist()
        touch(batch.sparkSession, f"{commits}/{batch_id}")

    return write
