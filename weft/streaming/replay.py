"""Replay a table as a stream of landed files, in arrival order.

A backfill or a test needs a stream whose micro-batches arrive in the order the
rows originally did. ``land_in_order`` writes the table into a new wave folder
under a landing root as ``n_files`` Parquet files holding consecutive ranges of
the arrival columns (one range per file, written in parallel by a
range-partitioned write), then stamps the files with modification times later
than every file already landed. A file stream over the root, reading one file
per trigger, then sees the rows range by range, as they arrived. Landing a
second wave later continues the same stream, which is how restarts are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weft.session import scratch_path

#: Rows of a landed file, about: one task sorts and writes them, and one reads them.
FILE_ROWS = 100_000

_BASE_MTIME_MS = 1_000_000_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _data_files(spark: SparkSession, root: str) -> list:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("part-"):
            out.append(st)
    return out


def land_in_order(df: DataFrame, order: str | list[str], n_files: int, root: str | None = None) -> str:
    """Land ``df`` as a new wave of ``n_files`` arrival-ordered files under ``root``; returns ``root``."""
    spark = df.sparkSession
    dest_root = root or scratch_path(spark, "landing")
    landed = _data_files(spark, dest_root)
    wave = f"{dest_root}/wave-{len({str(s.getPath().getParent()) for s in landed}):05d}"
    cols = [order] if isinstance(order, str) else list(order)
    df.repartitionByRange(n_files, *cols).sortWithinPartitions(*cols).write.mode("errorifexists").parquet(wave)
    fs, _ = _fs(spark, wave)
    new = sorted((s.getPath() for s in _data_files(spark, wave)), key=lambda x: x.getName())
    for i, f in enumerate(new):
        fs.setTimes(f, _BASE_MTIME_MS + (len(landed) + i) * 1000, -1)
    return dest_root


def enough_files(rows: int, least: int) -> int:
    """Files to land ``rows`` in, ``least`` or more, so that no task holds a fixed share of a large table."""
    return max(least, -(-rows // FILE_ROWS))


def end_stream(row: DataFrame, root: str) -> None:
    """Land ``row``, one row far later than all others and empty otherwise, as the last of a replayed stream.

    It moves the watermark past everything that is still open, so that it is closed and emitted. A
    live stream does without: later rows do the same.
    """
    land_in_order(row, row.columns[0], 1, root)


def read_landed(spark: SparkSession, root: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Stream the files landed under ``root`` (all waves) with a declared schema, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(root)
    )


def files_per_batch(spark: SparkSession, root: str, batches: int) -> int:
    """Files a batch must take to read all that has landed in about ``batches`` batches.

    A range-partitioned write may give more files than asked for, and each batch of a keyed stream
    opens and commits the state of every shuffle partition.
    """
    return max(1, -(-len(_data_files(spark, root)) // batches))


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
