"""File-layout jobs: streaming landed text files, packing small files, month folders by file time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.time import utc_text
from weft.sinks.files import write_partitioned, write_sequence_file
from weft.sources.files import read_sequence_file, read_whole_files
from weft.streaming.replay import run_available
from weft.streaming.text import stream_lines

#: Content that one packed file holds, about.
PACKED_BYTES = 256_000_000


def land_text_files(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files arriving under ``landing`` (sub-folders too) into a line table.

    The query keeps its read position in ``checkpoint``: rerunning it picks up
    only files that landed since, and never appends a file twice.
    """
    lines = stream_lines(spark, landing, recursive=True, files_per_trigger=files_per_trigger)
    q = (lines.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_available(q)
    return spark.read.parquet(table_path)


def compact_small_files(spark: SparkSession, source: str, dest: str, files: int | None = None) -> DataFrame:
    """Pack every file under ``source`` into SequenceFiles of (file name, bytes): ``files`` of them, or one per 256 MB.

    The small files are read in parallel as whole-file records, spread over as
    many tasks as there are files to write, and written; the packed records are read back.
    """
    whole = read_whole_files(spark, source).select(F.col("path").alias("key"), F.col("content").alias("value"))
    if files is None:
        size = read_whole_files(spark, source).agg(F.sum("length")).first()[0]
        files = 1 + (size or 0) // PACKED_BYTES
    write_sequence_file(whole.repartition(files), dest, "key", "value")
    packed = spark.sparkContext.sequenceFile(dest, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.BytesWritable")
    return packed.toDF(["name", "content"]).select(
        F.regexp_extract("name", r"([^/]+)$", 1).alias("name"), F.length("content").alias("length"),
        F.md5("content").alias("md5"))


def partition_files_by_month(spark: SparkSession, source: str, dest: str, fmt: str = "parquet") -> DataFrame:
    """Rewrite the rows of every data file under ``source`` into ``dest/month=yyyyMM`` by file modification time."""
    rows = spark.read.format(fmt).option("recursiveFileLookup", "true").load(source)
    tagged = rows.withColumn("month", utc_text(F.col("_metadata.file_modification_time"), "yyyyMM"))
    write_partitioned(tagged, dest, ["month"], fmt, mode="overwrite")
    back = spark.read.format(fmt).load(dest)
    return back.groupBy(F.col("month").cast("string").alias("month")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
