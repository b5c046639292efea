"""Streams of text lines from a landing folder and stream-side encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_lines(spark: SparkSession, folder: str, recursive: bool = True, files_per_trigger: int | None = None,
                 with_source: bool = True) -> DataFrame:
    """Lines of new text files in ``folder`` (sub-folders too), with the file each came from."""
    reader = spark.readStream.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = reader.load(folder)
    if with_source:
        df = df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"))
    return df


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Development-only socket source: it cannot replay, so it gives no delivery guarantee."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def to_topic_messages(df: DataFrame, key: str, id_cols: list[str]) -> DataFrame:
    """Keyed JSON messages with a unique ``msg_id`` so consumers can drop at-least-once repeats."""
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("value"),
        F.sha2(F.concat_ws("|", *[F.col(c).cast("string") for c in id_cols]), 256).alias("msg_id"),
    )


def write_topic(df: DataFrame, topic: str, bootstrap: str, checkpoint: str | None = None):
    """Write key/value rows to a Kafka topic (stream or batch); needs the Kafka connector."""
    if df.isStreaming:
        return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    df.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option(
        "topic", topic).save()
    return None


def stream_json_table(df: DataFrame, col: str, schema: str) -> DataFrame:
    """Decode JSON messages with a declared schema: missing fields are null, undeclared ones dropped."""
    return df.select("*", F.from_json(F.col(col), schema).alias("_j")).select("*", "_j.*").drop("_j")


def stream_sql(df: DataFrame, view: str, query: str) -> DataFrame:
    """Continuous SQL (select, filter, project) over a streaming DataFrame registered as ``view``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
