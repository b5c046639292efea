"""Declared schemas of the landed project tables and a reader that applies them.

Every job reads its inputs with an explicit schema, so a changed file layout
fails loudly at the scan instead of silently changing types, and Parquet scans
prune to the columns a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "access_lines": "line_id BIGINT, arrived_at TIMESTAMP, line STRING",
    "ip_blocks": (
        "block_id BIGINT, lo_ip STRING, hi_ip STRING, lo BIGINT, hi BIGINT, continent STRING, "
        "country STRING, province STRING, city STRING, district STRING, isp STRING, "
        "area_code STRING, country_code STRING, longitude DOUBLE, latitude DOUBLE"
    ),
    "flow_records": (
        "record_id BIGINT, phone STRING, mac STRING, ip STRING, host STRING, site_type STRING, "
        "up_flow INT, down_flow INT, up_count_flow INT, down_count_flow INT, status INT, "
        "recorded_at TIMESTAMP"
    ),
    "video_lines": "line_id BIGINT, line STRING",
    "page_views": (
        "view_id BIGINT, ts TIMESTAMP, arrived_at TIMESTAMP, url STRING, status INT, "
        "zip_code INT, user_id BIGINT"
    ),
    "topic_records": (
        "topic STRING, partition INT, offset BIGINT, msg_key STRING, msg_value STRING, "
        "produced_at TIMESTAMP"
    ),
    "order_events": (
        "seq BIGINT, order_id BIGINT, user_id BIGINT, product_id STRING, amount INT, "
        "price DOUBLE, event_time TIMESTAMP, arrived_at TIMESTAMP"
    ),
    "goods": (
        "product_id STRING, product_name STRING, type STRING, brand STRING, size STRING, "
        "price STRING, manufacturer STRING, updated_at TIMESTAMP"
    ),
    "user_cells": "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING",
    "blog_posts": "post_id BIGINT, author BIGINT, ts TIMESTAMP, content STRING",
    "follow_log": "event_id BIGINT, follower BIGINT, followee BIGINT, action STRING, ts TIMESTAMP",
    "profile_docs": (
        "op_id BIGINT, doc_id STRING, op STRING, ts TIMESTAMP, id BIGINT, name STRING, "
        "address STRING, phone STRING, email STRING, say STRING, age INT, sex INT"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def schema_of(name: str) -> str:
    """DDL schema string of a landed table, for stream readers that require one."""
    return SCHEMAS[name]
