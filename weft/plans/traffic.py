"""Mobile traffic jobs over ``flow_records``: totals per phone, ordered and routed outputs, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.net import ip_to_number as ip_number_expr
from weft.functions.text import java_string_hash, shard_abs, shard_mask, strip_whitespace
from weft.operators.aggregates import copies_once
from weft.operators.ordering import with_row_index
from weft.operators.routing import route_by_prefix
from weft.session import scratch_path
from weft.sinks.files import write_partitioned
from weft.sources.tables import read_table

COUNTERS = ["up_flow", "down_flow", "up_count_flow", "down_count_flow"]
PHONE_PREFIXES = ["135", "136", "137", "138", "139"]  # prefixes routed to outputs 0 to 4


def flow_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic records, one row per record_id."""
    return copies_once(read_table(spark, base_dir, "flow_records"))


def traffic_totals(records: DataFrame) -> DataFrame:
    """Sum the four counters per trimmed phone as bigint (no 32-bit wrap), with the record count."""
    phones = records.withColumn("phone", strip_whitespace("phone")).where(
        F.col("phone").isNotNull() & (F.col("phone") != "")
    )
    return phones.groupBy("phone").agg(
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in COUNTERS],
        F.count(F.lit(1)).cast("bigint").alias("records"),
    )


def ip_to_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's IP text with its 32-bit number, null when not a dotted IPv4 address."""
    return flow_records(spark, base_dir).select("record_id", "ip", ip_number_expr("ip").alias("ip_number"))


def phone_traffic_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four traffic counters summed per trimmed phone number, as bigint."""
    return traffic_totals(flow_records(spark, base_dir))


def phone_traffic_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals numbered from 1 by down_flow, then up_count_flow, then phone; ties all kept."""
    totals = traffic_totals(flow_records(spark, base_dir)).drop("records")
    indexed = with_row_index(totals, ["down_flow", "up_count_flow", "phone"], "position", start=1)
    return indexed.select("position", "phone", *COUNTERS)


def phone_traffic_by_prefix(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Totals routed by phone prefix 135..139 to outputs 0..4, anything else to 5.

    The totals are written with one folder per route and the routed rows are
    returned from the written layout.
    """
    totals = traffic_totals(flow_records(spark, base_dir)).drop("records")
    routed = route_by_prefix(totals, "phone", PHONE_PREFIXES, "route")
    path = out_path or scratch_path(spark, "traffic-by-prefix")
    write_partitioned(routed, path, ["route"], mode="overwrite")
    back = spark.read.parquet(path)
    return back.select("phone", F.col("route").cast("int").alias("route"), *COUNTERS)


def user_shard_assignment(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Shard of every distinct phone under both key-hash rules of message producers."""
    phones = (
        flow_records(spark, base_dir).select(strip_whitespace("phone").alias("phone"))
        .where(F.col("phone").isNotNull() & (F.col("phone") != "")).distinct()
    )
    h = java_string_hash("phone")
    hashed = phones.withColumn("hash", h)
    return hashed.select(
        "phone", "hash", shard_abs(F.col("hash"), n).alias("shard_abs"), shard_mask(F.col("hash"), n).alias("shard_mask")
    )


_TOTALS_CTE = """
WITH r AS (SELECT DISTINCT * FROM flow_records),
p AS (SELECT regexp_replace(phone, '^\\s+|\\s+$', '', 'g') AS phone, up_flow, down_flow, up_count_flow, down_count_flow FROM r),
t AS (SELECT phone, sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow,
             sum(up_count_flow)::BIGINT AS up_count_flow, sum(down_count_flow)::BIGINT AS down_count_flow,
             count(*)::BIGINT AS records
      FROM p WHERE phone IS NOT NULL AND phone <> '' GROUP BY phone)
"""

PHONE_TRAFFIC_TOTALS_SQL = _TOTALS_CTE + "SELECT * FROM t"

PHONE_TRAFFIC_SORTED_SQL = _TOTALS_CTE + """
SELECT row_number() OVER (ORDER BY down_flow, up_count_flow, phone)::BIGINT AS position,
       phone, up_flow, down_flow, up_count_flow, down_count_flow FROM t
"""

PHONE_TRAFFIC_BY_PREFIX_SQL = _TOTALS_CTE + """
SELECT phone, CASE WHEN starts_with(phone, '135') THEN 0 WHEN starts_with(phone, '136') THEN 1
                   WHEN starts_with(phone, '137') THEN 2 WHEN starts_with(phone, '138') THEN 3
                   WHEN starts_with(phone, '139') THEN 4 ELSE 5 END::INTEGER AS route,
       up_flow, down_flow, up_count_flow, down_count_flow FROM t
"""

IP_TO_NUMBER_SQL = """
WITH r AS (SELECT DISTINCT record_id, ip FROM flow_records)
SELECT record_id, ip,
  CASE WHEN regexp_matches(ip, '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+$')
        AND list_bool_and(list_transform(string_split(ip, '.'),
              lambda x: length(ltrim(x, '0')) <= 3 AND coalesce(TRY_CAST(nullif(ltrim(x, '0'), '') AS INTEGER), 0) <= 255))
       THEN (list_reduce(list_transform(string_split(ip, '.'),
              lambda x: coalesce(TRY_CAST(nullif(ltrim(x, '0'), '') AS BIGINT), 0)), lambda a, b: a * 256 + b))::BIGINT
  END AS ip_number
FROM r
"""

USER_SHARD_ASSIGNMENT_SQL = """
WITH p AS (SELECT DISTINCT regexp_replace(phone, '^\\s+|\\s+$', '', 'g') AS phone FROM flow_records),
q AS (SELECT phone FROM p WHERE phone IS NOT NULL AND phone <> ''),
h AS (SELECT phone, list_reduce(list_transform(string_split(phone, ''), lambda c: unicode(c)::BIGINT),
                                lambda a, b: (a * 31 + b) % 4294967296, 0::BIGINT) AS u FROM q),
s AS (SELECT phone, (CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END)::INTEGER AS hash FROM h)
SELECT phone, hash, abs(hash % 3)::INTEGER AS shard_abs, ((hash & 2147483647) % 3)::INTEGER AS shard_mask FROM s
"""
