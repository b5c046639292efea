"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "access_lines", "ip_blocks", "flow_records", "video_lines", "page_views", "topic_records",
    "order_events", "goods", "user_cells", "blog_posts", "follow_log", "profile_docs",
]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}")) if abs(v) > 2**53 else ("i", v)
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    return ("s", v)


def _key(row):
    return tuple(repr(x) for x in row)


def compare(spark_df, sql: str, base_dir: str) -> tuple[bool, str]:
    """Order-insensitive comparison of a DataFrame with the SQL result; returns (same, message)."""
    cols, expected = duckdb_rows(sql, base_dir)
    got_rows = spark_df.collect()
    if list(spark_df.columns) != list(cols):
        return False, f"columns differ: spark={spark_df.columns} sql={cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(exp):
        return False, f"row counts differ: spark={len(got)} sql={len(exp)}"
    for a, b in zip(got, exp):
        if a != b:
            return False, f"first difference: spark={a} sql={b}"
    return True, f"{len(got)} rows equal"
