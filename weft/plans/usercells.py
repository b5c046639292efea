"""Jobs over the wide-column user table ``user_cells`` (one row per cell version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import cells as C
from weft.session import scratch_path
from weft.sources.tables import read_table

USER_FIELDS = {
    ("f1", "id"): ("id", "int"),
    ("f1", "name"): ("name", "string"),
    ("f1", "age"): ("age", "int"),
    ("f2", "sex"): ("sex", "int"),
    ("f2", "address"): ("address", "string"),
    ("f2", "phone"): ("phone", "string"),
    ("f2", "say"): ("say", "string"),
}


def user_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table's cell versions as landed."""
    return read_table(spark, base_dir, "user_cells")


def cells_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per user from the newest cell versions."""
    rows = C.cells_to_rows(user_cells(spark, base_dir), USER_FIELDS)
    return rows.select("row_key", "id", "name", "age", "sex", "address", "phone", "say")


def cells_get_rows(spark: SparkSession, base_dir: str, key_suffix: str = "7") -> DataFrame:
    """Newest cells of the rows whose key ends in ``key_suffix``: family f2 plus f1:name."""
    cells = user_cells(spark, base_dir)
    keys = cells.select("row_key").where(F.col("row_key").endswith(key_suffix))
    return C.get_rows(cells, keys, families=["f2"], columns=[("f1", "name")]).select(*C.CELL_COLUMNS)


def cells_scan_range(spark: SparkSession, base_dir: str, start: str = "000010000100",
                     stop: str = "000010000200") -> DataFrame:
    """Newest f1 cells of rows with start <= row_key < stop (byte order)."""
    return C.scan_range(user_cells(spark, base_dir), start, stop, families=["f1"]).select(*C.CELL_COLUMNS)


def cells_filter_row_key(spark: SparkSession, base_dir: str, bound: str = "000010000050",
                         prefix: str = "2000") -> DataFrame:
    """Newest cells of rows below a key or with a key prefix, saying which test passed."""
    newest = C.newest_versions(user_cells(spark, base_dir))
    below = F.col("row_key") < F.lit(bound)
    pre = F.col("row_key").startswith(prefix)
    match = F.when(below & pre, "both").when(below, "below").when(pre, "prefix")
    return newest.where(below | pre).select(*C.CELL_COLUMNS, match.alias("match"))


def cells_filter_name_parts(spark: SparkSession, base_dir: str, family_text: str = "F2",
                            qualifier_text: str = "A", value_text: str = "LO") -> DataFrame:
    """Newest cells whose family, qualifier and value contain given texts, ignoring case."""
    return C.filter_cells(user_cells(spark, base_dir), family_text, qualifier_text, value_text).select(*C.CELL_COLUMNS)


def cells_rows_by_column_value(spark: SparkSession, base_dir: str, needle: str = "error",
                               prefix: str = "0000") -> DataFrame:
    """Rows with key prefix ``prefix`` AND (newest f2:say contains ``needle`` OR no f2:say)."""
    cells = user_cells(spark, base_dir).where(F.col("row_key").startswith(prefix))
    rows = C.filter_rows_by_column(cells, "f2", "say", F.col("value").contains(F.lit(needle)), keep_missing=True)
    return rows.select(*C.CELL_COLUMNS)


def cells_page_rows(spark: SparkSession, base_dir: str, page: int = 3, size: int = 5) -> DataFrame:
    """All newest cells of one page of rows in key order."""
    return C.page_rows(user_cells(spark, base_dir), page, size)


def cells_retain_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions kept by the retention rule: at least 3, at most 5, 30 s time to live."""
    return C.retain_versions(user_cells(spark, base_dir), 3, 5, 30_000)


def cells_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete rows ending in 3, the newest f1:age of rows ending in 5, all f2:say of rows ending in 6."""
    cells = user_cells(spark, base_dir)
    keys = cells.select("row_key").distinct()
    rows = keys.where(F.col("row_key").endswith("3"))
    newest_age = keys.where(F.col("row_key").endswith("5")).select(
        "row_key", F.lit("f1").alias("family"), F.lit("age").alias("qualifier"))
    all_say = keys.where(F.col("row_key").endswith("6")).select(
        "row_key", F.lit("f2").alias("family"), F.lit("say").alias("qualifier"))
    return C.delete_cells(cells, rows=rows, newest_of=newest_age, all_versions_of=all_say)


def copy_name_age_columns(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """Put every version of f1:name and f1:age into an (initially empty) target table."""
    cells = user_cells(spark, base_dir)
    empty = spark.createDataFrame([], cells.schema)
    copied = C.copy_columns(cells, [("f1", "name"), ("f1", "age")], empty)
    path = target_path or scratch_path(spark, "copied-cells")
    copied.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*C.CELL_COLUMNS)


_RESOLVED = "WITH v AS (SELECT row_key, family, qualifier, ts, max(value) AS value FROM user_cells GROUP BY ALL)"
_NEWEST = _RESOLVED + """,
n AS (SELECT row_key, family, qualifier, max_by(value, ts) AS value, max(ts) AS ts FROM v GROUP BY ALL)
"""

CELLS_TO_ROWS_SQL = _NEWEST + """
SELECT row_key,
  TRY_CAST(max(value) FILTER (WHERE family = 'f1' AND qualifier = 'id') AS INTEGER) AS id,
  max(value) FILTER (WHERE family = 'f1' AND qualifier = 'name') AS name,
  TRY_CAST(max(value) FILTER (WHERE family = 'f1' AND qualifier = 'age') AS INTEGER) AS age,
  TRY_CAST(max(value) FILTER (WHERE family = 'f2' AND qualifier = 'sex') AS INTEGER) AS sex,
  max(value) FILTER (WHERE family = 'f2' AND qualifier = 'address') AS address,
  max(value) FILTER (WHERE family = 'f2' AND qualifier = 'phone') AS phone,
  max(value) FILTER (WHERE family = 'f2' AND qualifier = 'say') AS say
FROM n GROUP BY row_key
"""

CELLS_GET_ROWS_SQL = _NEWEST + """
SELECT row_key, family, qualifier, ts, value FROM n
WHERE suffix(row_key, '7') AND (family = 'f2' OR (family = 'f1' AND qualifier = 'name'))
"""

CELLS_SCAN_RANGE_SQL = _NEWEST + """
SELECT row_key, family, qualifier, ts, value FROM n
WHERE family = 'f1' AND row_key >= '000010000100' AND row_key < '000010000200'
"""

CELLS_FILTER_ROW_KEY_SQL = _NEWEST + """
SELECT row_key, family, qualifier, ts, value,
  CASE WHEN row_key < '000010000050' AND starts_with(row_key, '2000') THEN 'both'
       WHEN row_key < '000010000050' THEN 'below' ELSE 'prefix' END AS match
FROM n WHERE row_key < '000010000050' OR starts_with(row_key, '2000')
"""

CELLS_FILTER_NAME_PARTS_SQL = _NEWEST + """
SELECT row_key, family, qualifier, ts, value FROM n
WHERE contains(lower(family), 'f2') AND contains(lower(qualifier), 'a') AND contains(lower(value), 'lo')
"""

CELLS_ROWS_BY_COLUMN_VALUE_SQL = _NEWEST + """,
bad AS (SELECT row_key FROM n WHERE family = 'f2' AND qualifier = 'say' AND NOT contains(value, 'error'))
SELECT row_key, family, qualifier, ts, value FROM n
WHERE starts_with(row_key, '0000') AND row_key NOT IN (SELECT row_key FROM bad)
"""

CELLS_PAGE_ROWS_SQL = _NEWEST + """,
k AS (SELECT row_key, row_number() OVER (ORDER BY row_key)::BIGINT AS row_position FROM (SELECT DISTINCT row_key FROM n))
SELECT k.row_position, n.row_key, family, qualifier, ts, value FROM n JOIN k USING (row_key)
WHERE k.row_position BETWEEN 11 AND 15
"""

CELLS_RETAIN_VERSIONS_SQL = _RESOLVED + """,
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC)::INTEGER AS rank FROM v),
m AS (SELECT max(ts) AS as_of FROM v)
SELECT row_key, family, qualifier, ts, value, rank FROM r, m
WHERE rank <= 5 AND (rank <= 3 OR ts >= as_of - 30000)
"""

CELLS_DELETE_SQL = _RESOLVED + """,
a AS (SELECT * FROM v WHERE NOT suffix(row_key, '3')
      AND NOT (suffix(row_key, '6') AND family = 'f2' AND qualifier = 'say')),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM a)
SELECT row_key, family, qualifier, ts, value FROM r
WHERE NOT (suffix(row_key, '5') AND family = 'f1' AND qualifier = 'age' AND rn = 1)
"""

COPY_NAME_AGE_COLUMNS_SQL = _RESOLVED + """
SELECT row_key, family, qualifier, ts, value FROM v WHERE family = 'f1' AND qualifier IN ('name', 'age')
"""
