"""Goods dimension jobs: cleaning the quoted export, features, text lines and record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import read_double
from weft.functions.udfs import register_sql_function
from weft.operators.features import category_index, drop_missing, min_max_scale, one_hot_long, strip_quotes
from weft.functions.time import utc_text
from weft.operators.joins import broadcast_if_small
from weft.session import scratch_path
from weft.sinks.files import write_exact
from weft.sources.files import load_table
from weft.sources.tables import read_table, schema_of

GOODS_KEYS = ["product_id", "updated_at"]
CATEGORY_COLUMNS = ["brand", "type"]


def goods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The goods export as landed."""
    return read_table(spark, base_dir, "goods")


def clean_goods(raw: DataFrame) -> DataFrame:
    """Strip quotes from brand, size and price, drop rows missing one of them, read numbers."""
    unquoted = strip_quotes(raw, ["brand", "size", "price"])
    present = drop_missing(unquoted, ["brand", "size", "price"], sentinel="null")
    typed = present.withColumns({"size": read_double(F.col("size")), "price": read_double(F.col("price"))})
    return typed.where(F.col("size").isNotNull() & F.col("price").isNotNull()).select(
        "product_id", "updated_at", "product_name", "type", "brand", "size", "price", "manufacturer"
    )


def clean_goods_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods with quotes stripped, numbers read and incomplete rows dropped."""
    return clean_goods(goods(spark, base_dir))


def goods_name_contains(spark: SparkSession, base_dir: str, needle: str = "phone") -> DataFrame:
    """Goods whose product name contains ``needle``, case-sensitive."""
    g = goods(spark, base_dir)
    return g.where(F.col("product_name").contains(F.lit(needle))).select("product_id", "updated_at", "product_name")


def goods_min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and price of cleaned goods scaled to [0, 1]."""
    cleaned = clean_goods(goods(spark, base_dir)).select(*GOODS_KEYS, "size", "price")
    return min_max_scale(cleaned, ["size", "price"]).select(
        *GOODS_KEYS, "size", "price", "size_scaled", "price_scaled"
    )


def goods_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand and type categories numbered from 0, most frequent first."""
    return category_index(clean_goods(goods(spark, base_dir)), CATEGORY_COLUMNS)


def goods_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot brand and type entries of cleaned goods in long form, no category dropped."""
    cleaned = clean_goods(goods(spark, base_dir))
    index = category_index(cleaned, CATEGORY_COLUMNS)
    return one_hot_long(cleaned, GOODS_KEYS, CATEGORY_COLUMNS, index)


def feature_table(cleaned: DataFrame) -> DataFrame:
    """Scaled size and price, and for brand and type an array of 0/1 entries, one per category.

    Entry ``i`` of ``brand_is`` or ``type_is`` is 1 for the category with index ``i``; a null has only
    zeros. The columns stay the same however many categories there are.
    """
    index = category_index(cleaned, CATEGORY_COLUMNS)
    widths = {r["column"]: r["width"] for r in index.groupBy("column").agg(F.count(F.lit(1)).alias("width")).collect()}
    out = min_max_scale(cleaned, ["size", "price"])
    entries = []
    for c in CATEGORY_COLUMNS:
        found = index.where(F.col("column") == c).select(F.col("category").alias(c), F.col("index").alias(f"_{c}"))
        out = out.join(broadcast_if_small(found), c, "left")
        before, after = F.coalesce(f"_{c}", F.lit(widths.get(c, 0))), F.lit(widths.get(c, 0)) - 1
        entries.append(F.concat(
            F.array_repeat(F.lit(0.0), before),
            F.when(F.col(f"_{c}").isNull(), F.array().cast("array<double>")).otherwise(F.array(F.lit(1.0))),
            F.array_repeat(F.lit(0.0), F.greatest(after - before, F.lit(0)))).alias(f"{c}_is"))
    return out.select(*GOODS_KEYS, "size_scaled", "price_scaled", *entries)


def goods_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned goods as scaled numbers plus 0/1 entries per brand and type category."""
    return feature_table(clean_goods(goods(spark, base_dir)))


def distinct_goods_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw (type, brand) pairs; a null brand forms its own pair."""
    return goods(spark, base_dir).select("type", "brand").distinct()


def goods_per_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per goods type whatever its case, by SQL with the case functions ``upper_case`` and ``lower_case``."""
    register_sql_function(spark, "upper_case", "s STRING", "STRING", "upper(s)")
    register_sql_function(spark, "lower_case", "s STRING", "STRING", "lower(s)")
    return spark.sql("""
        SELECT lower_case(type) AS type, count(DISTINCT product_id) AS products, count(DISTINCT type) AS spellings
        FROM {goods} GROUP BY lower_case(type)""", goods=goods(spark, base_dir))


def delimited_line(cols: list, sep: str = ",") -> F.Column:
    """One text line of the columns joined by ``sep``, each null as an empty field (no quoting)."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def export_goods_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods rows as comma-separated lines, nulls as empty fields."""
    g = goods(spark, base_dir)
    fields = [F.col(c) for c in ["product_id", "product_name", "type", "brand", "size", "price", "manufacturer"]]
    fields.append(utc_text("updated_at", "yyyy-MM-dd HH:mm:ss"))
    return g.select("product_id", "updated_at", delimited_line(fields).alias("line"))


def export_sequence_file(spark: SparkSession, base_dir: str, out_path: str | None = None,
                         codec: str = "org.apache.hadoop.io.compress.DefaultCodec") -> DataFrame:
    """Write (product_id, goods line) pairs as a compressed SequenceFile, in parallel.

    Each task writes its own part file; the pairs are read back from the files
    and returned as ``(key, value)`` rows.
    """
    lines = export_goods_lines(spark, base_dir).select("product_id", "line")
    path = out_path or scratch_path(spark, "goods-seq")
    lines.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path, codec)
    back = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return back.toDF(["key", "value"])


def goods_table_load(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Export the goods as delimited text and load them into a typed catalog table, in two loads.

    Without a name the table is new in every run, so a run that is tried again never finds the rows of the first.
    """
    root = scratch_path(spark, "goods-table")
    name = table or "goods_" + root.rsplit("-", 1)[-1]
    second = F.pmod(F.xxhash64("product_id"), F.lit(2)) == 1
    for load, rows in (("first", ~second), ("second", second)):
        write_exact(goods(spark, base_dir).where(rows), f"{root}/{load}")
        loaded = load_table(spark, name, schema_of("goods"), f"{root}/{load}", f"{root}/table")
    return loaded


_CLEAN_CTE = """
WITH u AS (SELECT product_id, updated_at, product_name, type, replace(brand, '"', '') AS brand,
                  replace(size, '"', '') AS size, replace(price, '"', '') AS price, manufacturer FROM goods),
c AS (SELECT product_id, updated_at, product_name, type, brand, TRY_CAST(size AS DOUBLE) AS size,
             TRY_CAST(price AS DOUBLE) AS price, manufacturer FROM u
      WHERE brand IS NOT NULL AND size IS NOT NULL AND price IS NOT NULL
        AND brand <> 'null' AND size <> 'null' AND price <> 'null'),
g AS (SELECT * FROM c WHERE size IS NOT NULL AND price IS NOT NULL)
"""

CLEAN_GOODS_ROWS_SQL = _CLEAN_CTE + "SELECT * FROM g"

GOODS_NAME_CONTAINS_SQL = """
SELECT product_id, updated_at, product_name FROM goods WHERE contains(product_name, 'phone')
"""

GOODS_MIN_MAX_SCALE_SQL = _CLEAN_CTE + """,
s AS (SELECT min(size) AS mns, max(size) AS mxs, min(price) AS mnp, max(price) AS mxp FROM g)
SELECT product_id, updated_at, size, price,
       CASE WHEN mxs = mns THEN 0.5 ELSE (size - mns) / (mxs - mns) END AS size_scaled,
       CASE WHEN mxp = mnp THEN 0.5 ELSE (price - mnp) / (mxp - mnp) END AS price_scaled
FROM g, s
"""

GOODS_CATEGORY_INDEX_SQL = _CLEAN_CTE + """,
k AS (SELECT 'brand' AS "column", brand AS category, count(*) AS rows FROM g GROUP BY brand
      UNION ALL SELECT 'type', type, count(*) FROM g GROUP BY type)
SELECT "column", category,
       (row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, category) - 1)::INTEGER AS index,
       rows::BIGINT AS rows
FROM k
"""

GOODS_ONE_HOT_SQL = (
    _CLEAN_CTE + """,
k AS (SELECT 'brand' AS col, brand AS category, count(*) AS rows FROM g GROUP BY brand
      UNION ALL SELECT 'type', type, count(*) FROM g GROUP BY type),
i AS (SELECT col, category, (row_number() OVER (PARTITION BY col ORDER BY rows DESC, category) - 1)::INTEGER AS idx,
             (count(*) OVER (PARTITION BY col))::INTEGER AS width FROM k),
l AS (SELECT product_id, updated_at, 'brand' AS col, brand AS category FROM g
      UNION ALL SELECT product_id, updated_at, 'type', type FROM g)
SELECT l.product_id, l.updated_at, l.col AS "column", i.idx AS position, i.width, 1.0::DOUBLE AS value
FROM l JOIN i ON l.col = i.col AND l.category = i.category
""")

DISTINCT_GOODS_TYPES_SQL = "SELECT DISTINCT type, brand FROM goods"

EXPORT_GOODS_LINES_SQL = """
SELECT product_id, updated_at,
  concat_ws(',', coalesce(product_id, ''), coalesce(product_name, ''), coalesce(type, ''), coalesce(brand, ''),
            coalesce(size, ''), coalesce(price, ''), coalesce(manufacturer, ''),
            coalesce(strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '')) AS line
FROM goods
"""

GOODS_TABLE_LOAD_SQL = "SELECT * FROM goods"

GOODS_PER_TYPE_SQL = """
SELECT lower(type) AS type, count(DISTINCT product_id) AS products, count(DISTINCT goods.type) AS spellings FROM goods GROUP BY lower(goods.type)
"""
