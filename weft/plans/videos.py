"""Video record cleaning over landed tab-separated ``video_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import read_double
from weft.functions.text import split_keep_inner
from weft.operators.aggregates import copies_once
from weft.session import materialize
from weft.sources.tables import read_table

VIDEO_FIELDS = ["video_id", "uploader", "age", "category", "length", "views", "rate", "ratings", "comments"]
_NUMERIC = {"age": "bigint", "length": "bigint", "views": "bigint", "rate": "double", "ratings": "bigint",
            "comments": "bigint"}


def clean_video_records(lines: DataFrame) -> DataFrame:
    """Drop lines with fewer than nine tab fields; clean the category; keep every related id.

    Trailing tabs are removed before splitting, inner empty fields are kept.
    The category loses its space characters (``A & B`` becomes ``A&B``), and
    ``cleaned_line`` is the nine fields followed by the related ids joined by
    ``&``, with no trailing separator.
    """
    f = lines.withColumn("_f", split_keep_inner("line", "\t", trailing="\t")).where(F.size("_f") >= 9)
    fields = {name: F.get("_f", i) for i, name in enumerate(VIDEO_FIELDS)}
    fields["category"] = F.replace(fields["category"], F.lit(" "), F.lit(""))
    related = F.filter(F.col("_f"), lambda x, i: i >= 9)
    base_line = F.concat_ws("\t", *[fields[n] for n in VIDEO_FIELDS])
    cleaned_line = F.when(F.size(related) > 0, F.concat(base_line, F.lit("\t"), F.array_join(related, "&"))).otherwise(base_line)
    out = [F.col("line_id")]
    for name in VIDEO_FIELDS:
        c = fields[name]
        kind = _NUMERIC.get(name)
        out.append((read_double(c) if kind == "double" else c.try_cast(kind) if kind else c).alias(name))
    out += [related.alias("related_ids"), cleaned_line.alias("cleaned_line")]
    return f.select(*out)


def video_record_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean landed video lines and write them as a table; returns the written table."""
    lines = copies_once(read_table(spark, base_dir, "video_lines"))
    return materialize(clean_video_records(lines), "clean-videos")


VIDEO_RECORD_CLEANING_SQL = """
WITH l AS (SELECT DISTINCT line_id, line FROM video_lines),
s AS (SELECT line_id, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM l),
k AS (SELECT line_id, f, replace(f[4], ' ', '') AS category, f[10:] AS related FROM s WHERE len(f) >= 9)
SELECT line_id, f[1] AS video_id, f[2] AS uploader, TRY_CAST(f[3] AS BIGINT) AS age, category,
       TRY_CAST(f[5] AS BIGINT) AS length, TRY_CAST(f[6] AS BIGINT) AS views, TRY_CAST(f[7] AS DOUBLE) AS rate,
       TRY_CAST(f[8] AS BIGINT) AS ratings, TRY_CAST(f[9] AS BIGINT) AS comments, related AS related_ids,
       concat_ws(chr(9), f[1], f[2], f[3], category, f[5], f[6], f[7], f[8], f[9])
         || CASE WHEN len(related) > 0 THEN chr(9) || array_to_string(related, '&') ELSE '' END AS cleaned_line
FROM k
"""
