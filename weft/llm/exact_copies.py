"""Exact copies found by distributed most-significant-first radix partitioning.

Documents start in one group. Each pass splits every group by the next run of bytes of its texts
and lets go of documents that stand alone, so most leave after the first few bytes. A group whose
texts have all ended holds equal texts: the bytes themselves decide, no digest does. Runs grow
from pass to pass, so a text of n bytes needs about log(n) passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import SPACES, read_documents, staged

FIRST_RUN = 64
RUN_GROWTH = 16


def without_spaces(text: Column) -> Column:
    """UTF-8 bytes of ``text`` without white space; a null text has none."""
    return F.encode(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, ""), "UTF-8")


def equal_texts(texts: DataFrame, first_run: int = FIRST_RUN, growth: int = RUN_GROWTH) -> DataFrame:
    """Rows ``(id, keep_id, group_size)`` for the members of every group of two or more equal texts.

    ``texts`` has ``id`` (long), ``rank`` (long) and ``data`` (binary). The member with the highest
    rank stays, the smallest id among those. Counting a group's runs combines on the map side, and
    the join back to its members is an inner merge join whose skewed partitions Spark splits, so a
    group may hold any share of the table; the table of groups grows with the corpus and is never broadcast. Only members of groups go on to the next pass.
    """
    left = texts.select("id", "rank", F.lit(0).cast("long").alias("group"), "data")
    width, ended = first_run, []
    while True:
        runs = left.withColumn("run", F.substring("data", 1, width))
        groups = staged(
            runs.groupBy("group", "run")
            .agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("part"),
                 F.max(F.struct("rank", (-F.col("id")).alias("id"))).alias("best"))
            .where("group_size > 1")
            .select("group", "run", "group_size", "part", (-F.col("best.id")).alias("keep_id")),
            "radix-groups")
        members = staged(
            runs.join(groups.hint("merge"), ["group", "run"])
            .select("id", "rank", F.col("part").alias("group"), "group_size", "keep_id",
                    F.expr(f"substring(data, {width + 1})").alias("data"),
                    (F.length("run") < width).alias("ended")),
            "radix-members")
        ended.append(members.where("ended").select("id", "keep_id", "group_size"))
        left = members.where("not ended").select("id", "rank", "group", "data")
        if left.isEmpty():
            return reduce(DataFrame.union, ended)
        width *= growth


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are compared without white space. The row with the most characters in its original text
    stays, the smallest id among those. A null text counts as empty, and all empty texts are equal.
    A row without an id cannot be named as a copy: it is left out. Rows that repeat an id count as
    members of their own and come back as often as they came. Other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("rank"),
        without_spaces(F.col(text_col)).alias("data"))
    copies = equal_texts(texts).groupBy("id").agg(
        F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    keep = F.coalesce("keep_id", "id")
    return texts.select("id", F.sha2("data", 256).alias("text_sha256")).join(copies, "id", "left").select(
        F.col("id").alias("doc_id"), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return mark_exact_copies(read_documents(spark, base_dir))


#: The same result stated over whole normalised texts.
EXACT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS flat
  FROM documents
), g AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY flat ORDER BY chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY flat) AS group_size
  FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(flat) AS text_sha256 FROM g
"""
