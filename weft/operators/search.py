"""Document search as jobs over a document table and its derived postings.

Analysis lower-cases text; terms are maximal runs of letters and digits with no
Han character, and every Han run contributes each character and each pair of
adjacent characters. Queries return complete match sets, unranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import wildcard_to_regex

_HAN = r"\p{IsHan}"
_WORD = r"[\p{L}\p{Nd}]+"


def analyze(text: Column) -> Column:
    """Array of the terms of a text, in order of appearance (words first, then Han grams)."""
    low = F.lower(text)
    words = F.regexp_extract_all(F.regexp_replace(low, _HAN, " "), F.lit(_WORD), 0)
    runs = F.regexp_extract_all(low, F.lit(_HAN + "+"), 0)
    unigrams = F.flatten(F.transform(runs, lambda r: F.transform(F.sequence(F.lit(1), F.length(r)),
                                                                 lambda i: F.substring(r, i, 1))))
    bigrams = F.flatten(F.transform(
        runs,
        lambda r: F.transform(F.filter(F.sequence(F.lit(1), F.greatest(F.length(r) - 1, F.lit(1))),
                                       lambda i: i < F.length(r)),
                              lambda i: F.substring(r, i, 2)),
    ))
    return F.concat(words, unigrams, bigrams)


def build_postings(docs: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``(field, term, doc_id, tf)`` for the listed text fields; null fields give nothing."""
    parts = [
        docs.select(F.lit(f).alias("field"), F.col(key).alias("doc_id"), F.explode(analyze(F.col(f))).alias("term"))
        for f in fields
    ]
    terms = parts[0]
    for p in parts[1:]:
        terms = terms.unionByName(p)
    return terms.groupBy("field", "term", "doc_id").agg(F.count(F.lit(1)).cast("bigint").alias("tf"))


def term_query(postings: DataFrame, field: str, term: str) -> DataFrame:
    """Documents whose field holds the exact (unanalysed) term."""
    return postings.where((F.col("field") == field) & (F.col("term") == term)).select("doc_id").distinct()


def fuzzy_query(postings: DataFrame, field: str, term: str, max_edits: int = 2) -> DataFrame:
    """Documents with a term within ``max_edits`` Levenshtein edits; ``best`` is the smallest distance.

    Distances are computed once per distinct term of the field (the vocabulary),
    not per posting.
    """
    vocab = postings.where(F.col("field") == field).select("term").distinct()
    near = vocab.withColumn("_d", F.levenshtein(F.col("term"), F.lit(term), max_edits)).where(F.col("_d") >= 0)
    hits = postings.where(F.col("field") == field).join(near, "term")
    return hits.groupBy("doc_id").agg(F.min("_d").cast("int").alias("best"))


def wildcard_query(postings: DataFrame, field: str, pattern: str) -> DataFrame:
    """Documents with a whole term matching ``pattern`` (``*`` any run, ``?`` one character)."""
    rx = wildcard_to_regex(pattern)
    vocab = postings.where(F.col("field") == field).select("term").distinct().where(F.col("term").rlike(rx))
    return postings.where(F.col("field") == field).join(vocab, "term", "left_semi").select("doc_id").distinct()


def range_predicate(col: str, gt=None, lt=None) -> Column:
    """Exclusive numeric range test; a null field fails."""
    cond = F.col(col).isNotNull()
    if gt is not None:
        cond = cond & (F.col(col) > gt)
    if lt is not None:
        cond = cond & (F.col(col) < lt)
    return cond


def highlight(docs: DataFrame, key: str, field: str, term: str, pre: str = "<em>", post: str = "</em>") -> DataFrame:
    """Wrap every whole-word, case-insensitive occurrence of ``term`` in ``field``; count the hits.

    A hit is a maximal run of letters and digits whose lower-cased form equals
    the term; surrounding text and the hit's own case are kept.
    """
    quoted = "\\Q" + term + "\\E"
    rx = r"(?<![\p{L}\p{Nd}])((?iu)" + quoted + r")(?![\p{L}\p{Nd}])"
    esc_pre = pre.replace("\\", "\\\\").replace("$", "\\$")
    esc_post = post.replace("\\", "\\\\").replace("$", "\\$")
    hits = F.size(F.regexp_extract_all(F.col(field), F.lit(rx), 1))
    out = docs.select(
        key, F.regexp_replace(F.col(field), rx, esc_pre + "$1" + esc_post).alias("highlighted"), hits.cast("int").alias("hits")
    )
    return out.where(F.col("hits") > 0)
