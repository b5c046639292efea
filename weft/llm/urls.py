"""URL filtering: ordered host and path rules, then a list of blocked pages behind a Bloom filter.

The blocked Bloom filter is a table of fixed-size blocks of bits. A URL's key picks one block and
a few bits in it, so a lookup touches one row. The filter is small enough to broadcast and lets
only listed URLs and a few false positives through to the exact join with the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import BITS_PER_KEY, BLOCK_BITS, block_and_bits, lower_ascii

#: (host, path prefix, verdict); a rule holds for its host and every subdomain.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Words in a host name that put a page on the block list.
BLOCKED_WORDS = ("casino", "bets", "porn", "xxx", "warez")

#: The filter is broadcast up to this many blocks (32 MB); a longer list is joined without it.
MAX_BLOCKS = 2_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling for the variants of a page's URL: no scheme, query, fragment, ``www.``, ``m.`` or last slash."""
    return F.concat(F.regexp_replace(host, r"^(www\.|m\.)+", ""), F.regexp_replace(path, "/+$", ""))


def listed(urls: DataFrame, key: str, blocked: DataFrame) -> DataFrame:
    """``urls`` with a boolean ``listed``: whether ``key`` is in the one column of ``blocked``.

    The filter's size follows the number of distinct listed keys. Null keys are not listed.
    """
    name = blocked.columns[0]
    keys = blocked.select(F.col(name).alias("_listed")).where(F.col(name).isNotNull()).distinct()
    n_blocks = keys.count() * BITS_PER_KEY // BLOCK_BITS + 1
    maybe = urls.withColumn("_maybe", F.col(key).isNotNull())
    if n_blocks <= MAX_BLOCKS:
        block, bits = block_and_bits(F.col("_listed"), n_blocks)
        bloom = keys.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_bits"))
        block, bits = block_and_bits(F.col(key), n_blocks)
        maybe = urls.withColumn("_block", block).join(F.broadcast(bloom), "_block", "left").withColumn(
            "_maybe", F.coalesce(F.col("_bits").bitwiseAND(bits) == bits, F.lit(False)))
    certain = maybe.where("not _maybe").select(*urls.columns, F.lit(False).alias("listed"))
    possible = maybe.where("_maybe").join(keys, F.col(key) == F.col("_listed"), "left")
    return certain.union(possible.select(*urls.columns, F.col("_listed").isNotNull().alias("listed")))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct ``(size, rule, verdict)`` of the longest rule that fits, or null.

    The rules become one expression, so they are meant to be some hundreds; long lists of pages
    belong in the block list.
    """
    fits = lambda at, start: ((host == at) | host.endswith("." + at)) & path.startswith(start)
    return F.array_max(F.array(*[
        F.when(fits(at, start), F.struct(F.lit(len(at + start)).alias("size"), F.lit(at + start).alias("rule"),
                                         F.lit(verdict).alias("verdict")))
        for at, start, verdict in rules]))


def judge_urls(pages: DataFrame, blocked: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: its host and path, the rule that decides, and the verdict.

    Where no rule fits, pages whose canonical URL is in the one column of ``blocked`` are blocked and
    all others allowed. A null URL, or one without ``://``, has an empty host and path: no rule fits
    and it is allowed. Repeated rows and null ids get a row each; other columns are ignored.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    ruled = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "canonical", canonical_url(F.col("host"), F.col("path")))
    return listed(ruled, "canonical", blocked).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def blocked_by_host(pages: DataFrame, url_col: str = "url", words: Sequence[str] = BLOCKED_WORDS) -> DataFrame:
    """Block list: canonical URLs of the pages whose host name contains one of ``words``."""
    host = url_host(F.col(url_col))
    return pages.where(host.rlike("|".join(words))).select(
        canonical_url(host, url_path(F.col(url_col))).alias("canonical")).distinct()


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for every crawled page; pages of gambling, adult and piracy hosts form the block list."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return judge_urls(pages, blocked_by_host(pages))
