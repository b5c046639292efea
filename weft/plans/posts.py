"""Text jobs over micro-blog posts: word counts and observed metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.aggregates import observe_counts
from weft.session import scratch_path
from weft.sources.tables import read_table
from weft.streaming.replay import end_stream, enough_files, files_per_batch, land_in_order, read_landed
from weft.streaming.sinks import append_rows, appended_rows
from weft.streaming.state import expiring_totals

# Word separators: ASCII white space, comma and semicolon.
WORD_SEPARATORS = r"[ \t\n\x0B\f\r,;]+"


def explode_tokens(df: DataFrame, col: str, sep: str = WORD_SEPARATORS, name: str = "word") -> DataFrame:
    """One row per non-empty token of ``col`` split on the ``sep`` pattern; case kept."""
    return df.select(F.explode(F.split(F.col(col), sep, -1)).alias(name)).where(F.col(name) != "")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all post texts (partial counts combine map-side)."""
    posts = read_table(spark, base_dir, "blog_posts").where(F.col("content").isNotNull())
    return explode_tokens(posts, "content").groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))


def observe_error_mentions(spark: SparkSession, base_dir: str, needle: str = "error",
                           out_path: str | None = None) -> DataFrame:
    """Write every post unchanged to the main output while counting posts that mention ``needle``.

    The counts are gathered by the same scan that writes the posts; the
    returned one-row frame holds the metric.
    """
    posts = read_table(spark, base_dir, "blog_posts")
    observed, obs = observe_counts(
        posts, "error_mentions",
        posts=F.count(F.lit(1)),
        matches=F.count_if(F.coalesce(F.lower(F.col("content")).contains(needle.lower()), F.lit(False))),
    )
    observed.write.mode("overwrite").parquet(out_path or scratch_path(spark, "posts-main"))
    m = obs.get
    return spark.createDataFrame([(int(m["posts"]), int(m["matches"]))], "posts BIGINT, matches BIGINT")


#: Posts from this moment on are streamed; older ones are history.
STREAM_FROM = dt.datetime(2025, 3, 8, tzinfo=dt.timezone.utc)
#: Posts that one batch adds to the live totals at most, about.
BATCH_POSTS = 1_000_000
#: A landed record is a post, or the earlier total of one word.
WORD_RECORDS = "ts TIMESTAMP, content STRING, word STRING, earlier BIGINT"


def live_word_totals(spark: SparkSession, landing: str, target: str, checkpoint: str, idle_seconds: int = 30,
                     files_per_trigger: int = 1) -> DataFrame:
    """Add the landed ``WORD_RECORDS`` to the live word totals; returns the runs that have expired so far.

    A word that is idle for longer than ``idle_seconds`` is forgotten and restarts from zero. Call it
    again when more has landed: it goes on where it stopped. Each batch opens the state of all shuffle
    partitions, so a long backlog is read faster with more ``files_per_trigger``; the rows are the same.
    """
    records = read_landed(spark, landing, WORD_RECORDS, files_per_trigger).withWatermark("ts", "1 second")
    tokens = F.filter(F.split("content", WORD_SEPARATORS, -1), lambda w: w != "")
    words = F.when(F.col("word").isNotNull(), F.array(F.struct("word", F.col("earlier").alias("n")))).otherwise(
        F.transform(tokens, lambda w: F.struct(w.alias("word"), F.lit(1).cast("bigint").alias("n"))))
    counted = records.select("ts", F.inline(words))
    append_rows(expiring_totals(counted, "word", "ts", "n", idle_seconds), target, checkpoint)
    return appended_rows(spark, target, "word STRING, run_start TIMESTAMP, run_end TIMESTAMP, total BIGINT")


def seeded_word_totals(spark: SparkSession, base_dir: str, since: dt.datetime = STREAM_FROM, n_files: int = 2) -> DataFrame:
    """Live word totals that continue from the totals of older posts and forget words idle for 30 seconds."""
    posts = read_table(spark, base_dir, "blog_posts")
    new = posts.where(F.col("ts") >= F.lit(since))
    first, last = new.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return spark.createDataFrame([], "word STRING, run_start TIMESTAMP, run_end TIMESTAMP, total BIGINT")
    root = scratch_path(spark, "word-totals")
    earlier = explode_tokens(posts.where(F.col("ts") < F.lit(since)), "content").groupBy("word").agg(F.count(F.lit(1)).alias("earlier"))
    record = lambda df, ts: df.select(ts.cast("timestamp").alias("ts"), *[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in (
        ("content", "string"), ("word", "string"), ("earlier", "bigint"))])
    n_posts = posts.count()
    n_files = enough_files(n_posts, n_files)
    # Each word of the history enters as if last seen when the stream begins.
    land_in_order(record(earlier, F.lit(first)), "word", n_files, f"{root}/landing")
    land_in_order(record(new, F.col("ts")), "ts", n_files, f"{root}/landing")
    end_stream(record(spark.range(1), F.lit(last + dt.timedelta(days=1))), f"{root}/landing")
    return live_word_totals(spark, f"{root}/landing", f"{root}/totals", f"{root}/checkpoint",
                            files_per_trigger=files_per_batch(spark, f"{root}/landing", max(3, -(-n_posts // BATCH_POSTS))))


WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(content, '[ \\t\\n\\x0B\\f\\r,;]+')) AS word FROM blog_posts
           WHERE content IS NOT NULL)
SELECT word, count(*)::BIGINT AS occurrences FROM t WHERE word <> '' GROUP BY word
"""

OBSERVE_ERROR_MENTIONS_SQL = """
SELECT count(*)::BIGINT AS posts, count(*) FILTER (WHERE contains(lower(content), 'error'))::BIGINT AS matches
FROM blog_posts
"""

SEEDED_WORD_TOTALS_SQL = """
WITH t AS (SELECT ts, unnest(regexp_split_to_array(content, '[ \\t\\n\\x0B\\f\\r,;]+')) AS word FROM blog_posts),
w AS (SELECT word, ts, 1 AS n FROM t WHERE ts >= '2025-03-08' AND word <> ''
      UNION ALL SELECT word, (SELECT min(ts) FROM blog_posts WHERE ts >= '2025-03-08'), count(*) FROM t
      WHERE ts < '2025-03-08' AND word <> '' GROUP BY word),
s AS (SELECT word, ts, sum(n) AS n FROM w WHERE ts IS NOT NULL GROUP BY ALL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY word ORDER BY ts) <= INTERVAL 30 SECOND THEN 0 ELSE 1 END AS fresh FROM s),
r AS (SELECT *, sum(fresh) OVER (PARTITION BY word ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT word, min(ts) AS run_start, max(ts) AS run_end, sum(n)::BIGINT AS total FROM r GROUP BY word, run
"""
