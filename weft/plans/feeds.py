"""Micro-blog feed jobs over ``blog_posts`` and ``follow_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import feeds as G
from weft.session import scratch_path
from weft.sources.tables import read_table


def follow_graph_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current follower edges after the follow/unfollow log, with the start of each run of follows."""
    return G.follow_state(read_table(spark, base_dir, "follow_log")).select("follower", "followee", "since")


def fan_out_inbox(spark: SparkSession, base_dir: str, per_author: int = 1000) -> DataFrame:
    """Every reader's inbox, stored by reader; posts are stored under (author, ts) in their own table."""
    posts = read_table(spark, base_dir, "blog_posts")
    root = scratch_path(spark, "feeds")
    posts.repartitionByRange("author", "ts").sortWithinPartitions("author", "ts").write.mode("overwrite").parquet(f"{root}/posts")
    stored = spark.read.parquet(f"{root}/posts")
    edges = G.follow_state(read_table(spark, base_dir, "follow_log"))
    inbox = G.fan_out(stored, edges, per_author)
    inbox.write.mode("overwrite").parquet(f"{root}/inbox")
    return spark.read.parquet(f"{root}/inbox").select("reader", "author", "post_id", "ts")


def reader_timelines(spark: SparkSession, base_dir: str, per_author: int = 5) -> DataFrame:
    """Each reader's newest five posts of every followed author, with content."""
    posts = read_table(spark, base_dir, "blog_posts")
    edges = G.follow_state(read_table(spark, base_dir, "follow_log"))
    return G.timelines(posts, edges, per_author)


def suggest_follows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Five accounts for each user to follow: those that most of the accounts they follow follow."""
    return G.suggest_accounts(G.follow_state(read_table(spark, base_dir, "follow_log")), n)


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How influential each user is: being followed by influential users counts more."""
    return G.influence(G.follow_state(read_table(spark, base_dir, "follow_log")))


_EDGES = """
WITH l AS (SELECT * FROM follow_log),
p AS (SELECT follower, followee,
        arg_max(action, epoch_us(ts)::HUGEINT * 1000000000 + event_id) AS last_action,
        max(CASE WHEN action = 'unfollow' THEN epoch_us(ts)::HUGEINT * 1000000000 + event_id END) AS lu
      FROM l GROUP BY ALL),
e AS (SELECT p.follower, p.followee, min(l.ts) AS since FROM p JOIN l USING (follower, followee)
      WHERE p.last_action = 'follow' AND l.action = 'follow'
        AND (p.lu IS NULL OR epoch_us(l.ts)::HUGEINT * 1000000000 + l.event_id > p.lu)
      GROUP BY ALL)
"""

FOLLOW_GRAPH_STATE_SQL = _EDGES + "SELECT follower, followee, since FROM e"

FAN_OUT_INBOX_SQL = _EDGES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY ts DESC, post_id DESC) AS rn FROM blog_posts)
SELECT e.follower AS reader, r.author, r.post_id, r.ts FROM e JOIN r ON r.author = e.followee WHERE r.rn <= 1000
"""

READER_TIMELINES_SQL = _EDGES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY ts DESC, post_id DESC)::INTEGER AS rn FROM blog_posts)
SELECT e.follower AS reader, r.author, r.rn AS rank, r.post_id, r.ts, r.content
FROM e JOIN r ON r.author = e.followee WHERE r.rn <= 5
"""

SUGGEST_FOLLOWS_SQL = _EDGES + """,
f AS (SELECT follower, followee FROM e WHERE follower <> followee),
c AS (SELECT a.follower AS user_id, b.followee AS candidate, count(*) AS common
      FROM f a JOIN f b ON b.follower = a.followee WHERE a.follower <> b.followee
        AND NOT EXISTS (SELECT 1 FROM f WHERE f.follower = a.follower AND f.followee = b.followee) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common DESC, candidate)::INTEGER AS position FROM c)
SELECT user_id, position, candidate, common FROM r WHERE position <= 5
"""
