"""Follower feeds for all users at once: follow state, inbox fan-out, timelines.

A popular author can have a large share of all followers. Joining their posts
to their followers in one task would serialise that author's fan-out, so the
fan-out join splits each author's followers into blocks of ``block`` readers
and copies the author's (capped) posts to every block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.session import materialize

DEFAULT_BLOCK = 1024


def follow_state(log: DataFrame) -> DataFrame:
    """Current edges ``(follower, followee, since)`` after a follow/unfollow log.

    Per pair the last action (by ts, then event_id) decides. ``since`` is the
    ts of the first follow after the pair's last unfollow, i.e. the follow that
    began the current run. Each step aggregates per pair, so a popular followee
    is spread over many pairs and tasks.
    """
    order = F.struct("ts", "event_id")
    per_pair = log.groupBy("follower", "followee").agg(
        F.max(F.struct("ts", "event_id", "action")).alias("_last"),
        F.max(F.when(F.col("action") == "unfollow", order)).alias("_lu"),
    )
    live = per_pair.where(F.col("_last.action") == "follow").select("follower", "followee", "_lu")
    follows = log.where(F.col("action") == "follow").select("follower", "followee", order.alias("_o"), "ts")
    since = follows.join(live, ["follower", "followee"]).where(
        F.col("_lu").isNull() | (F.col("_o") > F.col("_lu"))
    ).groupBy("follower", "followee").agg(F.min("ts").alias("since"))
    return since


def newest_posts_per_author(posts: DataFrame, n: int, salts: int = 16) -> DataFrame:
    """At most ``n`` newest posts per author (ts, then post_id descending), with ``rank`` from 1.

    Ranked in two stages: first inside (author, salt) groups, keeping ``n`` per
    group, then per author over at most ``n * salts`` survivors, so a prolific
    author's posts are never sorted in a single task.
    """
    order = [F.col("ts").desc(), F.col("post_id").desc()]
    salted = posts.withColumn("_salt", F.pmod(F.xxhash64("post_id"), F.lit(salts)))
    stage1 = salted.withColumn("_r", F.row_number().over(Window.partitionBy("author", "_salt").orderBy(*order)))
    kept = stage1.where(F.col("_r") <= n).drop("_r", "_salt")
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("author").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= n)


def blocked_fanout(edges: DataFrame, items: DataFrame, key: str, reader: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Join every edge to every item of its key, splitting hot keys into reader blocks."""
    degree = edges.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("_blocks"))
    e = edges.join(degree, key).withColumn("_blk", F.pmod(F.xxhash64(F.col(reader)), F.col("_blocks")).cast("int"))
    i = items.join(degree, key).withColumn("_blk", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    # Distribute both sides by (key, block) so a hot key's blocks land in different tasks whichever
    # side AQE decides to broadcast.
    return e.drop("_blocks").repartition(key, "_blk").join(
        i.drop("_blocks").repartition(key, "_blk"), [key, "_blk"]).drop("_blk")


def fan_out(posts: DataFrame, edges: DataFrame, per_author: int = 1000) -> DataFrame:
    """Inbox rows ``(reader, author, post_id, ts)``: the newest posts of every followed author."""
    capped = newest_posts_per_author(posts, per_author).select("author", "post_id", "ts")
    e = edges.select(F.col("follower").alias("reader"), F.col("followee").alias("author"))
    return blocked_fanout(e, capped, "author", "reader").select("reader", "author", "post_id", "ts")


def apply_unfollows(inbox: DataFrame, removed: DataFrame) -> DataFrame:
    """Remove only the unfollowed authors' entries from each reader's inbox."""
    r = removed.select(F.col("follower").alias("reader"), F.col("followee").alias("author"))
    return inbox.join(r, ["reader", "author"], "left_anti")


def apply_follows(inbox: DataFrame, added: DataFrame, posts: DataFrame, per_author: int = 1000) -> DataFrame:
    """Add new edges' back-filled posts to the inbox; existing entries stay."""
    fresh = fan_out(posts, added, per_author)
    return inbox.unionByName(fresh).dropDuplicates(["reader", "post_id"])


def timelines(posts: DataFrame, edges: DataFrame, per_author: int = 5) -> DataFrame:
    """Newest ``per_author`` posts of every followed author per reader, with content and rank."""
    top = newest_posts_per_author(posts, per_author).select("author", "rank", "post_id", "ts", "content")
    e = edges.select(F.col("follower").alias("reader"), F.col("followee").alias("author"))
    return blocked_fanout(e, top, "author", "reader").select("reader", "author", "rank", "post_id", "ts", "content")


def suggest_accounts(edges: DataFrame, n: int = 5, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per user the ``n`` accounts that most of the accounts they follow follow: ``(user_id, position, candidate, common)``.

    Accounts that the user follows already are left out, and so are self-follows. Equal counts go to
    the smaller id. Every path over an account counts, also over the most popular ones: their followers are
    split into blocks, and paths are counted where they arise before they are shuffled.
    """
    e = materialize(edges.where("follower != followee").select("follower", "followee").distinct(), "follow-edges")
    first = e.select(F.col("followee").alias("via"), F.col("follower").alias("user_id"))
    second = e.select(F.col("follower").alias("via"), F.col("followee").alias("candidate"))
    paths = blocked_fanout(first, second, "via", "user_id", block).where("user_id != candidate").select(
        "user_id", "candidate", F.lit(1).alias("path"))
    # An edge of the user's own marks the candidate as followed, so one aggregation counts and excludes.
    own = e.select(F.col("follower").alias("user_id"), F.col("followee").alias("candidate"), F.lit(None).cast("int").alias("path"))
    counted = paths.unionByName(own).groupBy("user_id", "candidate").agg(
        F.count("path").alias("common"), F.count(F.lit(1)).alias("all")).where(F.col("common") == F.col("all"))
    # Spark keeps the best n of every user in each task before it shuffles them.
    best = Window.partitionBy("user_id").orderBy(F.col("common").desc(), "candidate")
    return counted.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n).select(
        "user_id", "position", "candidate", "common")


def influence(edges: DataFrame, damping: float = 0.85, error: float = 0.001, steps: int = 6) -> DataFrame:
    """``(user_id, influence, followers)``: users followed by influential users are influential; all add up to 1.

    The share of users who follow nobody is spread over all users. That, like the share everyone gets,
    is the same for all, so influence is in proportion to ``y = 1 + M y``, where M passes ``damping``
    of a user's value on to the accounts they follow. ``y`` is summed term by term, ``steps`` terms a round.

    If a round made every user's term at most ``high`` and at least ``low`` times the one before,
    so will every later round, which bounds all terms still missing from both sides. Also, they add up to no
    more than ``damping / (1 - damping)`` times the last terms. The rounds end when one of
    these proves that every influence is within ``error`` (relative) of the exact solution.
    """
    e = materialize(edges.where("follower != followee").select("follower", "followee").distinct(), "influence-edges")
    out = e.groupBy("follower").agg(F.count(F.lit(1)).alias("follows"))
    links = materialize(e.join(out, "follower"), "influence-links")
    followers = e.groupBy(F.col("followee").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    users = e.select(F.explode(F.array("follower", "followee")).alias("user_id")).distinct().join(followers, "user_id", "left")
    now = users.select("user_id", F.coalesce("followers", F.lit(0)).cast("long").alias("followers"), F.lit(1.0).alias("y"), F.lit(1.0).alias("term"))
    while True:
        rows = now.select("user_id", "followers", "y", "term", F.col("term").alias("before"), F.lit(0.0).alias("round"))
        for _ in range(steps):
            passed = links.join(rows.select(F.col("user_id").alias("follower"), "term"), "follower").groupBy(
                F.col("followee").alias("user_id")).agg((damping * F.sum(F.col("term") / F.col("follows"))).alias("next"))
            rows = rows.join(passed, "user_id", "left").select(
                "user_id", "followers", "y", F.coalesce("next", F.lit(0.0)).alias("term"), "before",
                (F.col("round") + F.coalesce("next", F.lit(0.0))).alias("round"))
        rows = materialize(rows.withColumn("y", F.col("y") + F.col("round")), "influence")
        ratio = F.when(F.col("before") > 0, F.col("term") / F.col("before"))
        r = rows.agg(F.max(ratio).alias("high"), F.min(ratio).alias("low"), F.max(F.col("round") / F.col("y")).alias("share"),
                     F.sum("term").alias("left")).first()
        if r["left"] is None:
            return now.select("user_id", F.col("y").alias("influence"), "followers")
        more = 0.0
        if r["high"] < 1:
            low, high = (x / (1 - x) for x in (r["low"], r["high"]))
            # Half the gap between the bounds, for the value and once more for the sum of all values.
            if (high - low) * r["share"] <= error:
                more = (low + high) / 2
                break
        # No y is below 1.
        if 2 * r["left"] * damping / (1 - damping) <= error:
            break
        now = rows.select("user_id", "followers", "y", "term")
    whole = rows.withColumn("y", F.col("y") + more * F.col("round"))
    total = whole.agg(F.sum("y")).first()[0]
    return whole.select("user_id", (F.col("y") / total).alias("influence"), "followers")
