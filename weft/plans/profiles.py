"""Person-document jobs over the operation log ``profile_docs``: state, search, masking, joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import cells as C
from weft.operators import search as S
from weft.operators.aggregates import copies_once
from weft.operators.documents import apply_operations, document_history, get_documents
from weft.operators.feeds import follow_state
from weft.operators.joins import outer_join
from weft.operators.ordering import paginate
from weft.session import scratch_path
from weft.sinks.files import write_exact
from weft.sources.files import read_exact
from weft.sources.tables import read_table, schema_of
from weft.streaming.replay import land_in_order, read_landed, run_available
from weft.streaming.sinks import append_rows, appended_rows, read_committed, write_together
from weft.streaming.text import stream_sql

DOC_FIELDS = ["id", "name", "age", "sex", "address", "phone", "email", "say"]
TEXT_FIELDS = ["name", "address", "say"]
CELL_FAMILIES = {"f1": ["id", "name", "age", "sex"], "f2": ["address", "phone", "email", "say"]}


def current_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person documents after applying the whole operation log."""
    ops = read_table(spark, base_dir, "profile_docs")
    return apply_operations(ops, "doc_id", DOC_FIELDS)


def profile_docs_state(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply the operation log and store the current documents (deleted ones removed)."""
    docs = current_documents(spark, base_dir).select("doc_id", *DOC_FIELDS, "updated_at")
    path = table_path or scratch_path(spark, "profile-docs")
    docs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every person document and when it held, to look up how a person was recorded at any time."""
    return document_history(read_table(spark, base_dir, "profile_docs"), "doc_id", DOC_FIELDS)


def postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term postings of the text fields of current documents."""
    return S.build_postings(current_documents(spark, base_dir), "doc_id", TEXT_FIELDS)


def doc_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(field, term, doc_id, tf) postings of name, address and say."""
    return postings(spark, base_dir).select("field", "term", "doc_id", "tf")


def doc_term_search(spark: SparkSession, base_dir: str, term: str = "error") -> DataFrame:
    """Documents whose say field holds the exact term."""
    return S.term_query(postings(spark, base_dir), "say", term)


def doc_fuzzy_search(spark: SparkSession, base_dir: str, term: str = "eror", max_edits: int = 2) -> DataFrame:
    """Documents with a say term within two edits of the query term, with the best distance."""
    return S.fuzzy_query(postings(spark, base_dir), "say", term, max_edits)


def doc_wildcard_search(spark: SparkSession, base_dir: str, pattern: str = "d?l*e") -> DataFrame:
    """Documents with a say term matching the wildcard pattern."""
    return S.wildcard_query(postings(spark, base_dir), "say", pattern)


def doc_range_and_bool_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """``9 < id < 14 OR (17 < age < 19 AND sex = 1)``, bounds exclusive; reason names the branch."""
    docs = current_documents(spark, base_dir)
    by_id = S.range_predicate("id", 9, 14)
    by_age = S.range_predicate("age", 17, 19) & F.coalesce(F.col("sex") == 1, F.lit(False))
    reason = F.when(by_id & by_age, "both").when(by_id, "id").otherwise("age_sex")
    return docs.where(by_id | by_age).select("doc_id", reason.alias("reason"))


def doc_highlight(spark: SparkSession, base_dir: str, term: str = "data") -> DataFrame:
    """The say field with every whole-word hit of the term wrapped in tags, and the hit count."""
    return S.highlight(current_documents(spark, base_dir), "doc_id", "say", term)


def doc_page(spark: SparkSession, base_dir: str, page: int = 2, size: int = 5) -> DataFrame:
    """One page of current documents by age descending (nulls last), then doc_id."""
    docs = current_documents(spark, base_dir)
    out = paginate(docs, [F.col("age").desc_nulls_last(), F.col("doc_id").asc()], page, size)
    return out.select("position", "doc_id", "age")


def mask_profile_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone replaced by its 32-digit MD5, email left out."""
    docs = current_documents(spark, base_dir)
    return docs.select("doc_id", "id", "name", F.md5(F.col("phone")).alias("phone_md5"))


def watched_views(views: DataFrame, docs: DataFrame) -> DataFrame:
    """Views joined to the documents of their user (stream-static join in a stream).

    The document side is derived from the operation log, so its size is only
    known once computed; AQE broadcasts it at run time when its measured size
    is small and otherwise keeps a shuffle join, splitting hot users' partitions.
    """
    d = docs.select("doc_id", F.col("id").alias("user_id"), "name")
    return views.join(d, "user_id").select("view_id", "doc_id", "user_id", "ts", "url", "name")


def watched_user_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views of users who have a person document, with the document's name."""
    views = copies_once(read_table(spark, base_dir, "page_views"))
    return watched_views(views, current_documents(spark, base_dir).where(F.col("id").isNotNull()))


def profile_rows_to_cells(spark: SparkSession, base_dir: str, n_files: int = 4,
                          table: str | None = None) -> DataFrame:
    """Current documents as cells, written as key-range files each sorted by key, then attached as a table."""
    docs = current_documents(spark, base_dir)
    cells = C.rows_to_cells(docs, "doc_id", CELL_FAMILIES, F.unix_millis("updated_at"))
    path = scratch_path(spark, "profile-cells")
    C.bulk_load_layout(cells, n_files).write.mode("errorifexists").parquet(path)
    name = table or "profile_cells_" + path.rsplit("-", 1)[-1]
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name).select(*C.CELL_COLUMNS)


def person_activity_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per person on file with what they did; people without activity have counts of 0 and the page ``null``.

    Every table is counted per user before it is joined, so active users weigh no more than others.
    """
    table = lambda name: read_table(spark, base_dir, name)
    count = lambda name: F.count(F.lit(1)).alias(name)
    views = copies_once(table("page_views")).groupBy(F.col("user_id").alias("id")).agg(
        count("views"), F.max(F.struct("ts", "view_id", "url")).alias("last"))
    orders = table("order_events").select(F.col("user_id").alias("id"), "order_id").distinct().groupBy("id").agg(count("orders"))
    posts = table("blog_posts").groupBy(F.col("author").alias("id")).agg(count("posts"))
    followers = follow_state(table("follow_log")).groupBy(F.col("followee").alias("id")).agg(count("followers"))
    people = current_documents(spark, base_dir).select("doc_id", "id", "name")
    people = outer_join(people, views.select("id", "views", F.col("last.url").alias("last_page")), "id", "left", {"views": 0, "last_page": "null"})
    for activity, name in ((orders, "orders"), (posts, "posts"), (followers, "followers")):
        people = outer_join(people, activity, "id", "left", {name: 0})
    return people.select("doc_id", "id", "name", "views", "last_page", "orders", "posts", "followers")


def doc_get_by_id(spark: SparkSession, base_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Current documents with the given ids; without ``ids``, all whose id ends in 6. Unknown ids give no row."""
    wanted = ids if ids is not None else read_table(spark, base_dir, "profile_docs").select("doc_id").where(F.col("doc_id").endswith("6"))
    return get_documents(current_documents(spark, base_dir), wanted, "doc_id").select("doc_id", *DOC_FIELDS)


PERSON_RECORDS = "op_id BIGINT, id BIGINT, name STRING, age INT"
NAME_PUTS = "op_id BIGINT, row_key STRING, ts TIMESTAMP, name STRING"


def select_people(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  query: str = "SELECT * FROM people WHERE age > 20") -> DataFrame:
    """Run ``query`` on the delimited person records that land in a folder, each once; returns all rows so far."""
    people = read_exact(spark, landing, PERSON_RECORDS, stream=True)
    chosen = stream_sql(people, "people", query)
    append_rows(chosen, target, checkpoint)
    return appended_rows(spark, target, chosen.schema)


def people_over_20_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyone older than 20 among the indexed persons, by a continuous SQL query over their delimited records."""
    root = scratch_path(spark, "people")
    indexed = read_table(spark, base_dir, "profile_docs").where("op = 'index'").select("op_id", "id", "name", "age")
    write_exact(indexed.repartition(3), f"{root}/landing")
    return select_people(spark, f"{root}/landing", f"{root}/chosen", f"{root}/checkpoint")


def store_puts(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Store the landed puts as cells and copy the names they write to a second table; returns that one.

    Both tables get a batch together or not at all, so stops and retries leave no name without its put.
    """
    puts = lambda batch: batch.where(F.col("op").isin("index", "update"))
    cells = lambda batch: C.rows_to_cells(puts(batch), "doc_id", CELL_FAMILIES, F.unix_millis("ts"))
    names = lambda batch: puts(batch).where("name is not null").select("op_id", F.col("doc_id").alias("row_key"), "ts", "name")
    run_available(read_landed(spark, landing, schema_of("profile_docs")).writeStream
                  .foreachBatch(write_together(root, {"cells": cells, "names": names}))
                  .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return read_committed(spark, f"{root}/names", f"{root}/_commits", NAME_PUTS)


def mirror_name_puts(spark: SparkSession, base_dir: str, n_files: int = 3) -> DataFrame:
    """Every name that was ever put to a person's row, copied to a table of its own while the puts are stored."""
    root = scratch_path(spark, "name-puts")
    land_in_order(read_table(spark, base_dir, "profile_docs"), ["ts", "op_id"], n_files, f"{root}/landing")
    return store_puts(spark, f"{root}/landing", root)


PROFILE_DOCS_STATE_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ts DESC, op_id DESC) AS rn
                          FROM profile_docs WHERE op IN ('index', 'delete')) WHERE rn = 1 AND op = 'index'),
u AS (SELECT p.* FROM profile_docs p JOIN r ON p.doc_id = r.doc_id
      WHERE p.op = 'update' AND (p.ts > r.ts OR (p.ts = r.ts AND p.op_id > r.op_id))),
g AS (SELECT doc_id, max(ts) AS last_ts,
        last(id ORDER BY ts, op_id) FILTER (WHERE id IS NOT NULL) AS id,
        last(name ORDER BY ts, op_id) FILTER (WHERE name IS NOT NULL) AS name,
        last(age ORDER BY ts, op_id) FILTER (WHERE age IS NOT NULL) AS age,
        last(sex ORDER BY ts, op_id) FILTER (WHERE sex IS NOT NULL) AS sex,
        last(address ORDER BY ts, op_id) FILTER (WHERE address IS NOT NULL) AS address,
        last(phone ORDER BY ts, op_id) FILTER (WHERE phone IS NOT NULL) AS phone,
        last(email ORDER BY ts, op_id) FILTER (WHERE email IS NOT NULL) AS email,
        last(say ORDER BY ts, op_id) FILTER (WHERE say IS NOT NULL) AS say
      FROM u GROUP BY doc_id)
SELECT r.doc_id, coalesce(g.id, r.id) AS id, coalesce(g.name, r.name) AS name, coalesce(g.age, r.age) AS age,
       coalesce(g.sex, r.sex) AS sex, coalesce(g.address, r.address) AS address, coalesce(g.phone, r.phone) AS phone,
       coalesce(g.email, r.email) AS email, coalesce(g.say, r.say) AS say, coalesce(g.last_ts, r.ts) AS updated_at
FROM r LEFT JOIN g ON r.doc_id = g.doc_id
"""

DOC_RANGE_AND_BOOL_SEARCH_SQL = f"""
WITH d AS ({PROFILE_DOCS_STATE_SQL})
SELECT doc_id, CASE WHEN (id > 9 AND id < 14) AND (age > 17 AND age < 19 AND sex = 1) THEN 'both'
                    WHEN id > 9 AND id < 14 THEN 'id' ELSE 'age_sex' END AS reason
FROM d WHERE coalesce(id > 9 AND id < 14, false) OR coalesce(age > 17 AND age < 19 AND sex = 1, false)
"""

DOC_PAGE_SQL = f"""
WITH d AS ({PROFILE_DOCS_STATE_SQL}),
p AS (SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, doc_id)::BIGINT AS position, doc_id, age FROM d)
SELECT * FROM p WHERE position BETWEEN 6 AND 10
"""

MASK_PROFILE_FIELDS_SQL = f"""
WITH d AS ({PROFILE_DOCS_STATE_SQL})
SELECT doc_id, id, name, md5(phone) AS phone_md5 FROM d
"""

WATCHED_USER_VIEWS_SQL = f"""
WITH d AS ({PROFILE_DOCS_STATE_SQL}), v AS (SELECT DISTINCT * FROM page_views)
SELECT v.view_id, d.doc_id, v.user_id, v.ts, v.url, d.name FROM v JOIN d ON d.id = v.user_id
"""

PROFILE_ROWS_TO_CELLS_SQL = f"""
WITH d AS ({PROFILE_DOCS_STATE_SQL}),
c AS (
  SELECT doc_id AS row_key, 'f1' AS family, 'id' AS qualifier, updated_at, CAST(id AS VARCHAR) AS value FROM d
  UNION ALL SELECT doc_id, 'f1', 'name', updated_at, name FROM d
  UNION ALL SELECT doc_id, 'f1', 'age', updated_at, CAST(age AS VARCHAR) FROM d
  UNION ALL SELECT doc_id, 'f1', 'sex', updated_at, CAST(sex AS VARCHAR) FROM d
  UNION ALL SELECT doc_id, 'f2', 'address', updated_at, address FROM d
  UNION ALL SELECT doc_id, 'f2', 'phone', updated_at, phone FROM d
  UNION ALL SELECT doc_id, 'f2', 'email', updated_at, email FROM d
  UNION ALL SELECT doc_id, 'f2', 'say', updated_at, say FROM d)
SELECT row_key, family, qualifier, (epoch_us(updated_at) // 1000)::BIGINT AS ts, value FROM c WHERE value IS NOT NULL
"""

PROFILE_HISTORY_SQL = """
WITH o AS (SELECT *, lead(ts) OVER w AS valid_to, count(*) FILTER (WHERE op <> 'update') OVER w AS run,
             last_value(CASE WHEN op <> 'update' THEN op END IGNORE NULLS) OVER w AS reset
           FROM profile_docs WINDOW w AS (PARTITION BY doc_id ORDER BY ts, op_id))
SELECT op_id, doc_id, last_value(id IGNORE NULLS) OVER r AS id, last_value(name IGNORE NULLS) OVER r AS name,
       last_value(age IGNORE NULLS) OVER r AS age, last_value(sex IGNORE NULLS) OVER r AS sex,
       last_value(address IGNORE NULLS) OVER r AS address, last_value(phone IGNORE NULLS) OVER r AS phone,
       last_value(email IGNORE NULLS) OVER r AS email, last_value(say IGNORE NULLS) OVER r AS say,
       ts AS valid_from, valid_to
FROM o WHERE reset = 'index' AND op <> 'delete' WINDOW r AS (PARTITION BY doc_id, run ORDER BY ts, op_id)
"""

PEOPLE_OVER_20_SQL = "SELECT op_id, id, name, age FROM profile_docs WHERE op = 'index' AND age > 20"

MIRROR_NAME_PUTS_SQL = """
SELECT op_id, doc_id AS row_key, ts, name FROM profile_docs WHERE op IN ('index', 'update') AND name IS NOT NULL
"""

PERSON_ACTIVITY_SQL = f"""
WITH d AS ({PROFILE_DOCS_STATE_SQL}),
v AS (SELECT user_id, count(*) AS n, last(url ORDER BY ts, view_id) AS page FROM (SELECT DISTINCT * FROM page_views) GROUP BY ALL),
o AS (SELECT user_id, count(DISTINCT order_id) AS n FROM order_events GROUP BY ALL),
p AS (SELECT author, count(*) AS n FROM blog_posts GROUP BY ALL),
e AS (SELECT followee, arg_max(action, epoch_us(ts)::HUGEINT * 1000000000 + event_id) AS action FROM follow_log GROUP BY follower, followee),
f AS (SELECT followee, count(*) AS n FROM e WHERE action = 'follow' GROUP BY ALL)
SELECT d.doc_id, d.id, d.name, coalesce(v.n, 0) AS views, coalesce(v.page, 'null') AS last_page, coalesce(o.n, 0) AS orders,
       coalesce(p.n, 0) AS posts, coalesce(f.n, 0) AS followers
FROM d LEFT JOIN v ON v.user_id = d.id LEFT JOIN o ON o.user_id = d.id LEFT JOIN p ON p.author = d.id LEFT JOIN f ON f.followee = d.id
"""

DOC_GET_BY_ID_SQL = f"SELECT * EXCLUDE (updated_at) FROM ({PROFILE_DOCS_STATE_SQL}) WHERE doc_id LIKE '%6'"
