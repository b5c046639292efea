"""Web-log jobs over landed access lines: parsing, quarantine, daily reports, IP geolocation.

The landed table ``access_lines`` holds one row per received line; a re-sent
line repeats the whole row under the same ``line_id``, so every job first keeps
one row per ``line_id``. Parsing runs once per job: the parsed lines are written
to the shared scratch area and every report reads that table, instead of
re-running the pattern for each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.logs import ACCESS_LOG_FIELDS, access_log_groups, parsed_access_fields
from weft.functions.net import ip_to_number
from weft.operators.aggregates import copies_once
from weft.operators.joins import range_join
from weft.operators.ordering import top_k, with_row_index
from weft.session import materialize, scratch_path, spread
from weft.sinks.files import write_partitioned
from weft.sources.tables import SCHEMAS, read_table

PARSED_COLUMNS = [
    "line_id", "arrived_at", "ip", "client_id", "user_id", "server_time", "log_time", "log_date",
    "method", "endpoint", "protocol", "status", "content_size", "referrer", "user_agent",
]

BLOCKED_WORDS = ("delete", "drop", "alter")  # words that keep a line out of the archive


def landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed access lines as read, re-sent copies included, spread over all cores."""
    return spread(read_table(spark, base_dir, "access_lines"))


def split_access_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines once into ``(parsed, rejects)``.

    A line is valid when it matches the combined-log pattern from its start and
    its size fits a bigint. ``parsed`` has the typed columns of ``PARSED_COLUMNS``;
    ``rejects`` keeps ``line_id, arrived_at, line`` of every other line.
    """
    typed = typed_lines(lines)
    parsed = typed.where("_valid").select(*PARSED_COLUMNS)
    rejects = typed.where(~F.col("_valid")).select("line_id", "arrived_at", "line")
    return parsed, rejects


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and a ``_valid`` flag, the pattern run once per line.

    The fields come out of a generator (``inline``): a filter on them cannot
    be pushed below it, so filtering on validity does not re-run the pattern.
    """
    tagged = lines.select("line_id", "arrived_at", "line", access_log_groups("line").alias("_g"))
    fields = parsed_access_fields(F.col("_g"))
    valid = F.coalesce(F.col("_g").isNotNull() & F.get("_g", 8).try_cast("bigint").isNotNull(), F.lit(False))
    return tagged.select("line_id", "arrived_at", "line",
                         F.inline(F.array(F.struct(*fields, valid.alias("_valid")))))


def stage_access_lines(spark: SparkSession, base_dir: str, out: str) -> dict[str, str]:
    """Parse every landed line once into a staging table split by validity; returns its halves' paths.

    Valid rows keep the typed columns, invalid rows keep their text for the
    quarantine. Copies of a re-sent line are identical, so they parse
    identically; they are dropped after parsing.
    """
    typed = typed_lines(landed_lines(spark, base_dir)).withColumnRenamed("_valid", "valid")
    staged = copies_once(typed.withColumn("line", F.when(~F.col("valid"), F.col("line"))))
    paths = {"staged": f"{out}/staged", "parsed": f"{out}/staged/valid=true", "rejects": f"{out}/staged/valid=false"}
    staged.write.mode("overwrite").partitionBy("valid").parquet(paths["staged"])
    return paths


def staged_half(spark: SparkSession, paths: dict[str, str], valid: bool) -> DataFrame:
    """The valid or the rejected lines of a staging table; either may be empty."""
    none = spark.createDataFrame([], SCHEMAS["access_lines"])
    schema = typed_lines(none).withColumnRenamed("_valid", "valid").schema
    return spark.read.schema(schema).parquet(paths["staged"]).where(F.col("valid") == valid)


def parse_access_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid landed lines as typed columns, one row per line_id; rejects go to their own output."""
    paths = stage_access_lines(spark, base_dir, out_dir or scratch_path(spark, "parsed-lines"))
    return staged_half(spark, paths, True).select(*PARSED_COLUMNS)


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed lines as typed columns, one row per line_id, without writing anything."""
    return copies_once(split_access_lines(landed_lines(spark, base_dir))[0])


def parsed_columns(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    """``line_id`` and the listed parsed columns of valid lines, one row per line_id.

    Projecting before dropping the copies keeps the shuffle to the columns a report uses.
    """
    return copies_once(split_access_lines(landed_lines(spark, base_dir))[0], ["line_id", *cols])


def access_line_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines that fail the pattern: the quarantine half of the staged lines."""
    paths = stage_access_lines(spark, base_dir, out_dir or scratch_path(spark, "access-line-rejects"))
    return staged_half(spark, paths, False).select("line_id", "arrived_at", "line")


# ---------------------------------------------------------------- reports over parsed lines

def daily_views_visitors(parsed: DataFrame, report_date: str | None = None) -> DataFrame:
    """Per log_date: pv (valid lines) and uv (distinct client IPs), exact.

    Aggregated in two levels, (date, ip) then date, so the partial aggregate
    absorbs a client IP that holds a large share of the lines before the shuffle.
    """
    if report_date is not None:
        parsed = parsed.where(F.col("log_date") == F.lit(report_date).cast("date"))
    per_ip = parsed.groupBy("log_date", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("log_date").agg(
        F.sum("n").cast("bigint").alias("pv"), F.count(F.lit(1)).cast("bigint").alias("uv")
    )


def content_size_report(parsed: DataFrame) -> DataFrame:
    """Per log_date: average, largest and smallest content size."""
    return parsed.groupBy("log_date").agg(
        F.avg("content_size").alias("avg_size"),
        F.max("content_size").alias("max_size"),
        F.min("content_size").alias("min_size"),
    )


def daily_report(parsed: DataFrame) -> DataFrame:
    """pv, uv and size statistics per log_date in one pass over (date, ip) partial groups."""
    per_ip = parsed.groupBy("log_date", "ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("content_size").cast("double")).alias("s"),
        F.max("content_size").alias("mx"),
        F.min("content_size").alias("mn"),
    )
    return per_ip.groupBy("log_date").agg(
        F.sum("n").cast("bigint").alias("pv"),
        F.count(F.lit(1)).cast("bigint").alias("uv"),
        (F.sum("s") / F.sum("n")).alias("avg_size"),
        F.max("mx").alias("max_size"),
        F.min("mn").alias("min_size"),
    )


def status_code_report(parsed: DataFrame) -> DataFrame:
    """Requests per (log_date, status)."""
    return parsed.groupBy("log_date", "status").agg(F.count(F.lit(1)).alias("requests"))


def method_report(parsed: DataFrame) -> DataFrame:
    """Requests per (log_date, method), method compared as written."""
    return parsed.groupBy("log_date", "method").agg(F.count(F.lit(1)).alias("requests"))


def top_referrer_report(parsed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent referrer texts (quotes kept), ties by referrer ascending."""
    counts = parsed.groupBy("referrer").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_k(counts, [F.col("hits").desc(), F.col("referrer").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "referrer", "hits")


def run_access_log_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The whole daily access-log job.

    Reads the landed lines with their declared schema and validates and parses
    each line exactly once: one pass writes every line, deduplicated by
    line_id, into a staging table split by validity (valid rows keep the typed
    columns, invalid rows keep their text for the quarantine). The parsed table
    and the quarantine are the two halves of that table. The daily
    views/visitors table and the content-size, status-code, method and
    top-referrer reports are then computed from the parsed half. Every output
    is overwritten on a rerun. Returns the path of each written table.
    """
    out = out_dir.rstrip("/")
    paths = stage_access_lines(spark, base_dir, out)
    stored = staged_half(spark, paths, True).select(*PARSED_COLUMNS)
    reports = {
        "daily": daily_report(stored),
        "content_size": content_size_report(stored),
        "status_codes": status_code_report(stored),
        "methods": method_report(stored),
        "top_referrers": top_referrer_report(stored),
    }
    for name, df in reports.items():
        paths[name] = f"{out}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def quarantined_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The rejected lines of a finished job run: ``line_id, arrived_at, line``."""
    return staged_half(spark, paths, False).select("line_id", "arrived_at", "line")


def access_log_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily access-log job into the scratch area and return its daily table."""
    paths = run_access_log_job(spark, base_dir, scratch_path(spark, "access-log-report"))
    return spark.read.parquet(paths["daily"]).select(
        "log_date", "pv", "uv", "avg_size", "max_size", "min_size"
    )


def daily_pv_uv(spark: SparkSession, base_dir: str, report_date: str | None = None) -> DataFrame:
    """Views and distinct client IPs per log date over valid lines."""
    return daily_views_visitors(parsed_columns(spark, base_dir, ["log_date", "ip"]), report_date)


def content_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, largest and smallest response size per log date."""
    return content_size_report(parsed_columns(spark, base_dir, ["log_date", "content_size"]))


def status_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per response code and log date."""
    return status_code_report(parsed_columns(spark, base_dir, ["log_date", "status"]))


def method_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per HTTP method and log date."""
    return method_report(parsed_columns(spark, base_dir, ["log_date", "method"]))


def top_referrers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five most frequent referrers among valid lines, the empty referrer ``"-"`` included."""
    return top_referrer_report(parsed_columns(spark, base_dir, ["referrer"]), k)


def approx_daily_visitors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact pv and HyperLogLog++ estimate of distinct client IPs per log date.

    The sketch merges partial states instead of shipping IPs and ignores
    repeated rows, so it reads the parsed lines without deduplicating them;
    only the exact pv needs distinct line ids.
    """
    parsed = materialize(split_access_lines(landed_lines(spark, base_dir))[0].select("line_id", "log_date", "ip"), "line-visitors")
    visitors = parsed.groupBy("log_date").agg(F.approx_count_distinct("ip", rsd).cast("double").alias("approx_uv"))
    views = parsed.select("log_date", "line_id").distinct().groupBy("log_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("pv"))
    return views.join(visitors, "log_date").select("log_date", "pv", "approx_uv")


def hits_per_client_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and bytes per client IP.

    A plain hash aggregate: partial sums per task collapse a hot IP to one row
    per task before the shuffle, so one IP with a tenth of the lines costs the
    final task one row per upstream task, not its lines.
    """
    parsed = parsed_columns(spark, base_dir, ["ip", "content_size"])
    return parsed.groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("hits"), F.sum("content_size").cast("bigint").alias("bytes")
    )


# ---------------------------------------------------------------- raw-line figures

def raw_page_view_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed line counts, malformed or empty ones too (re-sent copies once)."""
    lines = read_table(spark, base_dir, "access_lines").select("line_id")
    return lines.agg(F.count_distinct("line_id").cast("bigint").alias("views"))


def raw_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct first space-separated fields of raw lines; an empty first field is left out."""
    lines = read_table(spark, base_dir, "access_lines").select("line_id", "line")
    first = lines.select(F.substring_index("line", " ", 1).alias("visitor")).where(F.col("visitor") != "")
    return first.agg(F.count_distinct("visitor").cast("bigint").alias("visitors"))


def raw_top_referrers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Most frequent field 10 of raw lines with more than ten space-separated fields."""
    lines = landed_lines(spark, base_dir)
    fields = lines.select("line_id", F.split("line", " ", -1).alias("f"))
    refs = fields.where(F.size("f") > 10).select("line_id", F.get("f", 10).alias("referrer"))
    refs = copies_once(refs.where(~F.col("referrer").isin('"-"', "-")))
    counts = refs.groupBy("referrer").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_k(counts, [F.col("hits").desc(), F.col("referrer").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "referrer", "hits")


def archive_safe_log_lines(spark: SparkSession, base_dir: str, blocked=BLOCKED_WORDS,
                           archive_path: str | None = None) -> DataFrame:
    """Archive landed lines as (createtime, content), leaving out lines holding a blocked word.

    Blocked words match case-sensitively anywhere, also inside longer words.
    Kept rows are appended to the archive table at ``archive_path`` (a scratch
    table when not given), and the archive is returned.
    """
    lines = landed_lines(spark, base_dir)
    hit = None
    for word in blocked:
        c = F.col("line").contains(F.lit(word))
        hit = c if hit is None else (hit | c)
    kept = copies_once(lines.where(~hit) if hit is not None else lines)
    rows = kept.select("line_id", F.col("arrived_at").alias("createtime"), F.col("line").alias("content"))
    path = archive_path or scratch_path(spark, "log-archive")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def chunk_log_lines(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Number distinct line_ids from 0 in ascending order and label chunks of ``n`` lines."""
    ids = landed_lines(spark, base_dir).select("line_id").distinct()
    indexed = with_row_index(ids, ["line_id"], "position")
    return indexed.select(
        "line_id", F.col("position").cast("bigint"), F.floor(F.col("position") / n).cast("bigint").alias("chunk")
    )


def partition_logs_by_day(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write parsed lines with one folder per (log_date, status); report rows per folder.

    Rows are clustered by the partition columns before the write so each task
    writes few folders; the report is computed from the written table.
    """
    parsed = parsed_lines(spark, base_dir)
    path = out_path or scratch_path(spark, "access-by-day")
    write_partitioned(parsed, path, ["log_date", "status"], mode="overwrite")
    back = spark.read.parquet(path)
    return back.groupBy("log_date", F.col("status").cast("int").alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


# ---------------------------------------------------------------- IP geolocation

def ip_blocks_of_addresses(ips: DataFrame, blocks: DataFrame, block_cols: list[str]) -> DataFrame:
    """Each distinct IP text joined to every block containing its number (inclusive bounds).

    Lines are reduced to distinct IPs before the range join, so the join's
    cost follows the number of addresses, not of lines.
    """
    points = ips.select("ip").distinct().select("ip", ip_to_number("ip").alias("ip_number")).where(
        F.col("ip_number").isNotNull())
    ranges = blocks.select("block_id", "lo", "hi", *block_cols)
    return range_join(points, ranges, "ip_number", "lo", "hi").drop("lo", "hi")


def ip_block_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (valid line, containing block)."""
    # Stored once: both the addresses to look up and the lines to join them back to come from it.
    parsed = materialize(parsed_columns(spark, base_dir, ["ip"]), "line-addresses")
    located = ip_blocks_of_addresses(parsed, read_table(spark, base_dir, "ip_blocks"), ["city", "country"])
    # The (ip, block) side is as large as the distinct addresses; AQE broadcasts it at run
    # time when its measured size is small, and otherwise keeps a shuffle join.
    return parsed.join(located, "ip").select(
        "line_id", "block_id", "ip", "ip_number", "city", "country")


def hits_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines per (longitude, latitude) of the blocks containing their IP.

    Lines are counted per IP first; every line of an IP shares that IP's set
    of locations, so hits per location are sums of per-IP line counts.
    """
    parsed = parsed_columns(spark, base_dir, ["ip"])
    per_ip = parsed.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    places = ip_blocks_of_addresses(per_ip, read_table(spark, base_dir, "ip_blocks"), ["longitude", "latitude"])
    spots = places.select("ip", "longitude", "latitude").distinct()
    return spots.join(per_ip, "ip").groupBy("longitude", "latitude").agg(F.sum("n").cast("bigint").alias("hits"))


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

ACCESS_LOG_SQL_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+) (\S+) (.*)'
)

PARSED_ACCESS_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, arrived_at, line FROM access_lines),
m AS (
  SELECT line_id, arrived_at,
         regexp_extract(line, '{ACCESS_LOG_SQL_PATTERN}', {[f for f in ACCESS_LOG_FIELDS]}) AS g
  FROM l WHERE regexp_matches(line, '{ACCESS_LOG_SQL_PATTERN}')
)
SELECT line_id, arrived_at, g.ip AS ip, g.client_id AS client_id, g.user_id AS user_id,
       g.server_time AS server_time,
       (strptime(g.server_time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC') AS log_time,
       CAST(strptime(substr(g.server_time, 1, 11), '%d/%b/%Y') AS DATE) AS log_date,
       g.method AS method, g.endpoint AS endpoint, g.protocol AS protocol,
       CAST(g.status AS INTEGER) AS status, TRY_CAST(g.content_size AS BIGINT) AS content_size,
       g.referrer AS referrer, g.user_agent AS user_agent
FROM m WHERE TRY_CAST(g.content_size AS BIGINT) IS NOT NULL
"""

ACCESS_LINE_REJECTS_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, arrived_at, line FROM access_lines),
p AS ({PARSED_ACCESS_LINES_SQL})
SELECT line_id, arrived_at, line FROM l WHERE line_id NOT IN (SELECT line_id FROM p)
"""

DAILY_REPORT_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL})
SELECT log_date, count(*)::BIGINT AS pv, count(DISTINCT ip)::BIGINT AS uv,
       avg(content_size)::DOUBLE AS avg_size, max(content_size) AS max_size, min(content_size) AS min_size
FROM p GROUP BY log_date
"""

DAILY_PV_UV_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL})
SELECT log_date, count(*)::BIGINT AS pv, count(DISTINCT ip)::BIGINT AS uv FROM p GROUP BY log_date
"""

CONTENT_SIZE_STATS_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL})
SELECT log_date, avg(content_size)::DOUBLE AS avg_size, max(content_size) AS max_size,
       min(content_size) AS min_size FROM p GROUP BY log_date
"""

STATUS_CODE_COUNTS_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL})
SELECT log_date, status, count(*)::BIGINT AS requests FROM p GROUP BY log_date, status
"""

METHOD_COUNTS_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL})
SELECT log_date, method, count(*)::BIGINT AS requests FROM p GROUP BY log_date, method
"""

TOP_REFERRERS_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL}),
c AS (SELECT referrer, count(*)::BIGINT AS hits FROM p GROUP BY referrer)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, referrer) AS INTEGER) AS rank, referrer, hits
FROM c ORDER BY hits DESC, referrer LIMIT 5
"""

HITS_PER_CLIENT_IP_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL})
SELECT ip, count(*)::BIGINT AS hits, sum(content_size)::BIGINT AS bytes FROM p GROUP BY ip
"""

RAW_PAGE_VIEW_COUNT_SQL = "SELECT count(DISTINCT line_id)::BIGINT AS views FROM access_lines"

RAW_UNIQUE_VISITORS_SQL = """
SELECT count(DISTINCT split_part(line, ' ', 1))::BIGINT AS visitors
FROM access_lines WHERE split_part(line, ' ', 1) <> ''
"""

RAW_TOP_REFERRERS_SQL = """
WITH l AS (SELECT DISTINCT line_id, line FROM access_lines),
f AS (SELECT string_split(line, ' ') AS f FROM l),
r AS (SELECT f[11] AS referrer FROM f WHERE len(f) > 10),
c AS (SELECT referrer, count(*)::BIGINT AS hits FROM r WHERE referrer NOT IN ('"-"', '-') GROUP BY referrer)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, referrer) AS INTEGER) AS rank, referrer, hits
FROM c ORDER BY hits DESC, referrer LIMIT 5
"""

ARCHIVE_SAFE_LOG_LINES_SQL = """
SELECT DISTINCT line_id, arrived_at AS createtime, line AS content FROM access_lines
WHERE NOT (contains(line, 'delete') OR contains(line, 'drop') OR contains(line, 'alter'))
"""

CHUNK_LOG_LINES_SQL = """
WITH d AS (SELECT DISTINCT line_id FROM access_lines),
p AS (SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS position FROM d)
SELECT line_id, position, (position // 3)::BIGINT AS chunk FROM p
"""

PARTITION_LOGS_BY_DAY_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL})
SELECT log_date, status, count(*)::BIGINT AS rows FROM p GROUP BY log_date, status
"""

IP_NUMBER_SQL_TEMPLATE = """
CASE WHEN regexp_matches({c}, '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+$')
      AND list_bool_and(list_transform(string_split({c}, '.'),
            lambda x: length(ltrim(x, '0')) <= 3 AND coalesce(TRY_CAST(nullif(ltrim(x, '0'), '') AS INTEGER), 0) <= 255))
     THEN (list_reduce(list_transform(string_split({c}, '.'),
            lambda x: coalesce(TRY_CAST(nullif(ltrim(x, '0'), '') AS BIGINT), 0)), lambda a, b: a * 256 + b))::BIGINT
END
"""

IP_BLOCK_LOOKUP_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL}),
n AS (SELECT line_id, ip, {IP_NUMBER_SQL_TEMPLATE.format(c='ip')} AS ip_number FROM p)
SELECT n.line_id, b.block_id, n.ip, n.ip_number, b.city, b.country
FROM n JOIN ip_blocks b ON n.ip_number BETWEEN b.lo AND b.hi
"""

HITS_BY_LOCATION_SQL = f"""
WITH p AS ({PARSED_ACCESS_LINES_SQL}),
n AS (SELECT line_id, {IP_NUMBER_SQL_TEMPLATE.format(c='ip')} AS ip_number FROM p),
d AS (SELECT DISTINCT n.line_id, b.longitude, b.latitude FROM n JOIN ip_blocks b ON n.ip_number BETWEEN b.lo AND b.hi)
SELECT longitude, latitude, count(*)::BIGINT AS hits FROM d GROUP BY longitude, latitude
"""
