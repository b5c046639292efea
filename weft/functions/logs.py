"""Combined-log-format access lines as typed columns.

A line is valid when it matches ``ACCESS_LOG_PATTERN`` from its start. The
pattern's eleven groups become the typed fields below. Instead of running the
regular expression once per field, a valid line is rewritten in one pass into
its groups joined by a NUL separator and then split; lines that themselves hold
a NUL character (never seen in practice) fall back to one extraction per group,
so the result is exact either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The combined log format: ip, client id, user id, [time zone], "method path protocol",
# status, size, referrer, user agent. \w, \d and \s are ASCII classes.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+) (\S+) (.*)'
)

ACCESS_LOG_FIELDS = [
    "ip",
    "client_id",
    "user_id",
    "server_time",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
    "referrer",
    "user_agent",
]

_SEP = "\u0000"
# Whole-line form of the pattern: the trailing [\s\S]* swallows anything after the
# last group's line terminator so the replacement holds exactly the groups.
_WHOLE = ACCESS_LOG_PATTERN + r"[\s\S]*"
_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, len(ACCESS_LOG_FIELDS) + 1))

SERVER_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def access_log_groups(line: str | Column) -> Column:
    """Array of the eleven pattern groups of a line, or null when it does not match."""
    text = F.col(line) if isinstance(line, str) else line
    matches = text.rlike(ACCESS_LOG_PATTERN)
    split_once = F.split(F.regexp_replace(text, _WHOLE, _REPLACEMENT), _SEP, -1)
    per_group = F.array(
        *[F.regexp_extract(text, ACCESS_LOG_PATTERN, i) for i in range(1, len(ACCESS_LOG_FIELDS) + 1)]
    )
    return F.when(matches, F.when(F.instr(text, _SEP) == 0, split_once).otherwise(per_group))


def parsed_access_fields(groups: Column) -> list[Column]:
    """Typed columns from the group array: status int, content_size bigint, log_time, log_date."""
    g = {name: F.get(groups, i) for i, name in enumerate(ACCESS_LOG_FIELDS)}
    cols = []
    for name in ACCESS_LOG_FIELDS:
        if name == "status":
            cols.append(g[name].try_cast("int").alias(name))
        elif name == "content_size":
            cols.append(g[name].try_cast("bigint").alias(name))
        else:
            cols.append(g[name].alias(name))
    server_time = g["server_time"]
    cols.append(F.try_to_timestamp(server_time, F.lit(SERVER_TIME_FORMAT)).alias("log_time"))
    # The calendar date as written, in the line's own zone (no conversion).
    cols.append(F.try_to_timestamp(F.substring(server_time, 1, 11), F.lit("dd/MMM/yyyy")).cast("date").alias("log_date"))
    return cols
