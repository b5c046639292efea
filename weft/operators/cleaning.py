"""Cleaning jobs: masking delimited records, flattening JSON, case, time columns, delimited lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import is_json_object
from weft.functions.text import split_keep_inner
from weft.functions.time import utc_date, utc_text


def mask_fields(df: DataFrame, col: str, hash_index: int, drop_index: int | None, sep: str = ",",
                salt: str | None = None, name: str = "masked") -> DataFrame:
    """In a delimited record, replace field ``hash_index`` by its digest and remove field ``drop_index``.

    The digest is the 32-digit lower-case hex MD5 (leading zeros kept), or a
    salted SHA-256 when ``salt`` is given, since plain MD5 of a short id can be
    guessed. When both indexes are equal the field is hashed, not removed.
    Bad settings are rejected before the job runs; a record too short for
    ``hash_index`` passes unchanged.
    """
    if hash_index < 0 or (drop_index is not None and drop_index < 0):
        raise ValueError("field indexes start at 0")
    if drop_index == hash_index:
        drop_index = None
    fields = split_keep_inner(F.col(col), sep)

    def digest(v: Column) -> Column:
        return F.sha2(F.concat(F.lit(salt), v), 256) if salt is not None else F.md5(v)

    hashed = F.transform(fields, lambda v, i: F.when(i == hash_index, digest(v)).otherwise(v))
    kept = F.filter(hashed, lambda v, i: i != drop_index) if drop_index is not None else hashed
    return df.withColumn(name, F.array_join(kept, sep))


def flatten_json_records(df: DataFrame, col: str, fields: Sequence[str], sep: str = "\t",
                         name: str = "line") -> DataFrame:
    """JSON objects to delimited values of ``fields`` (JSON text without quotes); invalid JSON gives null."""
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    j = F.from_json(F.col(col), schema)
    line = F.concat_ws(sep, *[F.coalesce(j.getField(f), F.lit("")) for f in fields])
    return df.withColumn(name, F.when(is_json_object(F.col(col)), line))


def normalize_case(df: DataFrame, cols: Sequence[str], case: str = "lower") -> DataFrame:
    """Upper- or lower-case text columns; null stays null."""
    fn = F.lower if case == "lower" else F.upper
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def add_time_columns(df: DataFrame, ts: str) -> DataFrame:
    """Previous day, minute label, month label and epoch milliseconds of a timestamp column."""
    return df.withColumns({
        "prev_day": F.date_sub(utc_date(ts), 1),
        "minute": utc_text(ts, "yyyy-MM-dd HH:mm"),
        "month": utc_text(ts, "yyyyMM"),
        "epoch_ms": F.unix_millis(F.col(ts)),
    })


def clean_quoted_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Delete every double quote from the listed columns, then convert them (null when not parseable)."""
    return df.withColumns({
        c: F.replace(F.col(c).cast("string"), F.lit('"'), F.lit("")).try_cast(t) for c, t in types.items()
    })
