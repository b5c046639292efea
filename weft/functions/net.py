"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "0123456789"


def _octet_value(part: Column) -> Column:
    """The value of one dotted part when it is a non-empty run of ASCII digits up to 255, else null.

    Checked with ``translate`` and ``ltrim`` rather than regular expressions:
    deleting every digit must leave nothing, and leading zeros do not count.
    """
    digits_only = (F.length(part) > 0) & (F.translate(part, _DIGITS, "") == "")
    significant = F.ltrim(part, F.lit("0"))
    value = F.when(F.length(significant) == 0, F.lit(0)).when(
        F.length(significant) <= 3, significant.try_cast("int"))
    return F.when(digits_only & (value <= 255), value)


def ip_to_number(col: str | Column) -> Column:
    """Dotted IPv4 text as its 32-bit number (bigint); null when the text is not an address.

    An address is exactly four dot-separated runs of ASCII digits, each 0 to
    255, with nothing else (no white space).
    """
    text = F.col(col) if isinstance(col, str) else col
    parts = F.split(text, r"\.", -1)
    folded = F.aggregate(parts, F.lit(0).cast("bigint"),
                         lambda acc, part: acc * F.lit(256) + _octet_value(part).cast("bigint"))
    return F.when(F.size(parts) == 4, folded)
