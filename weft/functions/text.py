"""Text expressions: white-space trimming, Java-compatible string hashing, tokens, wildcards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col: str | Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def java_string_hash(col: str | Column) -> Column:
    """The 32-bit string hash of Java (h = 31*h + unit over UTF-16 code units), as int.

    Evaluated natively: the text is encoded as UTF-16BE, each 4-hex-digit unit is
    folded with ``aggregate`` in bigint modulo 2^32, and the result is read as a
    signed 32-bit number. Characters outside the BMP count as two units, as in Java.
    """
    c = _c(col)
    hx = F.hex(F.encode(c, "UTF-16BE"))
    units = F.length(hx) / 4
    folded = F.aggregate(
        F.sequence(F.lit(0), (units - 1).cast("int")),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint"), F.lit(4294967296)
        ),
    )
    unsigned = F.when(c == "", F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned).cast("int")


def shard_abs(hash_col: Column, n: int) -> Column:
    """``abs(h % n)`` with the remainder taking the sign of h."""
    return F.abs(hash_col % F.lit(n)).cast("int")


def shard_mask(hash_col: Column, n: int) -> Column:
    """``(h & 0x7fffffff) % n``."""
    return (hash_col.bitwiseAND(F.lit(2147483647)) % F.lit(n)).cast("int")


def split_keep_inner(col: str | Column, sep: str, trailing: str | None = None) -> Column:
    """Split on a literal separator keeping inner empty fields; drop trailing ``trailing`` runs first."""
    c = _c(col)
    if trailing:
        c = F.regexp_replace(c, f"(?:{_quote(trailing)})+$", "")
    return F.split(c, _quote(sep), -1)


def _quote(literal: str) -> str:
    special = set(r"\.[]{}()*+-?^$|")
    return "".join("\\" + ch if ch in special else ch for ch in literal)


def wildcard_to_regex(pattern: str) -> str:
    """Whole-term regular expression of a wildcard pattern: ``*`` any run, ``?`` one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[\\s\\S]*")
        elif ch == "?":
            out.append("[\\s\\S]")
        else:
            out.append(_quote(ch))
    return "^" + "".join(out) + "\\z"


#: What Spark's JSON functions allow beyond the standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedControlChars": "false"}


def is_json_object(value: Column) -> Column:
    """True when the whole text is one valid JSON object by the standard: no other value, and nothing before or after it."""
    # Inside another object, the text fills the one place of a value only if it is exactly one value.
    wrapped = F.from_json(F.concat(F.lit('{"v":'), value, F.lit(',"_end_":1}')), "map<string,string>", STRICT_JSON)
    return F.coalesce(value.rlike(r"^[ \t\n\r]*\{") & (F.map_keys(wrapped) == F.array(F.lit("v"), F.lit("_end_"))), F.lit(False))


def read_double(text: Column) -> Column:
    """A decimal number as a double; null for numbers too large for one and for other text, like ``41d`` or ``NaN``."""
    number = F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))
    return F.when(F.abs(number) != float("inf"), number)


def escape_field(text: Column) -> Column:
    """``text`` for a delimited file that is read line by line: nulls, empty texts and line breaks become marks.

    A backslash is always followed by ``b`` (itself), ``n``, ``r``, ``N`` (null) or ``e`` (an empty text), so
    ``unescape_field`` gives every text back.
    """
    for plain, mark in (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return F.when(text == "", F.lit("\\e")).otherwise(F.coalesce(text, F.lit("\\N")))


def unescape_field(text: Column) -> Column:
    """The text from which ``escape_field`` made ``text``."""
    plain = text
    for char, mark in (("\n", "\\n"), ("\r", "\\r"), ("\\", "\\b")):
        plain = F.replace(plain, F.lit(mark), F.lit(char))
    return F.when(text == "\\e", F.lit("")).when(text != "\\N", plain)
