"""Lenient number parsing: anything that is not plainly a decimal number becomes null.

A plain cast would accept ``NaN``, ``Infinity`` or the Java float suffix ``7f``; feeds use
those to mean "unknown", so the text must first match a strict decimal pattern.
Counts are truncated toward zero without a detour through double, so whole numbers keep
every digit up to the 64-bit limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.missing import _col

# A decimal number with optional sign, fraction and exponent, surrounded by white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_BODY = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _body(c: Column) -> Column:
    """The number text without surrounding white space; '' when not a number, null for null.

    Missing tokens never match the pattern, so they come out as '' too. One regex
    evaluation serves every later step, which Spark computes once per row.
    """
    return F.regexp_extract(c, _BODY, 1)


def is_number(c: Column | str) -> Column:
    """True when the text is present and matches the decimal pattern."""
    return F.coalesce(_body(_col(c)) != "", F.lit(False))


def parse_double(c: Column | str) -> Column:
    """The number as a double, or null when the text is missing or not a number."""
    body = _body(_col(c))
    return F.when(body != "", body.try_cast("double"))


def _digits_and_point(body: Column) -> tuple[Column, Column]:
    """All digits of a number with an exponent, and how many of them stand before the point once it is moved.

    The point is never left of the digits, nor so far behind them that the number fits 64 bits.
    """
    digits = F.regexp_replace(body, r"[+.-]|[eE].*", "")
    written = F.length(F.regexp_extract(body, r"^[+-]?(\d*)", 1))
    exponent = F.substring_index(F.lower(body), "e", -1).try_cast("double")
    return digits, F.least(F.greatest(written + exponent, F.lit(0.0)), F.length(digits) + 20.0).cast("int")


def parse_count(c: Column | str) -> Column:
    """The number truncated toward zero as a bigint; null when invalid or beyond 64 bits.

    It is decided on the digits of the text, however many there are.
    """
    body = _body(_col(c))
    int_part = F.substring_index(body, ".", 1)
    truncated = F.when(int_part.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(int_part.try_cast("bigint"))
    digits, point = _digits_and_point(body)
    moved = F.concat(F.when(body.startswith("-"), "-0").otherwise("0"), F.rpad(digits, point, "0"))  # padded or cut
    return (
        F.when(body == "", F.lit(None).cast("bigint"))
        .when(body.contains("e") | body.contains("E"), moved.try_cast("bigint"))
        .when(body.contains("."), truncated)
        .otherwise(body.try_cast("bigint"))
    )


def is_whole(c: Column | str) -> Column:
    """True when the text is a number without a fraction within 64 bits, judged on its digits."""
    body = _body(_col(c))
    plain = F.when(body.contains("."), F.substring_index(body, ".", -1)).otherwise("")
    digits, point = _digits_and_point(body)
    fraction = F.when(body.rlike("[eE]"), digits.substr(point + 1, F.length(digits))).otherwise(plain)
    return parse_count(c).isNotNull() & ~fraction.rlike("[1-9]")
