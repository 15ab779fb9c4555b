"""Missing-value detection for raw feed text.

Feeds arrive as text written by many tools, so a value counts as missing when it is
null or exactly one of the tokens that common CSV writers emit for "no value".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing (exact match, case and spaces significant); these are
# the default NA tokens of the pandas CSV reader, which the feed producers rely on.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True for a non-null value that is one of the missing tokens."""
    return _col(c).isin(*MISSING_TOKENS)


def is_missing(c: Column | str) -> Column:
    """True when the value is null or a missing token; never null itself."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present_or_null(c: Column | str) -> Column:
    """The value itself, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)
