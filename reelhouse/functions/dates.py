"""Release-date parsing.

Release dates are meant as ``YYYY-MM-DD`` but arrive unpadded (``2023-3-5``), with
times, in day-first form or as impossible dates. Only a four-digit year with one- or
two-digit month and day that names a real calendar day is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.missing import _col

RELEASE_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"


def parse_release_date(c: Column | str) -> Column:
    """The release date as a date, or null when the text is not a real y-m-d date."""
    c = _col(c)
    return F.when(c.rlike(RELEASE_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def parse_release_timestamp(c: Column | str) -> Column:
    """The same lenient parse as a timestamp without time zone (midnight of the day)."""
    return parse_release_date(c).cast("timestamp_ntz")


def as_date(c: Column | str) -> Column:
    """Default-format date cast that gives null instead of failing on bad text."""
    return _col(c).try_cast("date")
