"""Release period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.missing import _col


def period_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """``year/month`` without zero padding, e.g. ``2023/3``; sort on the integers, not this."""
    return F.concat(_col(year).cast("string"), F.lit("/"), _col(month).cast("string"))
