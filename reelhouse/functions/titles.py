"""Title matching key.

The same title arrives upper-cased, padded, with doubled spaces or with accents in
decomposed Unicode form. ``title_key`` folds those variants together: Unicode NFC,
white-space runs collapsed to one space, trimmed, lower-cased.

Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched pandas UDF.
Only titles holding a non-ASCII character are sent to it; ASCII text is already in NFC,
so every other row passes a null and costs almost nothing on the Python side.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from reelhouse.functions.missing import _col, present_or_null


@pandas_udf(StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    out = s.copy()
    mask = s.notna()
    out[mask] = s[mask].map(lambda v: unicodedata.normalize("NFC", v))
    return out


def nfc(c: Column | str) -> Column:
    """The text in Unicode NFC form; only non-ASCII values reach Python."""
    c = _col(c)
    non_ascii = c.rlike(r"[^\x00-\x7F]")
    return F.coalesce(_nfc_udf(F.when(non_ascii, c)), c)


def title_key(title: Column | str) -> Column:
    """Matching key of a raw title; null when the title is missing."""
    t = nfc(present_or_null(title))
    return F.lower(F.trim(F.regexp_replace(t, r"\s+", " ")))
