"""Headed CSV with types inferred by a Spark job.

Spark's own inference turns a numeric column into text as soon as one value is a
missing token such as ``NA``; here missing tokens are ignored, integers written as
``7.0`` become ``bigint`` and everything is decided in one aggregation pass over the
files. The per-column decisions (one small row per column) then drive the casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import parse_count, parse_double, present_or_null
from reelhouse.plans.cleaning import infer_column_types
from reelhouse.sources.csv_files import read_csv_inferred


def narrow_types(text: DataFrame) -> DataFrame:
    """Cast text columns to ``bigint`` or ``double`` where all present values allow it."""
    kinds = {r["column_name"]: r["inferred_type"] for r in infer_column_types(text, text.columns).collect()}
    casts = {
        "bigint": parse_count,
        "double": parse_double,
        "string": present_or_null,
    }
    return text.select(*[casts[kinds[c]](F.col(c)).alias(c) for c in text.columns])


def read_csv_narrowed(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files and give each column its narrowest inferred type."""
    return narrow_types(read_csv_inferred(spark, path))
