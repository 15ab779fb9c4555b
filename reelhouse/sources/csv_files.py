"""Headed CSV export and import that round-trip text exactly.

Spark's CSV writer trims values and leaves doubled quotes unescaped by default; the
options here quote fields holding commas, quotes or line breaks, double inner quotes
and keep surrounding spaces, so the files read back to the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

CSV_TYPED_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of headed CSV part files."""
    df.write.options(**CSV_WRITE_OPTIONS).mode(mode).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headed CSV files with a declared schema whose names must match the header."""
    return spark.read.options(**CSV_TYPED_READ_OPTIONS).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files as text; type inference runs as a Spark job afterwards."""
    return (
        spark.read.options(**CSV_TYPED_READ_OPTIONS)
        .option("inferSchema", "false")
        .option("enforceSchema", "true")
        .csv(path)
    )
