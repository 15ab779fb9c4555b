"""Spark SQL over a named view, for analysts who prefer SQL text to the DataFrame API."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
