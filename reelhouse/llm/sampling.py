"""Bounded samples that don't depend on how rows are partitioned."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame


def lowest(rows: DataFrame, place: Column, size: int, total: int | None = None) -> DataFrame:
    """About ``size`` rows with the lowest ``place``, a 64-bit hash; all rows if there are fewer.

    Only rows under a cut-off, computed from the number of rows, are sorted at all. So the tasks
    together send little more than ``size`` rows, however many tasks there are.
    """
    total = rows.count() if total is None else total
    expected = size + 10 * sqrt(size) + 10
    if total > expected:
        rows = rows.where(place < int(expected / total * 2**64) - 2**63)
    return rows.orderBy(place).limit(size)
