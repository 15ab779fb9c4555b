"""Streams that keep a store: late, repeated and odd rows, and runs that stop in between."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import titles
from reelhouse.streaming import jobs as streams


def test_a_late_line_moves_an_alert(spark, scratch):
    """Made-up days of two titles; the third run brings the late lines."""
    days = spark.createDataFrame([("x", 0), ("x", 20), ("y", 0), ("Y ", 9), ("NA", 30), ("x", 7), ("y", 13), ("y", 22)], "title string, n int")
    days = days.select("title", F.date_add(F.lit("2024-01-01").cast("date"), F.col("n")).alias("feed_day"))
    landing, found = f"{scratch}/landing", []
    for first, last in ((0, 2), (2, 5), (5, 8)):
        spark.createDataFrame(days.collect()[first:last], days.schema).write.mode("append").parquet(landing)
        stream = streams.read_feed_stream(spark, landing, days.schema)
        alerts = streams.vanished_title_alerts(stream, f"{scratch}/store", f"{scratch}/checkpoint", silent_days=10)
        found.append(sorted((r["title_key"], r["last_seen"].day, r["alert_day"].day, r["returned_on"] and r["returned_on"].day) for r in alerts.collect()))
    assert found == [[("x", 1, 11, 21)], [("x", 1, 11, 21), ("y", 10, 20, None)], [("x", 8, 18, 21)]]
