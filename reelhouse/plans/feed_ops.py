"""Feed operations: redeliveries, late lines, daily summaries and manifest reconciliation.

Copies of a delivered line share its ``line_id`` and every other value, so per-line
facts are first reduced to one row per (group, line) with a copy count. That partial
aggregation shrinks the data before any shuffle, and the distinct-line counts then
become plain counts instead of ``count(DISTINCT)`` expansions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.cleaning import PARSED_FEED_SQL, parse_feed


def dedupe_feed_lines(raw: DataFrame) -> DataFrame:
    """One row per delivered line (``line_id``), values unchanged."""
    return raw.dropDuplicates(["line_id"])


def _late(arrived_at: str = "arrived_at", feed_day: str = "feed_day"):
    return F.to_date(F.col(arrived_at)) > F.col(feed_day)


def _per_line(raw: DataFrame) -> DataFrame:
    parsed = parse_feed(raw, keep=("line_id", "feed_file", "feed_day", "arrived_at"))
    return parsed.groupBy("feed_day", "feed_file", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(_late()).alias("late"),
        F.count_if("clean").alias("clean"),
    )


def feed_day_summary(raw: DataFrame) -> DataFrame:
    """Per feed day: lines, distinct lines, redeliveries, late and clean lines, files."""
    per_line = _per_line(raw)
    return (
        per_line.groupBy("feed_day")
        .agg(
            F.sum("copies").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("late").alias("late_lines"),
            F.sum("clean").alias("clean_lines"),
            F.count_distinct("feed_file").alias("files"),
        )
        .select(
            "feed_day",
            "lines",
            "distinct_lines",
            (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
            "late_lines",
            "clean_lines",
            "files",
        )
    )


def late_lines_by_feed_day(raw: DataFrame) -> DataFrame:
    """Lines and clean lines per arrival lag in days (negative when before the feed day)."""
    parsed = parse_feed(raw, keep=("feed_day", "arrived_at"))
    lag = F.datediff(F.to_date("arrived_at"), F.col("feed_day")).cast("int")
    return parsed.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("clean").alias("clean_lines")
    )


def feed_file_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Delivered files against the sender's manifest, one row per file seen in either.

    Both sides are reduced to one row per file before the full outer join.
    """
    delivered = (
        raw.groupBy("feed_file", "line_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("feed_file")
        .agg(F.count(F.lit(1)).alias("delivered_lines"), F.sum("copies").alias("rows"))
    )
    announced = manifest.select("feed_file", "expected_lines", "sender")
    joined = announced.join(delivered, "feed_file", "full_outer")
    delivered_lines = F.coalesce("delivered_lines", F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("sender").isNull(), "unannounced")
        .when(delivered_lines == 0, "missing")
        .when(F.col("expected_lines") != delivered_lines, "count_mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "feed_file",
        "expected_lines",
        delivered_lines.alias("delivered_lines"),
        (F.coalesce("rows", F.lit(0).cast("bigint")) - delivered_lines).alias("repeated_lines"),
        status.alias("status"),
        "sender",
    )


def manifest_sender_summary(reconciliation: DataFrame) -> DataFrame:
    """Per sender: announced files that arrived complete, with a wrong count, or never."""
    announced = reconciliation.where(F.col("sender").isNotNull())
    return announced.groupBy("sender").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "ok").alias("ok_files"),
        F.count_if(F.col("status") == "count_mismatch").alias("mismatched_files"),
        F.count_if(F.col("status") == "missing").alias("missing_files"),
        F.sum("expected_lines").alias("expected_lines"),
        F.sum("delivered_lines").alias("delivered_lines"),
    )


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

DEDUPE_FEED_LINES_SQL = """
SELECT line_id, feed_file, feed_day, line_no, arrived_at, title, available_globally, release_date,
  hours_viewed, number_of_ratings, rating, genre, key_words, description
FROM (SELECT DISTINCT * FROM title_feed)
"""

FEED_DAY_SUMMARY_SQL = f"""
SELECT feed_day, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
  count(*) - count(DISTINCT line_id) AS repeated_lines,
  count(*) FILTER (WHERE CAST(arrived_at AS DATE) > feed_day) AS late_lines,
  count(*) FILTER (WHERE clean) AS clean_lines,
  count(DISTINCT feed_file) AS files
FROM ({PARSED_FEED_SQL}) GROUP BY feed_day
"""

LATE_LINES_BY_FEED_DAY_SQL = f"""
SELECT CAST(date_diff('day', feed_day, CAST(arrived_at AS DATE)) AS INTEGER) AS lag_days,
  count(*) AS lines, count(*) FILTER (WHERE clean) AS clean_lines
FROM ({PARSED_FEED_SQL}) GROUP BY 1
"""

_RECONCILIATION_SQL = """
SELECT coalesce(m.feed_file, d.feed_file) AS feed_file, m.expected_lines,
  coalesce(d.delivered_lines, 0) AS delivered_lines,
  coalesce(d.rows_, 0) - coalesce(d.delivered_lines, 0) AS repeated_lines,
  CASE WHEN m.feed_file IS NULL THEN 'unannounced'
       WHEN coalesce(d.delivered_lines, 0) = 0 THEN 'missing'
       WHEN m.expected_lines <> coalesce(d.delivered_lines, 0) THEN 'count_mismatch'
       ELSE 'ok' END AS status,
  m.sender
FROM feed_files m FULL OUTER JOIN (
  SELECT feed_file, count(DISTINCT line_id) AS delivered_lines, count(*) AS rows_
  FROM title_feed GROUP BY feed_file) d ON m.feed_file = d.feed_file
"""

FEED_FILE_RECONCILIATION_SQL = f"""
SELECT feed_file, expected_lines, delivered_lines, repeated_lines, status FROM ({_RECONCILIATION_SQL})
"""

MANIFEST_SENDER_SUMMARY_SQL = f"""
SELECT sender, count(*) AS files, count(*) FILTER (WHERE status = 'ok') AS ok_files,
  count(*) FILTER (WHERE status = 'count_mismatch') AS mismatched_files,
  count(*) FILTER (WHERE status = 'missing') AS missing_files,
  CAST(sum(expected_lines) AS BIGINT) AS expected_lines, CAST(sum(delivered_lines) AS BIGINT) AS delivered_lines
FROM ({_RECONCILIATION_SQL}) WHERE sender IS NOT NULL GROUP BY sender
"""
