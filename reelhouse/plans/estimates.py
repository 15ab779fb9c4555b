"""Distribution estimates over the clean feed: distinct titles, quantiles, heavy hitters
and exact medians of hours viewed.

Approximate answers use mergeable sketches that Spark aggregates partially on every task
(HyperLogLog for distinct titles, KLL sketches of whole numbers for quantiles), so the
shuffle carries one small sketch per group and task. The exact median uses the
distributed order-statistic operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import present_or_null, title_key
from reelhouse.operators.medians import upper_median
from reelhouse.plans.cleaning import CLEAN_TITLES_SQL, PARSED_FEED_SQL
from reelhouse.plans.titles import titled_days
from reelhouse.session import cut_lineage

# log2 of the HyperLogLog bucket count; 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14
# Size of the quantile sketches; 2,000 give a rank error of about 0.2%.
KLL_K = 2_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_titles_by_month(clean: DataFrame) -> DataFrame:
    """Per release month: exact row count and an HLL estimate of distinct title keys."""
    per_raw = clean.groupBy("year", "month", "title").agg(F.count(F.lit(1)).alias("lines"))
    keyed = per_raw.select("year", "month", "lines", title_key("title").alias("title_key"))
    return keyed.groupBy("year", "month").agg(
        F.sum("lines").alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("title_key", HLL_LG_K)).alias("titles_estimate"),
    )


TRAILING_SPANS = (1, 7, 28, 365)
DAY_SUMMARIES = "title_day_summaries"


def store_day_summaries(raw: DataFrame, target: str) -> None:
    """Store one small summary of the titles of each feed day that ``raw`` has lines of.

    A summary is a sketch of at most 16 KB in the day's own folder of table ``title_day_summaries``
    in folder ``target``. ``raw`` must hold those days whole: theirs are replaced, and others stay as they are.
    """
    days = titled_days(raw).groupBy("feed_day").agg(F.hll_sketch_agg("title_key", HLL_LG_K).alias("titles"))
    writer = days.repartition("feed_day").write.partitionBy("feed_day").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(f"{target.rstrip('/')}/{DAY_SUMMARIES}")


def trailing_distinct_titles(spark: SparkSession, target: str, spans: Sequence[int] = TRAILING_SPANS) -> DataFrame:
    """For each feed day, about how many distinct titles had a line within the last ``spans`` days.

    Only the stored summaries are read, one row per day of the calendar. Their sketches are merged, so
    a title that appears on several days counts once; the relative error is about 0.8%.
    """
    days = spark.read.parquet(f"{target.rstrip('/')}/{DAY_SUMMARIES}")
    number = F.unix_date("feed_day")
    recent = [
        F.hll_sketch_estimate(F.hll_union_agg("titles").over(Window.orderBy(number).rangeBetween(1 - span, 0))).alias(str(span))
        for span in spans
    ]
    merged = days.select("feed_day", *recent)
    return merged.unpivot("feed_day", [str(span) for span in spans], "span_days", "titles_estimate").select(
        "feed_day", F.col("span_days").cast("int").alias("span_days"), "titles_estimate"
    )


def approx_hours_quantiles_by_month(clean: DataFrame) -> DataFrame:
    """Per release month: present hours count and approximate 50th/90th/99th percentiles."""
    present = clean.where(F.col("hours_viewed").isNotNull())
    sketched = present.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("present"), F.kll_sketch_agg_bigint("hours_viewed", KLL_K).alias("sketch")
    )
    wanted = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in wanted.items()]
    return sketched.select("year", "month", "present", *quantiles)


def approx_heavy_hitter_titles(raw: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Title keys holding at least ``share`` of all lines that carry a title.

    Lines are counted per raw title with a partial aggregation, only the distinct raw
    titles are keyed, and the per-key counts are exact; the total is their sum.
    """
    titled = raw.select(present_or_null("title").alias("title")).where(F.col("title").isNotNull())
    per_raw = titled.groupBy("title").agg(F.count(F.lit(1)).alias("lines"))
    keyed = per_raw.select(title_key("title").alias("title_key"), "lines")
    per_key = cut_lineage(keyed.groupBy("title_key").agg(F.sum("lines").alias("lines_estimate")))
    total = per_key.agg(F.sum("lines_estimate")).first()[0] or 0
    return per_key.where(F.col("lines_estimate") >= F.lit(share * total))


def median_hours_by_month(clean: DataFrame) -> DataFrame:
    """Per release month: rows, present hours and the exact upper median of hours (bigint)."""
    hours = cut_lineage(clean.groupBy("year", "month", "hours_viewed").agg(F.count(F.lit(1)).alias("lines")))
    present = F.when(F.col("hours_viewed").isNotNull(), F.col("lines")).otherwise(0)
    counts = hours.groupBy("year", "month").agg(F.sum("lines").alias("records"), F.sum(present).alias("present"))
    medians = upper_median(hours, "hours_viewed", by=["year", "month"], out="median_hours", weight="lines")
    return counts.join(medians.drop("present"), ["year", "month"], "left").select(
        "year", "month", "records", "present", "median_hours"
    )


def impute_missing_hours(clean: DataFrame) -> DataFrame:
    """Clean rows with missing hours filled by the upper median of all present hours."""
    row = upper_median(clean.select("hours_viewed"), "hours_viewed").first()
    fill = row["hours_viewed"] if row else None
    missing = F.col("hours_viewed").isNull()
    return clean.withColumns(
        {
            "hours_viewed": F.coalesce(F.col("hours_viewed"), F.lit(fill).cast("bigint")),
            "hours_filled": missing,
        }
    )


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

MEDIAN_HOURS_BY_MONTH_SQL = f"""
SELECT year, month, count(*) AS records, count(hours_viewed) AS present,
  list_sort(list(hours_viewed) FILTER (WHERE hours_viewed IS NOT NULL))[CAST(floor(count(hours_viewed) / 2) AS BIGINT) + 1] AS median_hours
FROM ({CLEAN_TITLES_SQL}) GROUP BY year, month
"""

IMPUTE_MISSING_HOURS_SQL = f"""
SELECT title, availability, release_date,
  coalesce(hours_viewed, (SELECT list_sort(list(hours_viewed) FILTER (WHERE hours_viewed IS NOT NULL))
      [CAST(floor(count(hours_viewed) / 2) AS BIGINT) + 1] FROM ({CLEAN_TITLES_SQL}))) AS hours_viewed,
  number_of_ratings, rating, genre, keywords, description, rs, month, year, hours_viewed IS NULL AS hours_filled
FROM ({CLEAN_TITLES_SQL})
"""

_KEYED_CLEAN_SQL = f"""
SELECT CAST(year(rs) AS INTEGER) AS year, CAST(month(rs) AS INTEGER) AS month, hours_viewed,
  lower(trim(regexp_replace(nfc_normalize(title), '\\s+', ' ', 'g'))) AS title_key
FROM ({PARSED_FEED_SQL}) WHERE clean
"""

EXACT_DISTINCT_TITLES_BY_MONTH_SQL = (
    f"SELECT year, month, count(*) AS records, count(DISTINCT title_key) AS titles FROM ({_KEYED_CLEAN_SQL}) GROUP BY 1, 2"
)

EXACT_HOURS_BY_MONTH_SQL = f"""
SELECT year, month, list_sort(list(hours_viewed)) AS hours FROM ({_KEYED_CLEAN_SQL})
WHERE hours_viewed IS NOT NULL GROUP BY 1, 2
"""

EXACT_TITLE_LINES_SQL = """
SELECT lower(trim(regexp_replace(nfc_normalize(title), '\\s+', ' ', 'g'))) AS title_key, count(*) AS lines
FROM title_feed WHERE title IS NOT NULL AND title NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
  '-NaN', '-nan', 'None', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
GROUP BY 1
"""
