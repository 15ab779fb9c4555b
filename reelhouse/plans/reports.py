"""Dashboard reports over the clean table and the marts.

Every report is a grouped aggregation whose partial aggregation runs before the
shuffle, so the shuffled data is one row per group and task rather than one per line.
Top-n lists use windows over already aggregated rows, planned as ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import canonical_token, period_label
from reelhouse.operators.ranking import dense_rank_within, top_dense_ranks
from reelhouse.plans.cleaning import CLEAN_TITLES_SQL
from reelhouse.plans.marts import (
    BY_VOTES_THEN_RATING,
    MONTH,
    RANKED_TITLES_SQL,
    TITLE_GENRES_SQL,
    TOP_TITLES_SQL,
    TRIMMED_TITLE_GENRES_SQL,
)
from reelhouse.session import cut_lineage


def record_count(clean: DataFrame) -> DataFrame:
    """Total records in the ranked table (one per clean row)."""
    return clean.agg(F.count(F.lit(1)).alias("records"))


def genre_popularity(genres: DataFrame) -> DataFrame:
    """Each trimmed genre's vote total and its share of all genre votes.

    The grand total is the sum of the per-genre rows, so the feed is read once.
    """
    per_genre = cut_lineage(genres.groupBy("genre_type").agg(F.sum("number_of_ratings").alias("votes")))
    total = per_genre.agg(F.sum("votes")).first()[0]
    share = F.try_divide(F.col("votes").cast("double"), F.lit(total).cast("double")) if total else F.lit(None).cast("double")
    return per_genre.withColumn("share", share)


def most_watched_per_month(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles with the most hours in each release month."""
    per_title = clean.groupBy("year", "month", "title").agg(F.sum("hours_viewed").alias("hours"))
    w = Window.partitionBy("year", "month").orderBy(F.desc_nulls_last("hours"), F.asc_nulls_last("title"))
    return (
        per_title.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("year", "month", "position", "title", "hours")
    )


def monthly_leaderboard(clean: DataFrame, n: int = 10) -> DataFrame:
    """Rows ranked 1..n in their release month, newest month first."""
    top = top_dense_ranks(clean, MONTH, BY_VOTES_THEN_RATING, n)
    return top.select(
        "year", "month", period_label().alias("yearandmonth"), "rank", "title", "number_of_ratings", "rating"
    ).orderBy(F.desc("year"), F.desc("month"), F.asc("rank"))


def most_rated_titles(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles with the most votes summed over their rows."""
    per_title = clean.groupBy("title").agg(F.sum("number_of_ratings").alias("votes"))
    return per_title.orderBy(F.desc("votes"), F.asc_nulls_last("title")).limit(n)


def release_trend_by_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year").agg(F.count(F.lit(1)).alias("records"))


def release_trend_by_month(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year", "month").agg(F.count(F.lit(1)).alias("records"))


def genre_availability(genres: DataFrame) -> DataFrame:
    """Per trimmed genre: rows available globally (exactly ``Yes``) and not (``No``)."""
    return genres.groupBy("genre_type").agg(
        F.count_if(F.col("availability") == "Yes").alias("yes_rows"),
        F.count_if(F.col("availability") == "No").alias("no_rows"),
    )


def _weighted_pearson(x: str, y: str, w: str = "__w"):
    n, sx, sy = F.sum(w), F.sum(F.col(w) * F.col(x)), F.sum(F.col(w) * F.col(y))
    sxx = F.sum(F.col(w) * F.col(x) * F.col(x))
    syy = F.sum(F.col(w) * F.col(y) * F.col(y))
    sxy = F.sum(F.col(w) * F.col(x) * F.col(y))
    var_x, var_y = n * sxx - sx * sx, n * syy - sy * sy
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (var_x > 0) & (var_y > 0)
    return F.when(varies, (n * sxy - sx * sy) / (F.sqrt(var_x) * F.sqrt(var_y)))


def vote_rating_correlation(clean: DataFrame) -> DataFrame:
    """Pearson coefficients of votes, rating and monthly rank over all ranked rows.

    Rows sharing (month, votes, rating) share their rank, so the coefficients are computed
    from the distinct keys weighted by how many rows hold them: the rank is never joined
    back onto the feed rows. A coefficient is null when either input has no variance.
    """
    keys = clean.groupBy("year", "month", "number_of_ratings", "rating").agg(
        F.count(F.lit(1)).cast("double").alias("__w")
    )
    ranked = dense_rank_within(keys, MONTH, BY_VOTES_THEN_RATING).select(
        F.col("number_of_ratings").cast("double").alias("v"),
        F.col("rating").alias("r"),
        F.col("rank").cast("double").alias("k"),
        "__w",
    )
    # sums of squares lose their digits unless the values are centred first
    means = ranked.agg(*[(F.sum(F.col(c) * F.col("__w")) / F.sum("__w")).alias(c) for c in "vrk"]).first().asDict()
    ranked = ranked.withColumns({c: F.col(c) - F.lit(mean) for c, mean in means.items() if mean is not None})
    return ranked.agg(
        _weighted_pearson("v", "r").alias("votes_rating"),
        _weighted_pearson("v", "k").alias("votes_rank"),
        _weighted_pearson("r", "k").alias("rating_rank"),
    )


def top_title_counts(top: DataFrame) -> DataFrame:
    return top.groupBy("yearandmonth", "rank").agg(F.count(F.lit(1)).alias("title_rows"))


def monthly_podium(top: DataFrame) -> DataFrame:
    """Distinct titles at each top rank of each month, sorted and joined with ``; ``.

    ``collect_set`` de-duplicates titles on every task before the shuffle, so each
    (month, rank) group only ever holds its distinct titles, which is what the report prints.
    """
    return top.groupBy("yearandmonth", "rank").agg(
        F.array_join(F.sort_array(F.collect_set("title")), "; ").alias("titles"),
        F.count_distinct("title").alias("title_count"),
    )


def top_titles_by_genre(genres: DataFrame, n: int = 3) -> DataFrame:
    top = top_dense_ranks(genres, ["genre_type"], BY_VOTES_THEN_RATING, n)
    return top.select("genre_type", "title", "number_of_ratings", "rating", "rank")


def top_titles_per_year(clean: DataFrame, n: int = 3) -> DataFrame:
    top = top_dense_ranks(clean, ["year"], BY_VOTES_THEN_RATING, n)
    return top.select("year", "title", "number_of_ratings", "rating", "rank")


def availability_share_by_month(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("availability") == "Yes").alias("yes_records"))
        .withColumn("share", F.col("yes_records") / F.col("records"))
    )


def rating_histogram(clean: DataFrame) -> DataFrame:
    bucket = F.floor(F.col("rating") * 2) / 2
    return clean.groupBy(bucket.cast("double").alias("bucket")).agg(F.count(F.lit(1)).alias("records"))


def genre_month_trend(genres: DataFrame) -> DataFrame:
    return genres.groupBy("genre_type", "year", "month").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("title").alias("titles")
    )


def genre_token_dictionary(raw_genres: DataFrame) -> DataFrame:
    return raw_genres.groupBy(F.col("genre_type").alias("raw_token")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("raw_token", canonical_token("raw_token").alias("canonical"), "rows")


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports over the raw feed table.

RECORD_COUNT_SQL = f"SELECT count(*) AS records FROM ({RANKED_TITLES_SQL})"

GENRE_POPULARITY_SQL = f"""
SELECT genre_type, votes,
  CASE WHEN sum(votes) OVER () = 0 THEN NULL ELSE votes / sum(votes) OVER () END AS share
FROM (SELECT genre_type, CAST(sum(number_of_ratings) AS BIGINT) AS votes
      FROM ({TRIMMED_TITLE_GENRES_SQL}) GROUP BY genre_type)
"""

MOST_WATCHED_PER_MONTH_SQL = f"""
SELECT year, month, CAST(position AS INTEGER) AS position, title, hours FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY hours DESC NULLS LAST, title ASC NULLS LAST) AS position
  FROM (SELECT year, month, title, CAST(sum(hours_viewed) AS BIGINT) AS hours
        FROM ({RANKED_TITLES_SQL}) GROUP BY year, month, title))
WHERE position <= 10
"""

MONTHLY_LEADERBOARD_SQL = f"""
SELECT year, month, yearandmonth, rank, title, number_of_ratings, rating
FROM ({RANKED_TITLES_SQL}) WHERE rank <= 10
"""

MOST_RATED_TITLES_SQL = f"""
SELECT title, CAST(sum(number_of_ratings) AS BIGINT) AS votes FROM ({RANKED_TITLES_SQL})
GROUP BY title ORDER BY votes DESC, title ASC NULLS LAST LIMIT 10
"""

RELEASE_TREND_BY_YEAR_SQL = f"SELECT year, count(*) AS records FROM ({RANKED_TITLES_SQL}) GROUP BY year"

RELEASE_TREND_BY_MONTH_SQL = (
    f"SELECT year, month, count(*) AS records FROM ({RANKED_TITLES_SQL}) GROUP BY year, month"
)

GENRE_AVAILABILITY_SQL = f"""
SELECT genre_type, count(*) FILTER (WHERE availability = 'Yes') AS yes_rows,
  count(*) FILTER (WHERE availability = 'No') AS no_rows
FROM ({TRIMMED_TITLE_GENRES_SQL}) GROUP BY genre_type
"""

VOTE_RATING_CORRELATION_SQL = f"""
SELECT
  covar_pop(number_of_ratings, rating) / NULLIF(stddev_pop(number_of_ratings) * stddev_pop(rating), 0) AS votes_rating,
  covar_pop(number_of_ratings, rank) / NULLIF(stddev_pop(number_of_ratings) * stddev_pop(rank), 0) AS votes_rank,
  covar_pop(rating, rank) / NULLIF(stddev_pop(rating) * stddev_pop(rank), 0) AS rating_rank
FROM ({RANKED_TITLES_SQL})
"""

TOP_TITLE_COUNTS_SQL = f"""
SELECT yearandmonth, rank, count(*) AS title_rows FROM ({TOP_TITLES_SQL}) GROUP BY yearandmonth, rank
"""

MONTHLY_PODIUM_SQL = f"""
SELECT yearandmonth, rank,
  coalesce(array_to_string(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), '; '), '') AS titles,
  count(DISTINCT title) AS title_count
FROM ({TOP_TITLES_SQL}) GROUP BY yearandmonth, rank
"""

TOP_TITLES_BY_GENRE_SQL = f"""
SELECT genre_type, title, number_of_ratings, rating, rank FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY genre_type ORDER BY number_of_ratings DESC, rating DESC) AS INTEGER) AS rank
  FROM ({TRIMMED_TITLE_GENRES_SQL}))
WHERE rank <= 3
"""

TOP_TITLES_PER_YEAR_SQL = f"""
SELECT year, title, number_of_ratings, rating, rank FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY number_of_ratings DESC, rating DESC) AS INTEGER) AS rank
  FROM ({CLEAN_TITLES_SQL}))
WHERE rank <= 3
"""

AVAILABILITY_SHARE_BY_MONTH_SQL = f"""
SELECT year, month, count(*) AS records, count(*) FILTER (WHERE availability = 'Yes') AS yes_records,
  (count(*) FILTER (WHERE availability = 'Yes')) / count(*) AS share
FROM ({RANKED_TITLES_SQL}) GROUP BY year, month
"""

RATING_HISTOGRAM_SQL = f"""
SELECT CAST(floor(rating * 2) / 2 AS DOUBLE) AS bucket, count(*) AS records
FROM ({CLEAN_TITLES_SQL}) GROUP BY 1
"""

GENRE_MONTH_TREND_SQL = f"""
SELECT genre_type, year, month, count(*) AS records, count(DISTINCT title) AS titles
FROM ({TRIMMED_TITLE_GENRES_SQL}) GROUP BY genre_type, year, month
"""

GENRE_TOKEN_DICTIONARY_SQL = f"""
SELECT genre_type AS raw_token, regexp_replace(genre_type, '^[ "]+|[ "]+$', '', 'g') AS canonical,
  count(*) AS rows
FROM ({TITLE_GENRES_SQL}) GROUP BY genre_type
"""
