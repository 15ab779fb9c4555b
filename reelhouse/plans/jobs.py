"""Jobs bound to a folder of source tables.

Each function takes a session and the folder holding the catalogue's tables
(``title_feed``, ``feed_files``, ``passengers``, ``user_ratings`` as ``<name>.parquet``) and returns the
job's result as a DataFrame; nothing is collected to the driver. Jobs that keep a table take its
place as an optional argument and return what they stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import (
    cleaning,
    estimates,
    feed_ops,
    keywords,
    levels,
    marts,
    models,
    passengers,
    ratings,
    recommendations,
    reports,
    search,
    standings,
    titles,
)
from reelhouse.session import cut_lineage, scratch_path
from reelhouse.sources.catalog import read_table
from reelhouse.sources.lake import write_lake
from reelhouse.sources.tables import read_written_table, write_table
from reelhouse.sources.stored import read_stored


def title_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The daily feed table as delivered (raw text fields)."""
    return read_table(spark, tables, "title_feed")


def clean_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The clean rows of the daily feed."""
    return cleaning.clean_titles(title_feed(spark, tables))


def clean_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Typed feed lines with a valid release date, vote count and rating (repeats kept)."""
    return clean_feed(spark, tables)


def _published(spark: SparkSession, mart: DataFrame, name: str, warehouse: str | None) -> DataFrame:
    """The mart written as table ``name``, replacing an older one, and read back."""
    target = warehouse or scratch_path(spark, "warehouse")
    write_table(mart, target, name)
    return read_written_table(spark, target, name)


def ranked_titles(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Every clean row with its dense monthly rank by votes, then rating; newest month first."""
    mart = marts.ranked_titles(clean_feed(spark, tables), ordered=False)
    return marts.newest_month_first(_published(spark, mart, "ranked_titles", warehouse))


def top_titles(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Rows holding the first three dense ranks of their month, ties included."""
    return _published(spark, marts.top_titles(clean_feed(spark, tables)), "top_titles", warehouse)


def title_genres(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """One row per clean row and raw genre token."""
    return _published(spark, marts.title_genres(clean_feed(spark, tables)), "title_genres", warehouse)


def trimmed_title_genres(spark: SparkSession, tables: str) -> DataFrame:
    """Genre rows with canonical tokens (trimmed, de-duplicated)."""
    return marts.trimmed_title_genres(clean_feed(spark, tables))


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Lines in, kept and dropped, and how many lack each required field."""
    return cleaning.cleaning_audit(title_feed(spark, tables))


def feed_line_quarantine(
    spark: SparkSession, tables: str, warehouse: str | None = None, lake: str | None = None
) -> DataFrame:
    """Every rejected line with its raw values and reasons, kept as a table; clean lines go on to the lake."""
    write_lake(clean_feed(spark, tables), lake or scratch_path(spark, "lake"))
    return _published(spark, cleaning.feed_line_quarantine(title_feed(spark, tables)), "quarantined_lines", warehouse)


def clean_output_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per clean column: type, nulls, required, passed; fails the job on a failed check or empty output."""
    return cleaning.check_clean_output(clean_feed(spark, tables))


def missing_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw field: nulls, missing-value tokens and unparseable values."""
    return cleaning.missing_value_profile(title_feed(spark, tables))


def infer_feed_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Narrowest type each raw field could take."""
    return cleaning.infer_feed_column_types(title_feed(spark, tables))


def parse_release_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: lenient release-date parse with year and month."""
    return cleaning.parse_release_dates(title_feed(spark, tables))


def coerce_feed_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: hours, votes and rating parsed leniently."""
    return cleaning.coerce_feed_numbers(title_feed(spark, tables))


def parse_genre_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: the clean genre list."""
    return cleaning.parse_genre_lists(title_feed(spark, tables))


def _genres(spark: SparkSession, tables: str) -> DataFrame:
    """Trimmed genre rows of the clean feed."""
    return marts.trimmed_title_genres(clean_feed(spark, tables))


def record_count(spark: SparkSession, tables: str) -> DataFrame:
    """Total ranked records."""
    return reports.record_count(clean_feed(spark, tables))


def genre_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Each genre's vote total and share."""
    return reports.genre_popularity(_genres(spark, tables))


def most_watched_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Ten most-viewed titles per release month."""
    return reports.most_watched_per_month(clean_feed(spark, tables))


def monthly_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Ranks 1-10 per month, newest first."""
    return reports.monthly_leaderboard(clean_feed(spark, tables))


def most_rated_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Ten titles with the most votes."""
    return reports.most_rated_titles(clean_feed(spark, tables))


def release_trend_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Records per release year."""
    return reports.release_trend_by_year(clean_feed(spark, tables))


def release_trend_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Records per release month."""
    return reports.release_trend_by_month(clean_feed(spark, tables))


def genre_availability(spark: SparkSession, tables: str) -> DataFrame:
    """Per genre: rows available globally and not."""
    return reports.genre_availability(_genres(spark, tables))


def vote_rating_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson coefficients of votes, rating and rank."""
    return reports.vote_rating_correlation(clean_feed(spark, tables))


def top_title_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per top-three rank and month."""
    return reports.top_title_counts(marts.top_titles(clean_feed(spark, tables)))


def monthly_podium(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct titles at each top rank of each month."""
    return reports.monthly_podium(marts.top_titles(clean_feed(spark, tables)))


def top_titles_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Top three dense ranks per genre."""
    return reports.top_titles_by_genre(_genres(spark, tables))


def top_titles_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Top three dense ranks per release year."""
    return reports.top_titles_per_year(clean_feed(spark, tables))


def availability_share_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Share of globally available records per month."""
    return reports.availability_share_by_month(clean_feed(spark, tables))


def rating_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Records per half-point rating bucket."""
    return reports.rating_histogram(clean_feed(spark, tables))


def genre_month_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Records and distinct titles per genre and month."""
    return reports.genre_month_trend(_genres(spark, tables))


def genre_token_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Raw genre spellings with their canonical form and counts."""
    return reports.genre_token_dictionary(marts.title_genres(clean_feed(spark, tables)))


def feed_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of announced feed files."""
    return read_table(spark, tables, "feed_files")


def dedupe_feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per delivered line."""
    return feed_ops.dedupe_feed_lines(title_feed(spark, tables))


def feed_day_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed day: lines, redeliveries, late and clean lines, files."""
    return feed_ops.feed_day_summary(title_feed(spark, tables))


def late_lines_by_feed_day(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and clean lines per arrival lag in days."""
    return feed_ops.late_lines_by_feed_day(title_feed(spark, tables))


def feed_file_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered files against the manifest: missing, unannounced, count mismatch."""
    rec = feed_ops.feed_file_reconciliation(title_feed(spark, tables), feed_manifest(spark, tables))
    return rec.drop("sender")


def manifest_sender_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per sender: complete, mismatched and missing announced files."""
    rec = feed_ops.feed_file_reconciliation(title_feed(spark, tables), feed_manifest(spark, tables))
    return feed_ops.manifest_sender_summary(rec)


def passenger_list(spark: SparkSession, tables: str) -> DataFrame:
    """The passenger list."""
    return read_table(spark, tables, "passengers")


def upper_median_by_column(spark: SparkSession, tables: str) -> DataFrame:
    """Present values and upper median per numeric column."""
    return passengers.upper_median_by_column(passenger_list(spark, tables))


def imputation_fill_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fill value, filled and kept counts per column."""
    return passengers.imputation_fill_report(passenger_list(spark, tables))


def impute_passenger_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Six numeric columns with gaps filled by upper medians, exported as CSV."""
    return passengers.impute_with_upper_median(passenger_list(spark, tables))


def impute_age_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Missing ages filled by the upper median of the same class and sex."""
    return passengers.impute_age_by_class(passenger_list(spark, tables))


RERANK_CUTOFF = "2024-06-01"


def latest_title_snapshot(spark: SparkSession, tables: str, stored: str | None = None) -> DataFrame:
    """One current row per title key; a late line never replaces a newer feed day.

    The lines are merged into catalog table ``stored``, by default into a new one in the scratch folder.
    """
    if stored is None:
        return _published(spark, _snapshot(spark, tables), "current_titles", None)
    titles.merge_snapshot_table(spark, title_feed(spark, tables), stored)
    return read_stored(spark, stored)


def title_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """First and last feed day, days seen and lines per title."""
    return titles.title_first_last_seen(title_feed(spark, tables))


def title_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Raw spellings per title key."""
    return titles.title_variants(title_feed(spark, tables))


def daily_title_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Per title and feed day: latest hours and votes and their change."""
    return titles.daily_title_deltas(title_feed(spark, tables))


def hours_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Title days whose reported hours fell."""
    return titles.hours_regressions(titles.daily_title_deltas(title_feed(spark, tables)))


def title_history_versions(spark: SparkSession, tables: str, stored: str | None = None) -> DataFrame:
    """Versioned history of availability, release date, genre and rating.

    The lines are merged into catalog table ``stored``, by default into a new one in the scratch folder.
    """
    if stored is None:
        return _published(spark, titles.title_history_versions(title_feed(spark, tables)), "title_history", None)
    titles.merge_history(spark, title_feed(spark, tables), stored)
    return read_stored(spark, stored)


def series_season_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Seasons, current hours and best rating per series."""
    return titles.series_season_rollup(titles.latest_title_snapshot(title_feed(spark, tables)))


def ranked_latest_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly dense ranks over current figures."""
    return titles.ranked_latest_titles(cut_lineage(_snapshot(spark, tables)))


def rerank_changed_months(
    spark: SparkSession, tables: str, cutoff: str = RERANK_CUTOFF, stored: str | None = None
) -> DataFrame:
    """Ranks recomputed only for the release months that feed days after ``cutoff`` touch.

    Those months, and no others, are replaced in catalog table ``stored``, by default a new one in
    the scratch folder.
    """
    raw = title_feed(spark, tables)
    new_rows = cleaning.clean_titles(raw.where(F.col("feed_day") > F.lit(cutoff).cast("date")))
    ranked = _published(spark, titles.changed_month_ranks(clean_feed(spark, tables), new_rows), "changed_months", None)
    if stored is not None:
        titles.replace_ranked_months(ranked, stored)
    return ranked


def _snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The current-title snapshot of the feed."""
    return titles.latest_title_snapshot(title_feed(spark, tables))


def keyword_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Titles per keyword phrase."""
    return keywords.keyword_frequency(_snapshot(spark, tables))


def genre_pair_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Titles per pair of genres."""
    return keywords.genre_pair_cooccurrence(_snapshot(spark, tables))


def similar_titles_by_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Exact pairs with keyword Jaccard >= 0.5."""
    return keywords.similar_titles_by_keywords(_snapshot(spark, tables))


def approx_similar_titles(spark: SparkSession, tables: str) -> DataFrame:
    """The same pairs found with MinHash banding."""
    return keywords.approx_similar_titles(_snapshot(spark, tables))


def keyword_title_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of the similarity graph."""
    return keywords.keyword_title_clusters(cut_lineage(_snapshot(spark, tables)))


def approx_distinct_titles_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct titles per month."""
    return estimates.approx_distinct_titles_by_month(clean_feed(spark, tables))


def approx_hours_quantiles_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 50/90/99th percentiles of hours per month."""
    return estimates.approx_hours_quantiles_by_month(clean_feed(spark, tables))


def approx_heavy_hitter_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Titles holding at least 1% of all lines."""
    return estimates.approx_heavy_hitter_titles(title_feed(spark, tables))


def median_hours_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Exact upper median of hours per month."""
    return estimates.median_hours_by_month(clean_feed(spark, tables))


def impute_missing_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Clean rows with missing hours filled by the upper median."""
    return estimates.impute_missing_hours(clean_feed(spark, tables))


def survival_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic survival model scored for every passenger with a held-out flag."""
    return models.survival_classifier(passenger_list(spark, tables))


def learned_age_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Random-forest age predictions filling missing ages."""
    return models.learned_age_imputation(passenger_list(spark, tables))


def title_hours_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next-day hours per title from a least-squares trend."""
    return models.title_hours_forecast(titles.daily_title_deltas(title_feed(spark, tables)))


def title_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Per genre, the ten best titles by a vote-weighted rating."""
    return models.title_recommendations(cut_lineage(_snapshot(spark, tables)))


def daily_trending_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed day, the ten titles whose hours grew most."""
    return titles.daily_trending_titles(titles.daily_title_deltas(title_feed(spark, tables)))


def top_title_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed day, the titles that entered, left or moved within the top three of their release month."""
    return standings.top_title_changes(title_feed(spark, tables))


def user_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """The ratings that single users sent."""
    return read_table(spark, tables, "user_ratings")


def user_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten titles per user that they have not rated, and a backtest on their last-rated title."""
    catalogue = titles.with_title_key(titles.clean_lines(title_feed(spark, tables)).select("title").distinct())
    return recommendations.user_recommendations(ratings.current_ratings(user_ratings(spark, tables)), catalogue)


def ratings_with_title_state(spark: SparkSession, tables: str) -> DataFrame:
    """Every user rating with the title's figures as they were known when the user rated."""
    return ratings.ratings_with_title_state(user_ratings(spark, tables), title_feed(spark, tables))


SEARCHES = ("harbour", "Lantern signal!", "chases the hidden beacon")


def description_search(
    spark: SparkSession, tables: str, queries: Sequence[str] = SEARCHES, warehouse: str | None = None
) -> DataFrame:
    """Best ten titles for each free-text query, answered from a word index that this run stores."""
    target = warehouse or scratch_path(spark, "warehouse")
    search.build_word_index(_snapshot(spark, tables), target)
    return search.search_descriptions(spark, target, queries)


def hours_level_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Feed days on which a title's reported hours jump to another level, and back."""
    return levels.hours_level_breaks(titles.daily_title_deltas(title_feed(spark, tables)))


def trailing_distinct_titles(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Estimated distinct titles over the last 1, 7, 28 and 365 days, from stored daily summaries."""
    target = warehouse or scratch_path(spark, "warehouse")
    estimates.store_day_summaries(title_feed(spark, tables), target)
    return estimates.trailing_distinct_titles(spark, target)


def related_titles_by_raters(spark: SparkSession, tables: str) -> DataFrame:
    """For each title, the ten titles that its raters most lead to."""
    return ratings.related_titles(ratings.current_ratings(user_ratings(spark, tables)))
