"""The three published marts: ranked titles, top titles per month and title genres.

``ranked_titles`` gives every clean row its dense rank within its release month by
vote count, then rating; ``top_titles`` keeps ranks 1-3 with ties; ``title_genres``
explodes the genre list exactly as delivered. ``publish_marts`` reads the lake and
writes all three tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import canonical_token, period_label, raw_genre_tokens
from reelhouse.operators.ranking import OrderKey, dense_rank_within, top_dense_ranks
from reelhouse.schemas import GENRE_COLUMNS, RANKED_COLUMNS
from reelhouse.sources.lake import read_lake
from reelhouse.plans.cleaning import CLEAN_TITLES_SQL
from reelhouse.sources.tables import read_written_table, write_table

MONTH = ("year", "month")
BY_VOTES_THEN_RATING = (OrderKey("number_of_ratings"), OrderKey("rating"))
TOP_N = 3


def ranked_titles(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Every clean row with its dense monthly rank; newest month first when ``ordered``."""
    ranked = dense_rank_within(clean, MONTH, BY_VOTES_THEN_RATING).withColumn(
        "yearandmonth", period_label()
    )
    out = ranked.select(*RANKED_COLUMNS)
    return newest_month_first(out) if ordered else out


def newest_month_first(ranked: DataFrame) -> DataFrame:
    """Ranked rows in the order in which they are read: newest month first, best rank first."""
    return ranked.orderBy(F.desc("year"), F.desc("month"), F.asc("rank"))


def top_titles(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rows holding one of the first ``n`` dense ranks of their release month, ties included."""
    top = top_dense_ranks(clean, MONTH, BY_VOTES_THEN_RATING, n)
    return top.select("title", period_label().alias("yearandmonth"), "rank")


def title_genres(clean: DataFrame) -> DataFrame:
    """One row per clean row and raw genre token; a null genre gives no row."""
    return clean.select(
        F.explode(raw_genre_tokens("genre")).alias("genre_type"),
        *[c for c in GENRE_COLUMNS if c not in ("genre_type", "yearandmonth")],
    ).withColumn("yearandmonth", period_label()).select(*GENRE_COLUMNS)


def trimmed_title_genres(clean: DataFrame) -> DataFrame:
    """Genre rows with canonical tokens: trimmed, empty dropped, once per clean row."""
    tokens = F.array_distinct(
        F.filter(F.transform(raw_genre_tokens("genre"), canonical_token), lambda t: t != "")
    )
    return clean.select(
        F.explode(tokens).alias("genre_type"),
        *[c for c in GENRE_COLUMNS if c not in ("genre_type", "yearandmonth")],
    ).withColumn("yearandmonth", period_label()).select(*GENRE_COLUMNS)


MART_NAMES = ("ranked_titles", "top_titles", "title_genres")


def build_marts(clean: DataFrame) -> dict[str, DataFrame]:
    """The three mart plans over one clean table; the ranked table is written unsorted."""
    return {
        "ranked_titles": ranked_titles(clean, ordered=False),
        "top_titles": top_titles(clean),
        "title_genres": title_genres(clean),
    }


def publish_marts(
    spark: SparkSession,
    lake_root: str,
    target: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    ranked_by_month: bool = False,
) -> DataFrame:
    """Read the whole lake, write the three marts in ``mode`` and report their row counts.

    ``target`` is a folder or the name of a schema (see ``write_table``).
    With ``ranked_by_month`` the ranked table is laid out in year/month folders, so that
    re-ranking the months a new feed day touches can replace just those folders.

    The lake is read from its root so ``year`` and ``month`` come from the partition
    folders. Each table is written by its own job; in overwrite mode a rerun is the
    recovery after a failure between writes. The report counts each written table
    back from storage in one small job.
    """
    clean = read_lake(spark, lake_root)
    for name, plan in build_marts(clean).items():
        layout = ("year", "month") if ranked_by_month and name == "ranked_titles" else ()
        write_table(plan, target, name, mode=mode, fmt=fmt, options=options, partition_by=layout)
    counts = [
        read_written_table(spark, target, name, fmt=fmt, options=options).select(
            F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows")
        )
        for name in MART_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the marts over the raw feed table.

RANKED_TITLES_SQL = f"""
SELECT title, availability, release_date, hours_viewed, number_of_ratings, rating, year, month,
  CAST(year AS VARCHAR) || '/' || CAST(month AS VARCHAR) AS yearandmonth,
  CAST(dense_rank() OVER (PARTITION BY year, month
       ORDER BY number_of_ratings DESC, rating DESC) AS INTEGER) AS rank
FROM ({CLEAN_TITLES_SQL})
"""

TOP_TITLES_SQL = f"""
SELECT title, yearandmonth, rank FROM ({RANKED_TITLES_SQL}) WHERE rank <= 3
"""

TITLE_GENRES_SQL = f"""
SELECT replace(genre_type, chr(39), '') AS genre_type, title, availability, release_date,
  hours_viewed, number_of_ratings, rating, year, month,
  CAST(year AS VARCHAR) || '/' || CAST(month AS VARCHAR) AS yearandmonth
FROM (SELECT unnest(string_split(genre, ',')) AS genre_type, * FROM ({CLEAN_TITLES_SQL}))
"""

TRIMMED_TITLE_GENRES_SQL = f"""
SELECT genre_type, title, availability, release_date, hours_viewed, number_of_ratings, rating,
  year, month, CAST(year AS VARCHAR) || '/' || CAST(month AS VARCHAR) AS yearandmonth
FROM (
  SELECT unnest(list_distinct(list_filter(
      list_transform(string_split(genre, ','),
        lambda x: regexp_replace(replace(x, chr(39), ''), '^[ "]+|[ "]+$', '', 'g')),
      lambda x: x <> ''))) AS genre_type, *
  FROM ({CLEAN_TITLES_SQL})
)
"""
