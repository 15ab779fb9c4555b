"""Title-level views of the feed: current snapshot, history, daily deltas and audits.

A title arrives under many spellings, so every view groups by ``title_key``. The key
needs Unicode normalisation (a small Python step), so wherever the logic allows the
rows are first reduced per raw title with JVM aggregations; the key is then computed on
that much smaller set and the partial results are merged per key. "Latest" always means
greatest (feed_day, arrived_at, line_id): a late line of an older feed day never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import period_label, present_or_null, title_key
from reelhouse.operators.latest import latest_per_key
from reelhouse.operators.ranking import OrderKey, dense_rank_within
from reelhouse.plans.cleaning import PARSED_FEED_SQL, parse_feed
from reelhouse.session import cut_lineage
from reelhouse.sources.stored import read_stored, replace_partitions, replace_table

LATEST_ORDER = ("feed_day", "arrived_at", "line_id")

SNAPSHOT_COLUMNS = (
    "title_key",
    "title",
    "availability",
    "release_date",
    "hours_viewed",
    "number_of_ratings",
    "rating",
    "genre",
    "keywords",
    "description",
    "year",
    "month",
    "feed_day",
    "arrived_at",
    "line_id",
)


def clean_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean feed lines that have a title, with their line identity, their arrival and the raw columns in ``keep``."""
    parsed = parse_feed(raw, keep=("line_id", "feed_day", "arrived_at", "feed_file", *keep))
    return parsed.where(F.col("clean") & F.col("title").isNotNull()).drop("clean")


def with_title_key(df: DataFrame, title: str = "title") -> DataFrame:
    return df.withColumn("title_key", title_key(title))


def keyed_latest(df: DataFrame, extra_key: tuple[str, ...] = ()) -> DataFrame:
    """Latest row per (title_key, *extra_key), reducing per raw title before keying."""
    payload = [c for c in df.columns if c not in LATEST_ORDER and c not in extra_key]
    per_raw = latest_per_key(df, ["title", *extra_key], LATEST_ORDER, payload=[c for c in payload if c != "title"])
    keyed = with_title_key(per_raw)
    return latest_per_key(keyed, ["title_key", *extra_key], LATEST_ORDER, payload=["title", *[c for c in payload if c != "title"]])


def latest_title_snapshot(raw: DataFrame) -> DataFrame:
    """One current row per title_key: its latest clean line.

    The winner is found from the ordering columns alone: the latest (feed_day,
    arrived_at, line_id) per raw title, then per title key, so only distinct raw titles
    are keyed and no wide column (descriptions run to kilobytes) is sorted or shuffled.
    The winning lines are then picked out of the raw feed by line id, and only these have all
    their fields parsed. That table has one row per title, so AQE broadcasts it when it is small and
    the feed is not shuffled.
    """
    lines = clean_lines(raw)
    per_raw = lines.groupBy("title").agg(F.max(F.struct(*LATEST_ORDER)).alias("__o"))
    winners = (
        with_title_key(per_raw)
        .groupBy("title_key")
        .agg(F.max("__o").alias("__o"))
        .select("title_key", F.col("__o.line_id").alias("line_id"))
    )
    picked = clean_lines(raw.join(winners, "line_id"), keep=("title_key",)).dropDuplicates(["line_id"])
    return picked.select(*SNAPSHOT_COLUMNS)


def title_first_last_seen(raw: DataFrame) -> DataFrame:
    """Per title_key over all lines with a title: first and last feed day, days, lines."""
    titled = raw.select(present_or_null("title").alias("title"), "feed_day").where(F.col("title").isNotNull())
    per_raw_day = titled.groupBy("title", "feed_day").agg(F.count(F.lit(1)).alias("lines"))
    keyed = with_title_key(per_raw_day).groupBy("title_key", "feed_day").agg(F.sum("lines").alias("lines"))
    return keyed.groupBy("title_key").agg(
        F.min("feed_day").alias("first_feed_day"),
        F.max("feed_day").alias("last_feed_day"),
        F.count(F.lit(1)).alias("feed_days"),
        F.sum("lines").alias("lines"),
    )


def titled_days(raw: DataFrame) -> DataFrame:
    """The ``title_key`` and ``feed_day`` of every line with a title, clean or not, once each."""
    titled = raw.select(present_or_null("title").alias("title"), "feed_day").where(F.col("title").isNotNull()).distinct()
    return with_title_key(titled).select("title_key", "feed_day").distinct()


def vanished_titles(days: DataFrame, silent_days: int = 90) -> DataFrame:
    """Where titles stopped appearing in the feed: no line on any of the ``silent_days`` days after ``last_seen``.

    ``days`` holds the feed days of each title, repeats allowed. ``alert_day`` is the last of the silent days and
    never later than the latest feed day; ``returned_on`` is null while the title is still missing.
    """
    after = Window.partitionBy("title_key").orderBy("feed_day")
    gaps = days.distinct().select(
        "title_key",
        F.col("feed_day").alias("last_seen"),
        F.date_add("feed_day", silent_days).alias("alert_day"),
        F.lead("feed_day").over(after).alias("returned_on"),
    )
    latest = days.agg(F.max("feed_day")).first()[0]
    back_in_time = F.coalesce(F.col("returned_on") <= F.col("alert_day"), F.lit(False))
    return gaps.where((F.col("alert_day") <= F.lit(latest)) & ~back_in_time)


def title_variants(raw: DataFrame) -> DataFrame:
    """Per title_key, every raw spelling it arrives under and how many lines used it."""
    titled = raw.select(present_or_null("title").alias("variant")).where(F.col("variant").isNotNull())
    per_variant = titled.groupBy("variant").agg(F.count(F.lit(1)).alias("lines"))
    return with_title_key(per_variant, "variant").select("title_key", "variant", "lines")


def daily_title_deltas(raw: DataFrame) -> DataFrame:
    """Per title and feed day: the day's latest hours and votes and their day-over-day change.

    Rows are first reduced to one per (title, feed day), so the window per title
    orders at most one row per feed day.
    """
    lines = clean_lines(raw).select("title", *LATEST_ORDER, "hours_viewed", "number_of_ratings")
    per_day = keyed_latest(lines, extra_key=("feed_day",))
    w = Window.partitionBy("title_key").orderBy("feed_day")
    return per_day.select(
        "title_key",
        "feed_day",
        "hours_viewed",
        "number_of_ratings",
        (F.col("hours_viewed") - F.lag("hours_viewed").over(w)).alias("hours_delta"),
        (F.col("number_of_ratings") - F.lag("number_of_ratings").over(w)).alias("votes_delta"),
    )


def hours_regressions(deltas: DataFrame) -> DataFrame:
    """Days on which a title's reported hours fell compared with its previous feed day."""
    return deltas.where(F.col("hours_delta") < 0).select(
        "title_key",
        "feed_day",
        "hours_viewed",
        (F.col("hours_viewed") - F.col("hours_delta")).alias("previous_hours"),
        "hours_delta",
    )


TRACKED = ("availability", "rs", "genre", "rating")


HISTORY_COLUMNS = ("title_key", "version", "valid_from", "valid_to", *TRACKED, "is_current")


def history_lines(raw: DataFrame) -> DataFrame:
    """What the history needs of each clean feed line, in narrow rows."""
    return with_title_key(clean_lines(raw)).select("title_key", *LATEST_ORDER, *TRACKED)


def title_history_versions(raw: DataFrame) -> DataFrame:
    """Versioned history of each title's tracked attributes, one row per change."""
    return versions_of_lines(history_lines(raw))


def versions_of_lines(lines: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """The versions that ``lines`` (as from ``history_lines``) start.

    A title's rows are ordered by (feed_day, arrived_at, line_id). So that no task has
    to sort a whole title, or a whole day of a busy one, every step works on chunks of one
    title, feed day and hour of arrival, plus small per-chunk tables:

    * within a chunk a window compares each row with its predecessor; the first row of
      a chunk is compared with the last row of the title's previous chunk;
    * versions are numbered by the count of version starts in earlier chunks plus the
      position inside the chunk, and a version ends where the next one starts.

    Copies of a line are identical and adjacent in that order, so they never start a
    version and need no de-duplication shuffle. ``prior`` (title_key, version and tracked
    values of the version each title had before these lines) lets the history continue: the
    first line is compared with it and numbering goes on from its version.
    """
    by_chunk = ("title_key", "feed_day", "hour")
    # two steps read these narrow rows, and two the version starts found in them: both are kept in
    # the shared checkpoint folder, so the feed is scanned, parsed and compared once
    keyed = cut_lineage(lines.withColumn("hour", F.substring(F.col("arrived_at").cast("string"), 1, 13)))
    tracked = F.struct(*TRACKED)
    chunk = Window.partitionBy(*by_chunk).orderBy("arrived_at", "line_id")
    chunks = Window.partitionBy("title_key").orderBy("feed_day", "hour")

    last_of_chunk = keyed.groupBy(*by_chunk).agg(
        F.max(F.struct("arrived_at", "line_id", tracked.alias("t"))).alias("__last")
    )
    previous_chunk = last_of_chunk.select(*by_chunk, F.lag("__last.t").over(chunks).alias("__chunk_prev"))
    base = F.lit(0).cast("bigint")
    if prior is not None:
        stored = prior.select("title_key", F.col("version").cast("bigint").alias("__base"), tracked.alias("__stored"))
        previous_chunk = previous_chunk.join(stored, "title_key", "left").select(
            *by_chunk, F.coalesce("__chunk_prev", "__stored").alias("__chunk_prev"), "__base"
        )
        base = F.coalesce(F.col("__base"), base)
    marked = keyed.withColumn("__prev", F.lag(tracked).over(chunk)).withColumn("__pos", F.row_number().over(chunk))
    before = F.when(F.col("__pos") == 1, F.col("__chunk_prev")).otherwise(F.col("__prev"))
    starts = cut_lineage(
        marked.join(previous_chunk, list(by_chunk))
        .where(before.isNull() | ~before.eqNullSafe(tracked))
        .select("title_key", "hour", *LATEST_ORDER, *TRACKED, base.alias("__base"))
    )

    numbered = starts.withColumn("__local", F.row_number().over(chunk)).withColumn(
        "__in_chunk", F.count(F.lit(1)).over(Window.partitionBy(*by_chunk))
    )
    per_chunk = (
        starts.groupBy(*by_chunk)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__offset",
            F.coalesce(F.sum("__n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint")),
        )
        .withColumn("__next_day", F.lead("feed_day").over(chunks))
        .drop("__n")
    )
    last_in_chunk = F.col("__local") == F.col("__in_chunk")
    return numbered.join(per_chunk, list(by_chunk)).select(
        "title_key",
        (F.col("__base") + F.col("__offset") + F.col("__local")).cast("int").alias("version"),
        F.col("feed_day").alias("valid_from"),
        F.when(last_in_chunk, F.col("__next_day")).otherwise(F.col("feed_day")).alias("valid_to"),
        *TRACKED,
        (last_in_chunk & F.col("__next_day").isNull()).alias("is_current"),
    )


def merge_history(spark: SparkSession, new_lines: DataFrame, table: str) -> None:
    """Merge feed lines into the history in catalog table ``table``, in any order, also repeatedly.

    The table always equals ``title_history_versions`` over all lines merged so far. A late line
    can fall between two lines of one stored version, so the narrow lines are kept too, in table
    ``<table>_lines``. Each merge adds files in order of feed day; the next one reads those that
    reach its own first feed day (the others are skipped by their statistics) and
    rebuilds, for each of its titles, only the versions since the title's own first new line. A merge
    that stopped halfway is repaired by merging the same lines again.
    """
    lines = cut_lineage(history_lines(new_lines))
    first = lines.agg(F.min("feed_day")).first()[0]
    if first is None:
        return
    lines.repartitionByRange("feed_day", "line_id").write.mode("append").saveAsTable(f"{table}_lines")

    titles = lines.groupBy("title_key").agg(F.min("feed_day").alias("__first"))
    known = read_stored(spark, f"{table}_lines").where(F.col("feed_day") >= first)
    since = known.join(titles, "title_key").where(F.col("feed_day") >= F.col("__first")).drop("__first")
    stored = read_stored(spark, table)
    if stored is None:
        versions = versions_of_lines(since)
    else:
        # a version ends where the next one starts, so this is the last one before the title's new lines
        started = F.col("valid_from") < F.col("__first")
        is_last = started & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("__first")))
        prior = stored.join(titles, "title_key").where(is_last)
        fresh = cut_lineage(versions_of_lines(since, prior))
        ends = titles.join(fresh.groupBy("title_key").agg(F.min("valid_from").alias("__end")), "title_key", "left")
        kept = stored.join(ends, "title_key", "left").where(F.col("__first").isNull() | started).withColumns(
            {
                "valid_to": F.when(is_last, F.col("__end")).otherwise(F.col("valid_to")),
                "is_current": F.when(is_last, F.col("__end").isNull()).otherwise(F.col("is_current")),
            }
        )
        versions = fresh.unionByName(kept.select(*HISTORY_COLUMNS))
    replace_table(versions.select(*HISTORY_COLUMNS), table)


def merge_snapshot_table(spark: SparkSession, new_lines: DataFrame, table: str) -> None:
    """Upsert feed lines into the current-title table; a stored row yields only to a later line."""
    current = latest_title_snapshot(new_lines)
    stored = read_stored(spark, table)
    if stored is not None:
        payload = [c for c in SNAPSHOT_COLUMNS if c not in ("title_key", *LATEST_ORDER)]
        current = latest_per_key(stored.unionByName(current), ["title_key"], LATEST_ORDER, payload=payload)
    replace_table(current.select(*SNAPSHOT_COLUMNS), table)


def replace_ranked_months(ranked: DataFrame, table: str) -> None:
    """Replace the release-month partitions of a ranked catalog table that ``ranked`` holds."""
    replace_partitions(ranked.hint("rebalance", "year", "month"), table, ["year", "month"])


SERIES_SUFFIX = r"^(.*): (season \d+|limited series)$"


def series_season_rollup(snapshot: DataFrame) -> DataFrame:
    """Roll season titles up to their series: seasons, total current hours, best rating."""
    series = snapshot.select(
        F.regexp_extract("title_key", SERIES_SUFFIX, 1).alias("series_key"),
        "title_key",
        "hours_viewed",
        "rating",
    ).where(F.col("title_key").rlike(SERIES_SUFFIX))
    return series.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.sum("hours_viewed").alias("hours_viewed"),
        F.max("rating").alias("best_rating"),
    )


def ranked_latest_titles(snapshot: DataFrame) -> DataFrame:
    """Monthly dense ranks over each title's current figures."""
    ranked = dense_rank_within(snapshot, ("year", "month"), (OrderKey("number_of_ratings"), OrderKey("rating")))
    return ranked.select(
        "title_key", "title", "year", "month", period_label().alias("yearandmonth"), "number_of_ratings", "rating", "rank"
    )


def changed_month_ranks(clean: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The ranks of every release month that ``new_rows`` touch.

    There are few release months, so the touched ones are named in the
    filters: the other month folders of a lake are not read.
    """
    from reelhouse.plans.marts import ranked_titles

    month = F.col("year") * 12 + F.col("month")
    touched = [r[0] for r in new_rows.select(month).distinct().collect()]
    return ranked_titles(clean.where(month.isin(touched)), ordered=False)


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).


_KEY_SQL = "lower(trim(regexp_replace(nfc_normalize({t}), '\\s+', ' ', 'g')))"

_CLEAN_KEYED_SQL = f"""
SELECT *, {_KEY_SQL.format(t='title')} AS title_key,
  CAST(year(rs) AS INTEGER) AS year, CAST(month(rs) AS INTEGER) AS month
FROM ({PARSED_FEED_SQL}) WHERE clean AND title IS NOT NULL
"""

LATEST_TITLE_SNAPSHOT_SQL = f"""
SELECT title_key, title, availability, release_date, hours_viewed, number_of_ratings, rating, genre,
  keywords, description, year, month, feed_day, arrived_at, line_id
FROM (SELECT *, row_number() OVER (PARTITION BY title_key ORDER BY feed_day DESC, arrived_at DESC, line_id DESC) AS rn
      FROM ({_CLEAN_KEYED_SQL})) WHERE rn = 1
"""

_TITLED_SQL = f"""
SELECT *, {_KEY_SQL.format(t='t')} AS title_key FROM (
  SELECT *, title AS t FROM title_feed WHERE title IS NOT NULL AND title NOT IN (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA',
                   '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])))
"""

TITLE_FIRST_LAST_SEEN_SQL = f"""
SELECT title_key, min(feed_day) AS first_feed_day, max(feed_day) AS last_feed_day,
  count(DISTINCT feed_day) AS feed_days, count(*) AS lines
FROM ({_TITLED_SQL}) GROUP BY title_key
"""

TITLE_VARIANTS_SQL = f"SELECT title_key, t AS variant, count(*) AS lines FROM ({_TITLED_SQL}) GROUP BY title_key, t"

DAILY_TITLE_DELTAS_SQL = f"""
SELECT title_key, feed_day, hours_viewed, number_of_ratings,
  hours_viewed - lag(hours_viewed) OVER w AS hours_delta,
  number_of_ratings - lag(number_of_ratings) OVER w AS votes_delta
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_key, feed_day
        ORDER BY arrived_at DESC, line_id DESC) AS rn FROM ({_CLEAN_KEYED_SQL})) WHERE rn = 1)
WINDOW w AS (PARTITION BY title_key ORDER BY feed_day)
"""

HOURS_REGRESSIONS_SQL = f"""
SELECT title_key, feed_day, hours_viewed, hours_viewed - hours_delta AS previous_hours, hours_delta
FROM ({DAILY_TITLE_DELTAS_SQL}) WHERE hours_delta < 0
"""

TITLE_HISTORY_VERSIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (line_id) title_key, feed_day, arrived_at, line_id, availability, rs, genre, rating
  FROM ({_CLEAN_KEYED_SQL})
), m AS (
  SELECT *, lag(struct_pack(availability, rs, genre, rating)) OVER
      (PARTITION BY title_key ORDER BY feed_day, arrived_at, line_id) AS prev
  FROM r
), s AS (
  SELECT * FROM m WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(availability, rs, genre, rating)
)
SELECT title_key,
  CAST(row_number() OVER w AS INTEGER) AS version,
  feed_day AS valid_from,
  lead(feed_day) OVER w AS valid_to,
  availability, rs, genre, rating,
  lead(feed_day) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY title_key ORDER BY feed_day, arrived_at, line_id)
"""

SERIES_SEASON_ROLLUP_SQL = f"""
SELECT regexp_extract(title_key, '^(.*): (season \\d+|limited series)$', 1) AS series_key,
  count(*) AS seasons, CAST(sum(hours_viewed) AS BIGINT) AS hours_viewed, max(rating) AS best_rating
FROM ({LATEST_TITLE_SNAPSHOT_SQL})
WHERE regexp_matches(title_key, '^(.*): (season \\d+|limited series)$')
GROUP BY 1
"""

RANKED_LATEST_TITLES_SQL = f"""
SELECT title_key, title, year, month, CAST(year AS VARCHAR) || '/' || CAST(month AS VARCHAR) AS yearandmonth,
  number_of_ratings, rating,
  CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY number_of_ratings DESC, rating DESC) AS INTEGER) AS rank
FROM ({LATEST_TITLE_SNAPSHOT_SQL})
"""

RERANK_CHANGED_MONTHS_SQL = f"""
SELECT * FROM (
  SELECT title, availability, release_date, hours_viewed, number_of_ratings, rating, year, month,
    CAST(year AS VARCHAR) || '/' || CAST(month AS VARCHAR) AS yearandmonth,
    CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY number_of_ratings DESC, rating DESC) AS INTEGER) AS rank
  FROM (SELECT *, CAST(year(rs) AS INTEGER) AS year, CAST(month(rs) AS INTEGER) AS month
        FROM ({PARSED_FEED_SQL}) WHERE clean))
WHERE (year, month) IN (
  SELECT (CAST(year(rs) AS INTEGER), CAST(month(rs) AS INTEGER)) FROM ({PARSED_FEED_SQL})
  WHERE clean AND feed_day > DATE '2024-06-01')
"""


def daily_trending_titles(deltas: DataFrame, n: int = 10) -> DataFrame:
    """Per feed day, the ``n`` titles whose hours grew most since their previous feed day.

    Built on the per-day deltas (one row per title and day), so the per-day window sees
    one row per title; the ``row_number`` filter is limited on each task before the shuffle.
    """
    growth = deltas.where(F.col("hours_delta").isNotNull())
    w = Window.partitionBy("feed_day").orderBy(F.desc("hours_delta"), F.asc("title_key"))
    return (
        growth.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("feed_day", "position", "title_key", "hours_viewed", "hours_delta")
    )


DAILY_TRENDING_TITLES_SQL = f"""
SELECT feed_day, CAST(position AS INTEGER) AS position, title_key, hours_viewed, hours_delta FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_day ORDER BY hours_delta DESC, title_key ASC) AS position
  FROM ({DAILY_TITLE_DELTAS_SQL}) WHERE hours_delta IS NOT NULL)
WHERE position <= 10
"""

VANISHED_TITLE_ALERTS_SQL = f"""
SELECT title_key, last_seen, CAST(last_seen + INTERVAL 90 DAY AS DATE) AS alert_day, returned_on FROM (
  SELECT title_key, feed_day AS last_seen, lead(feed_day) OVER (PARTITION BY title_key ORDER BY feed_day) AS returned_on
  FROM (SELECT DISTINCT title_key, feed_day FROM ({_TITLED_SQL})))
WHERE last_seen + INTERVAL 90 DAY <= (SELECT max(feed_day) FROM ({_TITLED_SQL}))
  AND (returned_on IS NULL OR returned_on > last_seen + INTERVAL 90 DAY)
"""
