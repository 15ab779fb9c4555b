"""Feed cleaning: type the raw text fields and keep lines with a date, votes and rating.

All parsing is built-in Spark expressions in one narrow stage (no shuffle): missing
tokens become null, numbers must be plain decimals, release dates must be real
``y-m-d`` dates, and the genre list loses its outer brackets. The audit, quarantine,
profile and type-inference reports reuse exactly the same expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import (
    genre_list,
    is_number,
    parse_count,
    parse_double,
    parse_release_date,
    present_or_null,
    strip_brackets,
)
from reelhouse.functions.missing import is_missing, is_missing_token, MISSING_TOKENS
from reelhouse.functions.numbers import is_whole
from reelhouse.schemas import CLEAN_COLUMNS, CLEAN_NAMES, CLEAN_TYPES, FEED_FIELDS, REQUIRED_CLEAN_COLUMNS


def to_clean_names(raw: DataFrame) -> DataFrame:
    """Rename header or stored field names to clean names; absent names are ignored."""
    return raw.withColumnsRenamed({k: v for k, v in CLEAN_NAMES.items() if k in raw.columns})


def parsed_columns() -> dict[str, Column]:
    """The clean value of every field, computed from clean-named raw text columns."""
    rs = parse_release_date(present_or_null("release_date"))
    return {
        "title": present_or_null("title"),
        "availability": present_or_null("availability"),
        "release_date": present_or_null("release_date"),
        "hours_viewed": parse_count("hours_viewed"),
        "number_of_ratings": parse_count("number_of_ratings"),
        "rating": parse_double("rating"),
        "genre": strip_brackets(present_or_null("genre")),
        "keywords": present_or_null("keywords"),
        "description": present_or_null("description"),
        "rs": rs,
        "month": F.month(rs),
        "year": F.year(rs),
    }


def parse_feed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every feed line with its clean values and a ``clean`` flag; nothing is dropped.

    ``keep`` names raw columns (e.g. ``line_id``, ``feed_day``) carried along unchanged.
    """
    named = to_clean_names(raw)
    cols = parsed_columns()
    out = named.select(*keep, *[c.alias(n) for n, c in cols.items()])
    return out.withColumn(
        "clean",
        F.col("rs").isNotNull() & F.col("number_of_ratings").isNotNull() & F.col("rating").isNotNull(),
    )


def clean_titles(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed feed lines with a valid release date, vote count and rating; repeats kept.

    The null checks on the three raw required fields are implied by the cleaning rules;
    stating them lets the Parquet reader skip row groups and pages without values.
    """
    named = to_clean_names(raw)
    required_present = (
        F.col("release_date").isNotNull() & F.col("number_of_ratings").isNotNull() & F.col("rating").isNotNull()
    )
    return parse_feed(named.where(required_present), keep).where("clean").select(*keep, *CLEAN_COLUMNS)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: lines in, kept, dropped, and how many lack each required field."""
    parsed = parse_feed(raw)
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if("clean").alias("rows_kept"),
        F.count_if(~F.col("clean")).alias("rows_dropped"),
        F.count_if(F.col("rs").isNull()).alias("no_date"),
        F.count_if(F.col("number_of_ratings").isNull()).alias("no_votes"),
        F.count_if(F.col("rating").isNull()).alias("no_rating"),
    )


def audit_observation(parsed: DataFrame, name: str = "cleaning") -> tuple[DataFrame, object]:
    """Attach before/after counters to a parsed feed without an extra pass over the data.

    Returns the observed frame and a ``pyspark.sql.Observation`` whose ``get`` holds
    ``rows_in`` and ``rows_kept`` once an action on the frame has run.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    observed = parsed.observe(
        obs, F.count(F.lit(1)).alias("rows_in"), F.count_if("clean").alias("rows_kept")
    )
    return observed, obs


QUARANTINE_REASONS = ("bad_release_date", "bad_number_of_ratings", "bad_rating")


def reject_reasons() -> F.Column:
    """Why cleaning rejects a line, in the order date, votes, rating; empty for a clean line."""
    cols = parsed_columns()
    required = (cols["rs"], cols["number_of_ratings"], cols["rating"])
    return F.filter(
        F.array(*[F.when(c.isNull(), F.lit(reason)) for c, reason in zip(required, QUARANTINE_REASONS)]),
        lambda r: r.isNotNull(),
    )


def feed_line_quarantine(raw: DataFrame) -> DataFrame:
    """Lines that cleaning rejects, with raw values and every reason, in fixed order."""
    return (
        to_clean_names(raw)
        .select(
            "line_id", "feed_file", "line_no", "release_date", "number_of_ratings", "rating",
            reject_reasons().alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


class CleanOutputCheckError(AssertionError):
    """The cleaned table failed its schema, row-count or required-field check."""


def clean_output_report(clean: DataFrame) -> DataFrame:
    """One row per clean column: type, null count, whether required and whether it passed.

    All null counts come from one aggregation pass; the per-column rows are unpivoted
    from that single row.
    """
    actual = {f.name: f.dataType.simpleString() for f in clean.schema.fields}
    counts = clean.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in CLEAN_COLUMNS],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(actual.get(c)).alias("data_type"),
            F.col(c).alias("null_count"),
            F.lit(c in REQUIRED_CLEAN_COLUMNS).alias("required"),
            (
                F.lit(actual.get(c) == CLEAN_TYPES[c])
                & (F.lit(c not in REQUIRED_CLEAN_COLUMNS) | (F.col(c) == 0))
            ).alias("passed"),
        )
        for c in CLEAN_COLUMNS
    ]
    return counts.select(F.inline(F.array(*rows)))


def check_clean_output(clean: DataFrame) -> DataFrame:
    """Run the output check and raise when a column fails or the table is empty."""
    report = clean_output_report(clean).persist()
    failed = [r["column_name"] for r in report.where(~F.col("passed")).select("column_name").collect()]
    if failed:
        raise CleanOutputCheckError(f"clean output failed checks on columns: {failed}")
    if clean.isEmpty():
        raise CleanOutputCheckError("clean output is empty")
    return report


PARSED_FIELDS = ("release_date", "hours_viewed", "number_of_ratings", "rating")


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Per raw feed field: null values, missing tokens and (for parsed fields) unparseable values."""
    parsers = {
        "release_date": parse_release_date,
        "hours_viewed": parse_count,
        "number_of_ratings": parse_count,
        "rating": parse_double,
    }
    aggs = []
    for f in FEED_FIELDS:
        c = F.col(f)
        aggs.append(F.count_if(c.isNull()).alias(f"{f}__nulls"))
        aggs.append(F.count_if(is_missing_token(c)).alias(f"{f}__tokens"))
        if f in parsers:
            bad = ~is_missing(c) & parsers[f](c).isNull()
            aggs.append(F.count_if(bad).alias(f"{f}__unparseable"))
    one_row = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("column_name"),
            F.col(f"{f}__nulls").alias("nulls"),
            F.col(f"{f}__tokens").alias("tokens"),
            (F.col(f"{f}__unparseable") if f in parsers else F.lit(None).cast("bigint")).alias("unparseable"),
        )
        for f in FEED_FIELDS
    ]
    return one_row.select(F.inline(F.array(*rows)))


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Narrowest type each text column could take from its present values.

    ``bigint`` when every present value is a whole number within 64 bits (``7.0``
    counts), ``double`` when every present value is a number, otherwise ``string``;
    a column without present values is ``string``. One aggregation pass for all columns.
    """
    aggs = []
    for c in columns:
        col = F.col(c).cast("string")
        present = ~is_missing(col)
        numeric = is_number(col)
        whole = numeric & is_whole(col)
        aggs += [
            F.count_if(present).alias(f"{c}__present"),
            F.count_if(present & ~numeric).alias(f"{c}__text"),
            F.count_if(present & numeric & ~whole).alias(f"{c}__fraction"),
        ]
    one_row = df.agg(*aggs)
    rows = []
    for c in columns:
        p, t, fr = (F.col(f"{c}__{s}") for s in ("present", "text", "fraction"))
        kind = F.when((p == 0) | (t > 0), "string").when(fr > 0, "double").otherwise("bigint")
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"), p.alias("present")))
    return one_row.select(F.inline(F.array(*rows)))


def infer_feed_column_types(raw: DataFrame) -> DataFrame:
    return infer_column_types(raw, FEED_FIELDS)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per line_id; copies of a line are identical, so any copy is kept."""
    return raw.dropDuplicates(["line_id"])


def parse_release_dates(raw: DataFrame) -> DataFrame:
    rs = parse_release_date(present_or_null("release_date"))
    return distinct_lines(raw.select("line_id", "release_date")).select(
        "line_id", "release_date", rs.alias("rs"), F.year(rs).alias("year"), F.month(rs).alias("month")
    )


def coerce_feed_numbers(raw: DataFrame) -> DataFrame:
    return distinct_lines(raw.select("line_id", "hours_viewed", "number_of_ratings", "rating")).select(
        "line_id",
        parse_count("hours_viewed").alias("hours_viewed"),
        parse_count("number_of_ratings").alias("number_of_ratings"),
        parse_double("rating").alias("rating"),
    )


def parse_genre_lists(raw: DataFrame) -> DataFrame:
    genre = strip_brackets(present_or_null("genre"))
    return distinct_lines(raw.select("line_id", "genre")).select(
        "line_id", genre_list(genre).alias("genres")
    )


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning rules, used by the tests as an independent
# statement of what the Spark expressions compute.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


_BODY_SQL = r"regexp_extract({c}, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1)"


def _double_sql(c: str) -> str:
    body = _BODY_SQL.format(c=c)
    return f"CASE WHEN {body} <> '' THEN TRY_CAST({body} AS DOUBLE) END"


def _count_sql(c: str) -> str:
    body = _BODY_SQL.format(c=c)
    return (
        f"CASE WHEN {body} = '' OR {body} IS NULL THEN NULL "
        f"WHEN regexp_matches({body}, '[eE]') THEN "
        f"  CASE WHEN abs(TRY_CAST({body} AS DOUBLE)) < 9.223372036854775807e18 "
        f"  THEN CAST(trunc(TRY_CAST({body} AS DOUBLE)) AS BIGINT) END "
        f"WHEN regexp_extract({body}, '^[+-]?(\\d*)', 1) = '' THEN CAST(0 AS BIGINT) "
        f"ELSE TRY_CAST(regexp_extract({body}, '^([+-]?\\d*)', 1) AS BIGINT) END"
    )


def _date_sql(c: str) -> str:
    pat = r"'^(\d{4})-(\d{1,2})-(\d{1,2})$'"
    return (
        f"CASE WHEN regexp_matches({c}, {pat}) THEN TRY_CAST("
        f"regexp_extract({c}, {pat}, 1) || '-' || lpad(regexp_extract({c}, {pat}, 2), 2, '0') "
        f"|| '-' || lpad(regexp_extract({c}, {pat}, 3), 2, '0') AS DATE) END"
    )


PARSED_FEED_SQL = f"""
SELECT *,
  rs IS NOT NULL AND number_of_ratings IS NOT NULL AND rating IS NOT NULL AS clean
FROM (
  SELECT line_id, feed_file, feed_day, line_no, arrived_at,
    release_date AS raw_release_date, number_of_ratings AS raw_number_of_ratings,
    rating AS raw_rating, title AS raw_title,
    {_missing_sql('title')} AS title,
    {_missing_sql('available_globally')} AS availability,
    {_missing_sql('release_date')} AS release_date,
    {_count_sql('hours_viewed')} AS hours_viewed,
    {_count_sql('number_of_ratings')} AS number_of_ratings,
    {_double_sql('rating')} AS rating,
    regexp_replace({_missing_sql('genre')}, '^\\[+|\\]+$', '', 'g') AS genre,
    {_missing_sql('key_words')} AS keywords,
    {_missing_sql('description')} AS description,
    {_date_sql(_missing_sql('release_date'))} AS rs
  FROM title_feed
)
"""

CLEAN_TITLES_SQL = f"""
SELECT title, availability, release_date, hours_viewed, number_of_ratings, rating, genre,
  keywords, description, rs, CAST(month(rs) AS INTEGER) AS month, CAST(year(rs) AS INTEGER) AS year
FROM ({PARSED_FEED_SQL}) WHERE clean
"""

CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE clean) AS rows_kept,
  count(*) FILTER (WHERE NOT clean) AS rows_dropped,
  count(*) FILTER (WHERE rs IS NULL) AS no_date,
  count(*) FILTER (WHERE number_of_ratings IS NULL) AS no_votes,
  count(*) FILTER (WHERE rating IS NULL) AS no_rating
FROM ({PARSED_FEED_SQL})
"""

FEED_LINE_QUARANTINE_SQL = f"""
SELECT line_id, feed_file, line_no, raw_release_date AS release_date,
  raw_number_of_ratings AS number_of_ratings, raw_rating AS rating,
  list_filter([CASE WHEN rs IS NULL THEN 'bad_release_date' END,
               CASE WHEN number_of_ratings IS NULL THEN 'bad_number_of_ratings' END,
               CASE WHEN rating IS NULL THEN 'bad_rating' END], lambda x: x IS NOT NULL) AS reasons
FROM ({PARSED_FEED_SQL}) WHERE NOT clean
"""

_DISTINCT_LINES_SQL = "(SELECT DISTINCT * FROM title_feed)"

PARSE_RELEASE_DATES_SQL = f"""
SELECT line_id, release_date, rs, CAST(year(rs) AS INTEGER) AS year, CAST(month(rs) AS INTEGER) AS month
FROM (SELECT line_id, release_date, {_date_sql(_missing_sql('release_date'))} AS rs FROM {_DISTINCT_LINES_SQL})
"""

COERCE_FEED_NUMBERS_SQL = f"""
SELECT line_id, {_count_sql('hours_viewed')} AS hours_viewed, {_count_sql('number_of_ratings')} AS number_of_ratings,
  {_double_sql('rating')} AS rating
FROM {_DISTINCT_LINES_SQL}
"""

PARSE_GENRE_LISTS_SQL = f"""
SELECT line_id, CASE WHEN g IS NULL THEN NULL ELSE list_filter(g, lambda x, i: list_position(g, x) = i) END AS genres FROM (
  SELECT line_id, list_filter(list_transform(string_split(regexp_replace({_missing_sql('genre')}, '^\\[+|\\]+$', '', 'g'), ','),
      lambda x: regexp_replace(replace(x, chr(39), ''), '^[ "]+|[ "]+$', '', 'g')), lambda x: x <> '') AS g
  FROM {_DISTINCT_LINES_SQL})
"""

_FIELD_PARSE_SQL = {
    "release_date": _date_sql,
    "hours_viewed": _count_sql,
    "number_of_ratings": _count_sql,
    "rating": _double_sql,
}

MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, count(*) FILTER (WHERE {f} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {f} IN ({_TOKENS_SQL})) AS tokens, "
    + (
        f"count(*) FILTER (WHERE {f} IS NOT NULL AND {f} NOT IN ({_TOKENS_SQL}) AND ({_FIELD_PARSE_SQL[f](f)}) IS NULL)"
        if f in _FIELD_PARSE_SQL
        else "CAST(NULL AS BIGINT)"
    )
    + " AS unparseable FROM title_feed"
    for f in FEED_FIELDS
)


def _infer_sql(f: str, source: str = "title_feed") -> str:
    present = f"({f} IS NOT NULL AND {f} NOT IN ({_TOKENS_SQL}))"
    d = f"({_double_sql(f)})"
    numeric = f"({d} IS NOT NULL)"
    whole = f"({numeric} AND floor({d}) = {d} AND abs({d}) < 9.223372036854775807e18)"
    p = f"count(*) FILTER (WHERE {present})"
    return (
        f"SELECT '{f}' AS column_name, CASE WHEN {p} = 0 OR count(*) FILTER (WHERE {present} AND NOT {numeric}) > 0 "
        f"THEN 'string' WHEN count(*) FILTER (WHERE {present} AND NOT {whole}) > 0 THEN 'double' ELSE 'bigint' END "
        f"AS inferred_type, {p} AS present FROM {source}"
    )


INFER_FEED_COLUMN_TYPES_SQL = " UNION ALL ".join(_infer_sql(f) for f in FEED_FIELDS)

CLEAN_OUTPUT_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{CLEAN_TYPES[c]}' AS data_type, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"{'true' if c in REQUIRED_CLEAN_COLUMNS else 'false'} AS required, "
    f"{'count(*) FILTER (WHERE ' + c + ' IS NULL) = 0' if c in REQUIRED_CLEAN_COLUMNS else 'true'} AS passed "
    f"FROM ({CLEAN_TITLES_SQL})"
    for c in CLEAN_COLUMNS
)
