"""Passenger-list imputation: fill numeric gaps with exact upper medians.

The fill value of a column is its upper median: the present value at zero-based index
``floor(n/2)`` of the sorted present values (never an average). Null and NaN are both
missing. Medians come from the distributed order-statistic operator, all columns in
one pass; the handful of resulting fill values is tiny and bounded by the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from reelhouse.operators.medians import upper_median, upper_medians_of_columns

# The numeric passenger columns that the imputation job keeps, in output order.
NUMERIC_PASSENGER_COLUMNS = ("age", "fare", "parch", "pclass", "sib_sp", "survived")


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def column_presence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: present and missing counts, from one aggregation pass."""
    one_row = df.agg(
        *[F.count_if(~_missing(df, c)).alias(f"{c}__kept") for c in columns],
        *[F.count_if(_missing(df, c)).alias(f"{c}__filled") for c in columns],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__kept").alias("kept"), F.col(f"{c}__filled").alias("filled"))
        for c in columns
    ]
    return one_row.select(F.inline(F.array(*rows)))


def upper_median_by_column(df: DataFrame, columns: Sequence[str] = NUMERIC_PASSENGER_COLUMNS) -> DataFrame:
    """Per column: present values and their upper median as double (null when none)."""
    medians = upper_medians_of_columns(df, columns).select("column_name", "upper_median")
    presence = column_presence(df, columns)
    return presence.join(medians, "column_name", "left").select(
        "column_name", F.col("kept").alias("present"), "upper_median"
    )


def imputation_fill_report(df: DataFrame, columns: Sequence[str] = NUMERIC_PASSENGER_COLUMNS) -> DataFrame:
    """Per column: the fill value, how many values it replaced and how many were kept."""
    medians = upper_medians_of_columns(df, columns).select("column_name", "upper_median")
    presence = column_presence(df, columns)
    return presence.join(medians, "column_name", "left").select(
        "column_name", F.col("upper_median").alias("fill_value"), "filled", "kept"
    )


def fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The upper median of each column, one small row per column brought to the driver."""
    rows = upper_medians_of_columns(df, columns).select("column_name", "upper_median").collect()
    found = {r["column_name"]: r["upper_median"] for r in rows}
    return {c: found.get(c) for c in columns}


def impute_with_upper_median(df: DataFrame, columns: Sequence[str] = NUMERIC_PASSENGER_COLUMNS) -> DataFrame:
    """Keep ``columns`` and replace each missing value with its column's upper median.

    Present values are untouched, types are kept, and a column with no present value
    stays null.
    """
    fills = fill_values(df, columns)
    out = []
    for c in columns:
        dtype = df.schema[c].dataType
        fill = F.lit(fills[c]).cast(dtype)
        out.append(F.when(_missing(df, c), fill).otherwise(F.col(c)).alias(c))
    return df.select(*out)


def impute_age_by_class(df: DataFrame) -> DataFrame:
    """Fill missing ages with the upper median age of the same class and sex.

    A (class, sex) group without any present age falls back to the overall upper median.
    The per-group medians form a table of one row per group that joins back to the rows;
    the overall median is a single value.
    """
    groups = ["pclass", "sex"]
    by_group = upper_median(df, "age", by=groups, out="group_age").select(*groups, "group_age")
    overall = fill_values(df, ["age"])["age"]
    missing = _missing(df, "age")
    with_group = df.join(by_group, groups, "left")
    return with_group.select(
        "passenger_id",
        "pclass",
        "sex",
        F.when(missing, F.coalesce("group_age", F.lit(overall).cast("double"))).otherwise(F.col("age")).alias("age"),
        missing.alias("age_filled"),
    )


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB): the upper median is element floor(n/2) + 1 (1-based) of the
# sorted present values.

def _umedian_sql(c: str) -> str:
    present = f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
    return (
        f"CAST(list_sort(list(CAST({c} AS DOUBLE)) FILTER (WHERE {present}))"
        f"[CAST(floor(count({c}) FILTER (WHERE {present}) / 2) AS BIGINT) + 1] AS DOUBLE)"
    )


def _present_sql(c: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"


UPPER_MEDIAN_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_present_sql(c)} AS present, {_umedian_sql(c)} AS upper_median FROM passengers"
    for c in NUMERIC_PASSENGER_COLUMNS
)

IMPUTATION_FILL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_umedian_sql(c)} AS fill_value, "
    f"count(*) - {_present_sql(c)} AS filled, {_present_sql(c)} AS kept FROM passengers"
    for c in NUMERIC_PASSENGER_COLUMNS
)

IMPUTE_PASSENGER_NUMBERS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN CAST((SELECT {_umedian_sql(c)} FROM passengers) AS "
    f"{'DOUBLE' if c in ('age', 'fare') else 'BIGINT'}) ELSE {c} END AS {c}"
    for c in NUMERIC_PASSENGER_COLUMNS
) + " FROM passengers"

IMPUTE_AGE_BY_CLASS_SQL = f"""
SELECT p.passenger_id, p.pclass, p.sex,
  CASE WHEN p.age IS NULL OR isnan(p.age) THEN coalesce(g.group_age, (SELECT {_umedian_sql('age')} FROM passengers))
       ELSE p.age END AS age,
  p.age IS NULL OR isnan(p.age) AS age_filled
FROM passengers p LEFT JOIN (
  SELECT pclass, sex, {_umedian_sql('age')} AS group_age FROM passengers GROUP BY pclass, sex
) g ON p.pclass = g.pclass AND p.sex = g.sex
"""


def export_imputed(imputed: DataFrame, path: str) -> None:
    """Write the imputed passenger numbers as a folder of headed CSV files."""
    from reelhouse.sources.csv_files import write_csv

    write_csv(imputed, path)


def impute_csv_table(spark, source: str, target: str, columns: Sequence[str]) -> DataFrame:
    """Load a headed CSV with inferred types, keep ``columns``, impute and export as CSV.

    Returns the imputed frame that was written.
    """
    from reelhouse.sources.typed_csv import read_csv_narrowed

    imputed = impute_with_upper_median(read_csv_narrowed(spark, source), columns)
    export_imputed(imputed, target)
    return imputed
