"""Exact order statistics (the upper median) per group, without a one-task sort.

The upper median of n present values is the value at zero-based index ``floor(n/2)``
of the sorted values; it is never an average, so it is always a value of the column,
and big integers stay exact. Spark's ``percentile_disc`` would hold every distinct
value of a group in one aggregation buffer and return a double, and a window over a
whole group would sort it in one task. Instead:

1. count rows per distinct (group, value), a partial aggregation;
2. range-partition those counts on (group, value) so that a large group spreads over
   many partitions, tag each row with its partition, and cut the lineage so the
   partition tags stay fixed;
3. sum the counts per (group, partition) - a table of at most groups x partitions rows -
   and find, per group, the partition that holds index k;
4. run a cumulative count only inside that partition and keep the row covering k.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from reelhouse.session import cut_lineage


def upper_median_index(total: Column) -> Column:
    """Zero-based index of the upper median among ``total`` sorted values."""
    return F.shiftright(total.cast("bigint"), 1)


def _present(df: DataFrame, value: str) -> Column:
    c = F.col(value)
    cond = c.isNotNull()
    if isinstance(df.schema[value].dataType, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(c)
    return cond


def order_statistic(
    df: DataFrame,
    value: str,
    index_of: Callable[[Column], Column],
    by: Sequence[str] = (),
    out: str | None = None,
    partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per group of ``by``: the present value at zero-based index ``index_of(n)``.

    Null and NaN are not present. Returns ``by``, the value (as ``out``) and
    ``present`` (n). Groups without present values give no row. ``by`` columns must
    not be null. With ``weight``, a row stands for that many equal ones.
    """
    by = list(by)
    out = out or value
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    times = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(_present(df, value)).groupBy(*by, value).agg(times.alias("__cnt"))
    ranged = counts.repartitionByRange(n, *by, value).withColumn("__part", F.spark_partition_id())
    ranged = cut_lineage(ranged)

    group = Window.partitionBy(*by)
    blocks = (
        ranged.groupBy(*by, "__part")
        .agg(F.min(value).alias("__lo"), F.sum("__cnt").alias("__blk"))
        .withColumn("__total", F.sum("__blk").over(group))
        .withColumn(
            "__before",
            F.coalesce(
                F.sum("__blk").over(group.orderBy("__lo").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0).cast("bigint"),
            ),
        )
        .withColumn("__k", index_of(F.col("__total")))
        .where((F.col("__k") >= F.col("__before")) & (F.col("__k") < F.col("__before") + F.col("__blk")))
        .select(*by, "__part", "__before", "__k", "__total")
    )
    local = Window.partitionBy(*by, "__part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        ranged.join(blocks, [*by, "__part"])
        .withColumn("__cum", F.col("__before") + F.sum("__cnt").over(local))
        .where((F.col("__cum") - F.col("__cnt") <= F.col("__k")) & (F.col("__k") < F.col("__cum")))
    )
    return picked.select(*by, F.col(value).alias(out), F.col("__total").alias("present"))


def upper_median(
    df: DataFrame, value: str, by: Sequence[str] = (), out: str | None = None, weight: str | None = None
) -> DataFrame:
    """Exact upper median of ``value`` per group of ``by`` (see :func:`order_statistic`)."""
    return order_statistic(df, value, upper_median_index, by=by, out=out, weight=weight)


def upper_medians_of_columns(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Upper median of several numeric columns at once, as double.

    The columns are unpivoted to (column_name, value) so that one distributed pass
    serves them all; the column name simply becomes another group key.
    """
    long = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("__cv"),
    ).select(*by, "__cv.column_name", "__cv.value")
    return upper_median(long, "value", by=[*by, "column_name"], out="upper_median")
