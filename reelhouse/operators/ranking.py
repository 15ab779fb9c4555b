"""Skew-safe dense ranking within groups.

A dense rank depends only on the distinct ordering keys of a group, never on how many
rows share them. Ranking a window over all rows would send a whole group (a release
month that a trending title dominates, say) to one task; here the distinct
(group, order keys) tuples are ranked instead (partial aggregation shrinks them before
the shuffle) and the ranks are joined back on those keys. AQE splits a hot join key or
turns the join into a broadcast when the ranked keys turn out small.

Among distinct keys the dense rank is simply the position in sort order. So that even a
group with very many distinct keys is not sorted by one task, the distinct keys are
range-partitioned on (group, order), each partition counts its keys per group, and a
key's rank is the count of its group's keys in earlier partitions plus its position
inside its own partition. The range-partitioned keys are checkpointed so that partition
numbers stay fixed between the counting and the numbering.

For a top-n report the ranked keys are first cut to ranks <= n (Spark plans the
filter as a ``WindowGroupLimit`` on both sides of the shuffle), leaving at most
n rows per group; when the caller can bound the number of groups that table is
broadcast and the big side is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OrderKey:
    """An ordering column; ``descending`` puts larger values first (nulls last)."""

    name: str
    descending: bool = True

    def column(self):
        c = F.col(self.name)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_first()


def _as_keys(order: Sequence[OrderKey | str]) -> list[OrderKey]:
    return [o if isinstance(o, OrderKey) else OrderKey(o) for o in order]


def _ranked_keys_spread(df: DataFrame, by: Sequence[str], order: list[OrderKey], rank_col: str) -> DataFrame:
    """Distinct keys with their dense rank, without sorting any group in one task."""
    from reelhouse.session import cut_lineage

    by = list(by)
    names = by + [o.name for o in order]
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(b).asc_nulls_first() for b in by] + [o.column() for o in order]
    keys = df.select(*names).distinct()
    ranged = cut_lineage(keys.repartitionByRange(n, *sort_cols).withColumn("__part", F.spark_partition_id()))
    group = Window.partitionBy(*by)
    blocks = (
        ranged.groupBy(*by, "__part")
        .agg(F.count(F.lit(1)).alias("__blk"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__blk").over(group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0).cast("bigint"),
            ),
        )
        .drop("__blk")
    )
    local = Window.partitionBy(*by, "__part").orderBy(*[o.column() for o in order])
    with_offsets = _join_back(ranged, blocks, [*by, "__part"], "inner")
    return with_offsets.select(
        *names, (F.col("__offset") + F.row_number().over(local)).cast("int").alias(rank_col)
    )


def _join_back(df: DataFrame, ranked: DataFrame, names: list[str], how: str) -> DataFrame:
    renamed = ranked.select(*[F.col(n).alias(f"__rk_{i}") for i, n in enumerate(names)],
                            *[c for c in ranked.columns if c not in names])
    cond = [df[n].eqNullSafe(renamed[f"__rk_{i}"]) for i, n in enumerate(names)]
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"__rk_{i}" for i in range(len(names))])


def dense_rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[OrderKey | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Every row of ``df`` with its dense rank within ``by`` under ``order``.

    Equal ordering keys share a rank and ranks have no gaps; there is no further
    tie-break. Null key values are ranked like any other value.
    """
    keys = _as_keys(order)
    ranked = _ranked_keys_spread(df, by, keys, rank_col)
    return _join_back(df, ranked, list(by) + [k.name for k in keys], "inner")


def top_dense_ranks(
    df: DataFrame, by: Sequence[str], order: Sequence[OrderKey | str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows of ``df`` whose dense rank within ``by`` is at most ``n``, ties included.

    Spark limits each group before the shuffle, so only candidates for the top ranks move.
    """
    within = Window.partitionBy(*by).orderBy(*[key.column() for key in _as_keys(order)])
    return df.withColumn(rank_col, F.dense_rank().over(within)).where(F.col(rank_col) <= n)
