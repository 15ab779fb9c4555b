"""All pairs of members within groups, with hot groups split across many tasks.

Pair generation is quadratic in a group's size, so a self-join on the group key would
leave one task with every pair of the largest group. Here each group is cut into
``ceil(size / block_size)`` buckets by a hash of the member, and each pair of buckets
(i <= j) becomes its own join key; a group of n members then spreads over about
(n / block_size)^2 / 2 tasks of at most block_size^2 pairs each. Every unordered pair
of distinct members is produced exactly once per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_groups(
    df: DataFrame,
    group: Sequence[str],
    member: str,
    payload: Sequence[str] = (),
    block_size: int = 2048,
) -> DataFrame:
    """Rows ``(*group, a, a_<payload>..., b, b_<payload>...)`` for every unordered pair.

    ``a`` and ``b`` are distinct members of the same group; which one is ``a`` is not
    fixed. ``df`` must hold each (group, member) once.
    """
    group = list(group)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__size")).where("__size > 1")
    buckets = F.greatest(F.lit(1), F.ceil(F.col("__size") / F.lit(block_size))).cast("int")
    sized = df.join(sizes, group).withColumn("__nb", buckets).withColumn(
        "__b", F.pmod(F.xxhash64(F.col(member)), F.col("__nb")).cast("int")
    )
    left = sized.select(
        *group,
        F.col(member).alias("a"),
        *[F.col(p).alias(f"a_{p}") for p in payload],
        F.col("__b").alias("__i"),
        F.explode(F.sequence(F.col("__b"), F.col("__nb") - 1)).alias("__j"),
    )
    right = sized.select(
        *group,
        F.col(member).alias("b"),
        *[F.col(p).alias(f"b_{p}") for p in payload],
        F.explode(F.sequence(F.lit(0), F.col("__b"))).alias("__i"),
        F.col("__b").alias("__j"),
    )
    joined = left.join(right, [*group, "__i", "__j"])
    keep = (F.col("__i") < F.col("__j")) | (F.col("a") < F.col("b"))
    return joined.where(keep).drop("__i", "__j")
