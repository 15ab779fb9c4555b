"""Mix sources to target weights, every source's share spread over the output shards.

The documents of a source lie in random order on a line of words, repeated as often as its
target asks. The line is cut into blocks, and a splitting tree deals the blocks: at each node
the left half of the shards gets a multivariate-hypergeometric draw of the node's source
quotas, the right half the rest, so the quotas add up exactly and every shard is a fair sample
of the whole mix. Each source deals disjoint blocks, in permuted order, by those counts.

To place a document on its line, only the sum of each bin of documents is gathered. Bins are spans of the
random order, a power of two in number and of at most about ``BIN_ROWS`` documents, so the result
doesn't depend on them. The driver holds one row per source, up to ``MOST_SOURCES``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import SPACES
from reelhouse.session import cut_lineage

MOST_SOURCES = 10_000
BIN_ROWS = 1000
LEAST_BINS = 1024
MOST_BLOCKS = 100_000_000
MOST_LEVELS = 8


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Targets that share ``sum(sizes)`` by weight, none above ``most`` times its size."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def splitting_tree(quotas: Sequence[int], levels: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (row) that go left at each inner node (column, heap order)."""
    left = np.zeros((len(quotas), (1 << levels) - 1), np.int64)
    nodes = [np.asarray(quotas, np.int64)]
    for level in range(levels):
        below = []
        for at, held in enumerate(nodes):
            drawn = rng.multivariate_hypergeometric(held, int(held.sum()) // 2, method="marginals")
            left[:, (1 << level) - 1 + at] = drawn
            below += [drawn, held - drawn]
        nodes = below
    return left


def _shard(block: Column, quota: Column, step: Column, lefts: Column, levels: int) -> Column:
    """Walk down the tree with the block's place in the source's permuted order."""
    start = F.struct(F.lit(1).alias("node"), F.pmod(block * step, quota).alias("rank"))

    def go(at: Column, _: Column) -> Column:
        left = F.element_at(lefts, at["node"])
        right = at["rank"] >= left
        return F.struct(
            (at["node"] * 2 + right.cast("int")).alias("node"), (at["rank"] - F.when(right, left).otherwise(0)).alias("rank")
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), start, go, lambda at: at["node"] - (1 << levels))


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    levels: int | None = None,
    shard_size: int = 2_000_000,
    block_size: int = 10_000,
    seed: int = 42,
    whole: float = 0.0,
) -> DataFrame:
    """``docs`` with what the mix draws from each row.

    The sources in code-point order, null last, have ``weights`` in turn and share the total
    size; none gives more than ``most`` times its own size. Adds (replacing columns of the same
    name) ``size``, ``source_size``, ``target`` and ``draws``, an array with one entry per
    copy: ``copy``, the ``words`` it gives, its ``shard`` of ``2**levels``, a random ``part`` of
    that shard and a random ``position`` in it. Shards and then parts grow in number with the
    data, so that a part holds about ``shard_size``. A source's draws add up to its rounded target, so at most one document
    of each source is taken in part. If that document's size is at most the share ``whole`` of the
    target, it is taken whole or left, whichever is nearer to the target. Rows of size 0 or null are never drawn; repeated rows and
    rows with a null id are drawn like others.
    """
    rows = docs.drop("size", "source_size", "target", "draws").withColumns(
        {"size": F.coalesce(size, F.lit(0)).cast("long"), "_spread": F.xxhash64(F.col(id_column), F.lit(seed))}
    )
    most_rows = docs.groupBy(source_column).count().agg(F.max("count")).first()[0] or 0
    bits = (max(LEAST_BINS, most_rows // BIN_ROWS) - 1).bit_length()
    rows = rows.withColumn("_bin", F.shiftrightunsigned("_spread", 64 - bits))
    bins = cut_lineage(rows.groupBy(F.col(source_column).alias("_source"), "_bin").agg(F.sum("size").alias("_words")))
    found = bins.groupBy("_source").agg(F.sum("_words")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them first")
    found = sorted(found, key=lambda row: (row[0] is None, row[0] or ""))
    sizes = [row[1] for row in found]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    if levels is None:
        levels = min(MOST_LEVELS, max(1, (sum(sizes) // shard_size).bit_length()))
    parts = max(1, (sum(sizes) >> levels) // shard_size)
    block = max(block_size, -(-sum(sizes) // MOST_BLOCKS))
    quotas = [-(-round(target) // block) for target in targets]
    rng = np.random.default_rng(seed)
    lefts = splitting_tree(quotas, levels, rng) if quotas else np.zeros((0, 1), np.int64)
    steps = [next(s for s in iter(lambda: int(rng.integers(1, 1 << 20)), 0) if gcd(s, max(1, n)) == 1) for n in quotas]
    kind = docs.schema[source_column].dataType.simpleString()
    sources = docs.sparkSession.createDataFrame(
        [
            (row[0], row[1], target, round(target), max(1, quota), step, left.tolist())
            for row, target, quota, step, left in zip(found, targets, quotas, steps, lefts, strict=True)
        ],
        f"_name {kind}, source_size long, target double, _take long, _quota long, _step long, _lefts array<long>",
    )
    before = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bins.select("_source", F.col("_bin").alias("_of"), F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(source_column, "_bin").orderBy("_spread", id_column, "size")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("_start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, F.col(source_column).eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_of")))
        .withColumn("_start", F.col("_start") + F.col("_before"))
        .join(F.broadcast(sources), F.col(source_column).eqNullSafe(F.col("_name")))
    )

    def draw(copy: Column) -> Column:
        at = F.col("_start") + copy * F.col("source_size")
        inside = F.greatest(F.lit(0), F.least("size", F.col("_take") - at))
        nearer = F.when(inside * 2 >= F.col("size"), F.col("size")).otherwise(0)
        return F.struct(
            copy.alias("copy"),
            F.when(F.col("size") <= F.col("_take") * whole, nearer).otherwise(inside).cast("long").alias("words"),
            _shard(F.floor(at / block), F.col("_quota"), F.col("_step"), F.col("_lefts"), levels).alias("shard"),
            F.pmod(F.xxhash64(copy, "_spread"), F.lit(parts)).alias("part"),
            F.xxhash64("_spread", copy).alias("position"),
        )

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), draw), lambda d: d["words"] > 0)
    return placed.withColumn("draws", draws).select(
        *[c for c in docs.columns if c not in ("size", "source_size", "target", "draws")],
        "size", "source_size", "target", "draws",
    )


def drawn_documents(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per drawn copy, shard by shard in random order, without the mixing columns.

    A document that is taken in part keeps its text up to the end of the last word taken.
    """
    drawn = mixed.withColumn("_draw", F.explode("draws"))
    words = F.slice(F.split(text_column, f"(?<=[^{SPACES}])(?=[{SPACES}])"), 1, F.col("_draw.words").cast("int"))
    text = F.when(F.col("_draw.words") < F.col("size"), F.array_join(words, "")).otherwise(F.col(text_column))
    return (
        drawn.withColumn(text_column, text)
        .repartition(F.col("_draw.shard"), F.col("_draw.part"))
        .sortWithinPartitions("_draw.shard", "_draw.part", "_draw.position")
        .drop("size", "source_size", "target", "draws", "_draw")
    )
