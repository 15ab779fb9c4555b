"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Centres are fitted on a sample; every vector belongs to the cell of its nearest centre. There are at most
as many cells as the square root of the number of vectors, so that finding a vector's cell and comparing it
within the cell both grow with that root.
Two unit vectors with cosine ``t`` lie ``sqrt(2 - 2t)`` apart, so if they belong to different
cells, one of them lies within half that distance of the plane between the two centres. Such a
vector is also copied to the cell beyond the plane, which keeps every link, whatever the cells.

Equal vectors are merged first. A cell larger than a block is cut into blocks, and each pair of
blocks is one group of its own. Groups return link counts and links that connect near vectors,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from reelhouse.llm.grouping import pair_blocks, spanning_links
from reelhouse.llm.sampling import lowest
from reelhouse.operators.components import connected_components
from reelhouse.session import cut_lineage


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # keeps very large and small vectors in range
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _spans(rows: int, columns: int, most: int = 1 << 23) -> Iterator[slice]:
    """Spans of rows whose table with ``columns`` columns stays small."""
    step = max(1, most // columns)
    return (slice(at, at + step) for at in range(0, rows, step))


def spherical_centres(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 42) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, by cosine."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        for span in _spans(len(vectors), len(centres)):
            np.add.at(sums, np.argmax(vectors[span] @ centres.T, axis=1), vectors[span])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def reached_cells(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit vector, and an array of all cells that get it."""
    homes, reached = np.zeros(len(vectors), int), np.full(len(vectors), None)
    for span in _spans(len(vectors), len(centres)):
        close = vectors[span] @ centres.T
        home = np.argmax(close, axis=1)
        near, at = np.unique(home, return_inverse=True)
        apart = np.sqrt(np.maximum(2 - 2 * centres[near] @ centres.T, 0))
        slack = np.sqrt(2 - 2 * cosine) / 2 * apart + 1e-7  # more than rounding can take away
        behind = close[np.arange(len(close)), home][:, None] - close
        homes[span] = home
        for row, cells in enumerate(behind <= slack[at], span.start):
            reached[row] = np.flatnonzero(cells)
    return homes, reached


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    first = (rows["block"] == rows["left"]).to_numpy()
    second = (rows["block"] == rows["right"]).to_numpy()
    units, cell = _unit(rows["vector"]), rows["cell"].iloc[0]
    node, copies, home = (rows[name].to_numpy() for name in ("node", "copies", "home"))
    near = np.zeros((len(rows), len(rows)), bool)
    near[np.ix_(first, second)] = units[first] @ units[second].T >= cosine
    near |= near.T
    np.fill_diagonal(near, False)
    here = home == cell
    near &= here[:, None] | here[None]  # two visitors meet elsewhere
    visitors = np.flatnonzero(~here)
    homes, at = np.unique(home[visitors], return_inverse=True)
    reached = np.concatenate([*rows["reached"]])
    owner, known = np.repeat(np.arange(len(rows)), rows["reached"].str.len()), np.isin(reached, homes)
    visits = np.zeros((len(rows), len(homes)), bool)
    visits[owner[known], np.searchsorted(homes, reached[known])] = True
    both = visits[:, at] & here[:, None] & (home[visitors] < cell)  # they also meet in the other's cell
    near[:, visitors] &= ~both
    near[visitors] &= ~both.T
    counts = near.astype(np.float32) @ copies.astype(np.float64)
    some = counts > 0
    links = [*spanning_links(len(rows), lambda at, rest: near[at, rest])]
    u, v = (np.concatenate([link[i] for link in links]) if links else np.zeros(0, int) for i in (0, 1))
    return pd.DataFrame(
        {
            "u": np.concatenate([node[some], node[u]]),
            "v": pd.array(np.concatenate([np.zeros(some.sum(), int), node[v]]), "Int64"),
            "links": np.concatenate([counts[some].astype(np.int64), np.full(len(u), -1)]),
        }
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = 0.98,
    cell_size: int = 1000,
    sample: int = 20_000,
    block_size: int = 2048,
) -> DataFrame:
    """Each row's ``n_links``, ``component`` and ``kept``.

    Vectors link if their labels are equal and not null and their cosine, in double precision,
    is at least ``cosine``. ``component`` is the smallest integer id reachable over links and
    ``kept`` marks that vector. Vectors that are null, empty, zero or hold null or non-finite
    components, vectors without a label and rows without an id link with nothing. Repeated rows
    are links of each other. The centres are fitted on ``sample`` vectors, or on four a cell if those are more.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    distinct = cut_lineage(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    total = distinct.count()
    count = max(1, min(total // cell_size, isqrt(total)))
    sampled = lowest(distinct, F.xxhash64("node"), max(sample, 4 * count), total).select("vector").toPandas()["vector"]
    width = sampled.str.len().mode().max() if len(sampled) else 1
    fitted = _unit(sampled[sampled.str.len() == width]) if len(sampled) else np.ones((1, 1))
    centres = spherical_centres(fitted, count)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usual = batch["vector"].str.len() == width
            home, reached = np.full(len(batch), -1), np.full(len(batch), None)
            reached[:] = [[-1]] * len(batch)  # vectors of unusual width share a cell
            if usual.any():
                home[usual], reached[usual] = reached_cells(_unit(batch.loc[usual, "vector"]), centres, cosine)
            yield batch.assign(cell=reached, home=home, reached=reached).explode("cell")

    columns = [StructField("cell", IntegerType()), StructField("home", IntegerType()), StructField("reached", ArrayType(IntegerType()))]
    placed = cut_lineage(distinct.mapInPandas(place, StructType([*distinct.schema, *columns])))
    group = ["label", "width", "cell"]
    placed = placed.withColumn("width", F.size("vector"))
    blocks = placed.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("blocks"))
    paired = pair_blocks(placed.join(blocks, group), F.col("node"), F.col("blocks"))
    found = cut_lineage(
        paired.groupBy(*group, "left", "right").applyInPandas(
            lambda rows: _compare(rows, cosine), "u long, v long, links long"
        )
    )
    counts = found.where("links >= 0").groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(distinct.select("node"), found.where("links < 0").select("u", "v"))
    labelled = distinct.join(components, "node").join(counts, "node", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), "component",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    match = usable & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return rows.join(labelled, match, "left").select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(False)).alias("kept"),
    )
