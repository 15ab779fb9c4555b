"""Work on groups of related rows: large ones in pairs of blocks, small ones many at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spanning_links(
    size: int, near: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between positions that connect all items joined by chains of near ones.

    ``near(at, others)`` tells which of ``others`` are near item ``at``. Each item is reached
    once, so there are fewer links than items.
    """
    rest = np.arange(size)
    while rest.size:
        reached, rest = [rest[:1]], rest[1:]
        while reached and rest.size:
            for at in reached.pop():
                found = near(at, rest)
                if found.any():
                    yield np.full(np.count_nonzero(found), at), rest[found]
                    reached.append(rest[found])
                    rest = rest[~found]


def pair_blocks(rows: DataFrame, member: Column, blocks: Column) -> DataFrame:
    """Deal each group into ``blocks`` and repeat its rows for every pair of blocks.

    Adds ``block`` (the row's own), ``left`` and ``right``: any two rows of a group share at
    least one pair, and rows of different blocks share exactly one.
    """
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    return dealt.withColumns({"left": F.least("block", "_other"), "right": F.greatest("block", "_other")}).drop("_other")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``keys`` so that no group is cut; all have at least one row."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = np.logical_and.reduce([batch[key].to_numpy() == batch[key].iloc[-1] for key in keys])
        cut = int(np.argmax(last))
        if held and (cut or any(batch[key].iloc[0] != held[-1][key].iloc[-1] for key in keys)):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)
