"""Find benchmark items that occur in training documents, with suffix arrays of the documents.

Documents are taken a shard at a time. A shard's suffix array sorts every place where enough words
follow that some item knows; other suffixes can't match any item. Every suffix of every item is
then searched in it by bisection, one word deeper at a time, until nothing matches. That gives the
longest verbatim matches and their places in the documents, and the items they come from.

Items are searched in blocks of bounded size against all documents, so a benchmark of any size fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import terms, text_slices
from reelhouse.session import cut_lineage

MATCHES = "array<struct<start:int,end:int>>"
FOUND = ("n_words", "matches", "items")


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``text`` sorted by the ``depth`` or more numbers that follow, by prefix doubling."""
    rank, length = text.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-length] = rank[length:] + 1
        keys = rank * (int(rank.max(initial=0)) + 2) + ahead
        order = np.argsort(keys, kind="stable")
        new = np.diff(keys[order], prepend=-1) != 0
        length *= 2
        if length >= depth or length >= len(text) or new.all():
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new) - 1


class Items:
    """Test items as numbered words, and the suffixes that open a window.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.
    """

    def __init__(self, names: Sequence[str], texts: Sequence[str | None], window: int):
        split = [*map(terms, texts)]
        self.names, self.known = np.array([name or "" for name in names], object), {}
        number = self.known
        words = [number.setdefault(word, len(number) + 1) for item in split for word in item]
        sizes = np.array([*map(len, split)], np.int64)
        ends = np.cumsum(sizes + 1) - 1
        self.text = np.zeros(int(sizes.sum()) + len(split) + 1, np.int64)  # a 0 ends each item
        self.text[np.delete(np.arange(len(self.text) - 1), ends)] = words
        need = np.minimum(sizes, window)
        windows = np.where(sizes > 0, sizes - need + 1, 0)
        self.item = np.repeat(np.arange(len(split)), windows)
        self.start = np.repeat(ends - sizes, windows) + np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.need = need[self.item]
        self.longest = int(sizes.max(initial=0))

    def search(self, texts: list[list[bytes]]) -> tuple[list[list[tuple[int, int]]], list[list[str]]]:
        """For each text the longest matches (first word, end) in order, and the names of the matched items."""
        spans: list[list] = [[] for _ in texts]
        names: list[list] = [[] for _ in texts]
        if not len(self.start):
            return spans, names
        sizes = np.array([len(words) + 1 for words in texts], np.int64)
        text = np.fromiter((n for words in texts for n in (*map(self.known.get, words, repeat(0)), 0)), np.int64, int(sizes.sum()))
        ends = np.flatnonzero(text == 0)
        runs = np.diff(ends, prepend=-1)  # known words in a row, with the 0 behind them
        place = np.flatnonzero(np.repeat(runs > self.need.min(), runs))
        text = text[place]
        if not len(text):
            return spans, names
        order = suffix_array(text, self.longest)
        order = order[text[order] > 0]

        longest = np.zeros(len(text), np.int64)
        hit_text, hit_item = [], []
        owner = np.searchsorted(np.cumsum(sizes), place, "right")
        test, low, high = np.arange(len(self.start)), np.zeros(len(self.start), np.int64), np.full(len(self.start), len(order))
        for depth in range(self.longest):
            wanted = self.text[self.start[test] + depth]
            low, high = (_bisect(text, order, depth, wanted + after, low, high) for after in (0, 1))
            alive = (low < high) & (wanted > 0)
            test, low, high = test[alive], low[alive], high[alive]
            if not len(test):
                break
            whole = self.need[test] <= depth + 1
            ranges = np.unique(np.stack([low[whole], high[whole]], axis=1), axis=0)
            longest[order[_members(ranges)]] = depth + 1  # ranges of one depth are disjoint
            opened = self.need[test] == depth + 1
            pairs = np.unique(np.stack([low[opened], high[opened], self.item[test[opened]]], axis=1), axis=0)
            groups = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
            for rows in np.split(pairs, groups[1:]) if len(pairs) else []:
                holders = np.unique(owner[order[rows[0, 0] : rows[0, 1]]])
                hit_text.append(np.repeat(holders, len(rows)))
                hit_item.append(np.tile(rows[:, 2], len(holders)))
        # a match that begins inside the one before and ends with it is part of it
        before = np.concatenate([[0], longest[:-1]])
        for at in np.flatnonzero((longest > 0) & (longest >= before)):
            first = int(place[at] - (np.cumsum(sizes) - sizes)[owner[at]])
            spans[owner[at]].append((first, first + int(longest[at])))
        if hit_text:
            for one, item in np.unique(np.stack([np.concatenate(hit_text), np.concatenate(hit_item)], axis=1), axis=0):
                names[one].append(self.names[item])
        return spans, names


def _bisect(text: np.ndarray, order: np.ndarray, depth: int, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """In each range of suffixes, the first whose number at ``depth`` is at least the wanted one."""
    low, high = low.copy(), high.copy()
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        less = text[order[middle] + depth] < wanted[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
        left = left[low[left] < high[left]]
    return low


def _members(ranges: np.ndarray) -> np.ndarray:
    sizes = ranges[:, 1] - ranges[:, 0]
    return np.repeat(ranges[:, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def find_test_items(
    docs: DataFrame,
    tests: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    window: int = 10,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """``docs`` with what they share with the items of ``tests``, replacing columns of the same name.

    ``n_words`` counts the words: letters, digits and characters beyond ASCII, in lower case.
    ``matches`` holds the longest runs of words (start, end) that also stand in an item, of
    ``window`` words or more or a whole shorter item. ``items`` names the items they come from.
    Null, empty and wordless texts have neither, on either side; an item without a name is listed
    as an empty one, and repeated items once. ``tests`` has its texts under ``text_column``, too.

    Items are searched in blocks of about ``block_chars`` characters. With more than one block,
    the documents are kept in the shared checkpoint folder between them, and a match of one block
    may lie inside that of another.
    """
    items = tests.select(F.col(item_column).cast("string").alias("name"), F.col(text_column).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = docs.drop(*FOUND).withColumns(
        {"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES), "items": F.array().cast("array<string>")}
    )
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toPandas()
        found = _search_block(found, text_column, Items([*rows["name"]], [*rows["text"]], window))
        if blocks > 1:
            found = cut_lineage(found)
    return found


def _search_block(docs: DataFrame, text_column: str, items: Items) -> DataFrame:
    @F.pandas_udf(f"n_words long, matches {MATCHES}, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        counts, matches, names = [], [], []
        for part in text_slices(texts):
            words = [*map(terms, part)]
            spans, found = items.search(words)
            counts += map(len, words)
            matches += spans
            names += found
        return pd.DataFrame({"n_words": counts, "matches": matches, "items": names})

    searched = docs.withColumn("_found", search(text_column))
    return searched.withColumns(
        {
            "n_words": F.col("_found.n_words"),
            "matches": F.array_sort(F.concat("matches", "_found.matches")),
            "items": F.array_union("items", "_found.items"),
        }
    ).drop("_found")


def matched_words(matches: Column) -> Column:
    """How many words lie in at least one of the sorted matches."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(seen: Column, match: Column) -> Column:
        end = F.greatest(seen["end"], match["end"])
        return F.struct((seen["words"] + end - F.greatest(seen["end"], F.least(match["start"], end))).alias("words"), end.alias("end"))

    return F.aggregate(matches, start, add, lambda seen: seen["words"])


def without_test_items(docs: DataFrame, tests: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a window of a test item (options of ``find_test_items``)."""
    found = find_test_items(docs.withColumn("_row", F.struct(*docs.columns)), tests, **options)
    return found.where(F.size("items") == 0).select("_row.*")
