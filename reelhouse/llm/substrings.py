"""Find passages that earlier documents hold already, with compressed FM-indexes.

A window is a fixed number of consecutive words. Each window is sent to a shard by its lowest
hashed gram, so equal windows meet whatever surrounds them; neighbouring windows with the same
gram travel as one run of words. Only grams that occur in two documents or more matter, and
equal runs are merged first: all but the earliest copy repeat it in full.

A shard's distinct runs form a compressed FM-index (a Burrows-Wheeler transform in a wavelet
tree of packed bits). The windows of each run are searched backwards through it, word by word,
until no other run matches, and those found in a document with a smaller id are reported.
A gram with very many distinct runs is cut into blocks, and each pair of blocks has an index of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import compress
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.grouping import pair_blocks, whole_groups
from reelhouse.llm.words import SPACES, WORD
from reelhouse.session import scratch_path

GRAM = 8
SPANS = "array<struct<start:int,end:int>>"


class FMIndex:
    """Backward search for patterns of up to ``depth`` symbols in a text of symbols from 0 on."""

    def __init__(self, text: np.ndarray, depth: int):
        self.order = self._suffixes(text, depth)
        symbols = text[self.order - 1]  # before each suffix, in the order of the suffixes
        kinds = int(text.max(initial=0)) + 1
        self.levels = []
        for bit in reversed(range(max(1, (kinds - 1).bit_length()))):
            ones = symbols >> bit & 1 == 1
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before.astype(np.int32), int(np.count_nonzero(~ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(kinds)
        first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=kinds))[:-1]])
        self.shift = first - self._descend(every, np.zeros(kinds, np.int64))

    @staticmethod
    def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Suffixes sorted by their first ``depth`` symbols, by doubling the sorted length."""
        rank, length = text.astype(np.int64), 1
        while True:
            ahead = np.append(rank[length:] + 1, np.zeros(min(length, len(rank)), np.int64))
            joined = rank * (int(rank.max(initial=0)) + 2) + ahead
            order = np.argsort(joined, kind="stable")
            length *= 2
            new = np.diff(joined[order], prepend=-1) != 0
            if length >= depth or length >= len(text) or new.all():
                return order
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new) - 1

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes after putting a symbol before each pattern with the given range."""
        shift = self.shift[symbols]
        return self._descend(symbols, low) + shift, self._descend(symbols, high) + shift


def runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows, numbers of windows and gram keys of the runs of a document."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    gram = min(GRAM, window)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for at in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(grams)]
    grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    keys = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).min(axis=1).view(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
    return starts, np.diff(starts, append=len(keys)), keys[starts]


def _spans(found: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Word spans covered by the windows that start at the sorted positions ``found``."""
    if not len(found):
        return []
    gaps = np.flatnonzero(np.diff(found) > window)
    starts, ends = found[np.concatenate([[0], gaps + 1])], found[np.concatenate([gaps, [len(found) - 1]])] + window
    return [*zip(starts.tolist(), ends.tolist(), strict=True)]


def repeated_windows(texts: list[bytes], owners: np.ndarray, window: int) -> list[list[tuple[int, int]]]:
    """Word spans of each run whose windows also lie in a run of a smaller owner."""
    split = [text.split(b" ") for text in texts]
    numbers: dict[bytes, int] = {}
    flat = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for words in split for w in (*words, b" ")), np.int64)
    flat[np.cumsum([len(words) + 1 for words in split]) - 1] = 0  # runs end with symbol 0
    sizes = np.array([len(words) for words in split])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    index = FMIndex(flat, window)
    of = np.repeat(np.arange(len(split)), sizes + 1)
    counts = np.maximum(sizes - window + 1, 0)
    run = np.repeat(np.arange(len(split)), counts)
    start = begins[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    active, low, high = np.arange(len(run)), np.zeros(len(run), np.int64), np.full(len(run), len(flat))
    for back in range(window - 1, -1, -1):
        low, high = index.extend(flat[start[active] + back], low, high)
        more = high - low > 1  # else only the window itself is left
        active, low, high = active[more], low[more], high[more]
    holders = np.append(owners[of[index.order]], np.iinfo(np.int64).max)
    earliest = np.minimum.reduceat(holders, np.stack([low, high], 1).ravel())[::2] if len(active) else low
    hits = active[earliest < owners[run[active]]]
    by_run = np.searchsorted(run[hits], np.arange(len(split) + 1))
    return [_spans((start - begins[run])[hits[a:b]], window) for a, b in zip(by_run, by_run[1:])]


def repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 50,
    shard_words: int = 400_000,
    block_runs: int = 20_000,
) -> DataFrame:
    """``docs`` with ``repeated``, the word spans (start, end) that earlier documents hold.

    A word is in a span if it lies in a window of ``window`` words that also starts in a
    document with a smaller integer id. Spans may overlap. Words are runs without ASCII white
    space. Null and short texts, rows with a null id and texts without repeats get an empty
    array; rows with equal ids never count as repeats of each other.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("digest"), F.col(text_column).alias("text")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs((text or "").encode("utf-8", "surrogatepass").split(), window) for text in batch["text"]]
            times = [len(keys) for _, _, keys in found]
            rows = {name: np.repeat(batch[name].to_numpy(), times) for name in ("id", "digest")}
            columns = [np.concatenate(parts) if parts else np.zeros(0, int) for parts in zip(*found, strict=True)]
            yield pd.DataFrame(rows | dict(zip(("start", "windows", "key"), columns, strict=True)))

    grams = _stored(texts.mapInPandas(cut, "id long, digest long, start int, windows int, key long"), "grams")
    shared = grams.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    wanted = grams.join(shared.select("key"), "key").groupBy("id", "digest").agg(
        F.collect_set(F.struct("start", "windows", "key")).alias("runs")
    )

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, digest, text, found in batch.itertuples(index=False):
                words = text.encode("utf-8", "surrogatepass").split()
                for run in found:
                    run_words = words[run["start"] : run["start"] + run["windows"] + window - 1]
                    rows.append((name, digest, run["start"], len(run_words), run["key"], b" ".join(run_words)))
            yield pd.DataFrame(rows, columns=["id", "digest", "start", "size", "key", "run"])

    schema = "id long, digest long, start int, size int, key long, run binary"
    taken = texts.join(wanted, ["id", "digest"]).mapInPandas(take, schema)
    taken = _stored(taken.withColumn("run_id", F.xxhash64("run")), "runs")
    distinct = taken.groupBy("key", "run_id", "run").agg(F.min("id").alias("owner"))
    copies = taken.groupBy("key", "run_id").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
    large = copies.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block_runs).alias("blocks")).where("blocks > 1")
    # what is stored has a known size, so Spark broadcasts it if small and else splits the rows of a hot key or run
    distinct = distinct.join(_stored(large, "large"), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def shard(rows: pd.DataFrame) -> pd.DataFrame:
            group = rows.groupby(["key", "left", "right"])["run_id"].transform("size").to_numpy()
            rows = rows[group > 1]  # a lone run has nothing to match
            spans = repeated_windows([*rows["run"]], rows["owner"].to_numpy(), window) if len(rows) else []
            found = pd.DataFrame({"key": rows["key"], "run_id": rows["run_id"], "spans": pd.Series(spans, rows.index, object)})
            return found[np.array([*map(len, spans)], int) > 0]

        held, words = [], 0
        for rows in whole_groups(batches, ["key", "left", "right"]):
            held.append(rows)
            words += int(rows["run"].str.len().sum()) // 6
            if words >= shard_words:
                yield shard(pd.concat(held, ignore_index=True))
                held, words = [], 0
        if held:
            yield shard(pd.concat(held, ignore_index=True))

    dealt = pair_blocks(distinct, F.col("run_id"), F.col("blocks")).repartition("key", "left", "right")
    matched = dealt.sortWithinPartitions("key", "left", "right").mapInPandas(search, f"key long, run_id long, spans {SPANS}")
    matched = matched.groupBy("key", "run_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    owners = _stored(copies.join(matched, ["key", "run_id"], "left").where("owner < last or spans is not null"), "matches")
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end")))
    part = F.transform(
        F.coalesce("spans", F.array().cast(SPANS)),
        lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")),
    )
    spans = (
        taken.drop("run")
        .join(owners, ["key", "run_id"])
        .withColumn("spans", F.when(F.col("id") > F.col("owner"), whole).otherwise(part))
        .where(F.size("spans") > 0)
        .groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
        .agg(F.flatten(F.collect_list("spans")).alias("repeated"))
    )
    match = (F.col(id_column) == F.col("_id")) & (F.xxhash64(text_column) == F.col("_digest"))
    joined = docs.drop("repeated").join(spans, match, "left").drop("_id", "_digest")
    return joined.withColumn("repeated", F.coalesce("repeated", F.array().cast(SPANS)))


def kept_words(words: list, spans: list) -> np.ndarray:
    """Which words lie outside all spans."""
    kept = np.ones(len(words), bool)
    for span in spans:
        kept[span["start"] : span["end"]] = False
    return kept


def kept_digests(found: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept_sha256`` of the words that stay, joined by one space."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, text, spans in batch.itertuples(index=False):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                kept = kept_words(words, spans)
                digest = sha256(b" ".join(compress(words, kept))).hexdigest()
                rows.append((name, len(words), len(words) - int(kept.sum()), digest))
            yield pd.DataFrame(rows, columns=[id_column, "n_words", "n_removed", "kept_sha256"])

    kind = found.schema[id_column].dataType.simpleString()
    return found.select(id_column, text_column, "repeated").mapInPandas(
        digest, f"`{id_column}` {kind}, n_words long, n_removed long, kept_sha256 string"
    )


def without_repeats(found: DataFrame, text_column: str = "text") -> DataFrame:
    """``found`` without ``repeated`` and with those words cut from the texts, white space kept."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(text, found) for text, found in zip(texts, spans, strict=True)], dtype=object)

    text = F.when(F.size("repeated") > 0, cut(text_column, "repeated")).otherwise(F.col(text_column))
    return found.withColumn(text_column, text).drop("repeated")


def _cut(text: str | None, spans: list) -> str | None:
    if text is None or not len(spans):
        return text
    words = re.findall(f"{WORD}[{SPACES}]*", text)
    return "".join(compress(words, kept_words(words, spans)))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table in the session's shared folder and read back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
