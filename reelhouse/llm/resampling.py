"""Importance resampling: draw documents that look like a target collection.

Every run of consecutive words is a feature, hashed into buckets by its CRC-32. A document's weight
is the mean log ratio of its buckets' shares in the target and in all documents; with Gumbel noise
added, the highest scores are a draw without replacement in proportion to the exponent of the weights.

A batch of documents is scanned once, with words joined by single spaces, and the running CRC is
stored at each word. CRCs are linear over GF(2): shifting the CRC of the text before a run by the
run's length and cancelling it from the CRC of the text up to its end leaves the run's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import terms, text_slices
from reelhouse.session import cut_lineage

_POLYNOMIAL = 0xEDB88320
MEASURES = ("n_words", "n_features", "weight")


def _byte_table() -> np.ndarray:
    found = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        found = np.where(found & 1, found >> 1 ^ np.uint32(_POLYNOMIAL), found >> 1)
    return found


def _shift(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    octets = np.ascontiguousarray(crcs).view(np.uint8).reshape(-1, 4)
    return tables[0][octets[:, 0]] ^ tables[1][octets[:, 1]] ^ tables[2][octets[:, 2]] ^ tables[3][octets[:, 3]]


def _shift_tables(powers: int) -> list[np.ndarray]:
    """For 1, 2, 4, ... bytes, the shift of every value of each of the four octets of a CRC."""
    one = _byte_table()
    crcs = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * octet) for octet in range(4)])
    tables = [one[crcs & 255] ^ crcs >> np.uint32(8)]
    for _ in range(powers - 1):
        tables.append(np.stack([_shift(tables[-1], row) for row in tables[-1]]))
    return tables


_BYTE, _TABLES = _byte_table(), _shift_tables(31)


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC adds to the CRC of a text that goes on for ``lengths`` more bytes."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        far = np.flatnonzero(lengths >> power & 1)
        crcs[far] = _shift(_TABLES[power], crcs[far])
    return crcs


def run_crcs(texts: list[list[bytes]], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the CRC-32 of every run of 1 to ``longest`` words, joined by one space."""
    counts = np.array([*map(len, texts)], np.int64)
    words = [*chain.from_iterable(texts)]
    scan = accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0)
    running = np.fromiter(scan, np.uint32, len(words) + 1)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes
    before = ~running[:-1]
    before = ~(_BYTE[(before ^ ord(" ")) & 255] ^ before >> np.uint32(8))  # the CRC with that space
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the text's end
    owners, crcs = [], []
    for size in range(1, longest + 1):
        first = np.flatnonzero(left >= size)
        last = first + size
        owners.append(owner[first])
        crcs.append(running[last] ^ shifted(before[first], ends[last - 1] - begins[first]))
    return np.concatenate(owners), np.concatenate(crcs)


def bucket_counts(texts: DataFrame, column: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch[column]):
                found += np.bincount(run_crcs([*map(terms, part)], longest)[1] % buckets, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(found), "times": found[found > 0]})

    rows = texts.select(column).mapInPandas(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times")).collect()
    found = np.zeros(buckets, np.int64)
    for bucket, times in rows:
        found[bucket] = times
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's shares, rounded down; every count is raised by one."""
    size = len(documents)
    ratio = (target + 1.0) * (documents.sum() + size) / ((documents + 1.0) * (target.sum() + size))
    return np.array([np.floor(1000 * log(r)) for r in ratio], np.int64)


def importance_weights(
    docs: DataFrame, target: DataFrame, text_column: str = "text", longest: int = 2, buckets: int = 10_000
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, replacing columns of the same name.

    Features are runs of 1 to ``longest`` words of ASCII letters and digits or any other characters
    beyond ASCII, in lower case. ``target`` has its texts under the same column name. The weight is
    the mean gain of the document's features, in thousandths, rounded down. Null, empty and wordless
    texts have no features and weight 0; an empty target makes every rare feature slightly better.
    The driver holds one number per bucket.
    """
    gains = bucket_gains(*(bucket_counts(texts, text_column, longest, buckets) for texts in (docs, target)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        found = []
        for part in text_slices(texts):
            words = [*map(terms, part)]
            owner, crcs = run_crcs(words, longest)
            features = np.bincount(owner, minlength=len(words))
            sums = np.bincount(owner, gains[crcs % buckets], len(words)).astype(np.int64)
            found.append(np.stack([[*map(len, words)], features, sums // np.maximum(features, 1)], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), np.int64), columns=[*MEASURES])

    measured = docs.drop(*MEASURES).withColumn("_measured", measure(text_column))
    return measured.select("*", "_measured.*").drop("_measured")


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_by_weight(
    weighted: DataFrame, percent: int = 10, least_words: int = 20, id_column: str = "doc_id", seed: int = 2024
) -> DataFrame:
    """``weighted`` with ``score`` and, for drawn rows, ``rank`` from 1 on (null for others).

    Of the rows with at least ``least_words`` words, ``percent`` percent with the highest scores
    are drawn, ties by smaller id. The rows are kept in the shared checkpoint folder with all their
    columns, so leave out texts that aren't needed. They are ranked in ranges of scores, each sorted
    by itself, so no task sees all of them. Repeated rows are drawn like others.
    """
    scored = cut_lineage(
        weighted.drop("score", "rank").withColumn("score", F.col("weight") + gumbel_noise(F.col(id_column), seed))
    )
    order = [F.desc("score"), F.asc(id_column)]
    fit = F.col("n_words") >= least_words
    ranges = cut_lineage(scored.where(fit).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = dict(ranges.groupBy("_range").agg(F.count(F.lit(1))).collect())
    before = dict(zip(sorted(sizes), accumulate((sizes[at] for at in sorted(sizes)), initial=0)))
    drawn = sum(sizes.values()) * percent // 100
    reached = [at for at in before if before[at] < drawn]
    first = F.element_at(F.create_map(*[F.lit(n) for at in reached for n in (at, before[at])]), F.col("_range")) if reached else F.lit(0)
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + first
    ranked = ranges.where(F.col("_range").isin(reached)).withColumn("rank", place.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~fit).unionByName(ranges.where(~F.col("_range").isin(reached)).drop("_range"))
    return ranked.drop("_range").unionByName(others.withColumn("rank", F.lit(None).cast("long")))
