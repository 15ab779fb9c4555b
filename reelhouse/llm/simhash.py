"""Near-duplicate texts by SimHash fingerprints, found around the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of one
half. The anchors of a half are the codewords of the (31, 26) Hamming code with one free bit:
every half lies within one bit of an anchor. A fingerprint is copied to all anchors within
that covering radius plus the one differing bit (at most 17 a half), so two near halves always
meet at the anchor of either. Only fingerprints that share an anchor are compared, over all 64
bits; unrelated ones spread over 2**27 anchors a half.

Equal fingerprints are merged before the copying, and an anchor reports links that connect its
near fingerprints, not all their pairs. An anchor's task holds 16 bytes a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.grouping import spanning_links, whole_groups
from reelhouse.operators.components import connected_components
from reelhouse.session import cut_lineage

FARTHEST = 3
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_CHECKS = [sum(1 << (at - 1) for at in range(1, 32) if at >> bit & 1) for bit in range(5)]


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text with A-Z in lower case; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), np.dtype("<u8"))
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """The fingerprint of each text as a signed 64-bit number (null text: as empty)."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t or "", shingle_words, seed) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return signed(text)


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 32-bit halves: positions in ``half`` and the anchors within two bits of each."""
    rows = np.arange(len(half))
    check = sum((np.bitwise_count(half & mask).astype(np.int64) & 1) << bit for bit, mask in enumerate(_CHECKS))
    nearest = half ^ ((1 << check) >> 1)
    found = [(rows, nearest), (rows, nearest ^ (1 << 31))]
    for one in range(1, 32):
        other = check ^ one  # flipping both positions gives a codeword, too
        far = other > one
        found.append((rows[far], half[far] ^ (1 << (one - 1)) ^ (1 << (other[far] - 1))))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bits = batch["fingerprint"].to_numpy()
        for side, half in enumerate((bits & 0xFFFFFFFF, bits >> 32 & 0xFFFFFFFF)):
            rows, found = anchors(half)
            yield pd.DataFrame({"anchor": found | side << 32, "fingerprint": bits[rows], "node": batch["node"].to_numpy()[rows]})


def _compare(anchor: np.ndarray, bits: np.ndarray, node: np.ndarray, distance: int) -> pd.DataFrame:
    bits = bits.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    sizes = np.diff(starts, append=len(anchor))
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= distance]
    u, v = [pairs], [pairs + 1]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        group = bits[start : start + size]
        for a, b in spanning_links(size, lambda at, rest, group=group: np.bitwise_count(group[rest] ^ group[at]) <= distance):
            u.append(a + start)
            v.append(b + start)
    return pd.DataFrame({"u": node[np.concatenate(u)], "v": node[np.concatenate(v)]}).drop_duplicates()


def near_links(nodes: DataFrame, distance: int = FARTHEST) -> DataFrame:
    """Links ``u``, ``v`` between near fingerprints; ``nodes``: distinct ``fingerprint``, its ``node``."""
    if not 0 <= distance <= FARTHEST:
        raise ValueError(f"distance must be 0 to {FARTHEST}")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["anchor"]):
            yield _compare(*(rows[c].to_numpy() for c in ("anchor", "fingerprint", "node")), distance)

    copies = nodes.mapInPandas(_copies, "anchor long, fingerprint long, node long")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "u long, v long")


def near_duplicate_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    distance: int = FARTHEST,
    seed: int = 42,
) -> DataFrame:
    """Each document's ``fingerprint`` (signed 64-bit) and ``component``.

    The component is the smallest integer id reachable over fingerprints that differ in at
    most ``distance`` bits. Null and empty texts have fingerprint 0 and link like any other.
    Rows with a null id get the component of their fingerprint, null if no row with an id
    has it or is linked to it. Repeated rows stay. Other columns are ignored.
    """
    found = cut_lineage(
        docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words, seed).alias("fingerprint"))
    )
    nodes = cut_lineage(found.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null"))
    components = connected_components(nodes.select("node"), near_links(nodes, distance))
    labelled = nodes.join(components, "node").select("fingerprint", "component")
    return found.join(labelled, "fingerprint", "left").select(F.col("id").alias(id_column), "fingerprint", "component")


def without_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    distance: int = FARTHEST,
    seed: int = 42,
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, whatever their ids.

    Groups are those that chains of fingerprints differing in at most ``distance`` bits connect.
    The row with the smallest id stays, rows with a null id come last, and a hash of the row
    decides between equal ids. Repeated rows count as copies, so one of them stays.
    """
    row_hash = F.xxhash64(*docs.columns)
    rows = docs.select(
        fingerprints(F.col(text_column), shingle_words, seed).alias("fingerprint"),
        F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"), row_hash.alias("hash")).alias("row"),
    )
    copies = rows.groupBy("fingerprint", "row").agg(F.count(F.lit(1)).alias("copies"))
    firsts = cut_lineage(copies.groupBy("fingerprint").agg(F.min(F.struct("row", "copies")).alias("first")))
    nodes = firsts.select("fingerprint", F.col("fingerprint").alias("node"))
    groups = connected_components(nodes.select("node"), near_links(nodes, distance)).withColumnRenamed("node", "fingerprint")
    kept = firsts.join(groups, "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    kept = cut_lineage(kept.select(F.col("first.row.hash").alias("_hash"), F.col("first.copies").alias("_copies")))
    hashed = docs.withColumn("_hash", row_hash)
    found = hashed.join(kept.where("_copies = 1"), "_hash", "left_semi")
    repeated = kept.where("_copies > 1")
    if not repeated.isEmpty():
        found = found.union(hashed.join(repeated, "_hash", "left_semi").dropDuplicates(["_hash"]))
    return found.select(docs.columns)
