"""Count the byte-pair tokens of texts without producing any token ids.

The symbols of a word form a linked list, and a heap holds the adjacent pairs by the rank of
their merge. Taking the lowest rank again and again performs the merges in the tokenizer's
order; each merge joins two symbols, so the count is the first number of symbols minus the
merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import ChunkMemo

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in prints else next(others)) for byte in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the lowest-ranked adjacent pair until none has a rank."""
    size = left = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if j >= size or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two was merged meanwhile
        symbols[i] += symbols[j]
        symbols[j] = ""
        left -= 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (rank, i))
        if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h))
    return left


class TokenCounter:
    """Token counts under a byte-level BPE file, special strings counted as one token each."""

    def __init__(self, tokenizer_json: str):
        found = json.loads(tokenizer_json)
        kinds = found["model"]["type"], (found["pre_tokenizer"] or {}).get("type"), found["normalizer"]
        if kinds != ("BPE", "ByteLevel", None):
            raise ValueError(f"only byte-level BPE files are supported, not {kinds}")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in found["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [token["content"] for token in found["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.memo = ChunkMemo(lambda parts: [self._chunk(part) for part in parts])

    def _chunk(self, part: str) -> int:
        return sum(
            merged_length([self.symbols[byte] for byte in word.encode()], self.ranks) for word in SPLIT.findall(part)
        )

    def __call__(self, text: str) -> int:
        if not self.special.search(text):
            return sum(self.memo(text))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(self.memo(part)) for part in parts)


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str | Column = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole text (null or empty: 0).

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. A column named
    ``n_tokens`` is replaced; repeated rows are counted each on its own.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary.value)
        for batch in texts:
            yield pd.Series([counter(found or "") for found in batch], dtype="int64")

    return docs.withColumn("n_tokens", tokens(F.col(text) if isinstance(text, str) else text))
