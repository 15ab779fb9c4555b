"""Pack tokenised documents into training sequences of even attention cost.

Attention over a packed sequence costs each piece a linear and a quadratic share of its
length. Pieces are placed in descending order, each into the cheapest sequence that still
has room for it, so expensive and cheap pieces mix. The room of the sequences equals the
tokens to place: full-length sequences plus, for what is left, one sequence for each power
of two in the remainder. A piece that fits nowhere is cut, so nothing is padded.

Packing works on blocks of consecutive documents inside each task. No text or token is
shuffled, memory is bounded by the block, and a task that runs again gives the same rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelhouse.llm.token_counts import SPLIT, byte_symbols

PIECES = "ids binary, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def room_for(tokens: int, length: int) -> list[int]:
    """Sizes of the sequences that hold exactly ``tokens``: full ones, then powers of two."""
    full, rest = divmod(tokens, length)
    return [length] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def assign(
    sizes: list[int], length: int, linear: float = 1.0, quadratic: float = 1 / 512
) -> Iterator[tuple[int, int, int, int, int]]:
    """Place items of the given sizes: (item, start in item, length, sequence, offset in it)."""
    sequences = room_for(sum(sizes), length)
    todo = []
    for item, size in enumerate(sizes):
        todo += [(-min(length, size - start), item, start) for start in range(0, size, length)]
    heapify(todo)
    used = [0] * len(sequences)
    waiting: list[list[tuple[float, int]]] = [[] for _ in range(length + 1)]  # by remaining room
    for sequence, room in enumerate(sequences):
        waiting[room].append((0.0, sequence))
    fitting: list[tuple[float, int]] = []  # sequences with room for the piece at hand, cheapest first
    last = length + 1
    while todo:
        size, item, start = heappop(todo)
        size = -size
        for room in range(size, last):
            for entry in waiting[room]:
                heappush(fitting, entry)
            waiting[room].clear()
        last = size
        if fitting:
            cost, sequence = heappop(fitting)
            part = size
        else:
            part = next(room for room in range(size - 1, 0, -1) if waiting[room])
            cost, sequence = heappop(waiting[part])
            heappush(todo, (part - size, item, start + part))
        yield item, start, part, sequence, used[sequence]
        used[sequence] += part
        room = sequences[sequence] - used[sequence]
        entry = (cost + linear * part + quadratic * part * part, sequence)
        if room >= size:
            heappush(fitting, entry)
        elif room:
            heappush(waiting[room], entry)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Encodes texts under a byte-level BPE tokenizer file.

    ``tiktoken`` gives the same ids as the ``tokenizers`` library about four times as fast,
    if each merge made the next free id; other files are refused. It can't split very long
    runs of white space, so ``tokenizers`` encodes the texts that hold one.
    """
    found = json.loads(tokenizer_json)
    vocabulary, merges = found["model"]["vocab"], found["model"]["merges"]
    joined = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in merges]
    if (found["pre_tokenizer"] or {}).get("type") != "ByteLevel" or [vocabulary[word] for word in joined] != [
        *range(256, 256 + len(merges))
    ]:
        raise ValueError("only byte-level BPE files whose ids follow the merges are supported")
    special = {token["content"]: token["id"] for token in found["added_tokens"]}
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in vocabulary.items() if word not in special}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special)
    slow = Tokenizer.from_str(tokenizer_json)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return slow.encode(text, add_special_tokens=False).ids

    return encode


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 1024,
    end_id: int = 0,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a sequence.

    ``tokenizer_json`` is the content of a byte-level tokenizer file. Each document is its
    ids followed by ``end_id``; ``ids`` holds a piece's ids as little-endian unsigned 32-bit
    numbers (``numpy.frombuffer(ids, '<u4')``). A null or empty text is the end id alone.
    Rows with equal or null ids are packed like any other; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def packed(names: list, tokens: list[bytes], first: int) -> pd.DataFrame:
        rows = [
            (names[item], tokens[item][4 * start : 4 * (start + part)], start, part, len(tokens[item]) // 4, first + sequence, offset)
            for item, start, part, sequence, offset in assign([len(t) // 4 for t in tokens], length)
        ]
        return pd.DataFrame(rows, columns=[id_column, "ids", "start", "length", "doc_tokens", "sequence_id", "offset"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary.value)
        first = TaskContext.get().partitionId() << 36
        names, tokens, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch.iloc[:, 0].astype(object), batch.iloc[:, 1], strict=True):
                ids = np.array(encode(text or ""), "<u4").tobytes() + end
                names.append(None if pd.isna(name) else name)
                tokens.append(ids)
                held += len(ids) // 4
                if held >= block_tokens:
                    yield packed(names, tokens, first)
                    first += len(room_for(held, length))
                    names, tokens, held = [], [], 0
        if tokens:
            yield packed(names, tokens, first)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInPandas(pack, f"`{id_column}` {kind}, {PIECES}")
