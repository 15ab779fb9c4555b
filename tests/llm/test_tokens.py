"""Token counts and packing against the tokenizer library."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelhouse.llm.packing import assign, encoder, pack_documents
from reelhouse.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def tokenizer_json(vocabularies):
    return (vocabularies / "byte_bpe_50k.json").read_text()


def test_counts_and_ids_equal_the_library(tokenizer_json):
    draw, tokenizer = random.Random(5), Tokenizer.from_str(tokenizer_json)
    count, encode = TokenCounter(tokenizer_json), encoder(tokenizer_json)
    signs = [*" \n\t\x0b\x1c\x85\xa0abcDEé中😀'!?12", "<|endoftext|>", "'s", "'ll", "  ", " the"]
    for text in ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3000)] + [" " * 200_000 + "x"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert count(text) == len(ids)
        assert encode(text) == ids


def test_count_of_odd_documents(odd_documents, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    found = count_tokens(odd_documents, tokenizer_json).collect()
    assert len(found) == odd_documents.count()
    assert all(row["n_tokens"] == len(tokenizer.encode(row["text"] or "").ids) for row in found)
    assert count_tokens(odd_documents.limit(0), tokenizer_json).count() == 0


@given(st.lists(st.integers(1, 300), max_size=60))
def test_assignment_fills_every_sequence(sizes):
    pieces, filled = defaultdict(list), defaultdict(list)
    for item, start, length, sequence, offset in assign(sizes, 64):
        pieces[item].append((start, length))
        filled[sequence].append((offset, length))
    for item, size in enumerate(sizes):
        assert sum(length for _, length in pieces[item]) == size
        at = 0
        for start, length in sorted(pieces[item]):
            assert start == at
            at += length
    for parts in filled.values():
        total = sum(length for _, length in parts)
        assert total <= 64 and total & (total - 1) == 0  # full or a power of two: no padding
        assert sorted(parts)[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))


def test_assignment_evens_out_the_cost():
    draw = random.Random(1)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in assign([draw.randint(1, 200) for _ in range(4000)], 1024):
        cost[sequence] += length + length**2 / 512
    most = sorted(cost.values())[len(cost) // 50 : -len(cost) // 50]
    assert max(most) < 1.25 * min(most)


def test_packed_documents_give_back_their_ids(odd_documents, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    found = pack_documents(odd_documents.dropDuplicates(["doc_id"]), tokenizer_json, length=128, block_tokens=5000).collect()
    ids = defaultdict(list)
    for row in sorted(found, key=lambda row: (row["doc_id"], row["start"])):
        assert row["start"] == len(ids[row["doc_id"]]) and row["offset"] + row["length"] <= 128
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    for row in odd_documents.collect():
        assert ids[row["doc_id"]] == [*tokenizer.encode(row["text"] or "").ids, 0]
    assert pack_documents(odd_documents.limit(0), tokenizer_json).count() == 0
