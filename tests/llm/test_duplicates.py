"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import simhash
from reelhouse.llm.substrings import kept_digests, repeated_passages, runs, without_repeats
from reelhouse.llm.vectors import near_duplicate_vectors


def components(nodes: list, near) -> dict:
    """Smallest node reachable from each, comparing all pairs."""
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and near(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprint_takes_the_majority_of_shingle_bits():
    words = "The cat SAT on é The cat sat".split()
    shingles = [" ".join(words[i : i + 3]) for i in range(6)]
    lowered = ["".join(c.lower() if c.isascii() else c for c in s) for s in shingles]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in lowered]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 6)
    assert simhash.fingerprint(" ".join(words)) == wanted
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_near_halves_share_an_anchor():
    rng = np.random.default_rng(2)
    halves = rng.integers(0, 1 << 32, 200, dtype=np.int64)
    rows, found = simhash.anchors(halves)
    own = [set(found[rows == i].tolist()) for i in range(len(halves))]
    assert max(map(len, own)) <= 17
    for bit in range(32):
        rows, found = simhash.anchors(halves ^ (1 << bit))
        assert all(own[i] & set(found[rows == i].tolist()) for i in range(len(halves)))


def test_components_of_near_fingerprints(spark):
    draw = random.Random(4)
    bits = [draw.getrandbits(64) for _ in range(30)]
    for _ in range(150):
        near = draw.choice(bits)
        for _ in range(draw.randint(1, 4)):
            near ^= 1 << draw.randrange(64)
        bits.append(near)
    bits = [*dict.fromkeys(bits)]
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    nodes = spark.createDataFrame([(b, i) for i, b in enumerate(signed)], "fingerprint long, node long")
    links = simhash.near_links(nodes).collect()
    assert all((bits[u] ^ bits[v]).bit_count() <= 3 for u, v in links)
    linked = {frozenset(link) for link in links}
    wanted = components([*range(len(bits))], lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    assert components([*range(len(bits))], lambda a, b: frozenset((a, b)) in linked) == wanted


def test_near_duplicates_of_odd_documents(odd_documents):
    found = {row["doc_id"]: row for row in simhash.near_duplicate_components(odd_documents).collect()}
    assert [found[i]["component"] for i in (0, 1, 2)] == [0, 0, 0]  # null, empty and blank texts are copies
    assert found[4]["component"] == 3 and found[9]["component"] == 8
    assert simhash.near_duplicate_components(odd_documents).count() == odd_documents.count()
    assert simhash.near_duplicate_components(odd_documents.limit(0)).count() == 0


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    draw = random.Random(5)
    a, b, c, d = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a.upper(), "x"), (None, a, "x")]  # copies, with and without an id
    rows += [(None, b, "x")] * 3  # copies without any id
    rows += [(7, c, "x"), (9, c, "x"), (9, d, "x")]  # two texts share an id, one is a copy
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = simhash.without_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted((row["text"], row["doc_id"]) for row in found.collect()) == sorted([(a, 1), (b, None), (c, 7), (d, 9)])
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 4
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("window", [3, 12])
def test_repeated_passages_equal_brute_force(spark, window):
    draw = random.Random(window)
    texts = [[draw.choice("abcdefgh") for _ in range(draw.randint(0, 80))] for _ in range(40)]
    for i in range(8, 40):
        source = draw.choice(texts[: i - 1])
        texts[i][5:5] = source[: draw.randint(0, len(source))]
    texts += [texts[3], ["a"] * 90, ["a"] * 70]
    docs = spark.createDataFrame([(i, " \n".join(t), i) for i, t in enumerate(texts)], "doc_id long, text string, repeated long")
    docs = docs.union(spark.createDataFrame([(None, " ".join(texts[20]), 1), (99, None, 1)], docs.schema))
    found = repeated_passages(docs, window=window, shard_words=500, block_runs=7)
    spans = {row["doc_id"]: row["repeated"] for row in found.collect()}
    first: dict[tuple, int] = {}
    for i, words in enumerate(texts):
        removed = set()
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at : at + window]), i) < i:
                removed |= {*range(at, at + window)}
        assert {w for span in spans[i] for w in range(span["start"], span["end"])} == removed
        texts_left = [w for at, w in enumerate(words) if at not in removed]
        if i == 20:
            cut = without_repeats(found.where("doc_id = 20")).first()["text"]
            assert cut.split() == texts_left
            digest = kept_digests(found.where("doc_id = 20")).first()
            assert (digest["n_words"], digest["n_removed"]) == (len(words), len(removed))
    assert spans[None] == [] and spans[99] == []


def test_runs_cover_every_window_once():
    words = [b"a", b"b"] * 30 + [b"%d" % (i % 17) for i in range(200)]
    starts, sizes, _ = runs(words, 50)
    assert starts[0] == 0 and sizes.sum() == len(words) - 49 and (np.diff(starts) == sizes[:-1]).all()


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(12, 8))
    vectors = (base[rng.integers(0, 12, 300)] + rng.normal(scale=0.13, size=(300, 8))).astype(np.float32)
    vectors[250:] = vectors[:50]
    rows = [(i, v.tolist(), int(i % 2) if i % 50 else None) for i, v in enumerate(vectors)]
    rows += [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, [None] * 8, 1), (304, [], 1), (305, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = near_duplicate_vectors(table, cell_size=20, block_size=16).toPandas().set_index("vec_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.98
    labels = [row[2] for row in rows]
    near &= np.array([[a is not None and a == b for b in labels[:300]] for a in labels[:300]])
    np.fill_diagonal(near, False)
    wanted = components([*range(300)], lambda a, b: near[a, b])
    assert [found.loc[i, "n_links"] for i in range(300)] == near.sum(axis=1).tolist()
    assert {i: found.loc[i, "component"] for i in range(300)} == wanted
    assert all(found.loc[i, "n_links"] == 0 and found.loc[i, "kept"] for i in range(300, 306))
    assert near_duplicate_vectors(table.where(F.lit(False))).count() == 0
