"""Infilling, importance resampling and decontamination against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.contamination import Items, find_test_items, without_test_items
from reelhouse.llm.infilling import fill_in_middle, restored_text
from reelhouse.llm.resampling import bucket_gains, draw_by_weight, importance_weights, run_crcs
from reelhouse.llm.words import terms

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def lowered_words(text):
    return ITEM_WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_documents, tmp_path_factory):
    """Tables with the odd documents, some of them holding test items, and made-up test items."""
    path = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(8)
    items = [[draw.choice("abcdefghij") + "é9"[draw.randrange(2)] for _ in range(n)] for n in (14, 25, 10, 3, 1, 40)]
    items.append(items[1][3:20])
    texts = [" ".join(words) for words in items] + ["", None, " - "]
    spark.createDataFrame([*enumerate(texts)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    planted = []
    for i in range(60):
        words = [draw.choice(draw.choice(items)) for _ in range(draw.randint(0, 60))]
        source = draw.choice(items)
        first = draw.randint(0, len(source) - 1)
        words[5:5] = source[first : first + draw.randint(1, 30)]
        planted.append((100 + i, ", ".join(words).title(), "en", "s", 0, "clash"))
    planted += [(200, "x <P> y", "en", "s", 0, ""), (201, "  lead and trail \n", "en", "s", 0, "")]
    docs = odd_documents.dropDuplicates(["doc_id"]).union(spark.createDataFrame(planted, odd_documents.schema))
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(spark, folder, name):
    return [tuple(row) for row in spark.read.parquet(f"{folder}/{name}.parquet").select(*("doc_id text" if name == "documents" else "item_id text").split()).collect()]


def test_infilled_documents_equal_plain_python(spark, folder):
    found = {row["doc_id"]: row for row in queries.infilled_documents(spark, folder).collect()}
    forms = Counter()
    for doc_id, text in rows_of(spark, folder, "documents"):
        text, digest = text or "", sha(f"42:{doc_id}")
        h = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
        units = UNIT.findall(text)
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        form = "spm" if h[3] % 100 < 80 else "psm"
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
            form = "plain"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert tuple(found.pop(doc_id)) == (doc_id, len(units), form, *sizes, sha(output), sha(text))
        forms[form] += 1
    assert not found and len(forms) == 3


def test_infilling_keeps_columns_and_repeated_rows(odd_documents):
    docs = odd_documents.withColumnRenamed("component", "output")
    made = fill_in_middle(docs, moved_percent=100, batch_bytes=1000)
    assert made.columns == ["doc_id", "text", "lang", "source", "n_chars", "units", "form", "prefix_chars", "middle_chars", "output"]
    same = restored_text(F.col("output"), F.col("form")) == F.coalesce("text", F.lit(""))
    assert made.where(same).count() == docs.count() and made.where("form != 'plain'").count() > 40
    assert fill_in_middle(docs.limit(0)).count() == 0
    no_id = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert fill_in_middle(no_id).select("form", "units").count() == docs.count()


@pytest.mark.parametrize("longest", [1, 3])
def test_run_crcs_equal_zlib(longest):
    texts = ["", "one", "Ab, cd-ef é 9", None, "x " * 40 + "longword" * 50, "z"]
    owner, crcs = run_crcs([*map(terms, texts)], longest)
    wanted = Counter()
    for i, text in enumerate(texts):
        words = lowered_words(text)
        for size in range(1, longest + 1):
            wanted += Counter((i, crc32(" ".join(words[at : at + size]).encode())) for at in range(len(words) - size + 1))
    assert Counter(zip(owner.tolist(), crcs.tolist())) == wanted


def test_benchmark_like_documents_equal_plain_python(spark, folder):
    documents, items = rows_of(spark, folder, "documents"), rows_of(spark, folder, "benchmark")
    counts = [Counter(crc32(w.encode()) % 10_000 for _, text in rows for w in lowered_words(text)) for rows in (documents, items)]
    totals = [sum(count.values()) for count in counts]

    def gain(bucket):
        s, t = (count[bucket] for count in counts)
        return math.floor(1000 * math.log((t + 1) * (totals[0] + 10_000) / ((s + 1) * (totals[1] + 10_000))))

    wanted = {}
    for doc_id, text in documents:
        words = lowered_words(text)
        weight = sum(gain(crc32(w.encode()) % 10_000) for w in words) // len(words) if words else 0
        h = int(sha(f"2024:{doc_id}")[:8], 16)
        wanted[doc_id] = (len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    fit = sorted((-score, doc_id) for doc_id, (n, _, score) in wanted.items() if n >= 20)
    ranks = {doc_id: place for place, (_, doc_id) in enumerate(fit[: len(fit) // 10], 1)}
    found = {tuple(row) for row in queries.benchmark_like_documents(spark, folder).collect()}
    assert found == {(doc_id, *values, ranks.get(doc_id)) for doc_id, values in wanted.items()}
    assert len(ranks) > 3


def test_draws_of_few_empty_and_repeated_rows(spark, odd_documents):
    target = odd_documents.select("text").where("length(text) > 20")
    weighted = importance_weights(odd_documents.withColumn("weight", F.lit("clash")), target)
    ranks = [row["rank"] for row in draw_by_weight(weighted, percent=50).collect()]
    drawn = sorted(rank for rank in ranks if rank)
    assert len(ranks) == odd_documents.count() and drawn == [*range(1, len(drawn) + 1)]
    assert draw_by_weight(importance_weights(odd_documents.limit(0), target)).count() == 0
    assert draw_by_weight(weighted, percent=0).where("rank is not null").count() == 0
    assert (bucket_gains(np.zeros(4, int), np.zeros(4, int)) == 0).all()


def hits(words, items, window):
    """Covered words and names of the items that occur, by comparing everything."""
    covered, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for first in range(len(item) - size + 1) if item else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == item[first : first + size]:
                    covered |= {*range(at, at + size)}
                    names.add(str(name))
    return covered, names


def test_benchmark_contamination_equals_brute_force(spark, folder):
    items = [(name, lowered_words(text)) for name, text in rows_of(spark, folder, "benchmark")]
    found = {tuple(row) for row in queries.benchmark_contamination(spark, folder).collect()}
    wanted = set()
    for doc_id, text in rows_of(spark, folder, "documents"):
        words = lowered_words(text)
        covered, names = hits(words, items, 10)
        wanted.add((doc_id, len(words), len(covered), len(names), sha(",".join(sorted(names))), bool(covered)))
    assert found == wanted
    assert 5 < sum(row[-1] for row in found)


def test_longest_matches_and_their_places():
    items = Items(["a", None, "c"], ["one two three four five six", "three four five six seven", "nine"], window=3)
    text = "zero ONE two three four, five six seven eight nine three four nine".lower()
    spans, names = items.search([terms(text), [], terms("three four")])
    assert spans == [[(1, 7), (3, 8), (9, 10), (12, 13)], [], []]
    assert names == [["a", "", "c"], [], []]
    assert Items([], [], 10).search([[b"a"]]) == ([[]], [[]])


def test_blocks_of_items_and_removal(spark, folder):
    documents, tests = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    documents = documents.withColumn("matches", F.lit(1))
    whole = find_test_items(documents, tests).select("doc_id", "items")
    parts = find_test_items(documents, tests, block_chars=100).select("doc_id", "items")
    bags = [{row[0]: sorted(row[1]) for row in found.collect()} for found in (whole, parts)]
    assert bags[0] == bags[1]
    clean = without_test_items(documents, tests)
    assert clean.columns == documents.columns
    assert {row["doc_id"] for row in clean.collect()} == {doc_id for doc_id, names in bags[0].items() if not names}
    assert find_test_items(documents, tests.limit(0)).where("size(items) > 0").count() == 0
    assert find_test_items(documents.limit(0), tests).count() == 0
