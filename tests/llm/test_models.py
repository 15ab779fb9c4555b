"""Mixing, rules and learned models on small made-up texts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.host_rules import host_verdicts, judge_documents, text_measures
from reelhouse.llm import mixing
from reelhouse.llm.lattice import Lattice, score_documents, words_of
from reelhouse.llm.main_text import blocks, describe, fit_labeller, label_pages, main_text
from reelhouse.llm.mixing import drawn_documents, mix_sources, share_out, splitting_tree
from reelhouse.llm.quality import features, fit_ranking, labelled_features, learn_quality, quality_score
from reelhouse.llm.words import WORD


def test_shares_stop_at_three_times_the_size():
    assert share_out([10, 100, 1000], [1, 2, 3]) == [30.0, 300.0, 780.0]
    assert share_out([60, 60, 0], [1, 2, 3]) == [40.0, 80.0, 0.0]
    assert share_out([], []) == []


def test_splitting_tree_deals_every_block():
    left = splitting_tree([100, 7, 0], 2, np.random.default_rng(1))
    assert left[:, 0].sum() == 53 and (left[:, 1] <= left[:, 0]).all() and (left[:, 2] <= [100, 7, 0] - left[:, 0]).all()


def test_mix_takes_each_target(odd_documents, monkeypatch):
    words = F.regexp_count("text", F.lit(WORD))
    mixed = mix_sources(odd_documents, words, levels=2, block_size=50)
    rows = mixed.collect()
    assert len(rows) == odd_documents.count() and rows[0]["component"] == "clash"
    taken, targets = Counter(), {}
    for row in rows:
        own = sum(draw["words"] for draw in row["draws"])
        assert own <= 3 * row["size"] and all(0 <= draw["shard"] < 4 for draw in row["draws"])
        taken[row["source"]] += own
        targets[row["source"]] = row["target"]
    assert all(taken[source] == round(target) for source, target in targets.items())
    again = mix_sources(odd_documents.repartition(7), words, levels=2, block_size=50)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    drawn = drawn_documents(mixed)
    assert drawn.columns == odd_documents.columns
    assert drawn.agg(F.sum(words)).first()[0] == sum(taken.values())
    assert mix_sources(odd_documents.limit(0), words).count() == 0
    monkeypatch.setattr(mixing, "LEAST_BINS", 2)
    coarse = mix_sources(odd_documents, words, levels=2, block_size=50)
    assert sorted(map(repr, coarse.collect())) == sorted(map(repr, mixed.collect()))


def test_mix_cuts_only_documents_that_are_large_for_the_target(spark):
    small = [(i, " a\n\n b\tc  d e f g ", "small" if i % 3 else "other") for i in range(1000)]
    large = [(2000 + i, "\n x  y\n\tz " * 500, "large") for i in range(2)]
    docs = spark.createDataFrame(small + large, "doc_id long, text string, source string")
    mixed = mix_sources(docs, F.regexp_count("text", F.lit(WORD)), whole=0.01).cache()
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    taken, targets = Counter(), {}
    for row in mixed.collect():
        taken[row["source"]] += sum(draw["words"] for draw in row["draws"])
        targets[row["source"]] = row["target"]
    assert all(abs(taken[source] - target) <= 0.005 * target + 1 for source, target in targets.items())
    drawn = drawn_documents(mixed).collect()
    cut = [row for row in drawn if row["text"] != texts[row["doc_id"]]]
    assert {row["source"] for row in cut} == {"large"}
    assert all(texts[row["doc_id"]].startswith(row["text"]) for row in cut)
    assert sum(len(row["text"].split()) for row in drawn) == sum(taken.values())


def test_rule_measures(spark):
    text = "a b c\nx\na b c\n \n\nx\na b"
    docs = spark.createDataFrame([(1, text, "h"), (2, None, None), (3, "a a a a", "h")], "doc_id long, text string, source string")
    found = {row["doc_id"]: row for row in text_measures(docs).collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [found[1][n] for n in names] == [10, 10, 0, 2, 10]
    assert [found[2][n] for n in names] == [0] * 5
    assert [found[3][n] for n in names] == [4, 4, 0, 0, 4]
    assert {row["kept"] for row in judge_documents(docs).collect()} == {False}
    assert judge_documents(docs.limit(0)).count() == 0


def test_hosts_are_shrunk_towards_the_rest(spark):
    rows = [("good", i < 3) for i in range(100)] + [("bad", i < 95) for i in range(100)] + [("fair", i < 10) for i in range(100)]
    rows += [("tiny", True), (None, False)]
    hosts = {r["host"]: r for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed").collect()}
    assert hosts["bad"]["host_failed"] and not hosts["good"]["host_failed"] and not hosts[None]["host_failed"]
    assert 0.03 < hosts["good"]["failure_rate"] < 0.1 and hosts["tiny"]["failure_rate"] < 1


def test_quality_ranks_unseen_texts(spark):
    rng = np.random.default_rng(3)
    prose = ["th" + "aeiou"[i % 5] + str(i) for i in range(400)]
    good = [". ".join(" ".join(rng.choice(prose, 9)).capitalize() for _ in range(6)) for _ in range(120)]
    bad = [" ".join([w.upper() + "!!" for w in rng.choice(prose, 8)] * 6) for _ in range(60)]  # made-up junk
    bad += [" ".join(np.repeat(rng.choice(prose, 5), 9)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240)] + [(None, 1), (3, None)], "doc_id long, quality int")
    ranking = learn_quality(docs, labels.where("doc_id % 4 > 0"))
    scored = dict(docs.select("doc_id", quality_score(F.col("text"), ranking)).collect())
    assert all((scored[i] >= 0.3) == (i < 120) for i in range(0, 240, 4))
    assert 0 <= scored[240] <= 1 and scored[240] == scored[241]
    plain = learn_quality(docs, labels.limit(0))
    assert docs.where(quality_score(F.col("text"), plain) >= 0.3).count() == docs.count()
    assert (fit_ranking(np.ones((3, len(features("")))), np.ones(3, bool)).weights == 0).all()


@pytest.fixture(scope="module")
def model(vocabularies):
    return (vocabularies / "piece_bpe_32k.model").read_bytes()


def test_lattice_sums_all_segmentations(model):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    lattice = Lattice(model, np.arange(pieces.get_piece_size(), dtype=float))
    for word in ("then", "éa", "日x"):
        text, total = "▁" + word, 0.0
        for cuts in (c for n in range(len(text)) for c in combinations(range(1, len(text)), n)):
            at = [0, *cuts, len(text)]
            parts = [text[a:b] for a, b in zip(at, at[1:])]
            odds = [math.exp(lattice.log[p]) if p in lattice.log else 0.0 for p in parts]
            spelled = [math.exp(sum(lattice.byte[b] for b in p.encode())) if len(p) == 1 else 0.0 for p in parts]
            total += math.prod(a + b for a, b in zip(odds, spelled))
        assert lattice.log10(word.encode()) == pytest.approx(math.log10(total))


@pytest.mark.parametrize("frequent", [1e-6, 0.05])
def test_document_scores(odd_documents, model, frequent):
    docs = odd_documents.withColumn("held_out", F.col("doc_id") % 4 == 0)
    found = score_documents(docs, model, frequent=frequent).collect()
    assert len(found) == docs.count()
    rows = docs.collect()
    seen = Counter(w for row in rows if not row["held_out"] for w in [*words_of(row["text"]), None])
    total, kinds = sum(seen.values()), len(seen)
    texts = {row["doc_id"]: [*words_of(row["text"]), None] for row in rows}
    for row in found:
        words = texts[row["doc_id"]]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert score_documents(docs.limit(0), model).count() == 0


PAGE = """<html><head><title>Title</title><style>p{{}}</style></head><body><nav><ul><li><a>Home</a><li><a>{0}</a></ul></nav>
<article><h1>{1} &amp; more</h1><p>{2} <b>bold</b>
text<p>{3}</article><div class="ad">{4}</div><footer>&copy; {0}</footer><script>var a = "</p>";</script></body></html>"""


def test_main_text_of_unseen_pages(spark):
    rng = np.random.default_rng(8)  # made-up pages
    pages = [PAGE.format(*(" ".join(f"w{n}" for n in rng.integers(0, 99, size)) for size in (2, 4, 9, 14, 6))) for _ in range(60)]
    weights = fit_labeller([blocks(page) for page in pages[:40]])
    for page in pages[40:]:
        found = blocks(page)
        wanted = ["<article>" in block.path for block in found]
        assert label_pages([describe(found)], weights)[0].tolist() == wanted
    table = spark.createDataFrame([(i, p, "x") for i, p in enumerate([*pages, None, "", "<p"])], "page_id long, html string, text string")
    texts = {row["page_id"]: row["text"] for row in main_text(table, sample=40).collect()}
    assert texts[50].split("\n")[0].endswith("& more") and len(texts[50].split("\n")) == 3
    assert texts[60] == texts[61] == ""
    assert main_text(table.limit(0)).count() == 0


def test_quality_threshold_counts_every_labelled_document(spark):
    """Made-up texts that all differ in length; a third is marked bad."""
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat(repeat('ab ', int(id % 157)), repeat('c', int(id % 163)), '.') AS text")
    ranking = learn_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 157 > 52) AS quality"))
    bad = docs.where("doc_id % 157 <= 52").count()
    assert abs(docs.where(quality_score(F.col("text"), ranking) < ranking.cutoff).count() - bad) <= 2


def test_quality_features_reach_their_labels_without_the_texts(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality").hint("merge")
    found = labelled_features(docs, labels, "doc_id", "text", "quality")
    assert sorted(row["found"] for row in found.where("good").collect()) == sorted(features(f"word {i}") for i in range(1, 9, 2))
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    join = next(at for at, line in enumerate(plan) if "SortMergeJoin" in line)
    assert "text#" not in plan[join + 1]
