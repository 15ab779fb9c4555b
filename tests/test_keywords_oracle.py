import os
from collections import defaultdict

import pytest

from reelhouse.operators.pairs import pairs_within_groups
from reelhouse.plans import jobs, keywords
from tests.oracle import assert_same, duck

NAMES = ["keyword_frequency", "genre_pair_cooccurrence", "similar_titles_by_keywords", "keyword_title_clusters"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_jobs_match_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(keywords, name.upper() + "_SQL")
    assert assert_same(getattr(jobs, name)(spark, path), path, sql) > 0


def test_approx_similar_titles_recall_and_precision(spark, tables):
    _, exact = duck(tables, keywords.SIMILAR_TITLES_BY_KEYWORDS_SQL)
    truth = {(a, b): j for a, b, _, j in exact}
    got = {(r["title_a"], r["title_b"]): r["jaccard"] for r in jobs.approx_similar_titles(spark, tables).collect()}
    assert len(got) == len(set(got))
    found = sum(1 for p in truth if p in got)
    assert found >= 0.9 * len(truth)
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert j >= 0.3
        if pair in truth:
            assert abs(truth[pair] - j) < 1e-9


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_keyword_title_clusters_match_brute_force(spark, tables):
    _, nodes = duck(tables, f"SELECT title_key FROM ({keywords.LATEST_TITLE_SNAPSHOT_SQL})")
    _, exact = duck(tables, keywords.SIMILAR_TITLES_BY_KEYWORDS_SQL)
    expected = _brute_components([n for (n,) in nodes], [(a, b) for a, b, _, _ in exact])
    got = {r["title_key"]: (r["cluster_key"], r["cluster_size"]) for r in jobs.keyword_title_clusters(spark, tables).collect()}
    assert got == expected


def test_connected_components_long_chain(spark):
    from reelhouse.operators.components import connected_components

    n = 300
    names = [f"n{i:04d}" for i in range(n)]
    nodes = spark.createDataFrame([(x,) for x in names] + [("lonely",)], "node string")
    edges = spark.createDataFrame([(names[i + 1], names[i]) for i in range(n - 1)], "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got["lonely"] == "lonely"
    assert set(got[x] for x in names) == {"n0000"}


def test_titles_that_share_one_common_keyword_seldom_meet(spark, monkeypatch):
    met = []

    def counted(*args, **kwargs):
        pairs = pairs_within_groups(*args, **kwargs)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(keywords, "pairs_within_groups", counted)
    snapshot = spark.range(400).selectExpr("concat('t', id) AS title_key", "concat('common,a', id, ',b', id, ',c', id, ',d', id) AS keywords")
    assert keywords.approx_similar_titles(snapshot).count() == 0
    assert sum(met) < 400
