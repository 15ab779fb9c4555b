"""Operators against brute-force versions on small hand-built rows, odd rows included."""

import math
import random

import pytest
from pyspark.sql import functions as F
from reelhouse.operators.medians import upper_median
from reelhouse.operators.ranking import dense_rank_within, top_dense_ranks

# Upper-median cases: values (None is null) and the expected fill value.
MEDIAN_CASES = [
    ([1, 2, 3, None], 2),
    ([1, 2, 3, 4, None], 3),
    ([1, 10, None], 10),
    ([1, 1, 2, 2, 9, 9, None], 2),
    ([1.0, 2.0, 3.0, float("nan")], 2),
    ([None, None], None),
]


@pytest.mark.parametrize("values,expected", MEDIAN_CASES)
def test_upper_median_cases(spark, values, expected):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "v double")
    rows = upper_median(df, "v").collect()
    if expected is None:
        assert rows == []
    else:
        assert rows[0]["v"] == expected
        assert rows[0]["present"] == sum(1 for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))


def _brute_upper_median(values):
    present = sorted(v for v in values if v is not None)
    return present[len(present) // 2] if present else None


def test_upper_median_grouped_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = rng.choice([1, 2, 5, 40, 300])
        for _ in range(n):
            v = rng.choice([None, rng.randint(-5, 5), rng.randint(0, 2**62)])
            rows.append((g, v))
    rows += [(7, 2**60 + 1), (7, 2**60 + 3), (7, 2**60 + 2)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {r["g"]: r["v"] for r in upper_median(df, "v", by=["g"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        m = _brute_upper_median([v for gg, v in rows if gg == g])
        if m is not None:
            expected[g] = m
    assert got == expected
    assert got[7] == 2**60 + 2


def _brute_dense_rank(rows, by, order):
    out = []
    for r in rows:
        key = tuple(r[i] for i in by)
        peers = {tuple(x[i] for i in order) for x in rows if tuple(x[i] for i in by) == key}
        mine = tuple(r[i] for i in order)
        out.append(r + (1 + sum(1 for p in peers if p > mine),))
    return sorted(out, key=repr)


def test_dense_rank_within_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 3), rng.randint(0, 4), float(rng.randint(0, 2)), f"t{i}") for i in range(200)]
    rows += [rows[0], rows[0], rows[1]]  # repeated rows keep their rank
    df = spark.createDataFrame(rows, "g int, votes int, rating double, title string")
    got = dense_rank_within(df, ["g"], ["votes", "rating"]).select("g", "votes", "rating", "title", "rank")
    assert sorted([tuple(r) for r in got.collect()], key=repr) == _brute_dense_rank(rows, [0], [1, 2])
    top = top_dense_ranks(df, ["g"], ["votes", "rating"], 2).select("g", "votes", "rating", "title", "rank")
    expected_top = [r for r in _brute_dense_rank(rows, [0], [1, 2]) if r[-1] <= 2]
    assert sorted([tuple(r) for r in top.collect()], key=repr) == expected_top


def test_ranking_plan_has_no_python(spark, tables):
    from reelhouse.plans import jobs, marts

    plan = marts.top_titles(jobs.clean_feed(spark, tables))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FileScan") == 1 and "WindowGroupLimit" in plan


def test_dense_rank_of_one_hot_group_spans_partitions(spark):
    # one group holds most rows and hundreds of distinct keys, so its keys land in
    # several range partitions and ranks must carry across them
    rng = random.Random(11)
    rows = [(1, rng.randint(0, 300), float(rng.randint(0, 3)), f"t{i}") for i in range(3000)]
    rows += [(2, 5, 1.0, "small"), (2, 5, 1.0, "small"), (2, None, 2.0, "null votes")]
    df = spark.createDataFrame(rows, "g int, votes int, rating double, title string")
    got = dense_rank_within(df, ["g"], ["votes", "rating"]).select("g", "votes", "rating", "title", "rank")
    expected = []
    for r in rows:
        peers = {(x[1], x[2]) for x in rows if x[0] == r[0]}

        def key(p):
            return (p[0] is not None, p[0] if p[0] is not None else 0, p[1])

        expected.append(r + (1 + sum(1 for p in peers if key(p) > key((r[1], r[2]))),))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_correlation_is_null_without_variance(spark):
    import datetime

    from reelhouse.plans.reports import vote_rating_correlation

    rows = [(2023, 3, v, 7.0, datetime.date(2023, 3, 1)) for v in (10, 20, 30, 30)]
    df = spark.createDataFrame(rows, "year int, month int, number_of_ratings bigint, rating double, rs date")
    got = vote_rating_correlation(df).first()
    assert got["votes_rating"] is None and got["rating_rank"] is None
    assert abs(got["votes_rank"] + 1.0) < 1e-12
