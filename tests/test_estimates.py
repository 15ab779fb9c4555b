import math
import os

import pytest

from reelhouse.plans import estimates, jobs
from tests.oracle import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


def _path(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("name", ["median_hours_by_month", "impute_missing_hours"])
@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_medians_match_reference_sql(spark, name, folder):
    path = _path(folder)
    sql = getattr(estimates, name.upper() + "_SQL")
    assert assert_same(getattr(jobs, name)(spark, path), path, sql) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_title_estimates_within_bound(spark, folder):
    path = _path(folder)
    _, exact = duck(path, estimates.EXACT_DISTINCT_TITLES_BY_MONTH_SQL)
    truth = {(y, m): (r, t) for y, m, r, t in exact}
    got = {(r["year"], r["month"]): (r["records"], r["titles_estimate"]) for r in jobs.approx_distinct_titles_by_month(spark, path).collect()}
    assert set(got) == set(truth)
    for k, (records, est) in got.items():
        assert records == truth[k][0]
        assert abs(est - truth[k][1]) <= max(0.05 * truth[k][1], 3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hours_quantiles_within_rank_bound(spark, folder):
    path = _path(folder)
    _, exact = duck(path, estimates.EXACT_HOURS_BY_MONTH_SQL)
    truth = {(y, m): h for y, m, h in exact}
    rows = jobs.approx_hours_quantiles_by_month(spark, path).collect()
    assert {(r["year"], r["month"]) for r in rows} == set(truth)
    for r in rows:
        hours = truth[(r["year"], r["month"])]
        n = len(hours)
        assert r["present"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, h in enumerate(hours) if h == v]
            assert ranks, (name, v)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_within_bound(spark, folder):
    path = _path(folder)
    _, exact = duck(path, estimates.EXACT_TITLE_LINES_SQL)
    counts = dict(exact)
    n = sum(counts.values())
    got = {r["title_key"]: r["lines_estimate"] for r in jobs.approx_heavy_hitter_titles(spark, path).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.005 * n
