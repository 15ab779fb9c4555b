import os

import pytest

from reelhouse.plans import jobs, titles
from tests.oracle import assert_same

NAMES = [
    "latest_title_snapshot",
    "title_first_last_seen",
    "title_variants",
    "daily_title_deltas",
    "hours_regressions",
    "title_history_versions",
    "series_season_rollup",
    "ranked_latest_titles",
    "rerank_changed_months",
    "daily_trending_titles",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_jobs_match_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(titles, name.upper() + "_SQL")
    assert assert_same(getattr(jobs, name)(spark, path), path, sql) > 0
