import os

import pytest

from reelhouse.plans import jobs, reports
from tests.oracle import assert_same

NAMES = [
    "record_count",
    "genre_popularity",
    "most_watched_per_month",
    "monthly_leaderboard",
    "most_rated_titles",
    "release_trend_by_year",
    "release_trend_by_month",
    "genre_availability",
    "vote_rating_correlation",
    "top_title_counts",
    "monthly_podium",
    "top_titles_by_genre",
    "top_titles_per_year",
    "availability_share_by_month",
    "rating_histogram",
    "genre_month_trend",
    "genre_token_dictionary",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, tables, name):
    sql = getattr(reports, name.upper() + "_SQL")
    assert assert_same(getattr(jobs, name)(spark, tables), tables, sql) > 0


@pytest.mark.parametrize("name", NAMES)
def test_report_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)
