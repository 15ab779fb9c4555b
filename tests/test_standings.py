"""Changes of the monthly top titles against a full ranking of every feed day."""

import os

import pytest

from reelhouse.plans import jobs, standings
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_title_changes_match_reference_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(jobs.top_title_changes(spark, path), path, standings.TOP_TITLE_CHANGES_SQL) > 0


def test_months_cut_into_parts_give_the_same_changes(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = standings.top_title_changes(jobs.title_feed(spark, path), part_size=5)
    assert assert_same(found, path, standings.TOP_TITLE_CHANGES_SQL) > 0


def test_changes_lead_to_the_current_ranks(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    standing = {}
    for day, year, month, title, rank, before in sorted(
        jobs.top_title_changes(spark, path).collect(), key=lambda row: row["feed_day"]
    ):
        assert standing.pop((year, month, title), None) == before
        if rank is not None:
            standing[year, month, title] = rank
    now = jobs.ranked_latest_titles(spark, path).where("rank <= 3").collect()
    assert standing == {(row["year"], row["month"], row["title_key"]): row["rank"] for row in now}


def test_no_lines_give_no_changes(spark):
    feed = jobs.title_feed(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert standings.top_title_changes(feed.where("false")).count() == 0
