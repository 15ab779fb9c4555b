import pytest

from reelhouse.plans import feed_ops, jobs
from tests.oracle import assert_same

NAMES = [
    "dedupe_feed_lines",
    "feed_day_summary",
    "late_lines_by_feed_day",
    "feed_file_reconciliation",
    "manifest_sender_summary",
]


@pytest.mark.parametrize("name", NAMES)
def test_feed_ops_match_reference_sql(spark, tables, name):
    sql = getattr(feed_ops, name.upper() + "_SQL")
    assert assert_same(getattr(jobs, name)(spark, tables), tables, sql) > 0


@pytest.mark.parametrize("name", NAMES)
def test_feed_ops_on_odd_rows(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sql = getattr(feed_ops, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)
