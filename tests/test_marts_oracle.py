import os

import pytest

from reelhouse.plans import cleaning, jobs, marts
from tests.oracle import assert_same

CASES = [
    ("clean_titles", jobs.clean_titles, cleaning.CLEAN_TITLES_SQL),
    ("cleaning_audit", jobs.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    ("feed_line_quarantine", jobs.feed_line_quarantine, cleaning.FEED_LINE_QUARANTINE_SQL),
    ("ranked_titles", jobs.ranked_titles, marts.RANKED_TITLES_SQL),
    ("top_titles", jobs.top_titles, marts.TOP_TITLES_SQL),
    ("title_genres", jobs.title_genres, marts.TITLE_GENRES_SQL),
    ("trimmed_title_genres", jobs.trimmed_title_genres, marts.TRIMMED_TITLE_GENRES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    assert assert_same(job(spark, tables), tables, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, name, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)
