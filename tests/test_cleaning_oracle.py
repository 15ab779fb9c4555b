import os

import pytest

from reelhouse.plans import cleaning, jobs
from tests.oracle import assert_same

NAMES = [
    "parse_release_dates",
    "coerce_feed_numbers",
    "parse_genre_lists",
    "missing_value_profile",
    "infer_feed_column_types",
    "clean_output_check",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_reports_match_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(cleaning, name.upper() + "_SQL")
    assert assert_same(getattr(jobs, name)(spark, path), path, sql) > 0


# Made-up raw values covering each parsing rule; (text, expected count, expected double).
NUMBER_CASES = [
    ("7696.0", 7696, 7696.0),
    ("7696", 7696, 7696.0),
    (" 12 ", 12, 12.0),
    ("7696.5", 7696, 7696.5),
    ("-1.0", -1, -1.0),
    ("-0.5", 0, -0.5),
    (".5", 0, 0.5),
    ("1e3", 1000, 1000.0),
    ("7696f", None, None),
    ("NaN", None, None),
    ("inf", None, None),
    ("unknown", None, None),
    ("N/A", None, None),
    ("", None, None),
    ("99999999999999999999", None, 1e20),
    ("9007199254740993", 9007199254740993, 9007199254740992.0),
    (None, None, None),
]


def test_number_parsing_rules(spark):
    from reelhouse.functions import parse_count, parse_double

    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    got = df.select(parse_count("t").alias("c"), parse_double("t").alias("d")).collect()
    for (text, want_c, want_d), row in zip(NUMBER_CASES, got):
        assert row["c"] == want_c, text
        assert row["d"] == want_d, text


DATE_CASES = [
    ("2023-3-5", "2023-03-05"),
    ("2023-03-05", "2023-03-05"),
    ("2023-02-30", None),
    ("2023", None),
    ("2023-03-05 00:00:00", None),
    ("05/03/2023", None),
    ("NaN", None),
    ("", None),
    ("2024-02-29", "2024-02-29"),
]


def test_release_date_rules(spark):
    from reelhouse.functions import parse_release_date

    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r[0] for r in df.select(parse_release_date("t").cast("string")).collect()]
    assert got == [d for _, d in DATE_CASES]
