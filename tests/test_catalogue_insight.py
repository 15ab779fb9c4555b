"""Description search, jumps in reported hours and distinct titles over spans of days."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.plans import estimates, jobs, levels, search, titles
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_matches_reference_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(jobs.description_search(spark, path), path, search.DESCRIPTION_SEARCH_SQL) > 10


def test_search_ignores_case_accents_and_punctuation(spark, scratch):
    rows = [("a", "Café noir, the café"), ("b", "CAFÉ"), ("c", "noir 9"), ("d", ""), ("e", None)]  # made up
    search.build_word_index(spark.createDataFrame(rows, "title_key string, description string"), f"{scratch}/w")
    found = search.search_descriptions(spark, f"{scratch}/w", ["(CAFÉ)!", "9 noir", "?", "nothing"]).collect()
    assert {(r["query"], r["position"], r["title_key"]) for r in found} == {
        ("(CAFÉ)!", 1, "b"), ("(CAFÉ)!", 2, "a"), ("9 noir", 1, "c"), ("9 noir", 2, "a")
    }
    assert search.search_descriptions(spark, f"{scratch}/w", []).count() == 0


def cheapest_cut(values, penalty):
    """Every cut of a short series, compared by total, number of runs and earliest starts."""
    cuts = []
    for size in range(len(values)):
        for inner in combinations(range(1, len(values)), size):
            runs = np.split(values, inner)
            cuts.append((round(sum(((run - run.mean()) ** 2).sum() for run in runs) + penalty * len(runs), 8), len(runs), [0, *inner]))
    return min(cuts)[2]


def test_runs_are_the_cheapest_cut():
    rng = np.random.default_rng(5)
    for _ in range(150):
        values = rng.choice([1.0, 4.0, 4.5, 7.0], rng.integers(1, 10))
        assert levels.run_starts(values, 3.0) == cheapest_cut(values, 3.0)
    assert levels.run_starts(np.full(500, 2.0)) == [0]


def test_breaks_of_planted_series(spark, tables):
    days = [(key, day, hours) for key, series in {"flat": [500] * 9, "jump": [900_000, 910_000, 905, 907, 920_000, None, 0, 7]}.items() for day, hours in enumerate(series)]
    table = spark.createDataFrame(days, "title_key string, n int, hours_viewed bigint").withColumn("feed_day", F.date_add(F.lit("2024-01-01").cast("date"), F.col("n")))
    found = levels.hours_level_breaks(table).collect()
    assert sorted((r["title_key"], r["feed_day"].day, r["hours_before"], r["hours_after"]) for r in found) == [
        ("jump", 3, 910_000, 905), ("jump", 5, 907, 920_000), ("jump", 8, 920_000, 7)
    ]
    assert jobs.hours_level_breaks(spark, tables).count() > 0


def test_trailing_titles_stay_near_the_exact_numbers(spark, tables, scratch):
    found = jobs.trailing_distinct_titles(spark, tables, scratch).toPandas()
    days = titles.titled_days(jobs.title_feed(spark, tables)).toPandas()
    numbers = np.array([day.toordinal() for day in days["feed_day"]])
    for row in found.itertuples():
        last = row.feed_day.toordinal()
        exact = days["title_key"][(numbers <= last) & (numbers > last - row.span_days)].nunique()
        assert abs(row.titles_estimate - exact) <= max(3, 0.05 * exact)
    assert len(found) == 4 * days["feed_day"].nunique()


def test_a_new_day_leaves_other_summaries_alone(spark, tables, scratch):
    feed = jobs.title_feed(spark, tables)
    last = feed.agg(F.max("feed_day")).first()[0]
    estimates.store_day_summaries(feed.where(F.col("feed_day") < last), scratch)

    def files():
        return {os.path.join(at, name) for at, _, names in os.walk(scratch) for name in names if name.endswith(".parquet")}

    before = files()
    estimates.store_day_summaries(feed.where(F.col("feed_day") == last), scratch)
    assert before < files()
    assert estimates.trailing_distinct_titles(spark, scratch).count() == 4 * feed.select("feed_day").distinct().count()
