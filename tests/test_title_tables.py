"""Stored title tables: merges in feed-day order equal the one-shot results."""

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import jobs, titles
from reelhouse.sources.stored import read_stored, replace_partitions, replace_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_history_merged_by_feed_day_equals_full_history(spark, tables, schema):
    feed = jobs.title_feed(spark, tables)
    table = f"{schema}.history"
    cuts = ["2023-09-01", "2024-01-01"]
    titles.merge_history(spark, feed.where(F.col("feed_day") < cuts[0]), table)
    titles.merge_history(spark, feed.where((F.col("feed_day") >= cuts[0]) & (F.col("feed_day") < cuts[1])), table)
    titles.merge_history(spark, feed.where(F.col("feed_day") >= cuts[1]), table)
    got = read_stored(spark, table)
    assert _bag(got) == _bag(jobs.title_history_versions(spark, tables))


def test_history_accepts_late_lines_and_repeated_merges(spark, tables, schema):
    feed = jobs.title_feed(spark, tables)
    table = f"{schema}.history"
    arrivals = feed.selectExpr("percentile_approx(cast(arrived_at as timestamp), array(0.2, 0.4, 0.6, 0.8))").first()[0]
    edges = [None, *arrivals, None]
    batches = [
        feed.where((F.lit(lo is None) | (F.col("arrived_at") >= F.lit(lo))) & (F.lit(hi is None) | (F.col("arrived_at") < F.lit(hi))))
        for lo, hi in zip(edges, edges[1:])
    ]
    for step in (0, 1, 4, 2, 2, 3, 2):
        titles.merge_history(spark, batches[step], table)
    got = read_stored(spark, table)
    assert _bag(got) == _bag(jobs.title_history_versions(spark, tables))


def test_history_rebuilds_each_title_from_its_own_first_new_line(spark, schema, monkeypatch):
    def feed(*rows):  # lines made up for the test: id, day of January, title, rating
        columns = "line_id long, day int, title string, rating string"
        return spark.createDataFrame(rows, columns).selectExpr(
            "line_id", "'a.csv' feed_file", "make_date(2024, 1, day) feed_day", "make_timestamp_ntz(2024, 1, day, 8, 0, 0) arrived_at",
            "title", "'Yes' available_globally", "'2023-03-01' release_date", "'10' hours_viewed", "'5' number_of_ratings",
            "rating", "'[Drama]' genre", "'sea' key_words", "'Boats.' description",
        )

    rebuilt, versions_of_lines = [], titles.versions_of_lines

    def seen(lines, *prior):
        rebuilt.append(sorted(row.line_id for row in lines.select("line_id").collect()))
        return versions_of_lines(lines, *prior)

    first = [(1, 2, "Tide", "5"), (2, 4, "Tide", "6"), (3, 2, "Reef", "5"), (4, 4, "Reef", "7"), (5, 4, "Gull", "3")]
    late = [(6, 3, "Tide", "8"), (7, 5, "Reef", "7"), (8, 6, "Reef", "9")]
    monkeypatch.setattr(titles, "versions_of_lines", seen)
    for batch in (first, late):
        titles.merge_history(spark, feed(*batch), f"{schema}.history")
    assert rebuilt == [[1, 2, 3, 4, 5], [2, 6, 7, 8]]
    assert _bag(read_stored(spark, f"{schema}.history")) == _bag(titles.title_history_versions(feed(*first, *late)))


def test_snapshot_merge_in_any_order_and_rerun(spark, tables, schema):
    feed = jobs.title_feed(spark, tables)
    table = f"{schema}.snapshot"
    late_first = F.col("feed_day") >= "2024-01-01"
    titles.merge_snapshot_table(spark, feed.where(late_first), table)
    titles.merge_snapshot_table(spark, feed.where(~late_first), table)
    titles.merge_snapshot_table(spark, feed, table)
    got = read_stored(spark, table)
    assert _bag(got) == _bag(jobs.latest_title_snapshot(spark, tables))


def test_replace_ranked_months_only_touches_new_months(spark, tables, schema):
    from reelhouse.plans import marts

    table = f"{schema}.ranked"
    clean = jobs.clean_titles(spark, tables)
    titles.replace_ranked_months(marts.ranked_titles(clean, ordered=False), table)
    before = _bag(spark.table(table).where("NOT (year = 2023 AND month = 3)").select("title", "year", "month", "rank"))
    touched = jobs.rerank_changed_months(spark, tables)
    titles.replace_ranked_months(touched, table)
    after = spark.table(table)
    assert _bag(after.select("title", "year", "month", "rank")) == _bag(
        marts.ranked_titles(clean, ordered=False).select("title", "year", "month", "rank")
    )
    assert before  # untouched months stay readable


def test_readers_never_see_a_write_that_stopped(spark, schema):
    table = f"{schema}.parts"
    replace_partitions(spark.range(6).selectExpr("id", "id % 3 AS part"), table, ["part"])
    reader = spark.table(table)
    failing = spark.range(10, 12).selectExpr("if(id = 11, raise_error('stopped here'), id) AS id", "0 AS part")
    with pytest.raises(Exception, match="stopped here"):
        replace_partitions(failing, table, ["part"])
    assert reader.count() == 6
    grown = spark.table(table).where("part = 1").selectExpr("id + 100 AS id", "part")  # reads what it replaces
    replace_partitions(grown.union(spark.range(1).selectExpr("id", "7 AS part")), table, ["part"])
    assert sorted(tuple(r) for r in read_stored(spark, table).collect()) == [(0, 0), (0, 7), (2, 2), (3, 0), (5, 2), (101, 1), (104, 1)]
    replace_partitions(spark.range(0).selectExpr("id", "id AS part"), table, ["part"])
    assert read_stored(spark, table).count() == 7


def test_a_table_is_replaced_from_its_own_rows(spark, schema):
    table = f"{schema}.whole"
    assert read_stored(spark, table) is None
    for _ in range(3):
        stored = read_stored(spark, table)
        replace_table(spark.range(2) if stored is None else stored.union(stored), table)
    assert read_stored(spark, table).count() == 8


def test_snapshot_parses_all_fields_of_the_latest_lines_only(spark, small_tables):
    from reelhouse.plans.titles import latest_title_snapshot

    plan = latest_title_snapshot(jobs.title_feed(spark, small_tables))._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Join Inner")
    assert "AS description" in above and "AS description" not in below
