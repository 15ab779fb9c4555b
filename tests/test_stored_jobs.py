"""Jobs that keep their result as a table: what is stored, and what a rerun does to it."""

from pyspark.sql import functions as F

from reelhouse.plans import jobs, marts, titles
from reelhouse.sources.stored import read_stored
from tests.oracle import assert_same


def test_marts_are_stored_and_replaced_on_a_rerun(spark, small_tables, scratch):
    for _ in range(2):
        ranked = jobs.ranked_titles(spark, small_tables, warehouse=scratch)
        jobs.top_titles(spark, small_tables, warehouse=scratch)
        jobs.title_genres(spark, small_tables, warehouse=scratch)
    for name, sql in (
        ("ranked_titles", marts.RANKED_TITLES_SQL),
        ("top_titles", marts.TOP_TITLES_SQL),
        ("title_genres", marts.TITLE_GENRES_SQL),
    ):
        assert assert_same(spark.read.parquet(f"{scratch}/{name}"), small_tables, sql) > 0
    order = [(-r["year"], -r["month"], r["rank"]) for r in ranked.collect()]
    assert order == sorted(order)


def test_merging_the_same_lines_again_changes_nothing(spark, small_tables, schema):
    for job, sql in (
        (jobs.latest_title_snapshot, titles.LATEST_TITLE_SNAPSHOT_SQL),
        (jobs.title_history_versions, titles.TITLE_HISTORY_VERSIONS_SQL),
    ):
        table = f"{schema}.{job.__name__}"
        for _ in range(2):
            job(spark, small_tables, stored=table)
            assert assert_same(read_stored(spark, table), small_tables, sql) > 0


def test_only_touched_months_are_replaced(spark, tables, schema):
    table = f"{schema}.ranked"
    stale = marts.ranked_titles(jobs.clean_feed(spark, tables), ordered=False).withColumn("rank", F.lit(-1))
    titles.replace_ranked_months(stale, table)
    touched = jobs.rerank_changed_months(spark, tables, stored=table)
    months = {(r[0], r[1]) for r in touched.select("year", "month").distinct().collect()}
    ranks = {(r[0], r[1]): r[2] for r in spark.table(table).groupBy("year", "month").agg(F.min("rank")).collect()}
    assert months and all(rank == (1 if month in months else -1) for month, rank in ranks.items())
    assert len(ranks) > len(months)


def test_quantiles_of_large_hours_are_values_of_the_month(spark):
    from reelhouse.plans.estimates import approx_hours_quantiles_by_month

    rows = [(2024, 1, 2**60 + 1), (2024, 1, 2**60 + 3), (2024, 1, None)]
    found = approx_hours_quantiles_by_month(spark.createDataFrame(rows, "year int, month int, hours_viewed long"))
    assert [tuple(r) for r in found.collect()] == [(2024, 1, 2, 2**60 + 1, 2**60 + 3, 2**60 + 3)]


def test_similar_keyword_sets_match_brute_force_at_other_thresholds(spark):
    from reelhouse.plans.keywords import similar_titles_by_keywords

    sets = {f"t{i:02d}": {"abcdef"[j] for j in range(6) if i * 7 % 64 >> j & 1} for i in range(40)}  # made-up keywords
    sets["copy"] = sets["t05"]
    snapshot = spark.createDataFrame([(k, ",".join(sorted(v))) for k, v in sets.items()], "title_key string, keywords string")
    for threshold in (0.25, 0.5, 0.75):
        expected = {
            (a, b, len(x & y)) for a, x in sets.items() for b, y in sets.items()
            if a < b and x and y and len(x & y) >= threshold * len(x | y)
        }
        found = [tuple(r)[:3] for r in similar_titles_by_keywords(snapshot, threshold, block_size=8).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
