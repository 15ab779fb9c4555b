"""Physical plans: pruning, pushdown, top-n limits and where Python runs."""

from reelhouse.plans import jobs, marts, titles


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage_with_pushed_null_checks(spark, tables):
    plan = _plan(jobs.clean_titles(spark, tables))
    assert "Exchange" not in plan
    assert "IsNotNull(release_date)" in plan and "IsNotNull(number_of_ratings)" in plan
    assert "Python" not in plan


def _scanned_columns(df) -> list[list[str]]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        output = leaf.output()
        found.append([output.apply(j).name() for j in range(output.size())])
    return found


def test_marts_never_read_long_text_columns(spark, tables):
    clean = jobs.clean_feed(spark, tables)
    for mart in marts.build_marts(clean).values():
        scans = _scanned_columns(mart)
        assert any("title" in cols for cols in scans)
        for cols in scans:
            assert "description" not in cols and "key_words" not in cols


def test_top_titles_limits_ranks_before_the_shuffle(spark, tables):
    plan = marts.top_titles(jobs.clean_feed(spark, tables))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_title_keys_are_computed_after_aggregation(spark, tables):
    plan = titles.latest_title_snapshot(jobs.title_feed(spark, tables))._jdf.queryExecution().sparkPlan().toString()
    lines = plan.split("\n")
    python_at = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    assert python_at
    below = "\n".join(lines[python_at[0]:])
    assert "Aggregate" in below.split("FileScan")[0]


def test_reports_aggregate_partially_before_shuffling(spark, tables):
    plan = jobs.genre_month_trend(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan
