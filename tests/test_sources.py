"""Sources and sinks: CSV round trips, header checks, lake modes and SQL views."""

import os

import pytest
from pyspark.sql import functions as F
from reelhouse.plans import jobs
from reelhouse.plans.sql import query
from reelhouse.sources.csv_files import read_csv_typed, write_csv
from reelhouse.sources.typed_csv import read_csv_narrowed

# Made-up feed lines covering quoting, embedded newlines and odd values.
EDGE_FEED = '''Title,Available Globally?,Release Date,Hours Viewed,Number of Ratings,Rating,Genre,Key Words,Description
Alder,Yes,2023-03-01,900,500.0,8.0,"['Drama', 'Crime']","a,b",plain
Birch,No,2023-03-09,800,500.0,8.0,['Crime'],,"says ""hi"", then
breaks the line"
Cedar,No,2023-03-15,unknown,500.0,7.0,[],,bad hours
Dogwood,Yes,2023-3-20,700,400.0,9.9,,,no genre and unpadded month
Elm,No,2023-03-31,600,300.0,5.0,"[""Comedy, Drama""]",,double-quoted list
Fir,Yes,2023-10-02,5000000000,10.0,6.5,"['Drama', 'Drama']",,repeated genre
Gum,No,2022-03-05,100,1.0,1.0,N/A,,missing-value token
Hazel,Yes,2023-02-30,100,10.0,5.0,['Drama'],,impossible date
Ivy,Yes,,100,10.0,5.0,['Drama'],,no date
Juniper,No,2023-03-02,100,,5.0,['Drama'],,no votes
Kapok,No,2023-03-03,100,999.0,NaN,['Drama'],,NaN rating
Larch,No,2023-03-04,100,999.0,7f,['Drama'],,Java float suffix
'''


@pytest.fixture()
def edge_feed(scratch):
    path = os.path.join(scratch, "landing", "2023-03-31")
    os.makedirs(path)
    with open(os.path.join(path, "titles-1.csv"), "w") as f:
        f.write(EDGE_FEED)
    return os.path.join(scratch, "landing")


def test_ranked_csv_round_trip(spark, small_tables, scratch):
    ranked = jobs.ranked_titles(spark, small_tables)
    path = os.path.join(scratch, "ranked")
    write_csv(ranked, path)
    back = read_csv_typed(spark, path, ranked.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ranked.collect()), key=repr)


def test_typed_csv_narrows_whole_floats(spark, scratch):
    path = os.path.join(scratch, "typed.csv")
    with open(path, "w") as f:
        f.write("a,b,c,d\n1.0,1.5,x,NA\n2,2,y,\n,NaN,z,\n")
    df = read_csv_narrowed(spark, path)
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "string", "d": "string"}
    assert [tuple(r) for r in df.collect()] == [(1, 1.5, "x", None), (2, 2.0, "y", None), (None, None, "z", None)]


def test_query_over_named_view(spark, small_tables):
    clean = jobs.clean_titles(spark, small_tables)
    out = query(clean, "lake_rows", "SELECT year, count(*) AS n FROM lake_rows GROUP BY year")
    assert out.agg(F.sum("n")).first()[0] == clean.count()


def test_command_line_ingest_and_publish(spark, edge_feed, scratch, capsys):
    import json

    from reelhouse import cli

    lake, target = os.path.join(scratch, "lake"), os.path.join(scratch, "wh")
    assert cli.main(["ingest", "--feed", edge_feed, "--lake", lake]) == 0
    assert json.loads(capsys.readouterr().out.strip()) == {"rows_in": 12, "rows_kept": 7, "rows_dropped": 5}
    assert cli.main(["publish", "--lake", lake, "--target", target]) == 0
    assert json.loads(capsys.readouterr().out.strip()) == {"ranked_titles": 7, "top_titles": 6, "title_genres": 8}


def test_command_line_impute_round_trip(spark, small_tables, scratch):
    from reelhouse import cli
    from reelhouse.plans.passengers import NUMERIC_PASSENGER_COLUMNS, impute_with_upper_median

    passengers = jobs.passenger_list(spark, small_tables)
    source, target = os.path.join(scratch, "passengers"), os.path.join(scratch, "imputed")
    write_csv(passengers, source)
    assert cli.main(["impute", "--source", source, "--target", target]) == 0
    want = impute_with_upper_median(passengers)
    back = read_csv_typed(spark, target, want.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert back.columns == list(NUMERIC_PASSENGER_COLUMNS)
