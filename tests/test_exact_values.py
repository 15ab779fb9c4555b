"""Values at the edges of number types, with expectations written by hand."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import parse_count
from reelhouse.functions.dates import as_date, parse_release_timestamp
from reelhouse.functions.numbers import is_whole
from reelhouse.plans import cleaning, jobs
from reelhouse.plans.cleaning import infer_column_types
from reelhouse.plans.reports import vote_rating_correlation


def test_whole_numbers_are_told_by_their_digits(spark):
    rows = [("9223372036854775807", "9007199254740993.5", "9223372036854775808", "7.0", "1e3")]
    found = infer_column_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), "abcde")
    kinds = {row["column_name"]: row["inferred_type"] for row in found.collect()}
    assert kinds == {"a": "bigint", "b": "double", "c": "double", "d": "bigint", "e": "bigint"}


def test_exponent_forms_keep_every_digit(spark):
    texts = ["9007199254740993e0", "-12345e-2", "1e40", "9223372036854775807"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_count(F.col("t"))).collect()
    assert [row[0] for row in found] == [9007199254740993, -123, None, 9223372036854775807]


def test_numbers_of_any_length_are_cut_and_told_apart_exactly(spark):
    texts = ["1e-30", "0.99999999999999999999e0", "7.00000000000000000000001", "-9223372036854775808.9", "9.223372036854775808e18"]
    texts += ["9223372036854775807000e-3", "0e99999999999999999999", "1e-99999999999999999999", "1e99999999999", "-.5e1", "+5.E0", "000e5", "00120e-1"]
    draw = random.Random(1)
    for _ in range(300):
        digits = "".join(draw.choices("0019", k=draw.randint(1, 30)))
        at = draw.randint(0, len(digits))
        texts.append(draw.choice(["", "-", "+"]) + digits[:at] + "." + digits[at:] + draw.choice(["", f"e{draw.randint(-25, 25)}", f"E+{draw.randint(0, 9)}"]))
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in table.select("t", parse_count("t").alias("n"), is_whole("t").alias("whole")).collect():
        mantissa, _, power = row["t"].lower().partition("e")
        power = max(-1000, min(1000, int(power or 0)))  # large enough to decide
        exact = Fraction(mantissa if mantissa.strip("+-.") else "0") * Fraction(10) ** power
        fits = -(2**63) <= int(exact) < 2**63
        assert row["n"] == (int(exact) if fits else None), row
        assert row["whole"] == (fits and exact.denominator == 1), row


def test_correlation_of_constant_and_of_large_values(spark):
    schema = "year int, month int, number_of_ratings long, rating double"
    same = spark.createDataFrame([(2024, 1, votes, 7.3) for votes in (3, 5, 9, 11)], schema)
    found = vote_rating_correlation(same).first()
    assert found["votes_rating"] is None and found["rating_rank"] is None and found["votes_rank"] is not None
    large = spark.createDataFrame([(2024, 1, 10**12 + i, r) for i, r in enumerate((1.0, 2.0, 3.0, 5.0))], schema)
    assert abs(vote_rating_correlation(large).first()["votes_rating"] - 0.9827076298) < 1e-9


def test_output_check_stops_a_bad_table(spark, small_tables):
    clean = jobs.clean_titles(spark, small_tables)
    wrong = {
        "rating": clean.withColumn("rating", F.col("rating").cast("string")),
        "rs": clean.withColumn("rs", F.when(F.col("title") != F.lit("x"), F.col("rs"))).union(clean.limit(1).withColumn("rs", F.lit(None).cast("date"))),
    }
    for column, table in wrong.items():
        report = {row["column_name"]: row["passed"] for row in cleaning.clean_output_report(table).collect()}
        assert not report[column] and report["title"]
        with pytest.raises(cleaning.CleanOutputCheckError, match=column):
            cleaning.check_clean_output(table)
    with pytest.raises(cleaning.CleanOutputCheckError, match="empty"):
        cleaning.check_clean_output(clean.limit(0))
    assert cleaning.check_clean_output(clean).where("passed").count() == len(clean.columns)


def test_release_times_and_default_dates(spark):
    texts = ["2023-3-5", "2023-02-30", "2023-03-05 00:00:00", "05/03/2023", "2023", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_release_timestamp("t").cast("string"), as_date("t").cast("string"))
    lenient, default = zip(*map(tuple, found.collect()))
    assert lenient == ("2023-03-05 00:00:00", None, None, None, None, None, None)
    assert default == ("2023-03-05", None, "2023-03-05", None, "2023-01-01", None, None)
