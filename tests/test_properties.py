"""Cleaning expressions against plain-Python statements of the same rules."""

import datetime
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.functions import genre_list, parse_count, parse_double, parse_release_date, strip_brackets, title_key

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

NUMBERISH = st.text(alphabet="0123456789+-.eE fNa", min_size=0, max_size=12)
BODY = re.compile(r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*")
LIMIT = 2**63


def py_count(s):
    m = BODY.fullmatch(s) if s is not None else None
    if not m:
        return None
    body = m.group(1)
    if "e" in body.lower():
        d = float(body)
        return int(d) if abs(d) < 9.223372036854775807e18 else None
    whole = body.split(".")[0]
    if whole in ("", "+", "-"):
        return 0
    v = int(whole)
    return v if -LIMIT <= v < LIMIT else None


def py_double(s):
    m = BODY.fullmatch(s) if s is not None else None
    return float(m.group(1)) if m else None


@SETTINGS
@given(st.lists(st.one_of(NUMBERISH, st.integers(-(2**70), 2**70).map(str)), min_size=20, max_size=80))
def test_numbers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_count("v").alias("c"), parse_double("v").alias("d")).collect()
    for v, row in zip(values, got):
        assert row["c"] == py_count(v), v
        assert row["d"] == py_double(v), v


def py_date(s):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


DATES = st.builds(
    lambda y, m, d, sep, tail: f"{y}{sep}{m}{sep}{d}{tail}",
    st.integers(1900, 2100).map(str),
    st.one_of(st.integers(0, 13).map(str), st.integers(1, 12).map(lambda x: f"{x:02d}")),
    st.one_of(st.integers(0, 32).map(str), st.integers(1, 31).map(lambda x: f"{x:02d}")),
    st.sampled_from(["-", "/", "--"]),
    st.sampled_from(["", " 00:00:00", "x", " "]),
)


@SETTINGS
@given(st.lists(DATES, min_size=20, max_size=80))
def test_release_dates_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_release_date("v")).collect()]
    assert got == [py_date(v) for v in values]


GENRE_TEXT = st.text(alphabet="[]'\", ADrama", min_size=0, max_size=30)


def py_genres(s):
    s = s.lstrip("[").rstrip("]")
    out = []
    for piece in s.split(","):
        t = piece.replace("'", "").strip(' "')
        if t and t not in out:
            out.append(t)
    return out


@SETTINGS
@given(st.lists(GENRE_TEXT, min_size=20, max_size=80))
def test_genre_lists_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(genre_list(strip_brackets("v"))).collect()]
    assert got == [py_genres(v) for v in values]


TITLES = st.text(alphabet=["a", "B", "e", "E", "́", "é", "É", " ", "\t", ":", "1"], min_size=0, max_size=15)


def py_key(s):
    if s in ("", "NaN", "N/A"):
        return None
    return re.sub(r"[ \t]+", " ", unicodedata.normalize("NFC", s)).strip(" ").lower()


@SETTINGS
@given(st.lists(TITLES, min_size=20, max_size=80))
def test_title_keys_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(title_key("v")).collect()]
    assert got == [py_key(v) for v in values]
