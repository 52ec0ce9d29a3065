"""Property checks of the strict parsers against Python's own calendar, on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.parsing import parse_date, parse_int

date_parts = st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(1, 9999))
noise = st.text(alphabet="0123456789/-+ aN", min_size=0, max_size=12)


def _expected_date(text: str):
    if len(text) != 10 or text[2] != "/" or text[5] != "/":
        return None
    if not (text[:2] + text[3:5] + text[6:]).isdigit():
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y").date()
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(date_parts, min_size=1, max_size=40), st.lists(noise, max_size=20))
def test_parse_date_agrees_with_the_calendar(spark, parts, garbage):
    texts = [f"{m:02d}/{d:02d}/{y:04d}" for m, d, y in parts] + garbage
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [_expected_date(t) for t in texts]


def _expected_int(text: str):
    body = text.strip()
    if body[:1] in "+-":
        digits = body[1:]
    else:
        digits = body
    if not digits.isdigit() or not digits.isascii():
        return None
    value = int(body)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.integers(-(2**33), 2**33).map(lambda v: f"{v:+06d}"), noise), min_size=1, max_size=40))
def test_parse_int_reads_signed_integer_text_only(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_int("t").alias("v")).collect()]
    assert got == [_expected_int(t) for t in texts]


def _expected_time(text: str, year: int):
    if len(text) != 8 or not text.isdigit() or not text.isascii():
        return None
    try:
        return dt.datetime(year, int(text[:2]), int(text[2:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61)).map(
            lambda p: f"{p[0]:02d}{p[1]:02d}{p[2]:02d}{p[3]:02d}"
        ),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([1970, 2000, 2001]),
)
def test_month_day_time_agrees_with_the_calendar(spark, texts, year):
    from quarry.functions.parsing import month_day_text, month_day_time

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(month_day_time("t", year).alias("ts"), month_day_text("t").alias("shown")).collect()
    assert [r.ts for r in rows] == [_expected_time(t, year) for t in texts]
    shown = [None if _expected_time(t, 1970) is None else _expected_time(t, 1970).strftime("%m-%d %H:%M") for t in texts]
    assert [r.shown for r in rows] == shown
