"""Column functions: parsing, missing-value tokens, day names, station names, line codes."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.functions import (
    MISSING_TOKENS, day_name, line_characters, normalize_station_text, null_if_missing,
    parse_timestamp_lenient, parse_timestamp_strict, reading_timestamp, to_double)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_timestamp_accepts_iso_forms_only(spark):
    values = ["2023-01-01T08:00:00.000", "2023-01-01 08:00:00", "2023-01-01T08:00:00.123456",
              "2023-02-30T00:00:00", "2023-13-01 00:00:00", "2023-01-01T25:00:00",
              "not-a-time", "", " 2023-01-01 08:00:00", "2023-01-01", None,
              "2023-01-01T08:00:00.1234567"]
    got = one_col(spark, values, parse_timestamp_lenient)
    assert got[:3] == [dt.datetime(2023, 1, 1, 8), dt.datetime(2023, 1, 1, 8),
                       dt.datetime(2023, 1, 1, 8, 0, 0, 123456)]
    assert got[3:] == [None] * 9


def test_wall_clock_survives_daylight_saving_gap(spark):
    df = spark.createDataFrame([("2023-03-12T02:00:00",)], "t string")
    ts = parse_timestamp_lenient("t")
    row = df.select(ts.alias("ts"), F.hour(ts).alias("h"), day_name(ts.cast("date")).alias("d")).first()
    assert row["ts"] == dt.datetime(2023, 3, 12, 2, 0)
    assert (row["h"], row["d"]) == (2, "Sunday")


def test_strict_timestamp_raises_on_bad_text(spark):
    ok = one_col(spark, ["2023-01-01 08:00:00", None], parse_timestamp_strict)
    assert ok == [dt.datetime(2023, 1, 1, 8), None]
    df = spark.createDataFrame([("2023-02-30T00:00:00",)], "t string")
    try:
        df.select(parse_timestamp_strict("t")).collect()
    except Exception as e:
        assert "unparseable timestamp" in str(e)
    else:
        raise AssertionError("a bad timestamp must stop the job")


def test_numbers_and_missing_tokens(spark):
    values = ["12", "12.0", " 7 ", "-1.5", "1e3", ".5", "12.5", "1.5d", "Infinity", "NaN",
              "9.9.9", "NA", "", None]
    got = one_col(spark, values, lambda c: to_double(null_if_missing(c)))
    assert got == [12.0, 12.0, 7.0, -1.5, 1000.0, 0.5, 12.5, None, None, None, None, None,
                   None, None]
    kept = one_col(spark, list(MISSING_TOKENS) + [" NA", "na", "Null "], null_if_missing)
    assert kept == [None] * len(MISSING_TOKENS) + [" NA", "na", "Null "]


def test_day_names_follow_the_date(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    got = one_col(spark, days, day_name, "date")
    assert got == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def test_reading_timestamp_rejects_bad_text(spark):
    df = spark.createDataFrame(
        [("07/04/2023", "04:00:00"), ("00/00/0000", "04:00:00"), ("13/45/2023", "04:00:00"),
         ("2023-07-04", "04:00:00"), ("", "04:00:00"), ("07/04/2023", "25:00:00"),
         (None, "04:00:00"), ("7/4/2023", "04:00:00")], "d string, t string")
    got = [r[0] for r in df.select(reading_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2023, 7, 4, 4)] + [None] * 7


def test_station_name_normalization(spark):
    values = [" Stop  5 Street", "stop-5 st.", "STOP 5 ST", "5 AVENUE-ELM AVE", "Avenue Ave",
              "---", "STREETS"]
    got = one_col(spark, values, normalize_station_text)
    assert got == ["STOP 5 ST", "STOP 5 ST", "STOP 5 ST", "5 AV ELM AV", "AV AV", "", "STREETS"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="aAbB zZ09-./STREETAVENUE", max_size=24), min_size=1,
                max_size=8))
def test_normalization_is_idempotent_and_ignores_case(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = normalize_station_text("t")
    rows = df.select(once.alias("a"), normalize_station_text(once).alias("b"),
                     normalize_station_text(F.lower("t")).alias("c")).collect()
    for r in rows:
        assert r["a"] == r["b"] == r["c"]


def test_line_characters(spark):
    got = one_col(spark, ["37ac", "N-Q R", "", None], line_characters)
    assert got == [["3", "7", "A", "C"], ["N", "Q", "R"], [], None]
