"""Cleaning rules on small hand-built raw rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.operators import cleaning
from farebox.schemas import RAW_HOURLY_SCHEMA, RAW_TEXT_COLUMNS

BASE = {
    "transit_timestamp": "2023-01-01T08:00:00.000", "transit_mode": "subway",
    "station_complex_id": "611", "station_complex": "Harlow Av (4,W)", "borough": "Eastbank",
    "payment_method": "contactless", "fare_class_category": "Full Fare", "ridership": "12",
    "transfers": "1", "latitude": "40.7", "longitude": "-73.9",
    "georeference": "{'type': 'Point', 'coordinates': [-73.9, 40.7]}",
}


def raw_rows(spark, *changes, page=1):
    rows = []
    for ch in changes:
        r = dict(BASE)
        p = ch.pop("page", page) if isinstance(ch, dict) else page
        r.update(ch)
        rows.append(tuple(r[c] for c in RAW_TEXT_COLUMNS) + (p,))
    return spark.createDataFrame(rows, RAW_HOURLY_SCHEMA)


def test_ridership_bounds_are_inclusive(spark):
    df = raw_rows(spark, *[{"ridership": v} for v in ["-1", "0", "100000", "100001", "12.5"]])
    kept = sorted(r[0] for r in cleaning.clean_rows(df).select("ridership").collect())
    assert kept == [0.0, 12.5, 100000.0]


def test_critical_nulls_drop_and_optional_nulls_keep(spark):
    changes = [{c: None} for c in ["transit_timestamp", "station_complex_id", "station_complex",
                                   "ridership"]]
    changes += [{"station_complex": "NA"}, {"station_complex": "null"}, {"ridership": "NA"},
                {"borough": None}, {"transfers": None}, {"transit_mode": "N/A"}]
    out = cleaning.clean_rows(raw_rows(spark, *changes)).collect()
    assert len(out) == 3
    assert {(r["borough"], r["transfers"], r["transit_mode"]) for r in out} == {
        (None, 1.0, "subway"), ("Eastbank", None, "subway"), ("Eastbank", 1.0, None)}


def test_year_edges(spark):
    stamps = ["2019-12-31T23:00:00", "2020-01-01T00:00:00", "2024-12-31T23:00:00",
              "2025-01-01T00:00:00", "not-a-time"]
    out = cleaning.year_filter(cleaning.conform_types(
        raw_rows(spark, *[{"transit_timestamp": s} for s in stamps])))
    assert sorted(r["year"] for r in out.collect()) == [2020, 2024]


def test_time_range_is_inclusive_at_both_ends(spark):
    stamps = ["2022-12-31T23:59:59", "2023-01-01T00:00:00", "2023-12-31T23:59:59",
              "2024-01-01T00:00:00"]
    out = cleaning.time_range_filter(cleaning.conform_types(
        raw_rows(spark, *[{"transit_timestamp": s} for s in stamps])))
    assert sorted(r["transit_timestamp"] for r in out.collect()) == [
        dt.datetime(2023, 1, 1), dt.datetime(2023, 12, 31, 23, 59, 59)]


def test_copies_within_a_page_merge(spark):
    df = raw_rows(spark, {}, {"georeference": "{'other': 1}"}, {"ridership": "12.0"},
                  {"transfers": None}, {"transfers": None}, {"ridership": "13"})
    out = cleaning.clean_page(df)
    assert out.count() == 3


def test_copies_across_pages_stay_until_global_dedup(spark):
    df = raw_rows(spark, {"page": 1}, {"page": 2}, {"page": 2, "ridership": "5"},
                  {"page": 2, "ridership": "6"})
    assert cleaning.clean_page(df).count() == 4
    assert cleaning.dedup_global(cleaning.clean_page(df)).count() == 3
    assert cleaning.clean_unique_rows(df).count() == 3


def test_text_is_not_trimmed_or_recased(spark):
    df = raw_rows(spark, {"station_complex": " Harlow  av "}, {"station_complex": "Harlow Av (4,W)"})
    names = sorted(r[0] for r in cleaning.clean_page(df).select("station_complex").collect())
    assert names == [" Harlow  av ", "Harlow Av (4,W)"]


def test_clean_page_columns_and_time_parts(spark):
    out = cleaning.clean_page(raw_rows(spark, {"transit_timestamp": "2023-03-12 02:00:00"}))
    assert out.columns[-2:] == ["page", "year"]
    r = out.first()
    assert (r["date"], r["hour"], r["day_of_week"], r["year"]) == (
        dt.date(2023, 3, 12), 2, "Sunday", 2023)


def test_cleaning_is_idempotent_on_its_output(spark):
    df = raw_rows(spark, {}, {}, {"ridership": "7"}, {"page": 3})
    once = cleaning.clean_page(df)
    again = cleaning.dedup_within_page(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_no_python_udf_in_cleaning_plan(spark):
    plan = cleaning.clean_unique_rows(raw_rows(spark, {}))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_removes_only_exact_copies_on_real_pages(spark, small):
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    per_page = cleaning.clean_page(raw)
    brute = cleaning.clean_rows(raw).groupBy(*per_page.columns).count()
    assert per_page.count() == brute.count()
    assert cleaning.clean_unique_rows(raw).count() == cleaning.dedup_global(per_page).count()
    assert cleaning.clean_unique_rows(raw).where(F.col("year").isNull()).count() == 0
