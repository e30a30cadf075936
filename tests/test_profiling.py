"""Profiling reports: statistics, types, completeness, running totals, summaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.operators import profiling
from farebox.schemas import RAW_HOURLY_SCHEMA


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profiling.describe_columns(df, ["x"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    assert r["count"] == 4 and r["min"] == 1.0 and r["max"] == 10.0


def test_stddev_is_null_below_two_values(spark):
    df = spark.createDataFrame([(5.0,), (None,)], "x double")
    r = profiling.describe_columns(df, ["x"]).first()
    assert r["count"] == 1 and r["stddev"] is None and r["mean"] == 5.0


def test_approximate_quartiles_stay_within_rank_error(spark):
    df = spark.range(10_001).select((F.col("id") * 7 % 10_001).cast("double").alias("x"))
    r = profiling.describe_columns(df, ["x"], exact=False).first()
    n = 10_001
    for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
        assert abs(q - p * n) <= 0.01 * n + 1


def _raw(spark, rows):
    cols = RAW_HOURLY_SCHEMA.fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, RAW_HOURLY_SCHEMA)


def test_inferred_types(spark):
    raw = _raw(spark, [
        {"ridership": "12", "transfers": "1.5", "latitude": "NA", "borough": "x", "page": 1},
        {"ridership": "-3", "transfers": "2", "latitude": None, "borough": "7", "page": 1}])
    types = {r["column_name"]: r["inferred_type"] for r in profiling.column_types(raw).collect()}
    assert types["ridership"] == "bigint" and types["transfers"] == "double"
    assert types["latitude"] == "string" and types["borough"] == "string"
    info = {r["column_name"]: r["non_null"] for r in profiling.column_info(raw).collect()}
    assert info["latitude"] == 0 and info["page"] == 2 and info["ridership"] == 2


def test_page_running_total_ends_at_row_count(spark, small):
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    totals = profiling.page_running_total(raw).orderBy("page").collect()
    assert totals[-1]["running_total"] == profiling.row_count(raw).first()["row_count"]
    assert all(a["running_total"] < b["running_total"] for a, b in zip(totals, totals[1:]))


def test_cleaning_summary_balances(spark, small):
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    rows = profiling.cleaning_summary(raw).collect()
    assert all(r["rows_before"] == r["rows_removed"] + r["rows_after"] for r in rows)
    totals = profiling.cleaning_totals(raw).first()
    assert totals["rows_before"] == sum(r["rows_before"] for r in rows)
    assert totals["raw_rows"] == (totals["unparsed_timestamp"] + totals["other_year"]
                                  + totals["rows_before"])


def test_empty_summary(spark):
    empty = spark.createDataFrame([], RAW_HOURLY_SCHEMA)
    assert profiling.cleaning_summary(empty).count() == 0
    t = profiling.cleaning_totals(empty).first()
    assert t["rows_before"] == 0 and t["share_retained"] is None


def test_null_check_raises(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    try:
        profiling.assert_no_nulls(df, ["a", "b"])
    except profiling.ConstraintViolation as e:
        assert "b" in str(e)
    else:
        raise AssertionError("a null in a required column must be refused")
