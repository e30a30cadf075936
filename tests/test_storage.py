"""Sinks and sources: raw CSV pages, the year store, exports and the ridership table."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import functions as F

from farebox.operators import cleaning
from farebox.operators.profiling import ConstraintViolation
from farebox.schemas import CLEAN_COLUMNS, RAW_TEXT_COLUMNS
from farebox.sources import raw_pages, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_page_roundtrip_keeps_values(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    out = os.path.join(scratch, "pages")
    raw_pages.write_raw_pages(raw, out)
    back = raw_pages.scan_raw_pages(spark, out)
    expected = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_TEXT_COLUMNS],
                          "page")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    raw_pages.write_raw_pages(raw, out)
    assert raw_pages.scan_raw_pages(spark, out).count() == raw.count()
    one_pass = raw_pages.scan_raw_pages(spark, out, align_headers=False)
    assert one_pass.exceptAll(expected).count() == 0 and expected.exceptAll(one_pass).count() == 0


def test_raw_pages_align_by_header_name(spark, scratch):
    # Two made-up pages whose files list the columns in different orders.
    a = spark.createDataFrame([("x1", "y1", 1)], "transit_mode string, borough string, page long")
    b = spark.createDataFrame([("y2", "x2", 2)], "borough string, transit_mode string, page long")
    out = os.path.join(scratch, "pages")
    raw_pages.write_raw_pages(a, out, mode="append")
    raw_pages.write_raw_pages(b, out, mode="append")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        back = raw_pages.scan_raw_pages(spark, out)
    got = sorted((r["page"], r["transit_mode"], r["borough"]) for r in back.collect())
    assert got == [(1, "x1", "y1"), (2, "x2", "y2")]
    assert back.where(F.col("georeference").isNotNull()).count() == 0


def test_tricky_text_survives_pages(spark, scratch):
    # Made-up values with quotes, commas, newlines, padding and a long text.
    values = ['say "hi", twice', "a\nb", "  padded  ", "x" * 5000, ""]
    df = spark.createDataFrame([("subway", v, 1) for v in values],
                               "transit_mode string, station_complex string, page long")
    out = os.path.join(scratch, "pages")
    raw_pages.write_raw_pages(df, out)
    back = sorted((r["station_complex"] or "") for r in raw_pages.scan_raw_pages(spark, out).collect())
    assert back == sorted(values)


def test_no_raw_pages(spark, scratch):
    try:
        raw_pages.scan_raw_pages(spark, os.path.join(scratch, "nothing"))
    except raw_pages.NoRawPages:
        return
    raise AssertionError("an empty folder must stop the scan")


def test_year_store_prunes_and_warns(spark, small, scratch):
    clean = cleaning.clean_page(spark.read.parquet(f"{small}/hourly_raw.parquet"))
    store = os.path.join(scratch, "years")
    warehouse.write_years(clean.where(F.col("year") != 2021), store)
    one = warehouse.read_year(spark, store, 2023)
    assert "PartitionFilters: [isnotnull(year" in _plan(one) or "year#" in _plan(one)
    assert one.count() == clean.where("year = 2023").count()
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert warehouse.read_year(spark, store, 2021).count() == 0
        assert any("2021" in str(w.message) for w in caught)
    both = warehouse.read_years(spark, store)
    assert both.count() == clean.where("year != 2021").count()


def test_append_doubles_and_replace_does_not(spark, small, scratch):
    clean = cleaning.clean_page(spark.read.parquet(f"{small}/hourly_raw.parquet"))
    store = os.path.join(scratch, "years")
    n = clean.count()
    warehouse.write_years(clean, store)
    warehouse.write_years(clean, store)
    assert warehouse.read_years(spark, store).count() == 2 * n
    warehouse.write_years(clean, store, mode="replace")
    assert warehouse.read_years(spark, store).count() == n


def test_csv_export_replaces(spark, small, scratch):
    clean = cleaning.clean_page(spark.read.parquet(f"{small}/hourly_raw.parquet"))
    out = os.path.join(scratch, "export")
    warehouse.export_clean_csv(clean, out)
    warehouse.export_clean_csv(clean, out)
    back = warehouse.read_clean_csv(spark, out)
    assert back.exceptAll(clean.select(*CLEAN_COLUMNS)).count() == 0
    assert back.count() == clean.count()


def _loadable(spark, small):
    clean = cleaning.clean_page(spark.read.parquet(f"{small}/hourly_raw.parquet"))
    whole = lambda c: F.col(c).isNull() | (F.col(c) == F.floor(c))
    return clean.where(whole("ridership") & whole("transfers")).drop("page")


def test_load_assigns_dense_ids_in_date_order(spark, small, scratch):
    rows = _loadable(spark, small)
    store, table = os.path.join(scratch, "years"), os.path.join(scratch, "table")
    warehouse.write_years(rows, store)
    warehouse.load_ridership_rows(warehouse.read_years(spark, store, [2020, 2021, 2022]), table)
    first_max = warehouse.stored_max_id(spark, table)
    warehouse.load_ridership_rows(warehouse.read_years(spark, store, [2023, 2024]), table,
                                  name="ridership_test_table")
    t = warehouse.read_ridership_table(spark, table)
    n = t.count()
    ids = t.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert tuple(ids) == (1, n, n)
    assert t.where(F.col("year") >= 2023).agg(F.min("id")).first()[0] == first_max + 1
    by_date = t.groupBy("date").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("date")
    spans = [(r["lo"], r["hi"]) for r in by_date.collect()]
    first_load = [s for s in spans if s[1] <= first_max]
    assert all(a[1] < b[0] for a, b in zip(first_load, first_load[1:]))
    assert dict(t.dtypes)["ridership"] == "bigint"
    assert spark.table("ridership_test_table").count() == n


def test_load_refuses_fractions_and_nulls(spark, scratch):
    bad = spark.createDataFrame([(12.5, 2023)], "ridership double, year int")
    try:
        warehouse.assert_loadable(warehouse.load_check(
            bad.withColumn("transfers", F.lit(1.0))
               .select(*[F.lit(None).cast("string").alias(c) for c in ["station_complex_id"]],
                       "ridership", "transfers", "year")
               .withColumn("transit_timestamp", F.lit(None).cast("timestamp_ntz"))
               .withColumn("station_complex", F.lit("x")).withColumn("date", F.current_date())
               .withColumn("hour", F.lit(1)).withColumn("day_of_week", F.lit("Monday"))).collect())
    except ConstraintViolation as e:
        assert "frac_ridership" in str(e) and "null_station_complex_id" in str(e)
    else:
        raise AssertionError("fractional counts must be refused")


def test_keyed_lookup_prunes_to_one_year(spark, small, scratch):
    rows = _loadable(spark, small)
    table = os.path.join(scratch, "table")
    warehouse.load_ridership_rows(rows, table)
    t = warehouse.read_ridership_table(spark, table)
    any_row = t.orderBy("id").first()
    hit = warehouse.keyed_lookup(t, date=str(any_row["date"]), hour=any_row["hour"],
                                 station_complex_id=any_row["station_complex_id"])
    assert hit.where(F.col("id") == any_row["id"]).count() == 1
    assert "PartitionFilters" in _plan(hit)
    everything = warehouse.keyed_lookup(t, date=None, hour=None)
    assert everything.count() == t.count()


def test_inferred_page_read(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet").where("page = 1")
    out = os.path.join(scratch, "pages")
    raw_pages.write_raw_pages(raw, out)
    inferred = raw_pages.read_page_inferred(spark, out)
    types = dict(inferred.dtypes)
    assert types["page"] == "int" and types["georeference"] == "string"
    assert inferred.count() == raw.count()


def test_cleaning_job_reports_from_the_same_run(spark, small, scratch):
    from farebox.operators import profiling
    from farebox.plans import storage
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    store = os.path.join(scratch, "years")
    report = storage.run_cleaning(raw, store)
    stored = warehouse.read_years(spark, store)
    per_year = {r["year"]: r["count"] for r in stored.groupBy("year").count().collect()}
    assert report.rows_per_year == per_year
    t = report.totals
    summary = profiling.cleaning_summary(raw).collect()
    assert t["rows_before"] == t["rows_removed"] + t["rows_after"]
    assert t["rows_before"] == sum(r["rows_before"] for r in summary)
    assert t["raw_rows"] == raw.count()


def test_cleaning_job_stops_without_pages(spark, scratch):
    from farebox.plans import storage
    from farebox.schemas import RAW_HOURLY_SCHEMA
    empty = spark.createDataFrame([], RAW_HOURLY_SCHEMA)
    store = os.path.join(scratch, "years")
    try:
        storage.run_cleaning(empty, store)
    except storage.NoRawInput:
        assert not os.path.exists(store)
    else:
        raise AssertionError("no raw page must stop the cleaning job")
