"""Incremental appends, daily refresh and the file streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farebox.operators import cleaning
from farebox.plans import incremental
from farebox.schemas import CLEAN_COLUMNS, TURNSTILE_DATA_COLUMNS, TURNSTILE_SCHEMA
from farebox.sources import raw_pages
from farebox.streaming import ingest


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_append_is_idempotent(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    table = os.path.join(scratch, "clean")
    first = raw.where(F.col("page") <= 3)
    added_a = incremental.append_hourly_rows(cleaning.clean_rows(first), table)
    added_b = incremental.append_hourly_rows(cleaning.clean_rows(raw), table)
    assert incremental.append_hourly_rows(cleaning.clean_rows(raw), table) == 0
    stored = spark.read.parquet(table).select(*CLEAN_COLUMNS, "year")
    expected = cleaning.clean_unique_rows(raw).select(*CLEAN_COLUMNS, "year")
    assert added_a + added_b == expected.count()
    assert _same(stored, expected)


def test_readings_append_keeps_first_file(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/turnstile_raw.parquet")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    path = os.path.join(scratch, "readings")
    for f in files:
        incremental.append_readings(raw.where(F.col("source_file") == f), path)
    assert incremental.append_readings(raw, path) == 0
    stored = spark.read.parquet(path).select(*TURNSTILE_DATA_COLUMNS, "source_file")
    assert _same(stored, incremental.distinct_readings(raw))


def test_unseen_readings_are_found_without_sorting(spark, scratch):
    """Made-up readings: copies, a null that equals a stored null, and another count at a stored time."""
    row = lambda entries, file, day="01/02/2023", station="PIER": ("A1", "R1", "01", station, None, "IND", day, "04:00:00", "REGULAR", entries, 5, file)
    stored = spark.createDataFrame([row(1, "a.txt"), row(None, "a.txt"), row(2, "a.txt", "01/02/2022")], TURNSTILE_SCHEMA)
    arriving = spark.createDataFrame([row(1, "b.txt"), row(None, "b.txt"), row(2, "c.txt"), row(2, "b.txt"), row(3, "c.txt", None)], TURNSTILE_SCHEMA)
    unseen = incremental.unseen_readings(arriving, stored)
    assert sorted((r.entries, r.reading_date, r.source_file) for r in unseen.collect()) == [(2, "01/02/2023", "b.txt"), (3, None, "c.txt")]
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan
    near = incremental.within_batch_dates(stored, arriving)
    assert {r.reading_date for r in near.collect()} == {"01/02/2023"}


def test_hourly_stream_resumes_from_checkpoint(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    source, table, chk = (os.path.join(scratch, n) for n in ("src", "clean", "chk"))
    raw_pages.write_raw_pages(raw.where(F.col("page") <= 4), source)
    ingest.start_hourly_ingest(spark, source, table, chk, max_files_per_trigger=2).awaitTermination()
    raw_pages.write_raw_pages(raw.where(F.col("page") > 4), source, mode="append")
    ingest.start_hourly_ingest(spark, source, table, chk, max_files_per_trigger=3).awaitTermination()
    stored = spark.read.parquet(table).select(*CLEAN_COLUMNS, "year")
    assert _same(stored, cleaning.clean_unique_rows(raw).select(*CLEAN_COLUMNS, "year"))
    ingest.start_hourly_ingest(spark, source, table, chk).awaitTermination()
    assert spark.read.parquet(table).count() == stored.count()


def _weekly_files(spark, raw, target):
    """Write each weekly file in name order, so files arrive in that order."""
    from farebox.schemas import TURNSTILE_FILE_HEADERS
    renamed = raw.select(*[F.col(c).alias(h) for c, h in
                           zip(TURNSTILE_DATA_COLUMNS, TURNSTILE_FILE_HEADERS)], "source_file")
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for name in names:
        (renamed.where(F.col("source_file") == name).coalesce(1).write.mode("append")
                .option("header", "true").option("escape", '"')
                .option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").partitionBy("source_file").csv(target))


def test_turnstile_stream_restart_equals_one_run(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/turnstile_raw.parquet")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    source, readings, chk = (os.path.join(scratch, n) for n in ("src", "readings", "chk"))
    _weekly_files(spark, raw.where(F.col("source_file").isin(half)), source)
    ingest.start_turnstile_ingest(spark, source, readings, chk, 2).awaitTermination()
    first = spark.read.parquet(readings).count()
    _weekly_files(spark, raw.where(~F.col("source_file").isin(half)), source)
    ingest.start_turnstile_ingest(spark, source, readings, chk, 3).awaitTermination()
    stored = spark.read.parquet(readings).select(*TURNSTILE_DATA_COLUMNS, "source_file")
    assert 0 < first < stored.count()
    assert _same(stored, incremental.distinct_readings(raw))


def test_daily_station_totals_refresh_touches_only_new_months(spark, small, scratch):
    from farebox.operators import analytics
    from farebox.plans import storage
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    clean, daily, added = (os.path.join(scratch, n) for n in ("clean", "daily", "added"))
    incremental.append_hourly_rows(cleaning.clean_rows(raw.where(F.col("page") <= 5)), clean)
    storage.refresh_daily_station_totals(spark, clean, daily)
    incremental.append_hourly_rows(cleaning.clean_rows(raw), clean, added_path=added)
    months = storage.refresh_daily_station_totals(spark, clean, daily, spark.read.parquet(added))
    cols = ["station_complex_id", "date", "station_complex", "riders", "n_rows"]
    stored = spark.read.parquet(daily).select(*cols)
    full = analytics.daily_station_totals(cleaning.clean_unique_rows(raw)).select(*cols)
    assert _same(stored, full)
    all_months = spark.read.parquet(daily).select("month").distinct().count()
    assert 0 < len(months) <= all_months


def test_small_batch_is_compared_with_possible_copies_only(spark):
    stored = spark.range(1000).select(F.col("id").alias("a"), F.when(F.col("id") != 7, F.lit("x")).alias("b"))
    fresh = spark.createDataFrame([(7, None), (8, "x"), (9, "y")], "a bigint, b string")
    left = incremental.possible_copies(stored, fresh, ["a", "b"])
    assert sorted(r["a"] for r in left.collect()) == [7, 8]
    assert [r["a"] for r in incremental.null_safe_anti_join(fresh, left, ["a", "b"]).collect()] == [9]


def test_odd_dates_do_not_widen_the_compared_range(spark):
    dates = lambda *texts: spark.createDataFrame([(t,) for t in texts], "reading_date string")
    stored = dates("", None, "01/07/2023", "06/30/2023", "07/01/2023", "07/05/2023", "2023-07-04", "2023-08-04")
    kept = incremental.within_batch_dates(stored, dates("07/01/2023", "07/03/2023", "", "2023-07-04"))
    assert {r["reading_date"] for r in kept.collect()} == {"", None, "07/01/2023", "2023-07-04"}


def test_first_file_of_a_reading_is_found_without_sorting(spark, small):
    found = incremental.distinct_readings(spark.read.parquet(f"{small}/turnstile_raw.parquet"))
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
