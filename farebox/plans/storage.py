"""Cleaning and storage jobs: raw pages to the year store, exports, daily tables, paging.

Jobs that write take their output folder from ``farebox.session.work_area`` when run
from a data folder, so every write lands in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import month_key
from farebox.operators import analytics, cleaning
from farebox.plans import incremental
from farebox.plans.hourly import clean_unique, raw_hourly
from farebox.schemas import CLEAN_COLUMNS, YEARS
from farebox.session import work_area
from farebox.sources import raw_pages, warehouse


log = logging.getLogger(__name__)


class NoRawInput(FileNotFoundError):
    """Raised when the cleaning job finds no raw page at all; nothing is written."""


@dataclass
class CleaningReport:
    """What one run of the cleaning job wrote."""

    rows_per_year: dict[int, int] = field(default_factory=dict)
    totals: dict[str, int | float | None] = field(default_factory=dict)


def run_cleaning(raw: DataFrame, store: str, mode: str = "append",
                 years: Sequence[int] = YEARS) -> CleaningReport:
    """The cleaning job: clean every raw page and store the rows by year.

    One job scans, cleans, deduplicates within pages and writes. Row counts before
    cleaning, after it, and per year are gathered by observations during that same job,
    so reporting costs no second pass. A year with no rows writes nothing. With no raw
    row at all the job stops with a message and writes nothing.
    """
    if raw.isEmpty():
        raise NoRawInput("no raw hourly page found; run the collection first")
    typed_obs, routed_obs, clean_obs = Observation("typed"), Observation("routed"), Observation("clean")
    typed = cleaning.conform_types(raw).observe(
        typed_obs, F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("transit_timestamp").isNull()).alias("unparsed_timestamp"))
    routed = cleaning.year_filter(typed, years).observe(
        routed_obs, F.count(F.lit(1)).alias("rows_before"))
    df = cleaning.ridership_range_filter(cleaning.drop_null_critical(routed))
    df = cleaning.derive_time_parts(df).select(*CLEAN_COLUMNS, "page", "year")
    clean = cleaning.dedup_within_page(df).observe(
        clean_obs, F.count(F.lit(1)).alias("rows_after"),
        *[F.count_if(F.col("year") == y).alias(f"y{y}") for y in years])
    warehouse.write_years(clean, store, mode)
    t, r, c = typed_obs.get, routed_obs.get, clean_obs.get
    before, after = r.get("rows_before", 0), c.get("rows_after", 0)
    totals = {"raw_rows": t.get("raw_rows", 0),
              "unparsed_timestamp": t.get("unparsed_timestamp", 0),
              "other_year": t.get("raw_rows", 0) - t.get("unparsed_timestamp", 0) - before,
              "rows_before": before, "rows_removed": before - after, "rows_after": after,
              "share_retained": (after / before) if before else None}
    per_year = {y: c.get(f"y{y}", 0) for y in years if c.get(f"y{y}", 0)}
    log.info("cleaning: rows before %s, removed %s, after %s, share retained %s; per year %s",
             before, before - after, after, totals["share_retained"], per_year)
    return CleaningReport(rows_per_year=per_year, totals=totals)


def clean_into_store(spark: SparkSession, folder: str) -> str:
    """Run the cleaning job on the folder's raw pages into a new store; return its path."""
    store = work_area(spark, "clean-years")
    run_cleaning(raw_hourly(spark, folder), store)
    return store


def clean_hourly_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job, returning the stored clean rows."""
    store = clean_into_store(spark, folder)
    stored = warehouse.read_years(spark, store)
    return stored.select(*CLEAN_COLUMNS, "page", "year")


def year_scan(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Clean into the year store, then read back one year, touching only its partition."""
    store = clean_into_store(spark, folder)
    return warehouse.read_year(spark, store, year).select(*CLEAN_COLUMNS, "page", "year")


def union_years(spark: SparkSession, folder: str) -> DataFrame:
    """Clean into the year store, then combine the stored years 2020-2024, copies kept."""
    store = clean_into_store(spark, folder)
    return warehouse.read_years(spark, store, YEARS).select(*CLEAN_COLUMNS, "year")


def clean_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean rows as one CSV data set and read the export back."""
    out = work_area(spark, "clean-export")
    warehouse.export_clean_csv(cleaning.clean_page(raw_hourly(spark, folder)), out)
    return warehouse.read_clean_csv(spark, out)


def raw_pages_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each raw page as a CSV file set and scan all page files back by header name."""
    out = work_area(spark, "raw-pages")
    raw_pages.write_raw_pages(raw_hourly(spark, folder), out)
    return raw_pages.scan_raw_pages(spark, out)


def write_daily_station_totals(rides: DataFrame, path: str) -> None:
    """Store daily station totals partitioned by month, replacing the months rebuilt.

    Pass every row of each month to rebuild: dynamic partition overwrite replaces those
    months and leaves all others as stored. The small daily table is hashed by month
    first, so each month is written as one file.
    """
    daily = analytics.daily_station_totals(rides).withColumn(
        "month", month_key("date"))
    (daily.repartition("month").write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def refresh_daily_station_totals(spark: SparkSession, clean_path: str, daily_path: str,
                                 changed: DataFrame | None = None) -> list[str]:
    """Rebuild the stored daily station totals for the months that ``changed`` touches.

    ``clean_path`` holds the deduplicated clean rows partitioned by year (as kept by
    ``plans.incremental.append_hourly_rows``); ``changed`` holds the rows just added
    (default: everything stored). The touched months are read back whole, with the year
    partitions pruned, and written over their month partitions. Returns those months.
    """
    stored = spark.read.parquet(clean_path)
    source = stored if changed is None else changed
    months = [r["m"] for r in source.select(month_key("date").alias("m")).distinct().collect()]
    if months:
        years = sorted({int(m[:4]) for m in months})
        rows = stored.where(F.col("year").isin(years) & month_key("date").isin(months))
        write_daily_station_totals(rows, daily_path)
    return sorted(months)


def take_in_pages(raw: DataFrame, clean_path: str, daily_path: str) -> list[str]:
    """Add raw pages to the stored clean rows and rebuild the daily totals of the months they touch.

    Months count as touched even if all their rows were stored before, so a run that stopped
    between the two steps is mended by repeating it. Returns the touched months.
    """
    clean = cleaning.clean_rows(raw)
    incremental.append_hourly_rows(clean, clean_path)
    return refresh_daily_station_totals(raw.sparkSession, clean_path, daily_path, clean)


def daily_station_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the daily station totals, returning the stored table."""
    out = work_area(spark, "daily-station-totals")
    write_daily_station_totals(clean_unique(spark, folder), out)
    return spark.read.parquet(out).select("station_complex_id", "date", "station_complex",
                                          "riders", "n_rows")


def ordered_page(rides: DataFrame, offset: int = 1000, limit: int = 500) -> DataFrame:
    """Rows at positions offset+1 .. offset+limit in timestamp order, with their position.

    The order is total: timestamp, then every other column ascending with nulls first.
    Spark keeps only the first offset+limit rows of each task before merging them.
    """
    order = [F.asc_nulls_first(c) for c in [*CLEAN_COLUMNS, "year"]]
    page = rides.orderBy(*order).offset(offset).limit(limit)
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.select(position.cast("long").alias("position"), *CLEAN_COLUMNS, "year")


def ordered_page_of_rides(spark: SparkSession, folder: str) -> DataFrame:
    """One page of 500 deduplicated clean rows after the first 1000, in timestamp order."""
    return ordered_page(clean_unique(spark, folder))
