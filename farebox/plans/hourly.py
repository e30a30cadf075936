"""Hourly ridership jobs over a data folder.

Each job reads ``hourly_raw`` (and side tables) from the folder and returns a
DataFrame. Analytics start from ``clean_unique_rows``: one scan, one fused
projection and filter stage, and a single distinct before the report's own
pre-aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import analytics, cleaning
from farebox.sources.tables import read_table


def raw_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_raw")


def clean_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated clean hourly rows of the folder: the input of all hourly analytics."""
    return cleaning.clean_unique_rows(raw_hourly(spark, folder))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hourly rows with missing-value tokens as null."""
    return cleaning.conform_types(raw_hourly(spark, folder))


def parse_timestamp_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's timestamp text beside its lenient parse."""
    from farebox.functions import parse_timestamp_lenient
    raw = raw_hourly(spark, folder)
    return raw.select("page", F.col("transit_timestamp").alias("timestamp_text"),
                      parse_timestamp_lenient("transit_timestamp").alias("transit_timestamp"))


def parse_timestamp_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict parse of the rows whose text is null or parses; other text would raise."""
    from farebox.functions import parse_timestamp_lenient
    from farebox.functions import parse_timestamp_strict as strict
    raw = raw_hourly(spark, folder)
    kept = raw.where(F.col("transit_timestamp").isNull()
                     | parse_timestamp_lenient("transit_timestamp").isNotNull())
    return kept.select("page", F.col("transit_timestamp").alias("timestamp_text"),
                       strict("transit_timestamp").alias("transit_timestamp"))


def derive_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Date, hour and weekday name of every parsed timestamp."""
    typed = cleaning.conform_types(raw_hourly(spark, folder))
    parsed = typed.where(F.col("transit_timestamp").isNotNull())
    return cleaning.derive_time_parts(parsed).select(
        "page", "transit_timestamp", "date", "hour", "day_of_week")


def time_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of calendar 2023, both ends included."""
    return cleaning.time_range_filter(conform_types(spark, folder))


def year_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows routed to 2020-2024."""
    return cleaning.year_filter(conform_types(spark, folder))


def drop_null_critical(spark: SparkSession, folder: str) -> DataFrame:
    """Routed rows with every critical value present."""
    return cleaning.drop_null_critical(year_filter(spark, folder))


def ridership_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with ridership inside 0..100000."""
    return cleaning.ridership_range_filter(drop_null_critical(spark, folder))


def clean_page(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with copies removed within each page."""
    return cleaning.clean_page(raw_hourly(spark, folder))


def dedup_global(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with copies removed across pages."""
    return clean_unique(spark, folder)


def top_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k stations with the highest average daily ridership."""
    return analytics.top_stations(clean_unique(spark, folder), k)


def hourly_top_stations_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw pages to the ten busiest stations in one job, with no file written."""
    return analytics.top_stations(clean_unique(spark, folder), 10)


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Ridership per hour of day, ranked."""
    return analytics.peak_hours(clean_unique(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ridership by weekday."""
    return analytics.weekday_profile(clean_unique(spark, folder))


def line_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Ridership per line, in full and split evenly."""
    return analytics.line_ridership(clean_unique(spark, folder),
                                    read_table(spark, folder, "station_lines"))


def holiday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday ridership against ordinary days."""
    return analytics.holiday_effect(clean_unique(spark, folder),
                                    read_table(spark, folder, "holidays"))


def station_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Station totals, shares and exact quartiles of daily totals."""
    return analytics.station_distribution(clean_unique(spark, folder), exact=True)


def station_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Station totals, shares and sketch-based quartiles of daily totals."""
    return analytics.station_distribution(clean_unique(spark, folder), exact=False)


def station_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average ridership of every station at every hour of day, for station dashboards."""
    return analytics.station_hour_profile(clean_unique(spark, folder))
