"""Profiling and audit jobs over the raw and clean hourly rows of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import cleaning, profiling
from farebox.plans.hourly import clean_unique, raw_hourly


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Exact statistics of the numeric clean columns."""
    return profiling.describe_numeric(clean_unique(spark, folder), exact=True)


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the numeric clean columns with sketch-based quartiles."""
    return profiling.describe_numeric(clean_unique(spark, folder), exact=False)


def describe_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of ridership before any filter."""
    return profiling.describe_ridership(raw_hourly(spark, folder))


def column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of each raw column."""
    return profiling.column_types(raw_hourly(spark, folder))


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count and inferred type of each raw column."""
    return profiling.column_info(raw_hourly(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw rows."""
    return profiling.row_count(raw_hourly(spark, folder))


def page_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw page with the running total."""
    return profiling.page_running_total(raw_hourly(spark, folder))


def profile_raw_page(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the lowest raw page."""
    return profiling.profile_raw_page(raw_hourly(spark, folder))


def rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per year, copies across pages counted."""
    return profiling.rows_per_year(cleaning.clean_page(raw_hourly(spark, folder)))


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after cleaning per page and year."""
    return profiling.cleaning_summary(raw_hourly(spark, folder))


def cleaning_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the cleaning job, including rows never routed to a year."""
    return profiling.cleaning_totals(raw_hourly(spark, folder))


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the required columns before critical nulls are dropped."""
    return profiling.enforce_not_null_report(raw_hourly(spark, folder))
