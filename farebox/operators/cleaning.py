"""Cleaning of raw hourly rows: types, routing, filters, time parts and copies.

Every step is a DataFrame -> DataFrame function built from Spark expressions, so a
chain of them is one scan followed by projections and filters that Catalyst fuses
into a single generated stage. Only the copy removal shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import (
    MISSING_TOKENS, day_name, null_if_missing, parse_timestamp_lenient, to_double)
from farebox.schemas import (
    CLEAN_COLUMNS, CRITICAL_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS, YEARS)

# Bounds of a plausible hourly count at one station, payment method and fare class.
MIN_RIDERSHIP = 0
MAX_RIDERSHIP = 100_000

# Default range of the collection: calendar 2023, both ends included.
RANGE_START = "2023-01-01T00:00:00"
RANGE_END = "2023-12-31T23:59:59"


def conform_types(raw: DataFrame, missing_tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Typed hourly rows: missing-value tokens become null, counts and coordinates doubles.

    Other text is kept byte for byte. The timestamp is parsed leniently and
    georeference is dropped. ``page`` is kept when present.
    """
    tokens = list(missing_tokens)
    cols = [parse_timestamp_lenient(null_if_missing("transit_timestamp", tokens))
            .alias("transit_timestamp")]
    cols += [null_if_missing(c, tokens).alias(c) for c in TEXT_COLUMNS]
    cols += [to_double(null_if_missing(c, tokens)).alias(c) for c in NUMERIC_COLUMNS]
    if "page" in raw.columns:
        cols.append(F.col("page"))
    return raw.select(*cols)


def time_range_filter(typed: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Keep rows with ``start <= transit_timestamp <= end``; null timestamps go."""
    ts = F.col("transit_timestamp")
    return typed.where(ts.between(F.lit(start).cast("timestamp_ntz"),
                                  F.lit(end).cast("timestamp_ntz")))


def year_filter(typed: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Route rows to the given calendar years, adding ``year``; other years and null times go."""
    year = F.year("transit_timestamp")
    return typed.withColumn("year", year).where(F.col("year").isin(list(years)))


def drop_null_critical(df: DataFrame, critical: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Drop rows missing any critical value."""
    return df.na.drop(how="any", subset=list(critical))


def ridership_range_filter(df: DataFrame, low: float = MIN_RIDERSHIP,
                           high: float = MAX_RIDERSHIP) -> DataFrame:
    """Keep rows with ``low <= ridership <= high``; out-of-range rows are dropped, not clamped."""
    return df.where(F.col("ridership").between(low, high))


def derive_time_parts(df: DataFrame) -> DataFrame:
    """Add calendar ``date``, ``hour`` (0-23) and full ``day_of_week`` of the wall-clock time."""
    ts = F.col("transit_timestamp")
    return (df.withColumn("date", ts.cast("date"))
              .withColumn("hour", F.hour(ts))
              .withColumn("day_of_week", day_name(ts.cast("date"))))


def clean_rows(raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Typed, routed, filtered rows with time parts, before any copy is removed.

    Columns: the fourteen clean columns, then ``page`` (when present) and ``year``.
    """
    df = conform_types(raw)
    df = year_filter(df, years)
    df = drop_null_critical(df)
    df = ridership_range_filter(df)
    df = derive_time_parts(df)
    tail = (["page"] if "page" in df.columns else []) + ["year"]
    return df.select(*CLEAN_COLUMNS, *tail)


def dedup_within_page(df: DataFrame) -> DataFrame:
    """Keep one row of each group equal in all clean columns and ``page``; nulls match.

    Copies on different pages both stay.
    """
    return df.dropDuplicates(CLEAN_COLUMNS + ["page"])


def clean_page(raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """The page-by-page cleaning: ``clean_rows`` followed by copy removal within each page."""
    return dedup_within_page(clean_rows(raw, years))


def dedup_global(clean: DataFrame) -> DataFrame:
    """One row per distinct combination of the fourteen clean columns; the page is dropped.

    Works on the output of ``clean_page`` or directly on ``clean_rows``: removing copies
    within pages first never changes the distinct set, so the analytics skip that shuffle.
    """
    return clean.select(*CLEAN_COLUMNS, F.year("transit_timestamp").alias("year")).distinct()


def clean_unique_rows(raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Raw hourly rows to the deduplicated input of all hourly analytics, in one shuffle.

    Copies are removed before the time parts are derived, so these are not shuffled.
    """
    df = ridership_range_filter(drop_null_critical(year_filter(conform_types(raw), years)))
    typed = [c for c in CLEAN_COLUMNS if c not in ("date", "hour", "day_of_week")]
    return derive_time_parts(df.select(*typed).distinct()).select(
        *CLEAN_COLUMNS, F.year("transit_timestamp").alias("year"))


__all__ = [
    "MAX_RIDERSHIP", "MIN_RIDERSHIP", "RANGE_END", "RANGE_START",
    "clean_page", "clean_rows", "clean_unique_rows", "conform_types", "dedup_global",
    "dedup_within_page", "derive_time_parts", "drop_null_critical", "ridership_range_filter",
    "time_range_filter", "year_filter",
]
