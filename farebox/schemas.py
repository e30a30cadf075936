"""Column lists and schemas of the raw, clean and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a raw hourly page, in the order the endpoint returns them.
RAW_TEXT_COLUMNS = [
    "transit_timestamp", "transit_mode", "station_complex_id", "station_complex",
    "borough", "payment_method", "fare_class_category", "ridership", "transfers",
    "latitude", "longitude", "georeference",
]

RAW_HOURLY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("page", T.LongType())])

# Columns of a typed hourly row (georeference dropped).
TEXT_COLUMNS = ["transit_mode", "station_complex_id", "station_complex", "borough",
                "payment_method", "fare_class_category"]
NUMERIC_COLUMNS = ["ridership", "transfers", "latitude", "longitude"]
TYPED_COLUMNS = ["transit_timestamp"] + TEXT_COLUMNS + NUMERIC_COLUMNS

# The fourteen clean columns: typed columns plus the derived time parts.
TIME_PART_COLUMNS = ["date", "hour", "day_of_week"]
CLEAN_COLUMNS = TYPED_COLUMNS + TIME_PART_COLUMNS

CLEAN_SCHEMA = T.StructType([
    T.StructField("transit_timestamp", T.TimestampNTZType()),
    T.StructField("transit_mode", T.StringType()),
    T.StructField("station_complex_id", T.StringType()),
    T.StructField("station_complex", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("fare_class_category", T.StringType()),
    T.StructField("ridership", T.DoubleType()),
    T.StructField("transfers", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
])

# A row is dropped when any of these is missing.
CRITICAL_COLUMNS = ["transit_timestamp", "station_complex_id", "station_complex", "ridership"]

# Columns the ridership table declares NOT NULL.
REQUIRED_COLUMNS = ["transit_timestamp", "station_complex_id", "station_complex",
                    "ridership", "date", "hour", "day_of_week"]

# Calendar years kept by the cleaning job.
YEARS = (2020, 2021, 2022, 2023, 2024)

# Stored ridership table: surrogate id, clean columns with whole counts, year partition.
RIDERSHIP_TABLE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(f.name, T.LongType() if f.name in ("ridership", "transfers") else f.dataType)
       for f in CLEAN_SCHEMA.fields]
    + [T.StructField("year", T.IntegerType())])

# Turnstile readings: a device is (control_area, unit, scp).
DEVICE = ["control_area", "unit", "scp"]
TURNSTILE_DATA_COLUMNS = ["control_area", "unit", "scp", "station", "linename", "division",
                          "reading_date", "reading_time", "reading_type", "entries", "exits"]
# Header names of the weekly turnstile files, in file order, beside our column names.
TURNSTILE_FILE_HEADERS = ["C/A", "UNIT", "SCP", "STATION", "LINENAME", "DIVISION",
                          "DATE", "TIME", "DESC", "ENTRIES", "EXITS"]

TURNSTILE_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in ("entries", "exits") else T.StringType())
     for c in TURNSTILE_DATA_COLUMNS])

TURNSTILE_SCHEMA = T.StructType(
    TURNSTILE_FILE_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
