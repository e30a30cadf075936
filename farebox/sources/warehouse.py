"""Year-partitioned stores of clean rows and the stored ridership table.

- The *year store* holds clean hourly rows as Parquet partitioned by ``year``; a read
  of one year touches only that partition.
- The *ridership table* holds loaded rows with surrogate ids, whole-number counts and
  the ``year`` partition. Loads check the required columns first and write in one job.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.profiling import ConstraintViolation
from farebox.schemas import (
    CLEAN_COLUMNS, CLEAN_SCHEMA, REQUIRED_COLUMNS, RIDERSHIP_TABLE_SCHEMA, YEARS)
from farebox.sources import fs

log = logging.getLogger(__name__)

# Buckets per date when numbering rows, so a date holding a large share of the rows is
# numbered by many tasks rather than one.
ID_BUCKETS_PER_DATE = 64


def _writer(df: DataFrame, mode: str):
    w = df.write.partitionBy("year")
    if mode == "replace":
        return w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if mode == "append":
        return w.mode("append")
    raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")


def write_years(clean: DataFrame, path: str, mode: str = "append") -> None:
    """Store clean rows by year; ``replace`` rewrites only the years present in ``clean``."""
    _writer(clean, mode).parquet(path)


def _year_path(path: str, year: int) -> str:
    return f"{path.rstrip('/')}/year={year}"


def present_years(spark: SparkSession, path: str, years: Sequence[int] = YEARS) -> list[int]:
    """The requested years that have stored rows; each absent year gives a warning."""
    found = []
    for y in years:
        if fs.has_data_files(spark, _year_path(path, y)):
            found.append(y)
        else:
            warnings.warn(f"no stored rows for year {y} under {path}; skipped", stacklevel=2)
    return found


def read_years(spark: SparkSession, path: str, years: Sequence[int] = YEARS,
               schema=None) -> DataFrame:
    """Rows of the requested years in one scan, pruned to their partitions.

    Absent years are skipped with a warning; with none present the result is empty.
    """
    found = present_years(spark, path, years)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    if not found:
        empty_schema = schema if schema is not None else _stored_schema(spark, path)
        return spark.createDataFrame([], empty_schema)
    df = reader.parquet(path)
    return df.where(F.col("year").isin(found))


def _stored_schema(spark: SparkSession, path: str):
    if fs.has_data_files(spark, path):
        return spark.read.parquet(path).schema
    from pyspark.sql import types as T
    return T.StructType(CLEAN_SCHEMA.fields + [T.StructField("page", T.LongType()),
                                               T.StructField("year", T.IntegerType())])


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Stored rows of one year; an absent year gives no rows and a warning."""
    return read_years(spark, path, [year])


# Text keeps its white space and timestamps their microseconds on the way out and back.
EXPORT_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
                  "ignoreTrailingWhiteSpace": False,
                  "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_clean_csv(clean: DataFrame, path: str) -> None:
    """Write the fourteen clean columns as one CSV data set with a header, replacing any
    earlier export."""
    clean.select(*CLEAN_COLUMNS).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean CSV export back with the clean types."""
    return spark.read.options(**EXPORT_OPTIONS, multiLine=True).schema(CLEAN_SCHEMA).csv(path)


# ---------------------------------------------------------------------------
# The ridership table


def ridership_table_ddl(name: str, path: str) -> str:
    """DDL of the ridership table: Parquet at ``path``, partitioned by year."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RIDERSHIP_TABLE_SCHEMA.fields)
    return (f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"PARTITIONED BY (year) LOCATION '{path}'")


def create_ridership_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the ridership table if absent; safe to repeat."""
    spark.sql(ridership_table_ddl(name, path))


def load_check(rows: DataFrame) -> DataFrame:
    """Per year: row count, nulls in required columns and fractional counts, in one pass."""
    frac = [F.count_if(F.col(c).isNotNull() & (F.col(c) != F.floor(c))).alias(f"frac_{c}")
            for c in ("ridership", "transfers")]
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_COLUMNS]
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), *nulls, *frac)


def with_whole_counts(rows: DataFrame) -> DataFrame:
    """Rows whose ridership and transfers are whole numbers or null, as the load requires."""
    for c in ("ridership", "transfers"):
        rows = rows.where(F.col(c).isNull() | (F.col(c) == F.floor(c)))
    return rows


def assert_loadable(report: list) -> None:
    """Raise ``ConstraintViolation`` when the load check found nulls or fractional counts."""
    bad = {}
    for r in report:
        for k, v in r.asDict().items():
            if k not in ("year", "rows") and v:
                bad[k] = bad.get(k, 0) + v
    if bad:
        raise ConstraintViolation(f"load refused, nothing written: {bad}")


def with_surrogate_ids(rows: DataFrame, start: int | F.Column) -> DataFrame:
    """Number rows ``start+1 ... start+n``; rows of an earlier date get lower ids.

    Rows of each date are spread over buckets by a hash of their values; a small table
    of counts per (date, bucket) gives each bucket its offset through a running sum, and
    rows are numbered within their bucket. No step gathers all rows, or all rows of one
    date, into one task. Rows are range-partitioned by (date, bucket) for the numbering,
    so each task, and so each written file, holds a contiguous run of dates, which keeps
    the row-group statistics of the stored table selective for date lookups. Buckets and
    order depend only on the rows, so a re-run task or another layout gives the same ids.
    """
    keyed = rows.withColumn("_b", F.pmod(F.xxhash64(*rows.columns), F.lit(ID_BUCKETS_PER_DATE)))
    counts = keyed.groupBy("date", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("date", "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("date", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_off"))
    within = Window.partitionBy("date", "_b").orderBy(*rows.columns)
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    ranged = keyed.repartitionByRange("date", "_b")
    return (ranged.join(offsets, ["date", "_b"])
                  .withColumn("id", (start_col + F.col("_off") + F.row_number().over(within))
                              .cast("long"))
                  .drop("_b", "_off"))


def stored_max_id(spark: SparkSession, path: str) -> int:
    """Largest id stored at ``path``; 0 for an empty or absent table."""
    if not fs.has_data_files(spark, path):
        return 0
    top = spark.read.parquet(path).agg(F.max("id")).collect()[0][0]
    return int(top or 0)


def load_ridership_rows(rows: DataFrame, path: str, mode: str = "append",
                        name: str | None = None) -> DataFrame:
    """Load clean rows into the ridership table at ``path``.

    Checks the required columns and whole-number counts first and writes nothing when
    a check fails; then numbers the rows after the largest stored id, converts counts to
    whole numbers and writes all rows in one job. ``mode="replace"`` rewrites only the
    years present in ``rows``. Returns the rows loaded per year.
    """
    spark = rows.sparkSession
    if name:
        create_ridership_table(spark, name, path)
    report = load_check(rows).collect()
    assert_loadable(report)
    start = stored_max_id(spark, path)
    numbered = with_surrogate_ids(rows, start)
    out = numbered.select(*[
        F.col(f.name).cast("long").alias(f.name) if f.name in ("ridership", "transfers")
        else F.col(f.name) for f in RIDERSHIP_TABLE_SCHEMA.fields])
    _writer(out.sortWithinPartitions("year", "date", "station_complex_id", "hour"),
            mode).parquet(path)
    if name:
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
    per_year = [(r["year"], r["rows"]) for r in report]
    log.info("loaded into %s: %s", path, dict(per_year))
    return spark.createDataFrame(per_year, "year int, row_count bigint")


def read_ridership_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored ridership table with its declared column order."""
    return spark.read.parquet(path).select(*[f.name for f in RIDERSHIP_TABLE_SCHEMA.fields])


def keyed_lookup(table: DataFrame, date: str | None = "2023-06-15",
                 station_complex_id: str | None = None, hour: int | None = 8) -> DataFrame:
    """Stored rows matching every given key; a key left out does not filter.

    A date also fixes the ``year`` partition, so the scan reads one partition; the table's
    files are written sorted by date, so row-group statistics skip most of it as well.
    """
    out = table
    if date is not None:
        d = F.lit(date).cast("date")
        out = out.where((F.col("year") == F.year(d)) & (F.col("date") == d))
    if station_complex_id is not None:
        out = out.where(F.col("station_complex_id") == F.lit(station_complex_id))
    if hour is not None:
        out = out.where(F.col("hour") == F.lit(hour))
    return out
