"""Incremental maintenance: appending new rows without storing copies.

Rows already stored are found with a null-safe anti join on all data columns. Spark
plans ``<=>`` keys as an ordinary hash or sort-merge join, so the check scales with the
data; it also carries the partition column, so only the affected partitions of the
stored table need reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import cleaning
from farebox.operators.turnstile import numbered_files
from farebox.schemas import CLEAN_COLUMNS, TURNSTILE_DATA_COLUMNS
from farebox.sources import fs


def null_safe_anti_join(new: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``new`` that equal no row of ``stored`` in ``columns``; nulls match nulls."""
    cond = reduce(lambda a, b: a & b, [new[c].eqNullSafe(stored[c]) for c in columns])
    return new.join(stored.select(*columns), cond, "left_anti")


# The hashes of so many new rows at most are sent to every executor.
SMALL_BATCH = 5_000_000

# With more ranges of dates than this, all stored readings are compared.
MAX_DATE_RANGES = 50


def possible_copies(stored: DataFrame, fresh: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows whose hash occurs in ``fresh``, so that few of them are shuffled for the comparison.

    What a small batch costs then depends on its own rows, not on how many are stored. A batch of
    more than SMALL_BATCH rows is compared with all of ``stored``.
    """
    if fresh.count() > SMALL_BATCH:
        return stored
    hashes = fresh.select(F.xxhash64(*columns).alias("_hash"))
    same_types = [F.col(c).cast(fresh.schema[c].dataType) for c in columns]
    return stored.withColumn("_hash", F.xxhash64(*same_types)).join(F.broadcast(hashes), "_hash", "left_semi").drop("_hash")


def within_batch_range(stored: DataFrame, new: DataFrame, *columns: Column) -> DataFrame:
    """Stored rows that lie in the new batch's range of every column, or have no value there.

    One row of bounds narrows the stored side of a null-safe comparison, whatever the size of
    the batch; the comparison includes all that ``columns`` derive from, so its result is
    unchanged.
    """
    bounds = new.agg(*[f(c).alias(f"{f.__name__}{i}") for i, c in enumerate(columns) for f in (F.min, F.max)]).first()
    for i, column in enumerate(columns):
        low, high = bounds[f"min{i}"], bounds[f"max{i}"]
        near = column.between(F.lit(low), F.lit(high)) if low is not None else F.lit(False)
        stored = stored.where(near | column.isNull())
    return stored


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when nothing is stored."""
    if fs.has_data_files(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def refresh_readers(spark: SparkSession, path: str, table: str | None = None) -> None:
    """Make rows just appended visible to cached plans and catalog readers of the table."""
    spark.catalog.refreshByPath(path)
    if table:
        spark.catalog.refreshTable(table)


# ---------------------------------------------------------------------------
# Hourly rows


def new_hourly_rows(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fresh``, which has no copies, that are not already in ``stored``.

    Only stored rows in the range of dates that the new rows span are read; the range of years
    prunes whole partitions.
    """
    columns = [*CLEAN_COLUMNS, "year"]
    candidates = within_batch_range(stored, fresh, F.col("year"), F.col("date"))
    return null_safe_anti_join(fresh, possible_copies(candidates, fresh, columns), columns)


def _append_via(added: DataFrame, table_path: str, added_path: str | None,
                partition: str | None) -> int:
    from pyspark.sql import Observation
    spark = added.sparkSession
    obs = Observation("appended")
    counted = added.observe(obs, F.count(F.lit(1)).alias("n"))
    if added_path:
        counted.write.mode("overwrite").parquet(added_path)
        rows = spark.read.parquet(added_path)
    else:
        rows = counted
    writer = rows.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(table_path)
    return int(obs.get.get("n", 0))


def append_hourly_rows(new_clean: DataFrame, table_path: str, table: str | None = None,
                       added_path: str | None = None) -> int:
    """Append the new rows of ``new_clean`` to the stored clean table; return rows added.

    Replaying the same rows adds nothing. With ``added_path`` the added rows are first
    written there, as a record of the batch, and appended from that copy.
    """
    spark = new_clean.sparkSession
    fresh = cleaning.dedup_global(new_clean).persist()
    try:
        stored = read_or_empty(spark, table_path, fresh.schema)
        added = new_hourly_rows(fresh, stored).sortWithinPartitions("date")
        n = _append_via(added, table_path, added_path, "year")
    finally:
        fresh.unpersist()
    refresh_readers(spark, table_path, table)
    return n


# ---------------------------------------------------------------------------
# Turnstile readings


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the eleven data columns, with the first file
    (by name) that carried it."""
    files = numbered_files(raw)
    return (raw.join(files, "source_file", "left").groupBy(*TURNSTILE_DATA_COLUMNS).agg(F.min("_file").alias("_file"))
               .join(files, "_file", "left").select(*TURNSTILE_DATA_COLUMNS, "source_file"))


def unseen_readings(arriving: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct readings of ``arriving`` that match no stored one (nulls equal), with their first file.

    Both sides are grouped together, stored rows as file 0, so copies are combined before the one
    shuffle and nothing is sorted.
    """
    files = numbered_files(arriving)
    numbered = arriving.join(files, "source_file", "left").select(*TURNSTILE_DATA_COLUMNS, "_file")
    both = numbered.unionByName(stored.select(*TURNSTILE_DATA_COLUMNS, F.lit(0).alias("_file")))
    first = both.groupBy(*TURNSTILE_DATA_COLUMNS).agg(F.min("_file").alias("_file"))
    return first.where("_file > 0").join(files, "_file").select(*TURNSTILE_DATA_COLUMNS, "source_file")


def within_batch_dates(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored readings whose date text may occur in ``fresh``, or that have none.

    Dates are compared as text, in one range per first two characters (the month) and year, so that
    the Parquet scan skips what lies outside and odd texts do not widen the other ranges.
    """
    day = F.col("reading_date")
    year = F.substring(day, 7, 4)
    ranges = fresh.select(day).where(day.isNotNull()).distinct().groupBy(F.substring(day, 1, 2), year.alias("year")).agg(
        F.min(day).alias("low"), F.max(day).alias("high")).limit(MAX_DATE_RANGES + 1).collect()
    if len(ranges) > MAX_DATE_RANGES:
        return stored
    return stored.where(reduce(lambda a, r: a | (day.between(r["low"], r["high"]) & (year == r["year"])), ranges, day.isNull()))


def append_readings(new_raw: DataFrame, readings_path: str, table: str | None = None,
                    added_path: str | None = None) -> int:
    """Append the readings of ``new_raw`` not stored yet; return the number added.

    With ``added_path`` the added readings are first written there and appended from it.
    """
    from farebox.schemas import TURNSTILE_SCHEMA
    spark = new_raw.sparkSession
    stored = read_or_empty(spark, readings_path, TURNSTILE_SCHEMA)
    arriving = new_raw.select(*TURNSTILE_DATA_COLUMNS, "source_file").persist()
    try:
        added = unseen_readings(arriving, within_batch_dates(stored, arriving)).sortWithinPartitions("reading_date")
        n = _append_via(added, readings_path, added_path, None)
    finally:
        arriving.unpersist()
    refresh_readers(spark, readings_path, table)
    return n
