"""Dated backups of stored tables.

A backup is a new folder with a copy of every table. It is listed in ``complete`` only after each
copy has been read back and found to hold the same rows as its table, so a backup that stopped
midway is never restored, and a later one never touches an earlier one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources import fs


#: Groups of rows that are compared by sums of hashes before their rows are compared.
GROUPS = 4096


class BackupError(RuntimeError):
    """Raised when a copy differs from its table, or when there is no complete backup."""


def _row_hash(columns: list[str], seed: int = 0) -> Column:
    """Hash of a whole row. Spark's hash passes over nulls, so their places are hashed too."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def _fingerprint(table: DataFrame) -> tuple:
    """Row count and a sum of row hashes, which do not depend on the order of rows."""
    hashed = _row_hash(sorted(table.columns)).cast("decimal(38,0)")
    return tuple(table.agg(F.count(F.lit(1)), F.coalesce(F.sum(hashed), F.lit(0))).first())


def complete_backups(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete backups under ``folder``, oldest first."""
    if not fs.has_data_files(spark, f"{folder}/complete"):
        return []
    return sorted(r["backup"] for r in spark.read.parquet(f"{folder}/complete").select("backup").distinct().collect())


def back_up(spark: SparkSession, tables: Mapping[str, str], folder: str) -> str:
    """Copy the tables (name to path) into a new dated backup, check it, and return its name."""
    name = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    rows = []
    for table, path in tables.items():
        stored, copy = spark.read.parquet(path), f"{folder}/{name}/{table}"
        stored.write.parquet(copy)
        if (found := _fingerprint(spark.read.parquet(copy))) != _fingerprint(stored):
            raise BackupError(f"the copy of {table} in {folder}/{name} differs from {path}")
        rows.append((name, table, found[0]))
    spark.createDataFrame(rows, "backup string, table_name string, n_rows bigint").coalesce(1).write.mode("append").parquet(f"{folder}/complete")
    return name


def restore(spark: SparkSession, folder: str, target: str, partitions: Mapping[str, list[str]] | None = None) -> dict[str, str]:
    """Write the tables of the latest complete backup to the new folder ``target``; return their paths.

    ``partitions`` names the partition columns of tables that have some. Tables that exist in
    ``target`` are never overwritten.
    """
    names = complete_backups(spark, folder)
    if not names:
        raise BackupError(f"no complete backup under {folder}")
    listed = spark.read.parquet(f"{folder}/complete").where(F.col("backup") == names[-1])
    paths = {}
    for table in sorted(r["table_name"] for r in listed.collect()):
        paths[table] = f"{target}/{table}"
        by = (partitions or {}).get(table, [])
        spark.read.parquet(f"{folder}/{names[-1]}/{table}").write.partitionBy(*by).parquet(paths[table])
    return paths


def differing_rows(sides: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Counts per group of rows, and the rows of all groups that are not the same on both sides.

    ``_n`` is 1 in rows of one side and -1 in those of the other. Each side is read where it lies and
    only sums of two 64-bit hashes per group are shuffled, whatever the size of the tables.
    """
    hashes = {f"_h{seed}": _row_hash(columns, seed) for seed in (0, 1)}
    grouped = sides.withColumns(hashes).withColumn("_group", F.pmod("_h0", F.lit(GROUPS)).cast("int"))
    # Halves of the hashes are added, so that no sum overflows.
    halves = [half for h in hashes for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = grouped.groupBy("_group").agg(
        F.count_if(F.col("_n") > 0).alias("_old"), F.count_if(F.col("_n") < 0).alias("_new"),
        *[F.sum(half * F.col("_n")).alias(f"_sum{i}") for i, half in enumerate(halves)])
    differ = sums.where(" or ".join(["_old != _new", *[f"_sum{i} != 0" for i in range(len(halves))]])).select("_group")
    return sums, grouped.join(F.broadcast(differ), "_group", "left_semi").select(*columns, "_n")


def compare_tables(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after, rows that are missing and rows that are new.

    Rows are compared in all columns with nulls equal, and repeated rows count as often as they occur.
    Only groups of rows whose hashes differ are shuffled to be compared row by row.
    """
    report = None
    for name, old in before.items():
        sides = old.withColumn("_n", F.lit(1)).unionByName(after[name].select(*old.columns).withColumn("_n", F.lit(-1)))
        sums, rows = differing_rows(sides, old.columns)
        changed = rows.groupBy(*old.columns).agg(F.sum("_n").alias("_more")).agg(
            F.coalesce(F.sum(F.greatest("_more", F.lit(0))), F.lit(0)).alias("missing_rows"),
            F.coalesce(F.sum(F.greatest(-F.col("_more"), F.lit(0))), F.lit(0)).alias("extra_rows"))
        one = sums.agg(F.coalesce(F.sum("_old"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("_new"), F.lit(0)).alias("rows_restored")).crossJoin(
            changed).select(F.lit(name).alias("table_name"), "*")
        report = one if report is None else report.unionByName(one)
    return report
