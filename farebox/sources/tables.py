"""Reading the input tables of a data folder.

A data folder holds one Parquet data set per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; Parquet scans prune columns and push filters."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register each table of ``folder`` as a temporary view of the same name, for SQL use."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
