"""Collection jobs over recorded endpoint responses (``api_pages``) of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.hourly_run import HourlyRun
from farebox.session import work_area
from farebox.sources import api
from farebox.sources.tables import read_table


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record rows of the status-200 responses; rejected bodies are listed separately."""
    records, _ = api.json_records(read_table(spark, folder, "api_pages"))
    return records


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Status-200 responses whose body is not a complete JSON array of records."""
    _, rejected = api.json_records(read_table(spark, folder, "api_pages"))
    return rejected


def collect_hourly_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the recorded responses into raw pages with a manifest; return the records."""
    out = work_area(spark, "collect")
    return api.collect_pages(read_table(spark, folder, "api_pages"), f"{out}/raw",
                             f"{out}/manifest")


def finish_resumed_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the pages that ``hourly_raw`` lacks and report every wanted page with a running total."""
    out = work_area(spark, "resumed")
    return api.finish_collection(read_table(spark, folder, "api_pages"), read_table(spark, folder, "hourly_raw"),
                                 f"{out}/raw", f"{out}/manifest")


def resume_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the collection, then tell which wanted pages were saved before and how many rows each holds."""
    saved = F.col("state") == "saved"
    return finish_resumed_collection(spark, folder).select("page", saved.alias("saved"), F.when(saved, F.col("rows")).alias("saved_rows"))


def full_hourly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch missing pages, clean all of them and load the rows; return the loaded table without ids."""
    run = HourlyRun(spark, work_area(spark, "hourly-run"))
    run.finish(read_table(spark, folder, "api_pages"), read_table(spark, folder, "hourly_raw"))
    return run.table().drop("id")
