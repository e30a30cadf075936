"""The whole hourly run: finish the collection, clean all pages, load the ridership table.

Each stage writes to a new folder and is entered in ``stages`` only when all its output is stored.
A run that stopped starts again with its first unfinished stage and leaves finished ones alone.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.storage import run_cleaning
from farebox.schemas import RAW_TEXT_COLUMNS
from farebox.sources import api, fs, raw_pages, warehouse

log = logging.getLogger(__name__)


class HourlyRun:
    """One run, kept under ``folder``, which all executors must reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def stages(self) -> dict[str, dict]:
        """Finished stages in order, each with its output folder (``path``) and its row counts."""
        path = f"{self.folder}/stages"
        if not fs.has_data_files(self.spark, path):
            return {}
        return {r["stage"]: json.loads(r["report"]) for r in self.spark.read.parquet(path).orderBy("at").collect()}

    def _stage(self, name: str, work: Callable[[str], dict]) -> str:
        done = self.stages()
        if name not in done:
            path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
            done[name] = {**work(path), "path": path}
            row = (len(done), name, json.dumps(done[name]))
            self.spark.createDataFrame([row], "at int, stage string, report string").coalesce(1).write.mode("append").parquet(
                f"{self.folder}/stages")
            log.info("%s finished: %s", name, done[name])
        return done[name]["path"]

    def finish(self, responses: DataFrame, saved: DataFrame) -> dict[str, dict]:
        """Do all stages that are not finished and return the reports of all.

        ``responses`` are those of the endpoint, ``saved`` the raw rows of pages saved before. A page
        whose requests failed is reported and left out. Rows with a fractional count are set aside.
        """
        def collect(path: str) -> dict:
            pages = api.finish_collection(responses, saved, f"{path}/raw", f"{path}/manifest")
            states = pages.groupBy("state").agg(F.count("*").alias("pages"), F.sum("rows").alias("rows")).collect()
            failed = [r["page"] for r in pages.where("state = 'failed'").select("page").orderBy("page").collect()]
            return {"pages": {r["state"]: r["pages"] for r in states}, "rows": {r["state"]: r["rows"] for r in states}, "failed": failed}

        collected = self._stage("collect", collect)

        def clean(path: str) -> dict:
            raw = saved.select(*RAW_TEXT_COLUMNS, "page")
            if fs.has_data_files(self.spark, f"{collected}/raw"):
                raw = raw.unionByName(raw_pages.scan_raw_pages(self.spark, f"{collected}/raw", align_headers=False))
            report = run_cleaning(raw, path)
            return {"rows_per_year": report.rows_per_year, **report.totals}

        cleaned = self._stage("clean", clean)

        def load(path: str) -> dict:
            rows = warehouse.read_years(self.spark, cleaned).drop("page")
            loaded = warehouse.load_ridership_rows(warehouse.with_whole_counts(rows), path)
            return {"rows_per_year": {r["year"]: r["row_count"] for r in loaded.collect()}}

        self._stage("load", load)
        return self.stages()

    def table(self) -> DataFrame:
        """The loaded ridership table."""
        return warehouse.read_ridership_table(self.spark, self.stages()["load"]["path"])
