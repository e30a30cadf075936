"""Responses of the paged hourly ridership endpoint.

A *response table* has one row per request: ``request_id``, ``page`` (the time slice
being fetched), ``slice_start``, ``slice_end``, ``page_offset``, ``page_limit``,
``http_status``, ``requested_at`` and the raw ``body``. Such a table is what the live
data source (``api_source``) records, and what the collection job turns into raw pages.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import RAW_TEXT_COLUMNS
from farebox.sources import fs
from farebox.sources.raw_pages import write_raw_pages

log = logging.getLogger(__name__)

RECORD_SCHEMA = T.ArrayType(T.StructType([T.StructField(c, T.StringType())
                                          for c in RAW_TEXT_COLUMNS]))


class CollectionError(RuntimeError):
    """Raised when a page and offset has no successful response; no page is marked done."""


# One string (or none) and the number that may follow it, so that digits in strings are never met.
_STRING_THEN_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+")?+)(-?[0-9][0-9.eE+-]*+)?+'
# Private-use characters that mark numbers while a body is parsed.
_EDGE, _NUMBER = "\ue001", "\ue000"


def parse_records(body: F.Column | str = "body") -> F.Column:
    """The records of a JSON array of objects, with every number as the text it has in the body.

    Spark would write 12.50 as 12.5 and 1e2 as 100.0. Numbers are therefore marked and quoted
    before the parse, and the marks and quotes are taken off the fields again.
    """
    b = F.col(body) if isinstance(body, str) else body
    edged = F.regexp_replace(b, _STRING_THEN_NUMBER, f"$1{_EDGE}$2{_EDGE}")
    quoted = F.regexp_replace(F.replace(edged, F.lit(_EDGE * 2), F.lit("")), f"{_EDGE}([^{_EDGE}]+){_EDGE}", f'"{_NUMBER}$1"')
    plain = lambda field: F.regexp_replace(field, f'"?{_NUMBER}([0-9.eE+-]++)"?', "$1")
    return F.transform(F.from_json(quoted, RECORD_SCHEMA),
                       lambda r: F.struct(*[plain(r[c]).alias(c) for c in RAW_TEXT_COLUMNS]))


def body_is_record_array(body: F.Column | str = "body") -> F.Column:
    """True when the body is complete JSON holding an array of nothing but objects.

    Truncated text, HTML, error objects and arrays with a null or any other value are false; the
    test is a strict parse to a variant, so a malformed body can never be half-read.
    """
    b = F.col(body) if isinstance(body, str) else body
    elements = F.try_variant_get(F.try_parse_json(b), "$", "array<variant>")
    is_object = lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
    return F.coalesce(F.forall(elements, is_object), F.lit(False))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``succeeded``: status 200 with a body that is a JSON array of objects."""
    return responses.withColumn(
        "succeeded", (F.col("http_status") == 200) & body_is_record_array("body"))


def json_records(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split status-200 responses into record rows and rejected responses.

    Records: one row per JSON object, with ``request_id``, ``page``, ``page_offset`` and
    the twelve fields as text (strings as is, numbers and nested objects as JSON text,
    absent keys and JSON null as null). Rejected: ``request_id``, ``page``,
    ``page_offset`` and a ``reason`` for every status-200 body that is null or not a
    complete array of objects; such a body never vanishes unnoticed.
    """
    ok = classify_responses(responses.where(F.col("http_status") == 200))
    records = (ok.where("succeeded")
                 .select("request_id", "page", "page_offset",
                         F.inline(parse_records("body")))
                 .select("request_id", "page", "page_offset", *RAW_TEXT_COLUMNS))
    rejected = (ok.where(~F.col("succeeded"))
                  .select("request_id", "page", "page_offset",
                          F.when(F.col("body").isNull(), "null body")
                           .otherwise("not a JSON array of records").alias("reason")))
    return records, rejected


def latest_successes(responses: DataFrame) -> DataFrame:
    """The latest successful response (by ``requested_at``) of every page and offset.

    The table holds one row per request, so the grouped pick is over small rows; bodies
    travel only for the winners.
    """
    ok = classify_responses(responses).where("succeeded")
    best = (ok.groupBy("page", "page_offset")
              .agg(F.max_by("request_id", F.struct("requested_at", "request_id"))
                   .alias("request_id")))
    return responses.join(best, ["page", "page_offset", "request_id"], "left_semi")


def failed_offsets(responses: DataFrame) -> DataFrame:
    """Pages and offsets that have no successful response at all."""
    ok = classify_responses(responses)
    return (ok.groupBy("page", "page_offset")
              .agg(F.max(F.col("succeeded").cast("int")).alias("_any"))
              .where(F.col("_any") == 0).drop("_any"))


def response_records(responses: DataFrame) -> DataFrame:
    """Record rows (twelve text fields and ``page``) of the counted responses."""
    latest = latest_successes(responses)
    return latest.select("page", F.inline(parse_records("body"))).select(
        *RAW_TEXT_COLUMNS, "page")


def read_manifest(spark, manifest_path: str) -> DataFrame:
    """Finished pages and their row counts; empty when no page is finished yet."""
    if fs.has_data_files(spark, manifest_path):
        return spark.read.parquet(manifest_path)
    return spark.createDataFrame([], "page bigint, n_rows bigint")


def collect_pages(responses: DataFrame, pages_path: str, manifest_path: str) -> DataFrame:
    """Turn endpoint responses into numbered raw pages, keeping a manifest of finished pages.

    Pages already in the manifest are skipped. The job fails, marking nothing done, when a
    page and offset of the remaining pages has no successful response. Each remaining page
    is written as a raw CSV page with a header, values unchanged; only after that write has
    committed are (page, n_rows) appended to the manifest. Returns the collected records.
    """
    spark = responses.sparkSession
    manifest = read_manifest(spark, manifest_path)
    todo = responses.join(manifest.select("page"), "page", "left_anti")
    failures = failed_offsets(todo)
    if n_failed := failures.count():
        listed = f"{manifest_path.rstrip('/')}-failed-{uuid.uuid4().hex[:12]}"
        failures.write.parquet(listed)
        first = failures.orderBy("page", "page_offset").first()
        raise CollectionError(f"every request failed for {n_failed} pages and offsets, listed in "
                              f"{listed}; the first is page {first['page']} offset {first['page_offset']}")
    records = response_records(todo)
    write_raw_pages(records, pages_path, mode="replace")
    counts = records.groupBy("page").agg(F.count(F.lit(1)).alias("n_rows"))
    pages_done = todo.select("page").distinct().join(counts, "page", "left").fillna(0, ["n_rows"])
    pages_done.write.mode("append").parquet(manifest_path)
    log.info("collected pages into %s; manifest %s updated", pages_path, manifest_path)
    return records


def finish_collection(responses: DataFrame, saved_rows: DataFrame, pages_path: str, manifest_path: str) -> DataFrame:
    """Finish a stopped collection and report every wanted page: page, state, rows, running_total.

    Wanted pages are those of ``responses``. A page with rows in ``saved_rows``, or listed in the
    manifest, is ``saved`` and not fetched again. The others are ``fetched`` if every offset has a
    successful response: their records are stored as raw pages, and only then listed in the
    manifest. All others are ``failed``: nothing of them is stored, their rows are null, and they
    stay open for the next run without stopping this one. ``running_total`` sums rows in page order.
    """
    spark = responses.sparkSession
    listed = read_manifest(spark, manifest_path).select("page", "n_rows")
    saved = saved_rows.groupBy("page").agg(F.count(F.lit(1)).alias("n_rows")).unionByName(listed).groupBy("page").agg(
        F.max("n_rows").alias("saved_rows"))
    # The report reads what is known before this run, so it is kept apart from the manifest that grows.
    report = f"{manifest_path.rstrip('/')}-run-{uuid.uuid4().hex[:12]}"
    saved.join(responses.select("page").distinct(), "page", "left_semi").write.parquet(f"{report}/saved")
    saved = spark.read.parquet(f"{report}/saved")

    missing = responses.join(saved, "page", "left_anti")
    complete = missing.join(failed_offsets(missing).select("page"), "page", "left_anti")
    records = response_records(complete)
    write_raw_pages(records, pages_path, mode="replace")
    counts = records.groupBy("page").agg(F.count(F.lit(1)).alias("n_rows"))
    complete.select("page").distinct().join(counts, "page", "left").fillna(0, ["n_rows"]).write.parquet(f"{report}/fetched")
    fetched = spark.read.parquet(f"{report}/fetched")
    fetched.write.mode("append").parquet(manifest_path)

    state = F.when(F.col("saved_rows").isNotNull(), "saved").when(F.col("n_rows").isNotNull(), "fetched").otherwise("failed")
    pages = responses.select("page").distinct().join(saved, "page", "left").join(fetched, "page", "left").select(
        "page", state.alias("state"), F.coalesce("saved_rows", "n_rows").alias("rows"))
    return pages.withColumn("running_total", F.coalesce(F.sum("rows").over(Window.orderBy("page")), F.lit(0)))
