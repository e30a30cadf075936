"""Endpoint responses: record parsing, rejected bodies, collection, manifest and resume."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys

from pyspark import cloudpickle

from farebox.sources import api, raw_pages
from farebox.sources.api_source import HourlyEndpointReader, HourlyEndpointSource

SCHEMA = ("request_id long, page long, slice_start timestamp_ntz, slice_end timestamp_ntz, "
          "page_offset long, page_limit int, http_status int, requested_at timestamp_ntz, "
          "body string")

# Made-up responses: records, an empty end-of-slice page, errors and a truncated body.
REC = ('{"transit_timestamp":"2023-01-01T04:00:00.000","station_complex_id":"7",'
       '"ridership":"12","georeference":{"type":"Point","coordinates":[-73.9,40.7]},'
       '"transfers":null,"unknown":"x"}')


def responses(spark, rows):
    t0 = dt.datetime(2023, 1, 1)
    data = [(rid, page, t0, t0 + dt.timedelta(days=31), off, 100, status,
             t0 + dt.timedelta(minutes=rid), body) for rid, page, off, status, body in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_records_and_rejected(spark):
    df = responses(spark, [
        (1, 9, 0, 200, f"[{REC},{REC}]"), (2, 9, 2, 200, "[]"),
        (3, 10, 0, 500, '{"error": true}'), (4, 10, 0, 200, f"[{REC}"),
        (5, 10, 0, 200, None), (6, 10, 0, 200, "<html></html>"), (7, 10, 0, 200, f"[{REC}]")])
    records, rejected = api.json_records(df)
    rows = records.collect()
    assert len(rows) == 3
    r = rows[0]
    assert r["ridership"] == "12" and r["transfers"] is None and r["borough"] is None
    assert r["georeference"] == '{"type":"Point","coordinates":[-73.9,40.7]}'
    assert sorted(x["request_id"] for x in rejected.collect()) == [4, 5, 6]


def test_latest_success_counts_once(spark):
    df = responses(spark, [(1, 9, 0, 200, f"[{REC}]"), (2, 9, 0, 200, f"[{REC},{REC}]"),
                           (3, 9, 0, 503, "<html/>")])
    assert api.response_records(df).count() == 2


def test_collection_writes_pages_then_manifest(spark, scratch):
    df = responses(spark, [(1, 9, 0, 500, "{}"), (2, 9, 0, 200, f"[{REC},{REC}]"),
                           (3, 9, 2, 200, "[]"), (4, 10, 0, 200, f"[{REC}]")])
    pages, manifest = os.path.join(scratch, "raw"), os.path.join(scratch, "manifest")
    records = api.collect_pages(df, pages, manifest)
    assert records.count() == 3
    done = {r["page"]: r["n_rows"] for r in spark.read.parquet(manifest).collect()}
    assert done == {9: 2, 10: 1}
    back = raw_pages.scan_raw_pages(spark, pages)
    assert back.groupBy("page").count().orderBy("page").collect()[0]["count"] == 2
    again = api.collect_pages(df, pages, manifest)
    assert again.count() == 0
    assert spark.read.parquet(manifest).count() == 2


def test_failed_page_stops_collection_and_marks_nothing(spark, scratch):
    df = responses(spark, [(1, 9, 0, 200, f"[{REC}]"), (2, 10, 0, 500, "{}"),
                           (3, 10, 0, 200, f"[{REC}")])
    pages, manifest = os.path.join(scratch, "raw"), os.path.join(scratch, "manifest")
    try:
        api.collect_pages(df, pages, manifest)
    except api.CollectionError as e:
        assert "page 10" in str(e)
        listed = str(e).split("listed in ")[1].split(";")[0]
        assert [tuple(r) for r in spark.read.parquet(listed).collect()] == [(10, 0)]
    else:
        raise AssertionError("a page whose requests all failed must stop the job")
    assert api.read_manifest(spark, manifest).count() == 0


def test_numbers_keep_their_text_and_only_objects_are_records(spark):
    # Made-up bodies: numbers of all kinds, digits inside strings, and arrays that hold more than objects.
    numbers = ('[{"ridership": 12.50, "transfers": 1e2, "latitude": -0.0, "borough": "7 \\" 12.50 \\\\", '
               '"georeference": {"at": [-73.90, 4, "x 1.0"]}, "longitude": true}]')
    bodies = [numbers, "[null]", f"[{REC},null]", f"[{REC},[{REC}]]", "[1]", "[]"]
    df = responses(spark, [(i, 1, i, 200, body) for i, body in enumerate(bodies)])
    records, rejected = api.json_records(df)
    (r,) = records.collect()
    assert (r.ridership, r.transfers, r.latitude, r.borough, r.longitude) == ("12.50", "1e2", "-0.0", '7 " 12.50 \\', "true")
    assert r.georeference == '{"at":[-73.90,4,"x 1.0"]}'
    assert sorted(x.request_id for x in rejected.collect()) == [1, 2, 3, 4]


def test_finishing_a_collection_leaves_saved_pages_alone_and_failed_ones_open(spark, scratch):
    pages, manifest = f"{scratch}/raw", f"{scratch}/manifest"
    saved = spark.createDataFrame([(9,), (9,), (99,)], "page long")
    rows = [(1, 9, 0, 200, f"[{REC}]"), (2, 10, 0, 503, None), (3, 10, 0, 200, f"[{REC},{REC}]"), (4, 11, 0, 200, f"[{REC}]"),
            (5, 11, 1, 500, "{}"), (6, 12, 0, 200, "[]")]
    report = lambda rows: [tuple(r) for r in api.finish_collection(responses(spark, rows), saved, pages, manifest).orderBy("page").collect()]
    assert report(rows) == [(9, "saved", 2, 2), (10, "fetched", 2, 4), (11, "failed", None, 4), (12, "fetched", 0, 4)]
    stored = lambda: sorted(r.page for r in raw_pages.scan_raw_pages(spark, pages).collect())
    assert stored() == [10, 10]
    again = report([*rows, (7, 11, 1, 200, f"[{REC}]")])
    assert again == [(9, "saved", 2, 2), (10, "saved", 2, 4), (11, "fetched", 2, 6), (12, "saved", 0, 6)]
    assert stored() == [10, 10, 11, 11]


class ListedAnswers:
    """Answers the requests of a slice from a list written in the options, one per attempt."""

    def __init__(self, answers):
        self.answers = answers

    def get(self, part, offset, limit):
        return tuple(self.answers[str(offset)].pop(0)) if self.answers.get(str(offset)) else (0, None)


class ListedReader(HourlyEndpointReader):
    def transport(self, part):
        return ListedAnswers(json.loads(self.options["answers"])[str(part.page)])


class ListedSource(HourlyEndpointSource):
    @classmethod
    def name(cls):
        return "listed_endpoint"

    def reader(self, schema):
        return ListedReader(self.options)


def _fetch(spark, rows):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ListedSource)
    answers = {}
    for _, page, offset, status, body in rows:
        answers.setdefault(page, {}).setdefault(offset, []).append((status, body))
    spec = [[p, "2023-01-01T00:00:00", "2023-02-01T00:00:00"] for p in answers]
    return (spark.read.format("listed_endpoint").option("slices", json.dumps(spec)).option("answers", json.dumps(answers))
                 .option("page_limit", "2").option("pause_seconds", "0").option("backoff_seconds", "0").load())


def test_endpoint_source_retries_and_pages(spark):
    rows = _fetch(spark, [(1, 9, 0, 503, "<html/>"), (2, 9, 0, 200, f"[{REC},{REC}]"),
                             (3, 9, 2, 200, f"[{REC}"), (4, 9, 2, 200, f"[{REC}]"),
                             (5, 9, 3, 200, "[]"), (6, 10, 0, 200, "[]")]).collect()
    assert len(rows) == 3 and {r["page"] for r in rows} == {9}
    assert rows[0]["georeference"] == '{"type":"Point","coordinates":[-73.9,40.7]}'


def test_endpoint_source_fails_when_every_attempt_fails(spark):
    rows = _fetch(spark, [(1, 9, 0, 500, "{}"), (2, 9, 0, 429, "{}")])
    try:
        rows.collect()
    except Exception as e:
        assert "every attempt failed" in str(e)
    else:
        raise AssertionError("a slice whose requests all fail must fail the job")
