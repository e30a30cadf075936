"""A Spark data source for the paged hourly ridership endpoint.

The driver plans one input partition per time slice; executors page through their slice
with ``$limit``/``$offset`` in the order of timestamps and row ids, with a token header, a request timeout,
a bounded number of retries with back-off, and a pause between requests. A failed
request is never mistaken for the end of the data: the task fails after its retries and
Spark's task retry takes over.

The token comes from the environment variable named by ``token_env``. To reach the records some
other way, derive from ``HourlyEndpointReader`` and override ``transport``.

Usage::

    spark.dataSource.register(HourlyEndpointSource)
    df = (spark.read.format("farebox_hourly_endpoint")
               .option("slices", json.dumps([[page, start_iso, end_iso], ...]))
               .option("url", URL).load())
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from farebox.schemas import RAW_HOURLY_SCHEMA, RAW_TEXT_COLUMNS

# Records asked for per request, and the pause after each request, as the endpoint's
# published usage allows.
PAGE_LIMIT = 500_000
PAUSE_SECONDS = 0.5


class SlicePartition(InputPartition):
    """One half-open time slice ``[start, end)``; the last slice includes its end."""

    def __init__(self, page: int, start: str, end: str, last: bool):
        super().__init__(page)
        self.page, self.start, self.end, self.last = page, start, end, last


class FetchFailed(RuntimeError):
    """Raised when every attempt of a request failed."""


def _field_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value)


def parse_body(body: str | None) -> list[dict] | None:
    """Records of a response body, or None when it is not a complete JSON array of objects."""
    if body is None:
        return None
    try:
        data = json.loads(body)
    except ValueError:
        return None
    if not isinstance(data, list) or not all(isinstance(r, dict) for r in data):
        return None
    return data


class HttpTransport:
    """GET requests against the live endpoint."""

    def __init__(self, url: str, token: str | None, timeout: float):
        self.url, self.token, self.timeout = url, token, timeout

    def get(self, part: SlicePartition, offset: int, limit: int) -> tuple[int, str | None]:
        op = "<=" if part.last else "<"
        params = {
            "$limit": str(limit), "$offset": str(offset), "$order": "transit_timestamp ASC, :id ASC",
            "$where": (f"transit_timestamp >= '{part.start}' AND "
                       f"transit_timestamp {op} '{part.end}'"),
        }
        req = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(params)}")
        if self.token:
            req.add_header("X-App-Token", self.token)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None


class HourlyEndpointReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.slices = json.loads(options.get("slices", "[]"))

    def partitions(self) -> list[InputPartition]:
        n = len(self.slices)
        return [SlicePartition(int(p), s, e, i == n - 1)
                for i, (p, s, e) in enumerate(self.slices)]

    def transport(self, part: SlicePartition) -> HttpTransport:
        """What sends the requests of one slice: an object with a method ``get``."""
        token_env = self.options.get("token_env")
        token = os.environ.get(token_env) if token_env else None
        return HttpTransport(self.options["url"], token,
                             float(self.options.get("timeout_seconds", "60")))

    def read(self, partition: SlicePartition) -> Iterator[tuple]:
        transport = self.transport(partition)
        limit = int(self.options.get("page_limit", str(PAGE_LIMIT)))
        retries = int(self.options.get("retries", "5"))
        pause = float(self.options.get("pause_seconds", str(PAUSE_SECONDS)))
        backoff = float(self.options.get("backoff_seconds", "1.0"))
        offset = 0
        while True:
            records = None
            for attempt in range(retries + 1):
                status, body = transport.get(partition, offset, limit)
                records = parse_body(body) if status == 200 else None
                if pause:
                    time.sleep(pause)
                if records is not None:
                    break
                if backoff:
                    time.sleep(backoff * (2 ** attempt))
            if records is None:
                raise FetchFailed(f"slice {partition.page} offset {offset}: every attempt failed")
            if not records:
                return
            for r in records:
                yield tuple(_field_text(r.get(c)) for c in RAW_TEXT_COLUMNS) + (partition.page,)
            offset += len(records)


class HourlyEndpointSource(DataSource):
    """``spark.read.format("farebox_hourly_endpoint")``: hourly records by time slice."""

    @classmethod
    def name(cls) -> str:
        return "farebox_hourly_endpoint"

    def schema(self) -> StructType:
        return RAW_HOURLY_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return HourlyEndpointReader(self.options)
