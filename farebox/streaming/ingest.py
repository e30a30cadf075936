"""Structured Streaming ingestion of arriving hourly pages and weekly turnstile files.

Both streams are file streams: each run picks up only the files that arrived since the
last committed batch, as recorded in the query's checkpoint. Every micro-batch is
cleaned and deduplicated against the stored table in ``foreachBatch``, so a batch that
is re-run after a failure adds nothing twice, and a late file is stored like any other.
No watermark or state store is needed: the stored table is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import cleaning
from farebox.plans import incremental
from farebox.schemas import RAW_TEXT_COLUMNS
from farebox.sources.raw_pages import CSV_READ_OPTIONS, PAGE_IN_PATH
from farebox.sources.turnstile_files import stream_turnstile_files


def stream_raw_pages(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw CSV pages under ``path`` as a stream, with ``page`` from each file's location.

    A stream needs a fixed schema, so files must have the standard column order; one with
    another header stops the stream. ``scan_raw_pages`` aligns headers by name in a batch read.
    """
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS])
    reader = spark.readStream.options(**CSV_READ_OPTIONS | {"enforceSchema": "false"}).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(path)
    page = F.regexp_extract(F.col("_metadata.file_path"), PAGE_IN_PATH, 1)
    return df.select(*RAW_TEXT_COLUMNS, page.try_cast("long").alias("page")).where(
        F.col("page").isNotNull())


def start_hourly_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1,
                        available_now: bool = True, table: str | None = None) -> StreamingQuery:
    """Clean each arriving raw page and append only rows not already stored."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        incremental.append_hourly_rows(cleaning.clean_rows(batch), table_path, table)

    stream = stream_raw_pages(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_turnstile_ingest(spark: SparkSession, source: str, readings_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = 1,
                           available_now: bool = True, table: str | None = None) -> StreamingQuery:
    """Store the readings of each arriving weekly file that match no stored reading."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        incremental.append_readings(batch, readings_path, table)

    stream = stream_turnstile_files(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
