"""Weekly turnstile files: CSV with the header C/A, UNIT, SCP, STATION, LINENAME, DIVISION,
DATE, TIME, DESC, ENTRIES, EXITS.

Files are read with an explicit schema under clean column names, counters as 64-bit
integers, text untouched (surrounding spaces and empty text kept). The header line is
skipped rather than matched, so surrounding spaces in it do not matter. Each row carries
the name of its weekly file: the last path element, or the value of a
``source_file=<name>`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import TURNSTILE_DATA_COLUMNS, TURNSTILE_FILE_SCHEMA

# Only an unquoted empty field is missing; a quoted empty field ("") stays empty text.
# The reader reports unquoted empty fields as ``nullValue``, so a character that never
# occurs in the files keeps the two apart.
READ_OPTIONS = {"header": "true", "escape": '"', "recursiveFileLookup": "true",
                "mode": "PERMISSIVE", "nullValue": "\u0001"}


def source_file_of(path: F.Column) -> F.Column:
    """The weekly file name of a data file path (a URI, so %-escapes are decoded; a plus
    sign is kept as written)."""
    folder = F.regexp_extract(path, r"source_file=([^/]+)", 1)
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    chosen = F.when(folder != "", folder).otherwise(name)
    return F.url_decode(F.regexp_replace(chosen, r"\+", "%2B"))


def with_source_file(df: DataFrame) -> DataFrame:
    return df.select(*TURNSTILE_DATA_COLUMNS,
                     source_file_of(F.col("_metadata.file_path")).alias("source_file"))


def scan_turnstile_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every weekly file under ``path`` with the fixed schema, plus ``source_file``."""
    df = spark.read.options(**READ_OPTIONS).schema(TURNSTILE_FILE_SCHEMA).csv(path)
    return with_source_file(df)


def stream_turnstile_files(spark: SparkSession, path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The weekly files under ``path`` as a stream, oldest file first, plus ``source_file``."""
    reader = spark.readStream.options(**READ_OPTIONS).schema(TURNSTILE_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_source_file(reader.csv(path))
