"""Raw hourly pages as CSV files with a header.

Each page is its own file set under ``page=<n>``, written unchanged: no trimming,
quotes doubled, empty text written as an empty field. Pages are read back by header
name, so a file whose columns come in another order still lines up; the page number
comes from the file's location (``page=<n>`` or ``raw_page_<n>``).
"""

from __future__ import annotations

import csv
import io
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import RAW_TEXT_COLUMNS
from farebox.sources import fs

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}

PAGE_IN_PATH = r"(?:page=|raw_page_)(\d+)"


class NoRawPages(FileNotFoundError):
    """Raised when a raw page folder holds no page file."""


def write_raw_pages(pages: DataFrame, path: str, mode: str = "replace") -> None:
    """Write every page of ``pages`` as its own CSV file set with a header.

    ``mode="replace"`` overwrites only the pages present in ``pages`` (dynamic partition
    overwrite), so a rerun replaces pages rather than doubling them; ``"append"`` adds.
    Rows are gathered by page first, so a small page is one file; adaptive execution deals the
    rows of a large page out to several tasks and files.
    """
    writer = pages.hint("rebalance", F.col("page")).write.options(**CSV_WRITE_OPTIONS).partitionBy("page")
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.csv(path)


def _parse_header(line: str) -> list[str]:
    return [h.strip() for h in next(csv.reader(io.StringIO(line)))]


def page_headers(spark: SparkSession, path: str) -> DataFrame:
    """First line of every page file, found in a distributed scan of the files' first blocks."""
    text = (spark.read.format("text").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.csv").load(path))
    first_blocks = text.select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_pos")).where(F.col("block") == 0)
    return (first_blocks.groupBy("file_path")
                        .agg(F.min_by("value", "_pos").alias("header")))


def _standard_scan(spark: SparkSession, path: str, names: list[str],
                   columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c)
                       for c in columns],
                     F.regexp_extract(F.col("_metadata.file_path"), PAGE_IN_PATH, 1).alias("page"))


def scan_raw_pages(spark: SparkSession, path: str,
                   columns: list[str] = RAW_TEXT_COLUMNS,
                   align_headers: bool = True) -> DataFrame:
    """Read all raw page files under ``path`` aligned by header name, plus ``page``.

    The first line of every file is found by a distributed probe; the distinct header
    lines are few. With one header, all files are read in one scan under those names.
    With several, every file is read by position, joined to its own header by file path
    (a table of one row per file), and each wanted column is picked from the position its
    file's header gives it; the header rows themselves are dropped. No list of files ever
    passes through one task. Files whose location names no page are skipped. Raises
    ``NoRawPages`` when there is no page file at all.

    Finding the headers reads the first split of every file once more. When every file is
    known to carry the standard header (pages written by ``write_raw_pages``), pass
    ``align_headers=False`` to read them in one pass by position.
    """
    if not fs.has_data_files(spark, path):
        raise NoRawPages(f"no raw page files under {path}")
    if not align_headers:
        out = _standard_scan(spark, path, list(columns), columns)
    else:
        headers = page_headers(spark, path)
        variants = {r["header"]: _parse_header(r["header"])
                    for r in headers.select("header").distinct().collect()}
        if len(variants) == 1:
            out = _standard_scan(spark, path, next(iter(variants.values())), columns)
        else:
            warnings.warn(f"raw pages under {path} have {len(variants)} different headers; "
                          "aligned by name", stacklevel=2)
            out = _aligned_scan(spark, path, headers, variants, columns)
    return (out.withColumn("page", F.col("page").try_cast("long"))
               .where(F.col("page").isNotNull()))


def _aligned_scan(spark: SparkSession, path: str, headers: DataFrame,
                  variants: dict[str, list[str]], columns: list[str]) -> DataFrame:
    width = max(len(names) for names in variants.values())
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    options = dict(CSV_READ_OPTIONS, header="false")
    df = (spark.read.options(**options).schema(positional).csv(path)
               .withColumn("file_path", F.col("_metadata.file_path"))
               .join(headers, "file_path"))
    header_row = F.lit(False)
    for line, names in variants.items():
        same = F.col("header") == line
        for i, n in enumerate(names):
            same = same & (F.trim(F.col(f"_c{i}")) == n)
        header_row = header_row | same
    picked = []
    for c in columns:
        expr = None
        for line, names in variants.items():
            if c in names:
                cond = F.col("header") == line
                value = F.col(f"_c{names.index(c)}")
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        picked.append((expr if expr is not None else F.lit(None).cast("string")).alias(c))
    return df.where(~header_row).select(
        *picked, F.regexp_extract("file_path", PAGE_IN_PATH, 1).alias("page"))


def read_page_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read raw page files with names from the header and types inferred from the text.

    For profiling only: inference scans the data an extra time and may type a column
    differently from one page to the next. Jobs read pages as text (``scan_raw_pages``).
    """
    return (spark.read.option("header", "true").option("inferSchema", "true")
                 .option("escape", '"').option("multiLine", "true").csv(path))
