"""farebox: transit ridership analytics on Apache Spark.

The package ingests hourly station counts and cumulative turnstile readings,
cleans and deduplicates them, stores them in partitioned Parquet tables and
answers ridership questions (busiest stations, peak hours, weekday patterns,
line-level traffic, holiday effects) with DataFrames and Spark SQL.

Layout:

- ``functions``  column expressions (parsing, missing-value tokens, names)
- ``operators``  DataFrame -> DataFrame transformations
- ``sources``    readers and writers (CSV pages, JSON responses, Parquet stores)
- ``plans``      whole jobs that read tables from a folder and run a chain
- ``streaming``  Structured Streaming ingestion of arriving files
"""

from farebox.session import build_session, work_area

__all__ = ["build_session", "work_area"]
