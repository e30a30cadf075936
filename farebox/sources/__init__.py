"""Readers and writers: input tables, raw CSV pages, endpoint responses, Parquet stores."""

from farebox.sources.tables import read_table, register_views, table_path

__all__ = ["read_table", "register_views", "table_path"]
