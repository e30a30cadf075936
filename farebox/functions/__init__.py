"""Column expressions. All are built-in Spark functions, so they stay in generated code."""

from farebox.functions.text import (
    INTEGER_PATTERN, MISSING_TOKENS, NUMBER_PATTERN, null_if_missing, to_double)
from farebox.functions.timestamps import (
    day_name, month_key, parse_timestamp_lenient, parse_timestamp_strict, reading_timestamp)
from farebox.functions.stations import line_characters, normalize_station_text

__all__ = [
    "INTEGER_PATTERN", "MISSING_TOKENS", "NUMBER_PATTERN", "null_if_missing", "to_double",
    "day_name", "month_key", "parse_timestamp_lenient", "parse_timestamp_strict", "reading_timestamp",
    "line_characters", "normalize_station_text",
]
