"""Zone-less wall-clock timestamps.

Values are parsed by casting text to ``timestamp_ntz``, which never consults the
session time zone, so 02:00 on a day when clocks jump stays 02:00. Day names are
taken from the date by its weekday number for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, the letter T or one space, time, optional fraction of 1 to 6 digits.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Full English day names in the order of Spark's dayofweek (1 = Sunday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_lenient(text: Column | str) -> Column:
    """Parse ISO text to ``timestamp_ntz``; other text, impossible dates or null give null."""
    t = _col(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_timestamp_strict(text: Column | str) -> Column:
    """As the lenient parse, but non-null text that does not parse raises an error."""
    t = _col(text)
    parsed = parse_timestamp_lenient(t)
    return F.when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable timestamp: "), t))
                  .cast("timestamp_ntz")).otherwise(parsed)


def day_name(date: Column | str) -> Column:
    """Full English weekday name of a date (Monday ... Sunday)."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, F.dayofweek(_col(date)))


def reading_timestamp(reading_date: Column | str, reading_time: Column | str) -> Column:
    """Combine ``MM/DD/YYYY`` and ``HH:MM:SS`` text into a ``timestamp_ntz``; bad text gives null."""
    d, t = _col(reading_date), _col(reading_time)
    iso = F.concat(F.substring(d, 7, 4), F.lit("-"), F.substring(d, 1, 2), F.lit("-"),
                   F.substring(d, 4, 2), F.lit(" "), t)
    ok = d.rlike(r"^\d{2}/\d{2}/\d{4}\z") & t.rlike(r"^\d{2}:\d{2}:\d{2}\z")
    return F.when(ok, iso.try_cast("timestamp_ntz"))


def month_key(date: Column | str) -> Column:
    """``YYYY-MM`` text of a date (zone-free); null for null."""
    return F.substring(_col(date).cast("string"), 1, 7)
