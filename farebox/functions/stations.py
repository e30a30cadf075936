"""Station name normalization and turnstile line codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_station_text(text: Column | str) -> Column:
    """Merge spellings of a station name.

    Upper-case; replace every run of characters other than A-Z and 0-9 by one space;
    trim; then shorten the whole words STREET to ST, and AVENUE and AVE to AV.
    The result is stable: normalizing it again gives it back.
    """
    t = F.col(text) if isinstance(text, str) else text
    s = F.trim(F.regexp_replace(F.upper(t), r"[^A-Z0-9]+", " "))
    s = F.regexp_replace(s, r"\bSTREET\b", "ST")
    return F.regexp_replace(s, r"\b(AVENUE|AVE)\b", "AV")


def line_characters(linename: Column | str) -> Column:
    """Array of the line codes in a turnstile ``linename``: one per letter or digit, upper-cased."""
    t = F.col(linename) if isinstance(linename, str) else linename
    cleaned = F.regexp_replace(F.upper(t), r"[^A-Z0-9]", "")
    return F.filter(F.split(cleaned, ""), lambda x: x != "")
