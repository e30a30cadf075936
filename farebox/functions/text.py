"""Missing-value tokens and text-to-number conversion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader treats as a missing value, matched exactly (case as written,
# no trimming), plus the empty string.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# A decimal number: optional surrounding white space, optional sign, digits with an
# optional decimal point, optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# A whole number as a type-inferring reader sees it: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?\d+\z"


def null_if_missing(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text itself, or null when it is one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def to_double(col: Column | str) -> Column:
    """Parse number text to a double; anything that is not a plain decimal number gives null.

    Spark's own cast also accepts forms such as ``1.5d`` or ``Infinity``; the pattern
    guard keeps those out, so the result never depends on Java's number syntax.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
