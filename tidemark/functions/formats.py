"""Number parsing and formatting with explicit rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain finite decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(text) -> Column:
    """The number in ``text``; NULL for '-', '.', 'NaN', infinities or any other non-number."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(NUMBER_PATTERN), finite(F.trim(t).try_cast("double")))


def finite(x) -> Column:
    """``x`` with NaN and infinities replaced by NULL."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def fixed(x, decimals: int) -> Column:
    """Plain decimal text of ``x`` rounded half up to ``decimals`` places; never exponent notation."""
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", x.cast("double")))
