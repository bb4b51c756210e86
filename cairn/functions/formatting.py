"""Report formatting: readable quantities and text bars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes of 1000^1 .. 1000^4.
QUANTITY_SUFFIXES = ["thousand", "million", "billion", "trillion"]
BAR_CHAR = "█"


def readable_quantity(col: str | Column) -> Column:
    """``1234`` -> ``'1.23 thousand'``; below 1000 the number with two decimals."""
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    out = F.format_string("%.2f", x)
    for power, suffix in enumerate(QUANTITY_SUFFIXES, start=1):
        scale = float(1000 ** power)
        out = F.when(F.abs(x) >= scale, F.format_string(f"%.2f {suffix}", x / scale)).otherwise(out)
    return out


def text_bar(value: Column, low: float, high: float, width: int) -> Column:
    """``width`` blocks at ``high`` and above, none at ``low`` and below."""
    share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (value - low) / (high - low)))
    return F.repeat(F.lit(BAR_CHAR), F.round(share * width).cast("int"))
