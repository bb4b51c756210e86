"""Calendar helpers that follow the conventions of the flight and clickstream data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_weekday(col: str | Column) -> Column:
    """ISO day of week, Monday = 1 ... Sunday = 7 (Spark's dayofweek starts on Sunday)."""
    return (F.weekday(_c(col)) + 1).cast("int")


def year_month_key(col: str | Column) -> Column:
    """'yyyymm' text of a date, the partition key of monthly tables."""
    return F.date_format(_c(col), "yyyyMM")


def year_range(date_col: str | Column, year_from: int | None, year_to: int | None) -> Column:
    """Predicate for ``year_from <= year(date) <= year_to`` written as a date range.

    A range on the raw column reaches the Parquet scan as pushed filters; a
    predicate on ``year(date)`` would not.
    """
    c = _c(date_col)
    cond = F.lit(True)
    if year_from is not None:
        cond = cond & (c >= F.lit(f"{int(year_from):04d}-01-01").cast("date"))
    if year_to is not None:
        cond = cond & (c < F.lit(f"{int(year_to) + 1:04d}-01-01").cast("date"))
    return cond


def epoch_seconds(col: str | Column) -> Column:
    return F.unix_seconds(_c(col))
