"""Row assertions that fail a job from inside the plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assert_rows(df: DataFrame, violation: Column, message: str) -> DataFrame:
    """``df`` unchanged, except that the job fails with ``message`` as soon as a
    row satisfies ``violation`` (evaluated in the executors, row by row)."""
    check = F.when(violation, F.raise_error(F.lit(message))).otherwise(F.lit(True))
    return df.where(check.isNotNull())
