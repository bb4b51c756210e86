"""Combining small aggregate results without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row.

    Each part is widened with NULL columns, the parts are unioned and every
    column keeps its non-NULL value: a global aggregate over a handful of rows,
    instead of a cartesian product of the parts.
    """
    columns: list[tuple[str, str]] = []
    for p in parts:
        columns += [(f.name, f.dataType.simpleString()) for f in p.schema.fields]
    widened = [p.select(*[F.col(n) if n in p.columns else F.lit(None).cast(t).alias(n)
                          for n, t in columns]) for p in parts]
    merged = widened[0]
    for w in widened[1:]:
        merged = merged.unionByName(w)
    return merged.agg(*[F.max(n).alias(n) for n, _ in columns])
