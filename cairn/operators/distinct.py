"""Exact distinct counts, one deduplicating aggregation per counted column.

Several ``count(DISTINCT ...)`` in one aggregate make Spark expand every input
row once per distinct column, carrying every column, before aggregating.  Here
each column's ``(keys, value)`` pairs are deduplicated in their own aggregation
(with a map-side partial step, so a hot key sends one row per distinct value
per task) and counted; the small per-key results are joined back on the keys.
Global counts over columns of one type use a single pass over narrow
``(column name, value)`` pairs instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.rows import merge_one_row


def distinct_counts(df: DataFrame, keys: list[str], columns: dict[str, Column],
                    base: DataFrame | None = None) -> DataFrame:
    """``keys`` + one exact distinct count (NULLs ignored) per entry of ``columns``.

    ``base`` carries other aggregates to extend; it must hold one row per key
    (one row in total when ``keys`` is empty).
    """
    if not keys and len(columns) > 1:
        stacked = _stacked_global_counts(df, columns)
        if stacked is not None:
            return merge_one_row(*([base] if base is not None else []), stacked)
    parts = []
    for name, col in columns.items():
        values = df.select(*keys, col.alias("_v")).where(F.col("_v").isNotNull()).distinct()
        parts.append((name, values.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))))
    if not keys:
        return merge_one_row(*([base] if base is not None else []), *[p for _, p in parts])
    out = base if base is not None else df.select(*keys).distinct()
    for name, counted in parts:
        renamed = counted.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], name)
        # NULL is a key of its own, so keys match null-safely
        cond = [out[k].eqNullSafe(renamed[f"_key{i}"]) for i, k in enumerate(keys)]
        out = (out.join(renamed, cond, "left").drop(*[f"_key{i}" for i in range(len(keys))])
               .withColumn(name, F.coalesce(F.col(name), F.lit(0))))
    return out


def _stacked_global_counts(df: DataFrame, columns: dict[str, Column]) -> DataFrame | None:
    """Global distinct counts of same-typed columns in one pass: every row
    contributes one (column name, value) pair per column, the pairs are
    deduplicated in one aggregation and counted per name.  None when the
    columns differ in type."""
    typed = df.select(*[c.alias(n) for n, c in columns.items()])
    if len({f.dataType for f in typed.schema.fields}) != 1:
        return None
    names = list(columns)
    pairs = typed.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("k"), F.col(n).alias("v")) for n in names])).alias("p"))
    counts = (pairs.select("p.k", "p.v").where(F.col("v").isNotNull()).distinct()
              .groupBy("k").agg(F.count(F.lit(1)).alias("n")))
    wide = counts.groupBy().pivot("k", names).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
