"""The latest of some marks at or before each event, however long ago it was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_mark(events: DataFrame, marks: DataFrame, key: str, time: str, value: str,
                   bucket: Column | None = None) -> DataFrame:
    """``events`` with the ``value`` of the last row of ``marks`` with the same ``key``, at or before ``time``.

    Events without such a mark, or without a key or time, get NULL.  Of marks at the same time the smallest
    value counts.  ``events`` keeps its rows and columns (``value`` must be a new one).

    A key's history is cut into time buckets (``bucket``, days by default; an
    expression over ``time``).  Within a bucket a window finds the last mark; the last
    mark of each earlier bucket is carried forward in a table of one row per key and
    bucket.  So no task needs more than one bucket of a busy key.
    """
    bucket = F.date_trunc("day", F.col(time)) if bucket is None else bucket
    once = marks.dropna(subset=[key, time]).groupBy(key, time).agg(F.min(value).alias("_value"))
    once = once.select(key, bucket.alias("_bucket"), time, F.struct(F.col(time).alias("at"), "_value").alias("_mark"))
    columns = [F.col(c) for c in events.columns]
    rows = events.select(key, bucket.alias("_bucket"), time, F.struct(*columns).alias("_event")).unionByName(
        once, allowMissingColumns=True)

    so_far = Window.partitionBy(key, "_bucket").orderBy(time).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = rows.select(key, "_bucket", "_event", F.max("_mark").over(so_far).alias("_last")).where(
        "_event is not null")
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_bucket").agg(F.max("_mark").alias("_mark")).select(
        key, "_bucket", F.max("_mark").over(earlier).alias("_before"))
    found = F.coalesce(F.col("_last"), F.col("_before"))["_value"]
    return inside.join(carried, [key, "_bucket"], "left").select("_event.*", found.alias(value))
