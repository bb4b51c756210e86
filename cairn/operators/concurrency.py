"""Peak concurrency of half-open intervals (maxIntersections and its position).

Intervals ``[start, end)`` become a +1 point at ``start`` and a -1 point at
``end``; points are summed per instant first, so touching intervals do not
overlap and zero-length intervals add nothing.  The running sum over instants
is computed in two levels instead of one global ordered window:

1. instants are grouped into time buckets; each bucket's net change is summed
   and a prefix sum over the (few) buckets gives every bucket's opening count;
2. inside each bucket a running sum, plus the opening count, gives the number
   of open intervals after each instant.

After the per-instant pre-aggregation a bucket holds at most ``bucket_seconds``
distinct instants, so no task ever sees more than that, however many
intervals there are.  The table of bucket totals grows with the time span
only (one row per bucket per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_counts(spans: DataFrame, start: str, end: str, groups: list[str] | None = None,
                bucket_seconds: int = 3600) -> DataFrame:
    """Per group and instant (epoch seconds): the number of open intervals just after it.

    ``start`` and ``end`` are timestamp columns.  Returns ``groups + [instant, open]``.
    """
    groups = list(groups or [])
    s = F.unix_seconds(F.col(start))
    e = F.unix_seconds(F.col(end))
    points = (spans.where(F.col(end) > F.col(start))
              .select(*groups, F.explode(F.array(
                  F.struct(s.alias("instant"), F.lit(1).alias("delta")),
                  F.struct(e.alias("instant"), F.lit(-1).alias("delta")))).alias("_p"))
              .select(*groups, "_p.instant", "_p.delta"))
    per_instant = (points.groupBy(*groups, "instant").agg(F.sum("delta").alias("delta"))
                   .withColumn("_b", F.floor(F.col("instant") / bucket_seconds).cast("long")))
    per_bucket = per_instant.groupBy(*groups, "_b").agg(F.sum("delta").alias("_net"))
    # One row per (group, bucket): small, and ordered by bucket within each group.
    wb = Window.partitionBy(*groups).orderBy("_b") if groups else Window.orderBy("_b")
    per_bucket = per_bucket.withColumn(
        "_opening", F.coalesce(F.sum("_net").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0))).drop("_net")
    w = (Window.partitionBy(*groups, "_b").orderBy("instant")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_instant.join(per_bucket, [*groups, "_b"])
            .select(*groups, "instant",
                    (F.col("_opening") + F.sum("delta").over(w)).cast("long").alias("open")))


def peak_concurrency(spans: DataFrame, start: str, end: str, groups: list[str] | None = None,
                     bucket_seconds: int = 3600) -> DataFrame:
    """Per group: ``max_simultaneous`` (0 when no interval has positive length) and
    ``peak_at``, the earliest instant at which the peak is reached (NULL when none)."""
    groups = list(groups or [])
    counts = open_counts(spans, start, end, groups, bucket_seconds)
    best = F.max(F.struct("open", (-F.col("instant")).alias("neg_instant")))
    agg = counts.groupBy(*groups).agg(best.alias("_best"))
    return agg.select(*groups,
                      F.col("_best.open").alias("max_simultaneous"),
                      F.timestamp_seconds(-F.col("_best.neg_instant")).alias("peak_at"))
