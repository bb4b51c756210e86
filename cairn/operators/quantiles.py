"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import saved


def exact_quantiles(df: DataFrame, keys: list[str], value: str, levels: list[float], out: str,
                    interpolate: bool = True) -> DataFrame:
    """``keys``, ``level`` and ``out`` (and ``n``, the group's size): the exact quantile of ``value``.

    With ``interpolate`` it lies between the closest ranks; otherwise it is the smallest
    value that at least that part of the group doesn't exceed.  NULL values don't count,
    NULL keys form a group.  Groups without values give no rows.

    Equal values are counted first, then split by range into parts.  The sizes of a
    group's parts tell which part holds a rank, and only such parts are put in order.  So
    no task needs more than one part of a group.
    """
    # One column for all keys, that is never NULL itself.
    key = F.struct(F.lit(0).alias("_"), *keys).alias("_key")
    counts = df.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    parts = saved(counts.repartitionByRange("_key", "_value").withColumn("_part", F.spark_partition_id()), "quantiles")

    group = Window.partitionBy("_key")
    sizes = parts.groupBy("_key", "_part").agg(F.sum("_n").alias("_size")).select(
        "_key", "_part", "_size", F.sum("_size").over(group).alias("n"),
        F.sum("_size").over(group.orderBy("_part")).alias("_end"))
    every = sizes.withColumn("_level", F.explode(F.array(*[F.lit(Decimal(str(x))) for x in levels])))
    if interpolate:
        place = F.col("_level").cast("double") * (F.col("n") - 1)
        ranks = F.array(F.floor(place), F.ceil(place))
    else:
        place = F.lit(0.0)
        ranks = F.array(F.greatest(F.ceil(F.col("_level") * F.col("n")) - 1, F.lit(0)))
    wanted = every.select("_key", "_part", "n", "_level", place.alias("_place"), F.explode(ranks).alias("_rank"),
                          (F.col("_end") - F.col("_size")).alias("_begin")).where(
        F.col("_rank").between(F.col("_begin"), F.col("_end") - 1)).distinct()

    so_far = F.sum("_n").over(Window.partitionBy("_key", "_part").orderBy("_value"))
    ordered = parts.join(wanted.select("_key", "_part").distinct(), ["_key", "_part"], "left_semi").select(
        "_key", "_part", "_value", "_n", so_far.alias("_last"))
    offset = F.col("_rank") - F.col("_begin")
    found = ordered.join(wanted, ["_key", "_part"]).where((offset < F.col("_last")) & (offset >= F.col("_last") - F.col("_n")))
    low, high = F.min("_value"), F.max("_value")
    if interpolate:
        over = F.max("_place") - F.floor(F.max("_place"))
        low = F.when(over == 0, low.cast("double")).otherwise((1 - over) * low + over * high)
    result = found.groupBy("_key", "_level").agg(F.max("n").alias("n"), low.alias(out))
    return result.select(*[F.col("_key")[k].alias(k) for k in keys], F.col("_level").cast("double").alias("level"), "n", out)
