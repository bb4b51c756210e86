"""Which items occur together, counted exactly also where one group has very many items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_groups(items: DataFrame, group: str, item: str, block: int = 500) -> DataFrame:
    """For each two items that share a group: ``a``, ``b`` (``a < b``) and ``groups``, how many they share.

    ``items`` holds distinct ``(group, item)`` rows without NULLs.  A group's items are
    dealt into blocks of about ``block``, and every pair of blocks is a join key of
    its own.  So the pairs of one large group are made by many tasks, and counted
    there before the shuffle.
    """
    sizes = items.groupBy(group).agg(F.ceil(F.count("*") / block).alias("_blocks"))
    dealt = items.join(sizes, group).withColumn("_block", F.pmod(F.xxhash64(item), "_blocks"))
    # Blocks i <= j meet under the key (i, j): once as the left side, once as the right.
    left = dealt.select(group, F.col(item).alias("_left"), F.col("_block").alias("_i"),
                        F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_j"))
    right = dealt.select(group, F.col(item).alias("_right"), F.col("_block").alias("_j"),
                         F.explode(F.sequence(F.lit(0).cast("long"), "_block")).alias("_i"))
    pairs = left.join(right, [group, "_i", "_j"]).where("_i < _j or _left < _right")
    return (pairs.groupBy(F.least("_left", "_right").alias("a"), F.greatest("_left", "_right").alias("b"))
            .agg(F.count("*").alias("groups")))
