"""Connected components of a graph held in a table, by rounds until nothing changes.

Every round replaces links so that nodes point to smaller nodes: first each
node's larger neighbours are linked to its smallest neighbour, then its smaller
ones are.  Links shrink towards stars around the smallest node of each component;
long chains need a number of rounds that grows with the logarithm of their length.

A component's centre can have a large share of all links.  It is never gathered in
one place: smallest neighbours are found by partial aggregation, and adaptive
execution splits the join that brings them back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir
from cairn.sources import fs


def _relinked(links: DataFrame) -> DataFrame:
    """One round over distinct links ``(node, near)`` with ``near < node``."""
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    lowest = both.groupBy("node").agg(F.min("near").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    larger = (both.where("near > node").join(lowest, "node")
              .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
    lowest = larger.groupBy("node").agg(F.min("near").alias("low"))
    smaller = larger.join(lowest, "node").where("near <> low").select(
        F.col("near").alias("node"), F.col("low").alias("near"))
    return smaller.unionByName(lowest.withColumnRenamed("low", "near")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link to another one; a component is
    named by its smallest node.

    Links have no direction; NULLs, repeats and links of a node to itself add nothing.
    Each round's links are written to shared storage, so a lost executor costs no
    earlier round, and the round before is removed.
    """
    spark = edges.sparkSession
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    folder, before, number = work_dir(spark, "components"), None, 0
    while True:
        path = f"{folder}/round-{number}"
        links.write.option("compression", "zstd").parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if number:
            fs.delete_own(spark, f"{folder}/round-{number - 1}")
        if state == before or not state[0]:
            break
        before, number, links = state, number + 1, _relinked(links)
    centres = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return links.select("node", F.col("near").alias("component")).unionByName(centres)
