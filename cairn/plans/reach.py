"""How many different users each page type reached, in windows of any length.

Every date and page type has a stored sketch of its users.  Sketches unite without
counting anyone twice, so any range of dates is answered from them, and hits that come
late only renew the sketches of their own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn import tables
from cairn.session import work_dir

#: Sketches of 2^17 registers have a standard error of about 0.3 percent.
PRECISION = 17
ALL_PAGES = "(all)"
#: Dates that one task answers, as a multiple of the longest window.
STRETCH = 4


def renew_summaries(hits: DataFrame, path: str) -> DataFrame:
    """Store the sketches of all dates in ``hits`` (all hits of these dates); other dates stay."""
    users = hits.select("date", "userid", F.explode(F.array("path1", F.lit(ALL_PAGES))).alias("page_type"))
    (users.groupBy("date", "page_type").agg(F.hll_sketch_agg("userid", F.lit(PRECISION)).alias("users"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))
    return read_summaries(hits.sparkSession, path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("page_type string, users binary, date date").parquet(path)


def reach(summaries: DataFrame, windows: tuple[int, ...]) -> DataFrame:
    """``date``, ``days``, ``page_type`` and ``users`` for windows of so many days that end at each date.

    A page type's sketches of some months, with those just before that their windows
    need, come together once and answer all windows.
    """
    longest = max(windows)
    dates = summaries.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    kept = summaries.select("date", "page_type")
    gaps = F.broadcast(dates).crossJoin(kept.select("page_type").distinct()).join(kept, ["date", "page_type"], "left_anti")
    day, months = F.unix_date("date"), STRETCH * longest
    stretches = F.sequence(F.floor(day / months), F.floor((day + longest - 1) / months))
    rows = (summaries.select("date", "page_type", "users")
            .unionByName(gaps.withColumn("users", F.lit(None).cast("binary")))
            .select("*", day.alias("day"), F.explode(stretches).alias("stretch")))
    order = Window.partitionBy("page_type", "stretch").orderBy("day")
    found = [F.struct(F.lit(n).alias("days"), F.hll_sketch_estimate(
        F.hll_union_agg("users").over(order.rangeBetween(1 - n, 0))).alias("users")) for n in sorted(windows)]
    answers = rows.select("date", "page_type", F.floor(F.col("day") / months).alias("own"), "stretch",
                          F.array(*found).alias("found"))
    return (answers.where(F.col("own") == F.col("stretch")).select("date", "page_type", F.inline("found"))
            .where("users > 0").select("date", "days", "page_type", "users"))


def hits_rolling_reach(spark: SparkSession, sf_dir: str, windows: tuple[int, ...] = (1, 7, 30, 90)) -> DataFrame:
    """Users per page type over the last 1, 7, 30 and 90 days, for every date."""
    return reach(renew_summaries(tables.hits(spark, sf_dir), work_dir(spark, "reach")), windows)
