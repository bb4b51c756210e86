"""Flight table storage jobs: Parquet load, compaction and partition-pruned scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import tables
from cairn.session import work_dir
from cairn.sources.layout import (compact_table, expand_globs, partition_files, read_versioned)

CALENDAR = list(tables.FLIGHTS_DERIVED)


def load_flights_parquet(spark: SparkSession, source: str | list[str], dest: str) -> DataFrame:
    """Store flights without the calendar columns, ordered by (FlightDate,
    Reporting_Airline); return the table as read, calendar columns derived.

    Range partitioning gives each task a contiguous slice of the sort order, so
    the files, taken in order, form one sorted run and row-group statistics on
    FlightDate let date filters skip data.
    """
    spec = tables.FLIGHTS
    src = spark.read.schema(spec.schema).parquet(*expand_globs(source))
    stored = src.drop(*CALENDAR)
    sort = list(spec.sort_by)
    (stored.repartitionByRange(*sort).sortWithinPartitions(*sort)
     .write.mode("overwrite").option("compression", "zstd").parquet(dest))
    return read_flights(spark, dest)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored flights table, deriving the calendar columns from FlightDate."""
    return tables.with_derived(spark.read.schema(tables.FLIGHTS.stored_schema()).parquet(path),
                               tables.FLIGHTS)


def flights_parquet_load(spark: SparkSession, sf_dir: str, dest: str | None = None) -> DataFrame:
    return load_flights_parquet(spark, f"{sf_dir.rstrip('/')}/flight*.parquet",
                                dest or work_dir(spark, "flights"))


def compact_flights(spark: SparkSession, table: str) -> DataFrame:
    """Compact a versioned flights table partitioned by Year and Month; report
    files and rows per partition of the new version."""
    compact_table(spark, table, ["Year", "Month"], list(tables.FLIGHTS.sort_by))
    return partition_files(read_versioned(spark, table), ["Year", "Month"]).select(
        F.col("Year").cast("int"), F.col("Month").cast("int"), "files", "rows")


def scan_month_range(spark: SparkSession, root: str, from_month: str, to_month: str) -> DataFrame:
    """Flights per (Year, Month) from a Year=/Month= partitioned copy, reading only
    partitions inside [from_month, to_month] ('yyyy-mm', inclusive).

    The predicate references partition columns only, so the scan lists and
    reads just the matching folders.
    """
    lo = int(from_month.replace("-", ""))
    hi = int(to_month.replace("-", ""))
    df = spark.read.parquet(root)
    key = F.col("Year") * 100 + F.col("Month")
    return (df.where(key.between(lo, hi)).groupBy(F.col("Year").cast("int").alias("Year"),
                                                  F.col("Month").cast("int").alias("Month"))
            .agg(F.count(F.lit(1)).alias("flights")))
