"""Storage views of this data set's tables and of landed ledger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import tables
from cairn.functions.timestamps import lenient_timestamp
from cairn.sources.files import storage_stats

DATASET_TABLES = ["weather_obs", "carriers", "flights", "hits", "ledger_txs"]


def table_storage_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return storage_stats(spark, {n: tables.table_path(sf_dir, n) for n in DATASET_TABLES})


def parse_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace text timestamp columns by the instants they name (NULL when unreadable)."""
    return df.withColumns({c: lenient_timestamp(c) for c in columns})
