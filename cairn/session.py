"""Spark session and shared-storage helpers.

Every job runs in a UTC session with adaptive execution on.  Jobs that write
intermediate tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant filesystem); only when that
setting is absent, as in local tests, does :func:`work_dir` create one under the
system temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}

TASK_ROWS = 100_000  # that one task sorts or groups, on average


def build_session(master: str | None = None, app_name: str = "cairn",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this library."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    ensure_utc(spark)
    checkpoint_dir(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: hour buckets, calendar parts of
    timestamps and timestamp text are all defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def write_parallelism(spark: SparkSession) -> int:
    """Task count for writes that route every partition key to a single task.

    An explicit count keeps adaptive execution from merging such a shuffle into
    one task, which would then write every partition's file in sequence.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def tasks_for_rows(spark: SparkSession, rows: int) -> int:
    """Task count for a shuffle whose tasks sort or group their rows: it grows with the table.

    With a fixed count, the memory of each task would grow instead.
    """
    return max(write_parallelism(spark), -(-rows // TASK_ROWS))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session.  Local runs that name none get a fresh local folder;
    on a cluster, where executors couldn't see it, that is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder on shared storage for one job's tables."""
    return f"{checkpoint_dir(spark)}/cairn-work/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and return the written table, so later steps don't compute it again."""
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
