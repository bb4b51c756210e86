"""Ingest of monthly flight CSV files, plain or packed in zip archives.

Files hold a header row, text values, an empty field for NULL and an empty quoted one
for ''.  Text is bound to columns by header name and converted with ``try_cast``, so
that a bad value flags its row instead of failing the job.  Rows that can't be
converted, have no flight date or name an unknown carrier go to a quarantine table,
with their text as it came.

What has been loaded is written down in a log, which is the last thing that a run
writes.  A run that stops earlier leaves nothing that counts: the next one reads the
same files again and replaces what was written of them.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn import tables
from cairn.session import ensure_utc, work_dir
from cairn.sources import fs
from cairn.sources.zipped_csv import ZippedCsv

# NULL and '' stay apart: only an unquoted empty field is NULL, whatever stands for it inside the reader.
TEXT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\x00",
                "emptyValue": "", "multiLine": "true"}
#: Folders of the flights table; columns of their own, as stored Year and Month may disagree with the date.
PARTITION = {"flight_year": F.year, "flight_month": F.month}
LOG_SCHEMA = ("file string, year int, month int, rows_loaded long, rows_quarantined long, rows_skipped long")


def conform(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns in ``schema`` order plus ``_ok`` (every non-empty text converted)."""
    cols: list[Column] = []
    ok = F.lit(True)
    for f in schema.fields:
        src = F.col(f.name) if f.name in text.columns else F.lit(None).cast("string")
        if isinstance(f.dataType, T.StringType):
            value = src if f.nullable else F.coalesce(src, F.lit(""))
        else:
            value = F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})") \
                if f.name in text.columns else F.lit(None).cast(f.dataType)
            ok = ok & (src.isNull() | value.isNotNull())
        cols.append(value.alias(f.name))
    extra = [c for c in text.columns if c.startswith("_src")]
    return text.select(*cols, ok.alias("_ok"), *extra)


def header_groups(spark: SparkSession, files: list[str]) -> dict[tuple, list[str]]:
    groups: dict[tuple, list[str]] = defaultdict(list)
    for path in files:
        line = (fs.first_line(spark, path) or "").lstrip("﻿")
        groups[tuple(h.strip().strip('"') for h in line.split(","))].append(path)
    return groups


def read_text_csv(spark: SparkSession, files: list[str]) -> DataFrame | None:
    """All files as text columns named by their headers, with ``_src_file``."""
    out = None
    for header, paths in header_groups(spark, files).items():
        schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
        df = (spark.read.schema(schema).options(**TEXT_OPTIONS).csv(paths)
              .withColumn("_src_file", F.col("_metadata.file_path")))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def checked(text: DataFrame, schema: T.StructType, carriers: DataFrame | None = None) -> DataFrame:
    """Typed columns, with the ``_reason`` to reject a row (NULL for good ones) and then its ``_text``."""
    typed = conform(text.withColumn("_src_text", F.struct(*[c for c in text.columns if not c.startswith("_src")])),
                    schema)
    known = F.lit(True)
    if carriers is not None:
        codes = carriers.select(F.col("code").alias("_code")).distinct()
        typed = typed.join(codes, typed["Reporting_Airline"] == codes["_code"], "left")
        known = F.col("_code").isNotNull()
    reason = (F.when(~F.col("_ok"), "value that can't be converted")
              .when(F.col("FlightDate").isNull(), "no flight date").when(~known, "unknown carrier"))
    kept = [c for c in typed.columns if c.startswith("_src") and c != "_src_text"]
    return typed.select(*schema.fieldNames(), *kept, reason.alias("_reason"),
                        F.when(reason.isNotNull(), F.col("_src_text")).alias("_text"))


def short_path(path: Column) -> Column:
    """A file's path without its scheme, from the (URL-encoded) path in Spark's metadata."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), r"^\w+:/+", "/")


def load_log(spark: SparkSession, dest: str) -> DataFrame:
    """What every finished run did, per file and month of its rows (NULL without a flight date)."""
    if not fs.exists(spark, f"{dest}-log"):
        return spark.createDataFrame([], f"{LOG_SCHEMA}, run int")
    return spark.read.schema(f"{LOG_SCHEMA}, run int").parquet(f"{dest}-log")


def ingest_monthly_csv(spark: SparkSession, source_dir: str, dest: str, carriers: DataFrame,
                       quarantine: str) -> DataFrame:
    """Load the files of ``source_dir`` that no run has loaded yet; returns the whole table.

    The table is partitioned by year and month of the flight date.  A month that an
    earlier run has loaded stays as it is: rows for it in a new file are skipped, and
    counted in the log (:func:`load_log`).  The quarantine has one folder per run.  Only
    one run at a time may write to a table.
    """
    ensure_utc(spark)
    log = load_log(spark, dest)
    known = {r.file for r in log.select("file").distinct().collect()}
    files = {re.sub(r"^\w+:/+", "/", p): p for p, _ in fs.list_files(spark, source_dir) if p.endswith(".csv")}
    new = sorted(files.keys() - known)
    if new:
        run = (log.agg(F.max("run")).first()[0] or 0) + 1
        loaded = log.where("rows_loaded > 0").select(
            F.col("year").alias("flight_year"), F.col("month").alias("flight_month"), F.lit(True).alias("_old"))
        text = read_text_csv(spark, [files[f] for f in new])
        months = {name: part("FlightDate") for name, part in PARTITION.items()}
        # Files are parsed once: table, quarantine and log come from the same stored rows.
        staged = f"{work_dir(spark, 'monthly-csv')}/checked"
        (checked(text, tables.FLIGHTS.schema, carriers).withColumns(months)
         .join(loaded.distinct(), [*PARTITION], "left").withColumn("_old", F.coalesce("_old", F.lit(False)))
         .write.parquet(staged))
        rows = spark.read.parquet(staged)
        _write_run(rows.where("not _old"), dest, quarantine, run)
        _log_run(rows, new, dest, run)
        fs.delete_own(spark, staged)
    return read_flights_table(spark, dest)


def _write_run(rows: DataFrame, dest: str, quarantine: str, run: int) -> None:
    """Write new months, each complete or not at all, and the quarantine of this run."""
    (rows.where("_reason is not null").select("_src_file", F.col("_reason").alias("reason"), "_text.*")
     .write.mode("overwrite").parquet(f"{quarantine}/run={run}"))
    keys = [*PARTITION, "FlightDate", "Reporting_Airline"]
    (rows.where("_reason is null").select(*tables.FLIGHTS.schema.fieldNames(), *PARTITION)
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION).option("compression", "zstd").parquet(dest))


def _log_run(rows: DataFrame, files: list[str], dest: str, run: int) -> None:
    """Finish a run: from now on its files and months count as loaded."""
    spark = rows.sparkSession
    counts = {"rows_loaded": ~F.col("_old") & F.col("_reason").isNull(),
              "rows_quarantined": ~F.col("_old") & F.col("_reason").isNotNull(), "rows_skipped": F.col("_old")}
    done = rows.groupBy(short_path(F.col("_src_file")).alias("file"), F.col("flight_year").alias("year"),
                        F.col("flight_month").alias("month")).agg(
        *(F.count_if(condition).alias(name) for name, condition in counts.items()))
    names = spark.createDataFrame([(f,) for f in files], "file string")  # files without rows are done, too
    writing = f"{dest}-log/_run-{run}"
    names.join(done, "file", "left").fillna(0, [*counts]).coalesce(1).write.mode("overwrite").parquet(writing)
    fs.rename(spark, writing, f"{dest}-log/run={run}")


def read_flights_table(spark: SparkSession, path: str) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], tables.FLIGHTS.schema)
    return spark.read.schema(tables.FLIGHTS.schema).parquet(path).select(*tables.FLIGHTS.schema.fieldNames())


# --- zip archives ---------------------------------------------------------------------

def ingest_zip_archives(spark: SparkSession, source: str, dest: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Load the rows of every readable archive under ``source`` into a new table ``dest``.

    Returns the table and a report: archive, status ('ok', 'empty' or 'corrupt: ...'),
    ``rows_loaded`` and ``rows_quarantined``.  A damaged archive loads nothing.
    """
    ensure_utc(spark)
    schema = tables.FLIGHTS.schema
    spark.dataSource.register(ZippedCsv)
    text = (spark.read.format(ZippedCsv.name())
            .schema(", ".join(["archive string, status string", *(f"`{c}` string" for c in schema.fieldNames())]))
            .load(source))
    # Archives are unpacked once: table, quarantine and report come from the same stored rows.
    staged = f"{work_dir(spark, 'zipped-csv')}/checked"
    checked(text.withColumnsRenamed({"archive": "_src_file", "status": "_src_status"}), schema).write.parquet(staged)
    rows = spark.read.parquet(staged)
    read = rows.where("_src_status = 'ok'")
    read.where("_reason is null").select(*schema.fieldNames()).write.option("compression", "zstd").parquet(dest)
    (read.where("_reason is not null").select("_src_file", F.col("_reason").alias("reason"), "_text.*")
     .write.parquet(quarantine))
    ok = F.col("_src_status") == "ok"
    report = rows.groupBy(F.col("_src_file").alias("archive"), F.col("_src_status").alias("status")).agg(
        F.count_if(ok & F.col("_reason").isNull()).alias("rows_loaded"),
        F.count_if(ok & F.col("_reason").isNotNull()).alias("rows_quarantined"))
    return read_flights_table(spark, dest), report
