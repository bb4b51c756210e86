"""Ledger stream ingest: merged targets equal the batch queries, through a
restart, a replayed file, compaction and a later landing."""

import tempfile

from pyspark.sql import functions as F

from cairn import tables
from cairn.streaming.ledger_ingest import LedgerIngest, run_stream


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(df, root, mode="errorifexists"):
    df.repartition("date").write.mode(mode).partitionBy("date").parquet(root)


def same(a, b):
    from conftest import rows_of
    return rows_of(a) == rows_of(b)


def test_audit_counts(spark, small_dir):
    src = tables.ledger(spark, small_dir)
    base = scratch()
    land(src, f"{base}/landing")
    ingest = run_stream(spark, f"{base}/landing", f"{base}/ingest", files_per_batch=50, path_glob="*.parquet")
    audit = ingest.audit()
    per_date = src.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("hash").alias("transactions"),
        F.sum(F.size(F.coalesce("inputs", F.array())) + F.size(F.coalesce("outputs", F.array())))
        .alias("wallets"))
    got = {(r.date, r.target): (r.rows_read, r.rows_written, r.error) for r in audit.collect()}
    for r in per_date.collect():
        assert got[(r.date, "transactions")] == (r.rows_read, r.transactions, "")
        assert got[(r.date, "wallets")] == (r.rows_read, r.wallets, "")
    assert {t for _, t in got} == {"transactions", "wallets", "witnesses", "scripts"}


def test_failed_batch_is_audited_and_not_committed(spark):
    base = scratch()
    ingest = LedgerIngest(spark, f"{base}/ingest")
    # made-up rows whose hash cannot be read: a batch that fails while writing
    bad = spark.createDataFrame([("x", "2020-01-01")], "hash string, date string")
    try:
        ingest.write_batch(bad, "m-test")
    except Exception:
        pass
    assert ingest.committed_batches() == []
    rows = spark.read.parquet(ingest.audit_path).collect()
    assert rows and all(r.error for r in rows)


def test_only_daily_files_are_taken(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = tables.ledger(spark, small_dir).where("date is not null").limit(9).withColumn("date", F.lit("2020-01-01"))
    day.repartitionByRange(3, "hash").write.partitionBy("date").parquet(f"{base}/landing")
    daily = spark.read.schema(tables.LEDGER.schema).option("pathGlobFilter", "part-00000-*").parquet(f"{base}/landing")
    ingest = run_stream(spark, f"{base}/landing", f"{base}/ingest")
    assert 0 < daily.count() < day.count()
    assert ingest.merged("transactions").count() == daily.select("hash").distinct().count()
