"""File views, schema helpers, lenient timestamps and storage layouts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from cairn.functions.timestamps import lenient_timestamp
from cairn.plans.flight_files import compact_flights, load_flights_parquet, scan_month_range
from cairn.session import work_dir
from cairn.sources import files, fs


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_lenient_timestamps(spark):
    texts = ["2020-01-02 03:04:05", "2020-01-02 03:04:05.123456", "2020-01-02T03:04:05Z",
             "2020-01-02T03:04:05.5Z", "2020/01/02 03:04:05", "1577934245", "2020-01-02",
             "02/01/2020 03:04:05", "garbage", None, " 2020-01-02 03:04:05", "1577934245 ", "9" * 13,
             "9" * 12 + "0000000000", "0000001577934245"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lenient_timestamp("s")).collect()]
    base = dt.datetime(2020, 1, 2, 3, 4, 5)
    assert got == [base, base.replace(microsecond=123456), base, base.replace(microsecond=500000),
                   base, base, *[None] * 8, base]


def test_nullable_schema_and_rows(spark):
    schema = T.StructType([T.StructField("a", T.LongType(), False),
                           T.StructField("b", T.ArrayType(T.StructType([
                               T.StructField("c", T.StringType(), False)]), False), False)])
    loose = files.nullable(schema)
    assert all(f.nullable for f in loose.fields)
    assert loose["b"].dataType.containsNull and loose["b"].dataType.elementType["c"].nullable
    rows = files.schema_rows(spark, loose).collect()
    assert [(r.position, r.column_name, r.data_type) for r in rows] == [
        (1, "a", "bigint"), (2, "b", "array<struct<c:string>>")]


def test_witness_items(spark):
    schema = ("hash string, date string, inputs array<struct<txinwitness:array<string>>>")
    rows = [("h1", "d", None), ("h2", "d", [{"txinwitness": None}]),
            ("h3", "d", [{"txinwitness": ["aa", "bb"]}, {"txinwitness": []}, {"txinwitness": None}]),
            ("h4", "d", [])]
    got = {r.hash: (r.has_inputs, r.witness_items)
           for r in files.witness_items(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"h1": (False, None), "h2": (True, None), "h3": (True, 2), "h4": (True, None)}


def test_storage_stats_and_inventory(spark):
    root = scratch()
    df = spark.range(100).withColumn("date", (F.col("id") % 3).cast("string"))
    df.repartition(2).write.partitionBy("date").parquet(f"{root}/t")
    stats = files.storage_stats(spark, {"t": f"{root}/t"}).first()
    on_disk = [os.path.join(d, f) for d, _, fs_ in os.walk(f"{root}/t") for f in fs_
               if f.endswith(".parquet")]
    assert (stats.rows, stats.files, stats.bytes) == (100, len(on_disk), sum(map(os.path.getsize, on_disk)))
    inv = files.file_inventory(spark, f"{root}/t")
    assert inv.agg(F.sum("rows")).first()[0] == 100 and inv.count() == len(on_disk)


def test_flights_parquet_load_derives_calendar(spark, small_dir):
    dest = scratch() + "/flights"
    got = load_flights_parquet(spark, f"{small_dir}/flight*.parquet", dest)
    src = spark.read.parquet(f"{small_dir}/flights.parquet")
    assert got.columns == src.columns
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
    stored = spark.read.parquet(dest)
    assert "Year" not in stored.columns and "DayOfWeek" not in stored.columns


def test_compaction_keeps_rows_and_writes_one_file_per_partition(spark, small_dir):
    table = scratch() + "/t"
    src = spark.read.parquet(f"{small_dir}/flights.parquet")
    src.repartition(6).write.option("maxRecordsPerFile", 3).partitionBy("Year", "Month") \
        .parquet(f"{table}/version-00001")
    with open(f"{table}/_CURRENT", "w") as fh:
        fh.write('{"version": "version-00001"}')
    report = compact_flights(spark, table)
    assert report.where("files <> 1").count() == 0
    assert report.agg(F.sum("rows")).first()[0] == src.count()


def test_partition_scan_prunes(spark, small_dir):
    root = scratch() + "/p"
    spark.read.parquet(f"{small_dir}/flights.parquet").write.partitionBy("Year", "Month").parquet(root)
    df = scan_month_range(spark, root, "2000-01", "2008-12")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Year" in plan
    want = spark.read.parquet(f"{small_dir}/flights.parquet").where(
        F.col("FlightDate").between("2000-01-01", "2008-12-31")).count()
    assert df.agg(F.sum("flights")).first()[0] == want


def test_assert_rows_fails_the_job(spark):
    import pytest
    from cairn.functions.checks import assert_rows
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert assert_rows(df, F.col("x") > 5, "too big").count() == 3
    with pytest.raises(Exception, match="missing x"):
        assert_rows(df, F.col("x").isNull(), "missing x").count()


def test_many_files_are_renamed_together_and_none_is_lost(spark):
    root = work_dir(spark, "renamed")
    moves = {f"{root}/old/{i}": f"{root}/new-{i % 3}/{i}" for i in range(40)}
    for path in moves:
        fs.write_text(spark, path, path)
    fs.rename_all(spark, moves)
    assert all(fs.read_text(spark, new) == old for old, new in moves.items())
    with pytest.raises(Exception, match="renamed|not exist"):
        fs.rename_all(spark, {f"{root}/old/0": f"{root}/new-0/again"})
