"""Monthly CSV and zip ingest of flights, on small files written by the tests."""

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from cairn import tables
from cairn.sources import csv_ingest


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sample_flights(spark, small_dir):
    df = tables.read_table(spark, small_dir, "flights")
    return df.where(F.col("FlightDate").between("2005-01-01", "2005-04-30"))


def write_month_files(df, dest):
    """One CSV per month with a header and an empty field for NULL."""
    out = dest + "-stage"
    df.withColumn("_m", F.date_format("FlightDate", "yyyyMM")).repartition("_m").write \
        .partitionBy("_m").option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(out)
    os.makedirs(dest, exist_ok=True)
    for d in os.listdir(out):
        if d.startswith("_m="):
            (part,) = [f for f in os.listdir(f"{out}/{d}") if f.endswith(".csv")]
            os.replace(f"{out}/{d}/{part}", f"{dest}/flights_{d[3:]}.csv")
    return sorted(os.listdir(dest))


def test_conform_restores_empty_text_and_flags_bad_numbers(spark):
    text = spark.createDataFrame([("2005-01-03", None, None, "12"), ("2005-01-04", "N1", "x", "7x")],
                                 "FlightDate string, Tail_Number string, Div2AirportNull string, DepDelay string")
    rows = csv_ingest.conform(text, tables.FLIGHTS.schema).select(
        "FlightDate", "Tail_Number", "Div2AirportNull", "DepDelay", "_ok").orderBy("FlightDate").collect()
    assert rows[0].Tail_Number == "" and rows[0].Div2AirportNull is None and rows[0].DepDelay == 12
    assert rows[0]._ok and not rows[1]._ok


def test_monthly_ingest_skips_present_months_and_quarantines(spark, small_dir):
    flights = sample_flights(spark, small_dir)
    # a made-up row whose carrier code is not in the carriers table
    odd = flights.limit(1).withColumn("Reporting_Airline", F.lit("ZZ "))
    base = scratch()
    files = write_month_files(flights.unionByName(odd), f"{base}/landing")
    assert len(files) >= 2
    carriers = tables.read_table(spark, small_dir, "carriers")
    known = flights.join(carriers, flights["Reporting_Airline"] == carriers["code"], "left_semi")
    dest, quarantine = f"{base}/flights", f"{base}/quarantine"
    first = csv_ingest.ingest_monthly_csv(spark, f"{base}/landing", dest, carriers, quarantine)
    assert first.exceptAll(known).count() == 0 and known.exceptAll(first).count() == 0
    assert spark.read.parquet(quarantine).where("Reporting_Airline = 'ZZ '").count() == 1
    again = csv_ingest.ingest_monthly_csv(spark, f"{base}/landing", dest, carriers, quarantine)
    assert again.count() == first.count()
    assert sorted(d for d in os.listdir(dest) if d.startswith("flight_year=")) == ["flight_year=2005"]


def test_runs_over_other_files_keep_all_rows(spark, small_dir):
    flights, base = sample_flights(spark, small_dir), scratch()
    carriers = tables.read_table(spark, small_dir, "carriers")
    dest, quarantine = f"{base}/flights", f"{base}/quarantine"
    # Made-up rows: calendar columns that disagree with the date, an empty text where NULL is possible, bad values.
    first = flights.where("month(FlightDate) < 3").withColumns({"Year": F.lit(1999), "Div2AirportNull": F.lit("")})
    second = flights.where("month(FlightDate) >= 3")
    write_month_files(first, f"{base}/one")
    write_month_files(second, f"{base}/two")
    header = ",".join(flights.columns)
    day = flights.columns.index("FlightDate")
    there = first.agg(F.min("FlightDate")).first()[0]
    for folder, date in (("one", "2005-04-01"), ("two", there)):  # the second month is there by then
        row = ["x"] * len(flights.columns)
        row[day] = str(date)
        with open(f"{base}/{folder}/bad.csv", "w") as file:
            file.write(f"{header}\n{','.join(row)}\n{','.join(['y'] * len(row))}\n")
    for folder in ("one", "two", "one"):
        table = csv_ingest.ingest_monthly_csv(spark, f"{base}/{folder}", dest, carriers, quarantine)
    expected = first.unionByName(second).join(carriers, F.col("Reporting_Airline") == carriers["code"], "left_semi")
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    unknown = flights.count() - expected.count()
    assert spark.read.parquet(quarantine).count() == unknown + 3
    log = csv_ingest.load_log(spark, dest)
    assert log.agg(F.sum("rows_loaded"), F.sum("rows_quarantined"), F.sum("rows_skipped")).first() == (
        expected.count(), unknown + 3, 1)
    assert {r.run for r in log.collect()} == {1, 2}


def test_a_run_that_stopped_is_done_again(spark, small_dir, monkeypatch):
    flights, base = sample_flights(spark, small_dir), scratch()
    write_month_files(flights, f"{base}/landing")
    carriers = tables.read_table(spark, small_dir, "carriers")
    where = (f"{base}/landing", f"{base}/flights", carriers, f"{base}/quarantine")

    def stop(*_):
        raise RuntimeError("stopped before the log was written")

    with monkeypatch.context() as patched:
        patched.setattr(csv_ingest, "_log_run", stop)
        with pytest.raises(RuntimeError):
            csv_ingest.ingest_monthly_csv(spark, *where)
    known = flights.join(carriers, flights["Reporting_Airline"] == carriers["code"], "left_semi").count()
    assert csv_ingest.ingest_monthly_csv(spark, *where).count() == known
    assert spark.read.parquet(where[3]).count() == flights.count() - known


def test_zip_ingest_skips_empty_and_corrupt_archives(spark, small_dir):
    flights = sample_flights(spark, small_dir)
    base = scratch()
    files = write_month_files(flights, f"{base}/csv")
    os.makedirs(f"{base}/zip")
    blobs = []
    for name in files:
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.write(f"{base}/csv/{name}", name)
        blobs.append(buf.getvalue())
        with open(f"{base}/zip/{name[:-4]}.zip", "wb") as fh:
            fh.write(buf.getvalue())
    with zipfile.ZipFile(f"{base}/zip/empty.zip", "w"):
        pass
    with open(f"{base}/zip/broken.zip", "wb") as fh:
        fh.write(blobs[0][: len(blobs[0]) // 2])
    text = ",".join(flights.columns) + "\n" + ",".join(["x"] * len(flights.columns)) + "\n"
    with zipfile.ZipFile(f"{base}/zip/bad_values.zip", "w") as zf:  # a made-up row that can't be converted
        zf.writestr("a.csv", text)
    rows, report = csv_ingest.ingest_zip_archives(spark, f"{base}/zip", f"{base}/flights", f"{base}/quarantine")
    assert rows.exceptAll(flights).count() == 0 and flights.exceptAll(rows).count() == 0
    status = {r.archive.rsplit("/", 1)[-1]: r.status for r in report.collect()}
    assert status["empty.zip"] == "empty"
    assert status["broken.zip"].startswith("corrupt")
    assert sum(1 for s in status.values() if s == "ok") == len(files) + 1
    counts = {r.archive.rsplit("/", 1)[-1]: (r.rows_loaded, r.rows_quarantined) for r in report.collect()}
    assert counts["bad_values.zip"] == (0, 1) and counts["broken.zip"] == (0, 0)
    assert spark.read.parquet(f"{base}/quarantine").first().FlightDate == "x"
