"""Physical plans of the analytic queries: JVM-only, no pair-producing joins,
filters pushed into the Parquet scan."""

import re

import pytest

from cairn.plans import flights, hits


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn,column", [
    (flights.flights_delays_by_carrier, "FlightDate"),
    (flights.flights_connected_cities, "FlightDate"),
    (hits.hits_session_context, "date"),
    (hits.hits_active_users, "date"),
    (hits.hits_hourly_peak, "date"),
    (hits.hits_user_retention, "date"),
])
def test_filters_reach_the_scan(spark, sf_dir, fn, column):
    # plan text cuts long filter lists short unless the limit is raised
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(fn(spark, sf_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.findall(r"PushedFilters: \[([^\n]*)", plan)
    assert any(f"({column}," in p for p in pushed), pushed


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_of(flights.flights_avg_monthly(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<FlightDate:date>"]
