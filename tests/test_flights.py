"""Flights queries against reference SQL evaluated by DuckDB on the same tables."""

import pytest

from cairn.plans import flights
from cairn.plans.flights_sql import FLIGHTS_SQL

from conftest import duck_rows, rows_of


@pytest.mark.parametrize("name", sorted(FLIGHTS_SQL))
def test_flights_query_matches_sql(spark, sf_dir, name):
    small = {"min_flights": 100} if name == "flights_carrier_reliability" else {}
    got = rows_of(getattr(flights, name)(spark, sf_dir, **small))
    want = duck_rows(FLIGHTS_SQL[name], sf_dir, ["flights", "carriers"])
    assert got == want
    assert len(got) > 0


def test_year_filter_reaches_scan(spark, sf_dir):
    plan = flights.flights_delays_by_carrier(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "FlightDate" in plan
