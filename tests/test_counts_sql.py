"""Counting and loading queries against expected-result SQL evaluated by DuckDB."""

import pytest

from cairn.plans import flight_files
from cairn.plans.bundles_sql import (
                                     FLIGHTS_PARQUET_LOAD_SQL)

from conftest import duck_rows, rows_of

ALL = ["weather_obs", "carriers", "flights", "hits", "ledger_txs"]


@pytest.mark.parametrize("fn,sql", [
    (flight_files.flights_parquet_load, FLIGHTS_PARQUET_LOAD_SQL),
])
def test_matches_sql(spark, sf_dir, fn, sql):
    assert rows_of(fn(spark, sf_dir)) == duck_rows(sql, sf_dir, ALL)
