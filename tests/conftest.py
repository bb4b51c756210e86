"""Shared fixtures: one local Spark session and the folder of test data sets.

The data folder (holding sf0.001, sf0.01 and sf0.1) comes from the
TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from cairn.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "cairn-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, bytearray):
        return bytes(value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, sf: str, tables: list[str]) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(norm(v) for v in r) for r in out), key=repr)
