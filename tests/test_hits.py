"""Clickstream queries against reference SQL evaluated by DuckDB."""

import pytest

from cairn.plans import hits
from cairn.plans.hits_sql import HITS_SQL

from conftest import duck_rows, rows_of


@pytest.mark.parametrize("name", sorted(HITS_SQL))
def test_hits_query_matches_sql(spark, sf_dir, name):
    got = rows_of(getattr(hits, name)(spark, sf_dir))
    want = duck_rows(HITS_SQL[name], sf_dir, ["hits"])
    assert got == want
    assert len(got) > 0


def test_session_timeline_keeps_columns(spark, sf_dir):
    df = hits.hits_session_timeline(spark, sf_dir)
    assert df.columns == spark.read.parquet(f"{sf_dir}/hits.parquet").columns


def test_sample_users_keeps_whole_users(spark, sf_dir):
    from pyspark.sql import functions as F
    all_hits = spark.read.parquet(f"{sf_dir}/hits.parquet")
    kept = hits.hits_sample_users(spark, sf_dir)
    users = kept.select("userid").distinct()
    whole = all_hits.join(users, "userid", "left_semi")
    assert whole.count() == kept.count()
    share = users.count() / all_hits.select("userid").distinct().count()
    assert 0.05 < share < 0.15
    assert kept.agg(F.count_distinct("userid")).first()[0] == users.count()


@pytest.mark.parametrize("name", ["hits_peak_sessions", "hits_peak_time", "hits_hourly_peak"])
def test_concurrency_queries_on_odd_rows(spark, data_root, name):
    import os
    odd = os.path.join(data_root, "odd")
    assert rows_of(getattr(hits, name)(spark, odd)) == duck_rows(HITS_SQL[name], odd, ["hits"])
