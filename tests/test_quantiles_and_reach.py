"""Exact quantiles against sorted lists, and reach from stored sketches against exact counts."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn import tables
from cairn.operators.quantiles import exact_quantiles
from cairn.plans.reach import ALL_PAGES, reach, renew_summaries
from cairn.session import work_dir

LEVELS = [0.0, 0.05, 0.29, 0.5, 0.95, 1.0]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_quantiles_of_groups(spark, coalesce):
    rng, groups = random.Random(6), defaultdict(list)
    rows = [(rng.choice(["a", "a", "b", None]), rng.choice([None, 0.0, 0.0, rng.gauss(0, 9), float(rng.randrange(5))]))
            for _ in range(3000)] + [("one", 7.5), ("none", None)]
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    df = spark.createDataFrame(rows, "k string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)  # "false": a group has many parts
    try:
        between = exact_quantiles(df, ["k"], "v", LEVELS, "q").collect()
        nearest = exact_quantiles(df, ["k"], "v", LEVELS, "q", interpolate=False).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(between) == len(nearest) == len(groups) * len(LEVELS)
    for row in between:
        assert row.n == len(groups[row.k])
        assert row.q == pytest.approx(np.quantile(groups[row.k], row.level), abs=1e-12)
    for row in nearest:
        rank = max(math.ceil(round(row.level * len(groups[row.k]), 6)), 1)
        assert row.q == sorted(groups[row.k])[rank - 1]


def test_quantiles_of_many_distinct_values(spark):
    n = 2_000_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("v"))
    found = exact_quantiles(df, [], "v", [0.25, 0.999], "q").collect()
    assert sorted((r.level, r.q) for r in found) == [(0.25, 0.25 * (n - 1)), (0.999, pytest.approx(0.999 * (n - 1)))]


def users_by_window(hits, windows):
    by_day = defaultdict(set)
    for date, page, user in hits:
        by_day[date, page].add(user)
        by_day[date, ALL_PAGES].add(user)
    first, last = min(d for d, _ in by_day), max(d for d, _ in by_day)
    found = {}
    for end in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        for days in windows:
            for page in {p for _, p in by_day}:
                users = set().union(*(by_day.get((end - dt.timedelta(days=i), page), ()) for i in range(days)))
                if users:
                    found[end, days, page] = len(users)
    return found


def test_reach_of_windows_and_renewed_dates(spark, small_dir):
    hits = tables.hits(spark, small_dir).select("date", "path1", "userid")
    gap = hits.where("date not between '2025-10-05' and '2025-10-20'")  # dates without hits still end windows
    late = F.col("date") == "2025-11-03"
    path, windows = work_dir(spark, "reach"), (1, 7, 30, 90)
    renew_summaries(gap.where(~late | (F.col("userid") % 2 == 0)), path)
    found = reach(renew_summaries(gap.where(late), path), windows).collect()
    expected = users_by_window([tuple(r) for r in gap.collect()], windows)
    assert {(r.date, r.days, r.page_type) for r in found} == expected.keys()
    assert all(abs(r.users - expected[r.date, r.days, r.page_type]) <= 0.02 * r.users for r in found)


def test_sketches_are_read_once_for_all_windows(spark, small_dir):
    summaries = renew_summaries(tables.hits(spark, small_dir), work_dir(spark, "reach"))
    plan = reach(summaries, (1, 7, 30, 90))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line for line in plan.splitlines()) <= 4  # the sketches, and their dates and page types
    assert plan.count("hll_union_agg") == 4
