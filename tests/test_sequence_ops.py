"""Sequence and concurrency operators against brute-force Python on generated events.

Events are small rows built here, with many ties in time, steps exactly on the
window edge and keys whose events span several time buckets.
"""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cairn.operators.concurrency import peak_concurrency
from cairn.operators.sequence import (funnel_depth, pair_count, pattern_match, sequence_count,
                                      sequence_positions)

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)


def gen_events(seed, n_keys=60, n_events=40, n_conds=4, spread=7200):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        t = rnd.randrange(0, 3 * spread)
        for _ in range(rnd.randrange(0, n_events)):
            t += rnd.choice([0, 0, 1, 5, 10, 60, 300, 301, 3599, 3600])
            cond = rnd.choice(list(range(1, n_conds + 1)) + [None])
            rows.append((k, BASE + dt.timedelta(seconds=t), cond))
    return rows


def to_df(spark, rows):
    return spark.createDataFrame(rows, "k long, ts timestamp, c int")


def brute_funnel(rows, n_steps, window):
    by = defaultdict(list)
    for k, ts, c in rows:
        if c is not None:
            by[k].append((int((ts - BASE).total_seconds()), c))
    out = {}
    for k, ev in by.items():
        ev.sort()
        best = 0
        for i, (t0, c0) in enumerate(ev):
            if c0 != 1:
                continue
            level = 1
            for t, c in ev[i + 1:]:
                if t > t0 + window:
                    break
                if c == level + 1:
                    level += 1
            best = max(best, level)
        out[k] = best
    return out


@pytest.mark.parametrize("seed,window,bucket", [(1, 300, 3600), (2, 10, 3600), (3, 3600, 3600),
                                                (4, 300, 600), (5, 86400, None)])
def test_funnel_matches_brute_force(spark, seed, window, bucket):
    rows = gen_events(seed)
    got = {r.k: r.depth for r in funnel_depth(to_df(spark, rows), ["k"], "ts", "c", 4, window,
                                              bucket).collect()}
    want = brute_funnel(rows, 4, window)
    assert got == want


def brute_match(rows, pattern):
    by = defaultdict(list)
    for k, ts, c in rows:
        if c is not None:
            by[k].append((ts, c))
    out = set()
    for k, ev in by.items():
        ev.sort()
        i = 0
        for _, c in ev:
            if i < len(pattern) and c == pattern[i]:
                i += 1
        if i == len(pattern):
            out.add(k)
    return out


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_pattern_match_matches_brute_force(spark, seed):
    rows = gen_events(seed, n_conds=3)
    pattern = [1, 2, 1, 2, 3]
    got = {r.k for r in pattern_match(to_df(spark, rows), ["k"], "ts", "c", pattern).collect()}
    assert got == brute_match(rows, pattern)
    assert got  # the generated data contains matches


def brute_pairs(rows, a, b):
    by = defaultdict(list)
    for k, ts, c in rows:
        if c is not None:
            by[k].append((ts, c))
    out = {}
    for k, ev in by.items():
        ev.sort()
        out[k] = sum(1 for x, y in zip(ev, ev[1:]) if x[1] == a and y[1] == b)
    return out


@pytest.mark.parametrize("seed,bucket", [(21, 3600), (22, 60), (23, 86400)])
def test_pair_count_matches_brute_force(spark, seed, bucket):
    rows = gen_events(seed, n_conds=2)
    got = {r.k: r.pairs for r in pair_count(to_df(spark, rows), ["k"], "ts", "c", 1, 2, bucket).collect()}
    assert got == brute_pairs(rows, 1, 2)


def test_sequence_positions_match_sorting(spark):
    rows = gen_events(31, n_keys=20, n_events=60)
    df = spark.createDataFrame([(k, ts, str(c)) for k, ts, c in rows], "k long, ts timestamp, tag string")
    got = sequence_positions(df, ["k"], "ts", ["tag"], bucket_seconds=600).collect()
    by = defaultdict(list)
    for k, ts, c in rows:
        by[k].append((ts, str(c)))
    for r in got:
        ev = sorted(by[r.k])
        assert r.events_count == len(ev)
        assert ev[r.eventnumber - 1][0] == r.ts.replace(tzinfo=None)
        nxt = ev[r.eventnumber][0] if r.eventnumber < len(ev) else None
        assert (r.next_ts.replace(tzinfo=None) if r.next_ts else None) == nxt
    assert len(got) == len(rows)


def brute_peak(spans):
    spans = [(s, e) for s, e in spans if e > s]
    if not spans:
        return 0, None
    best, at = 0, None
    for x in sorted({s for s, _ in spans}):
        n = sum(1 for s, e in spans if s <= x < e)
        if n > best:
            best, at = n, x
    return best, at


@pytest.mark.parametrize("seed,bucket", [(41, 3600), (42, 100), (43, 7)])
def test_peak_concurrency_matches_brute_force(spark, seed, bucket):
    rnd = random.Random(seed)
    spans = []
    for _ in range(300):
        s = rnd.randrange(0, 20000)
        spans.append((s, s + rnd.choice([0, 0, 1, 10, 100, 1000, 5000])))
    # touching, nested and zero-length intervals
    spans += [(500, 600), (600, 700), (550, 560), (560, 560)]
    df = spark.createDataFrame(
        [(BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=e)) for s, e in spans],
        "start timestamp, end timestamp")
    r = peak_concurrency(df, "start", "end", bucket_seconds=bucket).first()
    best, at = brute_peak(spans)
    assert r.max_simultaneous == best
    assert r.peak_at.replace(tzinfo=None) == BASE + dt.timedelta(seconds=at)


def test_peak_concurrency_grouped(spark):
    spans = [("a", 0, 10), ("a", 5, 15), ("a", 15, 20), ("b", 0, 0), ("b", 3, 4)]
    df = spark.createDataFrame(
        [(g, BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=e)) for g, s, e in spans],
        "g string, start timestamp, end timestamp")
    got = {r.g: r.max_simultaneous for r in peak_concurrency(df, "start", "end", ["g"], 4).collect()}
    assert got == {"a": 2, "b": 1}


def test_hits_funnel_on_table_matches_brute_force(spark, sf_dir):
    from cairn.plans.hits import FUNNEL_STEPS, hits_funnel
    pdf = spark.read.parquet(f"{sf_dir}/hits.parquet").select("userid", "timestamp", "path1").toPandas()
    rows = []
    for u, ts, p in pdf.itertuples(index=False):
        c = FUNNEL_STEPS.index(p) + 1 if p in FUNNEL_STEPS else None
        rows.append((u, ts.to_pydatetime().replace(tzinfo=None), c))
    depth = brute_funnel(rows, 4, 300)
    users = {u for u, _, _ in rows}
    d = [depth.get(u, 0) for u in users]
    r = hits_funnel(spark, sf_dir).first()
    assert r.users_overall == len(users)
    assert [r.users_at_step1, r.users_at_step2, r.users_at_step3, r.users_at_step4] == [
        sum(x >= 1 for x in d), sum(x >= 2 for x in d), sum(x >= 3 for x in d), sum(x == 4 for x in d)]


def _hits_rows(spark, sf_dir):
    pdf = spark.read.parquet(f"{sf_dir}/hits.parquet").select(
        "userid", "sessionid", "timestamp", "path1").toPandas()
    return [(u, s, ts.to_pydatetime().replace(tzinfo=None), p) for u, s, ts, p in pdf.itertuples(index=False)]


def test_return_to_product_on_table_matches_brute_force(spark, sf_dir):
    from cairn.plans.hits import RETURN_TO_PRODUCT, RETURN_TO_PRODUCT_PATTERN, hits_return_to_product
    rows = [((u, s), ts, RETURN_TO_PRODUCT.index(p) + 1 if p in RETURN_TO_PRODUCT else None)
            for u, s, ts, p in _hits_rows(spark, sf_dir)]
    want = brute_match(rows, RETURN_TO_PRODUCT_PATTERN)
    got = {(r.userid, r.sessionid) for r in hits_return_to_product(spark, sf_dir).collect()}
    assert got == want and got


def test_browse_depth_on_table_matches_brute_force(spark, sf_dir):
    import numpy as np
    from cairn.plans.hits import hits_browse_depth
    rows = _hits_rows(spark, sf_dir)
    cond = [(u, ts, {"category": 1, "product": 2}.get(p)) for u, _, ts, p in rows]
    pairs = brute_pairs(cond, 1, 2)
    buyers = {u for u, _, _, p in rows if p == "purchase"}
    users = {u for u, _, _, _ in rows}
    want = {}
    for flag in (True, False):
        values = [pairs.get(u, 0) for u in users if (u in buyers) == flag]
        for level in (0.25, 0.5, 0.75):
            want[(flag, level)] = float(np.quantile(values, level))
    got = {(r.buyer, r.level): r.value for r in hits_browse_depth(spark, sf_dir).collect()}
    assert got == pytest.approx(want)


def test_peak_sessions_on_table_matches_brute_force(spark, sf_dir):
    from cairn.plans.hits import hits_peak_sessions, hits_peak_time
    spans = {}
    for _, s, ts, _ in _hits_rows(spark, sf_dir):
        t = int((ts - BASE).total_seconds())
        lo, hi = spans.get(s, (t, t))
        spans[s] = (min(lo, t), max(hi, t))
    best, at = brute_peak(list(spans.values()))
    assert hits_peak_sessions(spark, sf_dir).first().max_simultaneous == best
    assert hits_peak_time(spark, sf_dir).first().peak_at.replace(tzinfo=None) == BASE + dt.timedelta(seconds=at)


PATTERNS = ["(?1)(?2).*(?3).*(?1)", "(?2)(?2)", "(?1)(?1)(?2)", "(?3)", "(?1)(?2)(?1)(?3).*(?2)(?2)"]


@pytest.mark.parametrize("seed", [21, 22])
def test_sequence_count_matches_regular_expressions(spark, seed):
    rows = gen_events(seed, n_keys=40, n_events=80) + [(1000, BASE, None)]
    rows += [(1001, BASE, 2)] * 1237 + [(1001, BASE, 1)] * 5 + [r for r in rows[:200] for _ in range(3)]
    text = defaultdict(str)
    for k, _, c in sorted(rows, key=lambda r: (r[0], r[1], r[2] or 0)):
        text[k] += str(c or "")
    expected = {(k, p): len(re.findall(re.sub(r"\(\?(\d+)\)", r"\1", p).replace(".*", ".*?"), t))
                for k, t in text.items() for p in PATTERNS}
    found = sequence_count(to_df(spark, rows), ["k"], "ts", "c", PATTERNS).collect()
    assert len(found) == len(expected)
    assert {(r.k, r.pattern): r.matches for r in found} == expected


def test_sequence_count_refuses_other_patterns(spark):
    for bad in ("", ".*", "(?1)x", "(?t<5)"):
        with pytest.raises(ValueError):
            sequence_count(to_df(spark, []), ["k"], "ts", "c", [bad])
