"""Connected components, items that occur together and last marks, against brute force."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cairn.operators.as_of import with_last_mark
from cairn.operators.components import connected_components
from cairn.operators.pairs import common_groups


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def shuffled(n: int) -> list[int]:
    numbers = [*range(n)]
    random.Random(n).shuffle(numbers)
    return numbers


CHAIN, STAR, TREE = shuffled(300), shuffled(500), shuffled(400)
GRAPHS = {
    "chain": [*zip(CHAIN, CHAIN[1:])],
    "star": [(STAR[0], s) for s in STAR[1:]],
    "star around its smallest node": [(s, 0) for s in range(1, 500)],
    "giant tree and pairs": [(TREE[i // 3], TREE[i]) for i in range(1, 400)] + [(i, i + 1) for i in range(1000, 1100, 2)],
    "random": [(random.Random(i).randrange(300), random.Random(-i - 1).randrange(300)) for i in range(250)],
    "none": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_union_find(spark, name):
    edges = GRAPHS[name]
    rows = [*edges, *[(b, a) for a, b in edges[:5]], (7, None), (None, None)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(union_find([e for e in edges if e[0] != e[1]]).items())


@pytest.mark.parametrize("block", [500, 7])
def test_pairs_of_small_and_of_huge_groups(spark, block):
    rng = random.Random(4)
    groups = {g: set(rng.sample(range(60), rng.choice([0, 1, 2, 5, 50]))) for g in range(40)}
    expected = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    rows = [(g, i) for g, items in groups.items() for i in items]
    found = common_groups(spark.createDataFrame(rows, "g long, i long"), "g", "i", block=block)
    assert {(r.a, r.b): r.groups for r in found.collect()} == expected


def test_last_mark_with_ties_and_over_many_buckets(spark):
    rng, start = random.Random(8), dt.datetime(2025, 1, 1)

    def moment():
        return start + dt.timedelta(hours=rng.choice([0, 1, 23, 24, 25, 500, 2000, rng.randrange(3000)]))

    marks = [(rng.randrange(4), moment(), rng.choice("abc")) for _ in range(40)] + [(None, start, "x"), (1, None, "x")]
    events = [(i, rng.choice([0, 1, 2, 3, 9, None]), moment()) for i in range(300)]
    found = with_last_mark(spark.createDataFrame(events, "id long, k long, t timestamp"),
                           spark.createDataFrame(marks, "k long, t timestamp, mark string"), "k", "t", "mark")
    assert found.columns == ["id", "k", "t", "mark"]
    got = {r.id: r.mark for r in found.collect()}
    for i, key, time in events:
        before = [(t, m) for k, t, m in marks if k == key and k is not None and t is not None and t <= time]
        last = max((t for t, _ in before), default=None)
        assert got[i] == min((m for t, m in before if t == last), default=None)
    one_bucket = with_last_mark(spark.createDataFrame(events, "id long, k long, t timestamp"),
                                spark.createDataFrame(marks, "k long, t timestamp, mark string"), "k", "t", "mark",
                                bucket=F.lit(0))
    assert {r.id: r.mark for r in one_bucket.collect()} == got
