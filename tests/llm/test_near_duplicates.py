"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cairn.llm.near_duplicates import SLOTS, components, near_duplicates, shingles, signatures

SCHEMA = "doc_id long, text string, kept int"


def word_sets(text, width=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, percent):
    sets = {i: word_sets(t) for i, t, _ in rows}
    reach = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and reach[i] != reach[j]:
                    low, high = sorted((reach[i], reach[j]))
                    reach = {k: low if v == high else v for k, v in reach.items()}
                    changed = True
    return {i: (len(sets[i]), reach[i], i == reach[i]) for i in sets}


def made_up_rows(seed=3):
    """Invented documents: originals, copies with some words changed, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = [(0, None, 1), (1, "", 1), (2, "one two", 1), (3, "One TWO", 1), (4, " \t\n", 1), (5, "x " * 400, 1)]
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.choice([8, 60, 300]))
        for _ in range(rng.choice([1, 2, 12, 60])):
            copy = list(words)
            for _ in range(int(len(copy) * rng.choice([0, 0, 0.005, 0.01, 0.015, 0.02, 0.025, 0.03, 0.1]))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) + 10, " ".join(copy), 1))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_match_brute_force(spark, percent):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(rows, percent)


@pytest.mark.parametrize("seed", [3, 4])
def test_large_groups_are_compared_in_tiles(spark, monkeypatch, seed):
    monkeypatch.setattr("cairn.llm.near_duplicates.GROUP", 16)
    rng, rows = random.Random(seed), made_up_rows(seed)
    words = rng.choices([f"v{i}" for i in range(3000)], k=300)  # a family of forms just under the threshold
    for _ in range(150):
        copy = list(words)
        for _ in range(rng.choice([3, 5, 6, 7])):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(40)}"
        rows.append((len(rows) + 10, " ".join(copy), 1))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=85).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(rows, 85)


def test_rows_without_id_repeats_and_empty_table(spark):
    text = "a b c d e f g"
    got = near_duplicates(spark.createDataFrame([(7, text, 1), (7, text, 1), (9, text, 1), (None, text, 1)], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(7, 3, 7, True), (7, 3, 7, True), (9, 3, 7, False), (None, 3, None, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = pa.array([" ".join(words), " ".join(words[:300] + [w + "x" for w in words[300:]]), "single"])
    elements, sizes = shingles(texts, 1)
    a, b, c = signatures(elements, sizes)
    assert abs(np.mean(a == b) - 300 / 500) < 0.1
    assert len(set(c)) == SLOTS  # one element fills every slot with a value of its own


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(500, 400), (400, 300)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 400: 300, 500: 300}
