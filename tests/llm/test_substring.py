"""Removal of repeated word sequences against a direct count of all windows."""

import random
from collections import Counter

import pytest

from cairn.llm.substring import frequent, remove_repeats

SCHEMA = "doc_id long, text string, n_words string"


def brute_force(texts, width):
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return out


def made_up_texts(width, seed):
    """Invented texts that share passages around the window width, with runs and periods."""
    rng = random.Random(seed)
    word = lambda: f"v{min(int(rng.expovariate(0.02)), 400)}"
    passages = [[word() for _ in range(width + d)] for d in (-2, -1, 0, 1, 9, 70)]
    passages += [["a"] * (2 * width), ["a", "b"] * width, ["a"] * (width - 1), ["x", "x", "y"] * 12]
    texts = [None, "", " \n ", "one"]
    for _ in range(160):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += [word() for _ in range(rng.randrange(0, 90))]
            if rng.random() < 0.6:
                parts += rng.choice(passages)
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[-3:]


@pytest.mark.parametrize("width,seed", [(35, 1), (35, 2), (8, 3)])
def test_matches_count_of_all_windows(spark, width, seed):
    texts = made_up_texts(width, seed)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in remove_repeats(docs, width=width).collect()}
    for i, (n, removed, kept) in enumerate(brute_force(texts, width)):
        assert (got[i].n_words, got[i].n_removed, (got[i].text or "").split()) == (n, removed, kept), i
    assert got[0].text is None


@pytest.mark.parametrize("sample,least", [(1.0, 2), (1.0, 12), (0.3, 5)])
def test_spread_of_frequent_phrases_changes_nothing(spark, sample, least):
    """Made-up texts around one phrase, which is too short to be a repeated window itself."""
    rng = random.Random(4)
    phrase = [f"p{i}" for i in range(12)]
    around = lambda: [f"v{rng.randrange(5000)}" for _ in range(30)]
    texts = [" ".join(around() + phrase + around()) for _ in range(150)] + made_up_texts(20, 5)
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    crowded, common = frequent(docs.select("text"), 20, sample, least)
    assert len(crowded) and len(common)
    found = remove_repeats(docs, width=20, sample=sample, least=least)
    got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in found.collect()}
    assert got == dict(enumerate(brute_force(texts, 20)))


def test_spans_of_repeated_rows_are_merged(spark):
    """Many copies of one made-up row, with and without an id, go whole, and each is cut once."""
    row = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(1, row, "")] * 3000 + [(None, row, "")] * 50 + [(2, "alone " * 3, "")], SCHEMA)
    left = remove_repeats(docs.repartition(6)).groupBy("doc_id", "n_words", "n_removed").count().collect()
    assert {tuple(r) for r in left} == {(1, 400, 400, 3000), (None, 400, 400, 50), (2, 3, 0, 1)}


def test_unremoved_text_is_unchanged_and_empty_table(spark):
    docs = spark.createDataFrame([(1, " two  words\n", "x")], SCHEMA)
    assert remove_repeats(docs).first().text == " two  words\n"
    assert remove_repeats(docs.limit(0)).count() == 0
