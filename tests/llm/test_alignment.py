"""Alignment of two vocabularies against whole encodings by their libraries."""

import hashlib
import random
from collections import Counter
from functools import reduce

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cairn.llm import queries
from cairn.llm.alignment import Aligner, Fragment, align, aligner, id_pairs, rate, vocabulary_paths

#: Made-up texts with odd spacing, scripts, special strings and long unbroken runs.
TEXTS = ["", " ", "one", "a  b", " a \n b\n", "<|endoftext|>x <s> y", "It's DON'T they're", "日本語 テスト 中文字",
         "İstanbul ΑΣ Σ", "x\x1cy \x85z", "word " * 300, "ab" * 500, "é é ok 😀😀", "same", "same", "a▁b", "\t", "　x　y"]


@pytest.fixture(scope="module")
def whole():
    """Groups, as lists of (ids of a, ids of b), from the whole encodings of a text."""
    path_a, path_b = vocabulary_paths(None, None)
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    symbols = aligner(path_a, path_b).lengths_a
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]

    def groups(text):
        if not text or "▁" in text:
            return []
        one, two = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        ends_a = [sum(symbols[t] for t in one[:i + 1]) for i in range(len(one))]
        sizes = [1 if b.is_byte(i) else len(pieces[i].replace("▁", " ").encode()) for i in two]
        ends_b = [sum(sizes[:i + 1]) for i in range(len(two))]
        found, last = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            found.append(([t for t, e in zip(one, ends_a, strict=True) if last < e <= end],
                          [t for t, e in zip(two, ends_b, strict=True) if last < e <= end]))
            last = end
        return found

    return groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


@pytest.mark.parametrize("size", [1 << 16, 7])
def test_groups_of_whole_texts_and_of_ranges(spark, whole, size):
    docs = spark.createDataFrame([(i % 9 or None, t, "x") for i, t in enumerate([None, *TEXTS])],
                                 "doc_id long, text string, links string")
    found = align(docs, range_size=size).collect()
    expected = [(i % 9 or None, as_text(whole(t))) for i, t in enumerate([None, *TEXTS])]
    assert sorted(((r.doc_id, r.groups) for r in found), key=str) == sorted(expected, key=str)
    for row in found:
        groups = [g.split("|") for g in row.groups.split(";") if g]
        assert row.n_groups == len(groups)
        assert row.n_a == sum(len(g[0].split(",")) for g in groups)
        assert row.n_b == sum(len(g[1].split(",")) for g in groups)


def test_fragments_add_up_in_any_bracketing():
    used, rng = aligner(*vocabulary_paths(None, None)), random.Random(3)
    for text in TEXTS:
        if not text or "▁" in text:
            continue
        parts = [used.part(*r[1:]) for r in used.ranges(text, 2)]
        expected = reduce(used.join, parts, Fragment())
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [used.join(parts[i], parts[i + 1])]
        assert parts[0] == expected


def test_new_words_are_aligned_together(whole, monkeypatch):
    used = Aligner(*vocabulary_paths(None, None), cache_size=20)
    monkeypatch.setattr(used, "fragment", None)  # the way of a single word
    for texts in ([t for t in TEXTS if t and "▁" not in t], ["one more", "same word word"], ["one", "same"]):
        found = used.whole([used.words(t) for t in texts])
        assert found["groups"].to_pylist() == [as_text(whole(t)) for t in texts]


def test_pairs_and_agreement(spark, small_dir, whole):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    groups = {i: whole(t[:3000]) for i, t in texts.items()}
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    docs = spark.createDataFrame([(i, t[:3000]) for i, t in texts.items()], "doc_id long, text string")
    aligned = align(docs)
    assert {(r.id_a, r.id_b): r["count"] for r in id_pairs(aligned).collect()} == counts
    for row in rate(aligned).collect():
        links = [(a[-1], b[-1]) for a, b in groups[row.doc_id]]
        assert row.n_best == sum(counts[p] == best[p[1]] for p in links)
        assert row.count_sum == sum(counts[p] for p in links)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rate(align(none)).count() == 0


def test_digests_of_documents(spark, small_dir, whole):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = {r.doc_id: r for r in queries.token_alignment(spark, small_dir).collect()}
    assert found.keys() == texts.keys()
    for i in [i for i in texts if len(texts[i]) < 5000][:60]:
        groups = whole(texts[i])
        assert found[i].groups_sha256 == hashlib.sha256(as_text(groups).encode()).hexdigest()
        assert found[i].n_links == len(groups)
