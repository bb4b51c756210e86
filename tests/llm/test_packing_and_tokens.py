"""Packing, token counts and token shards: exact round trips against the tokenizer library."""

import os
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cairn.llm.packing import best_fit, pack
from cairn.llm.token_counts import count_tokens, fits, prefix_counter
from cairn.llm.training_order import permute, read_shards, write_shards

#: Invented texts with odd spacing, scripts and special-token strings.
TEXTS = [None, "", " ", "one", "a  b", " a \n b\n", "<|endoftext|>x <|endoftext|> y", "It's DON'T they're 's 'r",
         "１２ 12 ½", "日本語 テスト", "İstanbul ΑΣ Σ", "x\x1cy \x85z", "word " * 3000, "a" * 5000, "é é ok", "same", "same"]


@pytest.fixture()
def docs(spark):
    rows = [(i if i % 5 else None, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_rebuild_all_documents(docs):
    encode, length = library("word_bpe_49k.json"), 256
    rows = pack(docs, length=length).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    known = {i: encode(t) + [2] for i, t in enumerate(TEXTS) if i % 5}
    for i, ids in known.items():
        parts = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in parts), "<u4").tolist() == ids
    assert sum(r.length for r in rows) == sum(len(encode(t)) + 1 for t in TEXTS)
    assert pack(docs.limit(0)).count() == 0


def test_token_counts_of_texts_and_prefixes(docs):
    encode = library("byte_bpe_50k.json")
    got = sorted((r.n_bytes, r.n_tokens) for r in count_tokens(docs).collect())
    assert got == sorted((len((t or "").encode()), len(encode(t))) for t in TEXTS)
    counter = prefix_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (t[:120] for t in TEXTS if t):
        counts = counter.prefix_counts(text)
        assert counts.tolist() == [len(encode(text[:i])) for i in range(len(text) + 1)]
        assert fits(counts, 3) == max(i for i in range(len(text) + 1) if counts[i] <= 3)


def test_shards_hold_all_sequences_in_permuted_order(docs):
    encode, length = library("word_bpe_49k.json"), 64
    shards = write_shards(docs, length=length, shard_sequences=20)
    rows = sorted(read_shards(shards).collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert all(r.offset == (r.slot % 20) * (4 + 2 * length) and r.shard == r.slot // 20 for r in rows)
    assert sum(r.n_tokens for r in rows) == sum(len(encode(t)) + 1 for t in TEXTS)
    written = np.concatenate([np.frombuffer(r.tokens, "<u2") for r in rows])
    expected = [i for t in TEXTS for i in [*encode(t), 2]]
    assert sorted(written.tolist()) == sorted(expected)
    assert write_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_permutation_visits_every_slot_once(count):
    slots = permute(np.arange(count), count, key=5)
    assert sorted(slots) == list(range(count))
    assert count < 100 or zlib.crc32(slots.tobytes()) != zlib.crc32(permute(np.arange(count), count, 6).tobytes())


def test_places_equal_a_direct_search_and_copies_are_apart():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 65, 500).tolist()
    owners = [int(o) if o < 60 else None for o in rng.integers(0, 90, 500)]
    lengths = [11 * (o % 5) + 3 if o is not None else n for o, n in zip(owners, lengths, strict=True)]  # copies
    free: list[int] = []  # of each sequence
    for i in sorted(range(500), key=lambda i: -lengths[i]):
        room = [r for r in free if r >= lengths[i]]
        if room:
            free[free.index(min(room))] -= lengths[i]
        else:
            free.append(64 - lengths[i])
    filled: dict[int, int] = defaultdict(int)
    for (sequence, _), n in zip(best_fit(lengths, 64), lengths, strict=True):
        filled[sequence] += n
    assert sorted(64 - f for f in filled.values()) == sorted(free)
    together = [(s, o) for (s, _), o in zip(best_fit(lengths, 64, owners), owners, strict=True) if o is not None]
    assert len(set(together)) == len(together)


def test_long_unbroken_runs_are_counted_quickly():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(5)
    run = "".join(map(chr, rng.integers(97, 123, 200_000)))  # made-up letters, as in an embedded file
    start = time.process_time()
    assert prefix_counter(path).count(run) == len(library("byte_bpe_50k.json")(run))
    assert time.process_time() - start < 60
