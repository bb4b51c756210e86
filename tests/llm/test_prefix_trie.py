"""The trie of conversations against a brute-force one, over many shards."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from cairn.llm.prefix_trie import Parentheses, prefix_trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv_id)
    found = []
    for node, members in nodes.items():
        subtree = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        found.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children),
                      len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def test_closing_parentheses():
    rng = random.Random(5)
    for size in (1, 2, 40, 3000):
        for bias in (0.5, 0.9):
            opens, depth = [], 0
            for left in range(2 * size, 0, -1):
                opens.append(depth == 0 or depth < left and rng.random() < bias)
                depth += 1 if opens[-1] else -1
            stack, expected = [], {}
            for i, is_open in enumerate(opens):
                if is_open:
                    stack.append(i)
                else:
                    expected[stack.pop()] = i
            trie = Parentheses(np.array(opens))
            assert dict(zip(trie.opens.tolist(), trie.find_close().tolist(), strict=True)) == expected


def test_nodes_equal_brute_force_over_many_shards(spark):
    rng, conversations, rows = random.Random(7), {}, []
    for conv_id in range(300):
        # Made-up turns from a tiny set, so that conversations share beginnings, also whole ones.
        turns = [(rng.choice(["user", ""]), rng.choice(["é", "ok", ""])) for _ in range(rng.choice([0, 1, 2, 5, 9]))]
        conversations[conv_id] = [("user", "é")] * 3 if conv_id % 3 == 0 else turns
        rows += [(conv_id, i or None, r or None, t or None, 1)
                 for i, (r, t) in enumerate(conversations[conv_id])]
    rows.append((None, 0, "user", "of no conversation", 1))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    expected = brute_force(conversations)
    for coalesce in ("true", "false"):  # without it, every shuffle partition is a shard
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str) == expected
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_ties_repeated_rows_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b")],
                                  "conv_id long, turn long, role string, text string")
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in prefix_trie(turns).collect()) == [
        (1, 0, 2), (1, 1, 2), (1, 2, 1)]
    assert prefix_trie(turns.limit(0)).count() == 0
