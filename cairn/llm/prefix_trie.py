"""A trie of conversations: which beginnings they share, and what storing each once would save.

Conversations are sorted by their turns and cut into shards.  In sorted order a
trie is a row of parentheses: one opens where a new node begins, and closes where
its subtree ends.  Each shard keeps this row with a tree of range minima over its
excess (open minus closed so far).  Finding the closing parenthesis of a node
delimits its subtree, and differences of running totals give the subtree's sums.

Only nodes on the way to the first or the last conversation of a shard can go on
in its neighbours.  All counts are made to add up, so such nodes are merged by
adding their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import stored

NO_ENDS = hashlib.sha256(b"").hexdigest()


class Parentheses:
    """Balanced parentheses (True opens) with range minima of the excess over blocks of positions."""

    BLOCK = 64

    def __init__(self, opens: np.ndarray):
        self.opens = np.flatnonzero(opens)
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = -(-len(opens) // self.BLOCK)
        leaves = 1 << max(blocks - 1, 0).bit_length()
        padded = np.full(leaves * self.BLOCK, np.iinfo(np.int64).max)
        padded[:len(opens)] = self.excess
        self.minima = [padded.reshape(leaves, self.BLOCK).min(1)]  # of single blocks, pairs, fours and so on
        while len(self.minima[-1]) > 1:
            self.minima.append(self.minima[-1].reshape(-1, 2).min(1))

    def _in_block(self, at: np.ndarray, stop: np.ndarray, level: np.ndarray) -> np.ndarray:
        """The first place from ``at`` to before ``stop`` with an excess under ``level``, or -1."""
        found, at, left = np.full(len(at), -1), at.copy(), np.arange(len(at))
        while len(left := left[at[left] < stop[left]]):
            hit = self.excess[at[left]] < level[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
        return found

    def find_close(self) -> np.ndarray:
        """For each opening parenthesis, in order, the place of the one that closes it."""
        size, level, node = len(self.excess), self.excess[self.opens], self.opens // self.BLOCK
        closes = self._in_block(self.opens + 1, np.minimum((node + 1) * self.BLOCK, size), level)
        left = np.flatnonzero(closes < 0)
        node, level, height = node[left], level[left], np.full(len(left), -1)
        for i, minima in enumerate(self.minima[:-1]):  # up, until the next block to the right goes low enough
            beside = np.minimum(node + 1, len(minima) - 1)
            turns = (height < 0) & (node % 2 == 0) & (minima[beside] < level)
            height[turns] = i
            node = np.where(turns, beside, np.where(height < 0, node // 2, node))
        for i in range(len(self.minima) - 2, 0, -1):  # and down again, to the first block that does
            down = height >= i
            first = 2 * node[down]
            node[down] = first + (self.minima[i - 1][first] >= level[down])
        closes[left] = self._in_block(node * self.BLOCK, np.minimum((node + 1) * self.BLOCK, size), level)
        return closes


def common(a: list | None, b: list | None) -> int:
    """Turns that two conversations begin with in common; -1 if one is missing, as then not even the root is."""
    if a is None or b is None:
        return -1
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return i
    return min(len(a), len(b))


def shard_nodes(rows: list[dict]) -> dict[str, list]:
    """The nodes of one shard's trie, from its distinct conversations in order.

    Nodes that go on in a neighbouring shard have a ``path``, the others have none.
    Their counts are this shard's part: what an earlier shard has counted, such as
    the node itself, isn't counted again.
    """
    before, after = rows[0]["before"], rows[-1]["after"]
    shared_before = common(before, rows[0]["keys"])
    shared_after = common(rows[-1]["keys"], after)
    opens, parents, depths, sizes, ends, low, digest = [], [], [], [], [], [], []
    on_path, last = [], None
    for row in rows:
        keep = common(last, row["keys"]) + 1  # nodes of the last conversation that this one shares
        opens += [False] * (len(on_path) - keep)
        del on_path[keep:]
        for depth in range(keep, len(row["keys"]) + 1):
            parents.append(on_path[-1] if on_path else -1)
            depths.append(depth)
            sizes.append(row["sizes"][depth - 1] if depth else 0)
            on_path.append(len(ends))
            opens.append(True)
            for column, none in ((ends, 0), (low, None), (digest, None)):
                column.append(none)
        ends[-1], low[-1], digest[-1] = row["n"], row["conv_id"], row["ends_sha256"]
        last = row["keys"]
        if row is rows[0]:
            first_path = [*on_path]
    opens += [False] * len(on_path)

    trie = Parentheses(np.array(opens))
    closes = trie.find_close()
    stops = (closes + 1 + trie.excess[closes]) // 2  # nodes opened up to there: the subtree's end in node order
    n = len(ends)
    new = np.ones(n, np.int64)
    new[first_path[:shared_before + 1]] = 0
    childless = closes == trie.opens + 1
    if after is not None and shared_after == len(last):
        childless[on_path[-1]] = False  # it goes on in the next shard

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over subtrees."""
        totals = np.append(0, np.cumsum(values))
        return totals[stops] - totals[:n]

    members = below(np.array(ends))
    children = np.bincount(np.array(parents[1:], np.int64), new[1:], n).astype(np.int64)
    for i in range(n - 1, 0, -1):
        if low[parents[i]] is None or low[i] < low[parents[i]]:
            low[parents[i]] = low[i]
    path = [None] * n
    for nodes, shared, keys in ((first_path, shared_before, rows[0]["keys"]), (on_path, shared_after, last)):
        spelled = hashlib.sha256()
        for depth in range(shared + 1):
            if depth:
                spelled.update(keys[depth - 1].encode())
            path[nodes[depth]] = f"{depth}:{spelled.hexdigest()}"
    return {"path": path, "parent_path": [path[p] if p >= 0 else None for p in parents],
            "conv_id": low, "depth": depths, "parent_conv_id": [low[p] if p >= 0 else None for p in parents],
            "n_convs": members, "n_children": children, "n_leaves": below(childless),
            "saved_tokens": below((members - new) * np.array(sizes)), "ends_sha256": digest}


def digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each ``path``, in ascending order.

    Ids are joined in blocks by many tasks; one pass over the blocks of a path, in
    order, then needs no more memory than one block.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [i for i, p in enumerate(paths) if not i or p != paths[i - 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([paths[i] for i in starts], pa.string()), pa.array([ids[i] for i in starts], pa.int64()),
                 pa.array([",".join(map(str, ids[i:j])) for i, j in zip(starts, [*starts[1:], len(ids)], strict=True)],
                          pa.string())], ["path", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    if path is not None:
                        done.append((path, state.hexdigest()))
                    path, state = row["path"], hashlib.sha256(row["ids"].encode())
                else:
                    state.update(b"," + row["ids"].encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)],
                                             ["path", "ends_sha256"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([state.hexdigest()])],
                                             ["path", "ends_sha256"])

    joined = (members.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
              .mapInArrow(blocks, "path string, first long, ids string"))
    return (joined.repartition("path").sortWithinPartitions("path", "first")
            .mapInArrow(digest, "path string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; conversations are read in
    the order of ``turn`` (NULL first; ties by role and text), NULL roles and texts
    are empty, repeated rows are turns of their own, other columns don't matter.
    ``conversations`` may name more ids, those of conversations without turns.  Rows
    without a ``conv_id`` belong to no conversation and are left out.

    A node stands for one beginning: the first ``depth`` turns of its members.  Columns:
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (over
    the subtree, the UTF-8 bytes of last turns that members but one needn't store)
    and ``ends_sha256``, a digest of the ids that end at the node.  Without any
    conversation there is no root.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    key = F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    read = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        read = conversations.where("conv_id is not null").select("conv_id").distinct().join(read, "conv_id", "full")
    turns = F.coalesce("turns", F.array().cast(read.schema["turns"].dataType))
    read = stored(read.select("conv_id", F.transform(turns, lambda t: t["key"]).alias("keys"),
                              F.transform(turns, lambda t: t["size"]).alias("sizes"))
                  .withColumn("path", F.md5(F.array_join("keys", "").cast("binary"))), "conversations")

    distinct = read.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                                        F.first("keys").alias("keys"), F.first("sizes").alias("sizes"))
    shards = stored(distinct.join(digests(read.select("path", "conv_id")), "path").drop("path")
                    .repartitionByRange("keys").withColumn("shard", F.spark_partition_id()), "shards")
    # One row per shard: its neighbours' nearest conversations.
    order = Window.orderBy("shard")
    edges = (shards.groupBy("shard").agg(F.min("keys").alias("first"), F.max("keys").alias("last"))
             .select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after")))

    def build(shard: pa.Table) -> pa.Table:
        found = shard_nodes(sorted(shard.to_pylist(), key=lambda r: r["keys"]))
        return pa.table({name: pa.array(values, pa.string() if name in ("path", "parent_path", "ends_sha256")
                                        else pa.int64()) for name, values in found.items()})

    numbers = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = stored(shards.join(edges, "shard").groupBy("shard").applyInArrow(
        build, "path string, parent_path string, conv_id long, depth long, parent_conv_id long, "
               + ", ".join(f"{n} long" for n in numbers) + ", ends_sha256 string"), "nodes")
    merged = stored(nodes.where("path is not null").groupBy("path").agg(
        F.first("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(n).alias(n) for n in numbers), F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    single = nodes.where("path is null")
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *numbers,
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    below_shared = single.where("parent_path is not null").drop("path", "parent_conv_id").unionByName(
        merged.drop("path")).join(parents, "parent_path", "left").withColumnRenamed("parent", "parent_conv_id")
    return single.where("parent_path is null").select(*columns).unionByName(below_shared.select(*columns))
