"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full sequences; what is left
of every document is placed by best-fit decreasing: the longest piece first, each
into the fullest open sequence that still has room for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.bpe import tokenizer_file, word_encoder
from cairn.llm.words import pieces

ID_BYTES = 4


class OpenSequences:
    """Open sequences under a segment tree whose leaves are remaining capacities."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, remaining: int, by: int) -> None:
        node = self.size + remaining
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, remaining: int) -> None:
        self.open[remaining].append(sequence)
        self._change(remaining, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``."""
        node = self.size + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node ^ 1]):
                node >>= 1
            if node <= 1:
                return None
            node ^= 1
            while node < self.size:
                node = 2 * node + (not self.count[2 * node])
        self._change(node - self.size, -1)
        return self.open[node - self.size].pop(), node - self.size


def best_fit(lengths: list[int], capacity: int, owners: list | None = None) -> list[tuple[int, int]]:
    """Sequence number and offset for each piece, in the order given.

    Pieces of equal length and owner are copies, and no sequence gets two of them
    (None owns nothing).  They are placed one after the other, and a sequence that got
    one is closed until the others are placed, too.
    """
    tree, placed, sequences = OpenSequences(capacity), [(0, 0)] * len(lengths), 0
    owners = owners or [None] * len(lengths)
    first: dict = {}
    for i, owner in enumerate(owners):
        first.setdefault(owner, i)
    closed, last = [], None
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], first[owners[i]])):
        if owners[i] is None or (lengths[i], owners[i]) != last:
            for sequence, remaining in closed:
                tree.put(sequence, remaining)
            closed, last = [], (lengths[i], owners[i])
        sequence, remaining = tree.take(lengths[i]) or (sequences, capacity)
        sequences += sequence == sequences
        placed[i] = sequence, capacity - remaining
        if remaining > lengths[i]:
            closed.append((sequence, remaining - lengths[i]))
    return placed


def pack(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
         length: int = 4096, end_id: int = 2, block_tokens: int = 1 << 22) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Each task packs the rows that it reads, in blocks of about ``block_tokens``
    tokens, so there is no shuffle and memory doesn't grow with the input.  One
    row comes back per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` (little-endian 32-bit token ids).

    Rows with the same id and number of tokens are copies, and no sequence holds two of them.
    NULL and empty texts consist of the end token alone; repeated rows, and rows
    without an id, are packed like any other.  An empty table gives no rows.
    """
    path = tokenizer or tokenizer_file(None, "word_bpe_49k.json")
    id_type = docs.schema[doc_id].dataType.simpleString()
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path).encode
        sequence = TaskContext.get().partitionId() << 33
        ids, rows, tokens = [], [], 0

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            spots = best_fit([len(r[3]) // ID_BYTES for r in rows], length, [r[0] for r in rows])
            key, start, total, data = zip(*rows)
            out = pa.RecordBatch.from_arrays([
                pa.array(key, ids[0].type), pa.array(start, pa.int64()),
                pa.array([len(d) // ID_BYTES for d in data], pa.int64()), pa.array(total, pa.int64()),
                pa.array([sequence + s for s, _ in spots], pa.int64()),
                pa.array([o for _, o in spots], pa.int64()), pa.array(data, pa.binary())], names)
            sequence += max(s for s, _ in spots) + 1
            rows.clear()
            return out

        names = [doc_id, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            for piece in pieces(batch, "_text"):
                ids = [piece.column(0)]
                for key, value in zip(ids[0].to_pylist(), piece.column(1).to_pylist()):
                    data = encode(value or "") + end
                    total = len(data) // ID_BYTES
                    for start in range(0, total, length):
                        rows.append((key, start, total, data[start * ID_BYTES:(start + length) * ID_BYTES]))
                    tokens += total
                    if tokens >= block_tokens:
                        yield placed()
                        tokens = 0
        if rows:
            yield placed()

    schema = (f"`{doc_id}` {id_type}, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
    return docs.select(doc_id, F.col(text).alias("_text")).mapInArrow(run, schema)
