"""Token files in training order: every sequence gets a global slot by a keyed permutation.

The permutation is a Feistel network over the next power of four; results outside the
range are put through it again (cycle-walking) until they fall inside.  It needs no
shuffled index, and any slot's sequence can be computed.  Shards hold a fixed number of
slots at a fixed stride, so training reads them from start to end and resumes at slot
``s`` by seeking to ``(s - first) * stride``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.bpe import tokenizer_file, word_encoder
from cairn.llm.storage import new_file, open_file, stored
from cairn.llm.words import mix, pieces
from cairn.session import work_dir

FEISTEL_ROUNDS = 4


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each index: a permutation of 0 .. count-1 chosen by ``key``."""
    half = np.uint64(max(1, (int(count - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for number in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64(key & 2**63 - 1), number) & low)
        return left << half | right

    out = network(index.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= count)):
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def sequences(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
              length: int = 2048, end_id: int = 2) -> DataFrame:
    """All texts, each closed by ``end_id``, as one stream of tokens for each task, cut every
    ``length`` tokens: ``part``, ``number`` in it, ``n_tokens`` and ``tokens`` (16-bit ids under
    zstd, since sequences are stored and shuffled before they reach their shards)."""
    path = tokenizer or tokenizer_file(None, "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number, rest = word_encoder(path).encode, TaskContext.get().partitionId(), 0, b""

        zstd = pa.Codec("zstd", compression_level=1)

        def rows(data: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part] * len(data), pa.int32()), pa.array(range(number, number + len(data)), pa.int64()),
                pa.array([len(d) // 2 for d in data], pa.int32()),
                pa.array([zstd.compress(d, asbytes=True) for d in data], pa.binary())],
                ["part", "number", "n_tokens", "tokens"])

        for batch in batches:
            for piece in pieces(batch, "text"):
                ids = b"".join(encode(t or "") + end_id.to_bytes(4, "little") for t in piece.column(0).to_pylist())
                rest += np.frombuffer(ids, "<u4").astype("<u2").tobytes()
                full = len(rest) // (2 * length)
                yield rows([rest[2 * length * i:2 * length * (i + 1)] for i in range(full)])
                number, rest = number + full, rest[2 * length * full:]
        if rest:
            yield rows([rest])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "part int, number long, n_tokens int, tokens binary")


def write_shards(docs: DataFrame, folder: str | None = None, *, length: int = 2048, key: int = 1,
                 shard_sequences: int = 16_384, pad_id: int = 0, **tokenizing) -> DataFrame:
    """Write all texts as token shards in training order; returns one row per shard.

    ``path``, ``shard``, ``first_slot``, ``sequences`` and ``stride`` (bytes of a
    slot: its number of tokens as 32 bits, then ``length`` 16-bit ids, padded with
    ``pad_id``).  The same table, key and partitions give the same files.  NULL and
    empty texts consist of the end token.  An empty table gives no shards.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "shards")
    rows = stored(sequences(docs, length=length, **tokenizing), "sequences")
    parts = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = rows.count()

    @F.pandas_udf("long")
    def slot(index):
        import pandas as pd

        return pd.Series(permute(index.to_numpy(), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for i in range(0, batch.num_rows, 256) for row in batch.slice(i, 256).to_pylist())
        for shard, members in groupby(every, lambda row: row["shard"]):
            path, count = f"{folder}/shard-{shard:08d}.bin", 0
            with new_file(path) as out:
                for row in members:
                    tokens = pa.decompress(row["tokens"], 2 * row["n_tokens"], "zstd", asbytes=True)
                    out.write(row["n_tokens"].to_bytes(4, "little") + tokens
                              + pad_id.to_bytes(2, "little") * (length - row["n_tokens"]))
                    count += 1
            yield pa.RecordBatch.from_pydict({
                "path": [path], "shard": pa.array([shard], pa.int64()),
                "first_slot": pa.array([shard * shard_sequences], pa.int64()),
                "sequences": pa.array([count], pa.int64()), "stride": pa.array([4 + 2 * length], pa.int64())})

    ordered = (rows.join(F.broadcast(parts), "part")  # one small row for each task of the first step
               .withColumn("slot", slot(F.col("before") + F.col("number")))
               .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
               .select("shard", "slot", "n_tokens", "tokens")
               .repartitionByRange("shard").sortWithinPartitions("slot"))
    return stored(ordered.mapInArrow(write, "path string, shard long, first_slot long, sequences long, stride long"),
                  "shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """The sequences of all shards: ``slot``, ``shard``, ``offset`` in bytes, ``n_tokens``, ``tokens``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with open_file(shard["path"]) as stream:
                for start in range(0, shard["sequences"], 1024):
                    count = min(1024, shard["sequences"] - start)
                    data = [stream.read(shard["stride"]) for _ in range(count)]
                    sizes = [int.from_bytes(d[:4], "little") for d in data]
                    at = range(start, start + count)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([shard["first_slot"] + i for i in at], pa.int64()),
                        pa.array([shard["shard"]] * count, pa.int64()),
                        pa.array([i * shard["stride"] for i in at], pa.int64()), pa.array(sizes, pa.int64()),
                        pa.array([d[4:4 + 2 * n] for d, n in zip(data, sizes)], pa.binary())],
                        ["slot", "shard", "offset", "n_tokens", "tokens"])

    spread = max(1, shards.sparkSession.sparkContext.defaultParallelism)
    return shards.repartition(spread, "path").mapInArrow(
        run, "slot long, shard long, offset long, n_tokens long, tokens binary")
