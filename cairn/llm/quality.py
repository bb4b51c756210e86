"""Text quality classifier: logistic regression over hashed word n-grams.

The model learns online with follow-the-regularised-leader updates, which keep
the weight of uninformative n-grams at exactly zero.  Scoring is a sparse dot
product per text.  Words are runs of letters and digits or runs of symbols, so
"word###" counts as two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import SPACE, mix, pieces, span_hashes, text_buffer

LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
KIND = np.where(SPACE, 0, np.where(LETTER, 1, 2)).astype(np.int8)
#: Feature values are shares of a text's n-grams, scaled to suit the learning rate.
SCALE = 20.0


def ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed unigrams and bigrams of all texts in a row, and the text that each is from."""
    data, offsets = text_buffer(texts)
    kind = KIND[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    cuts = np.flatnonzero(new)
    word = np.flatnonzero(kind[cuts[:-1]])
    starts, ends = cuts[word], cuts[word + 1]
    hashes = span_hashes(data, starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    pair = owner[1:] == owner[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:], 2)[pair]
    index = np.concatenate([hashes, pairs]) >> np.uint64(64 - bits)
    return index.astype(np.int64), np.concatenate([owner, owner[1:][pair]])


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], bits: int, *, epochs: int = 3, alpha: float = 0.3,
          beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over (features, values, label) rows.

    The last weight is the intercept."""
    z, n = np.zeros(2**bits + 1), np.zeros(2**bits + 1)

    def weights(i) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(epochs):
        for index, value, label in rows:
            i, x = np.append(index, 2**bits), np.append(value, 1.0)
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            root = np.sqrt(n[i] + gradient**2)
            z[i] += gradient - (root - np.sqrt(n[i])) / alpha * w
            n[i] += gradient**2
    return weights(slice(None)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", sample_rows: int = 8000, bits: int = 18) -> np.ndarray:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without an id or label are ignored.  Of several documents
    with one id, only one is learned from, once for each label.  With no labelled
    document left, all weights are zero and every text scores 0.5.
    """
    chosen = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropna()
              .orderBy(F.xxhash64("_id"), "_label").limit(sample_rows))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_text"):
                index, owner = ngrams(piece.column("_text"), bits)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(piece.num_rows + 1))
                found = [np.unique(index[order[a:b]], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("_id"), piece.column("_label"),
                     pa.array([i.astype("<u4").tobytes() for i, _ in found], pa.binary()),
                     pa.array([(c * SCALE / max(1, c.sum())).astype("<f4").tobytes() for _, c in found],
                              pa.binary())], ["id", "label", "index", "value"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["order"], r["label"], r["index"], r["value"]) for b in batches for r in b.to_pylist())
        weights = train([(np.frombuffer(i, "<u4").astype(np.int64), np.frombuffer(v, "<f4"), y)
                         for _, y, i, v in rows], bits)
        yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.tobytes()], pa.binary())})

    id_type = docs.schema[doc_id].dataType.simpleString()
    features = rows.mapInArrow(featurise, f"id {id_type}, label int, index binary, value binary")
    features = features.groupBy("id", "label").agg(F.min(F.struct("index", "value")).alias("first"))
    features = features.select("label", "first.*", F.xxhash64("id").alias("order"))
    model = features.repartition(1).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(model[0][0], np.float32) if model else np.zeros(2**bits + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, *, text: str = "text", column: str = "score") -> DataFrame:
    """Add each text's probability of good quality as ``column``.

    NULL and empty texts get the intercept's probability.  Every row stays, with
    all its columns; a column that is already named ``column`` is replaced.
    """
    bits = (len(weights) - 1).bit_length() - 1
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def probability(texts):
        import pandas as pd

        out = []
        for piece in pieces(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["t"]), "t"):
            index, owner = ngrams(piece.column(0), bits)
            n = np.bincount(owner, minlength=piece.num_rows)
            total = np.bincount(owner, model.value[index], piece.num_rows)
            out.append(1 / (1 + np.exp(-(model.value[-1] + SCALE * total / np.maximum(n, 1)))))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(column, probability(F.col(text)))
