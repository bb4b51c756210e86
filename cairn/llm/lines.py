"""Boilerplate lines found by a linear-chain conditional random field.

Each line of a text is content or boilerplate.  Its own features speak for one or
the other, and so do its neighbours' labels; Viterbi decoding finds the most likely
labels of all lines together.  A text is kept if enough of its words are in content
lines and it passes simple rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import SPACE, mix, pieces, span_hashes, text_buffer, window_hashes, word_spans

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
DIGIT = np.isin(np.arange(256), list(b"0123456789"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
CLOSING = np.isin(np.arange(256), list(b".!?;:\"'"))
FEATURES = ["bias", "length", "symbols", "digits", "capitals", "other marks", "closed", "repeated"]


@dataclass
class Lines:
    """All lines with a word, of all texts in a row, with counts for each text."""

    features: np.ndarray  # lines x FEATURES
    words: np.ndarray     # words of each line
    first: np.ndarray     # first line of each text, and the end
    stats: dict[str, np.ndarray]


def repeated(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a key occurs twice or more in its text, and whether it did so before."""
    keys = keys + mix(text.astype(np.uint64), 8)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, ever = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    ever[order[:-1][same]] = True
    return again | ever, again


def read_lines(texts: pa.Array, window: int = 5) -> Lines:
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    words = span_hashes(data, starts, ends)
    total = lambda flags: np.append(0, np.cumsum(flags))
    characters = total((data & 0xC0) != 0x80)
    inside, symbols = total(~SPACE[data] & ((data & 0xC0) != 0x80)), total(SYMBOL[data])

    # Words in windows that the text has twice or more.
    at = np.flatnonzero(np.arange(len(words)) + window <= first[text + 1]) if len(words) else np.zeros(0, np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    if len(at):
        found = at[repeated(window_hashes(words, window)[at], text[at])[0]]
        np.add.at(change, found, 1)
        np.subtract.at(change, found + window, 1)
    covered = total(np.cumsum(change[:-1]) > 0)

    # Lines end at a line feed or at the end of their text.
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    begin, end = cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10)
    word = np.searchsorted(starts, cuts)
    full = np.diff(word) > 0
    begin, end, count = begin[full], end[full], np.diff(word)[full]
    owner = np.searchsorted(offsets, begin, "right") - 1
    again = repeated(span_hashes(data, begin, end), owner)[1]

    span = lambda sums: sums[end] - sums[begin]
    size = np.maximum(span(characters), 1)
    marks = total((data < 128) & ~SPACE[data] & ~DIGIT[data] & ~np.isin(data & 0xDF, np.arange(65, 91)))
    last = ends[np.searchsorted(starts, end) - 1] - 1 if len(end) else end
    features = np.stack([np.ones(len(begin)), np.log1p(count) / 3, 5 * span(symbols) / size,
                         5 * span(total(DIGIT[data])) / size, 2 * span(total(UPPER[data])) / size,
                         5 * (span(marks) - span(symbols)) / size, CLOSING[data[last]], again], axis=1)
    per_text = lambda sums, cuts: sums[cuts[1:]] - sums[cuts[:-1]]
    lines = np.searchsorted(owner, np.arange(len(texts) + 1))
    return Lines(features, count, lines, {
        "n_words": np.diff(first), "word_chars": per_text(inside, offsets), "n_symbols": per_text(symbols, offsets),
        "n_dup_lines": per_text(total(again), lines), "n_repeat_words": per_text(covered, first)})


def steps(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts that have an i-th line, and that line, for i = 0, 1, ..."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    for i in range(int(sizes.max(initial=0))):
        texts = order[:np.searchsorted(-sizes[order], -i)]
        yield texts, first[texts] + i


@dataclass
class ChainModel:
    """``emission`` weighs a line's features for content; ``transition[a, b]`` scores label b after a."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """The most likely labels of all lines (True: content), by Viterbi's algorithm."""
        score = np.stack([np.zeros(len(lines.features)), lines.features @ self.emission], axis=1)
        best, came = np.zeros((len(lines.first) - 1, 2)), np.zeros((len(score), 2), np.int8)
        walk = list(steps(lines.first))
        for i, (texts, at) in enumerate(walk):
            if i:
                ways = best[texts][:, :, None] + self.transition
                came[at] = ways.argmax(axis=1)
                best[texts] = ways.max(axis=1)
            best[texts] += score[at]
        labels, state = np.zeros(len(score), np.int8), best.argmax(axis=1)
        for texts, at in reversed(walk):
            ended = lines.first[texts + 1] - 1 == at
            state[texts] = np.where(ended, best[texts].argmax(axis=1), state[texts])
            labels[at] = state[texts]
            state[texts] = came[at, state[texts]]
        return labels.astype(bool)


def train(lines: Lines, labels: np.ndarray, rounds: int = 150, rate: float = 0.5) -> ChainModel:
    """Raise the likelihood of the texts' labels by gradient steps; all lines of a text share its label."""
    model = ChainModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    truth = np.repeat(labels, np.diff(lines.first)).astype(int)
    pairs = np.flatnonzero(np.diff(np.repeat(np.arange(len(labels)), np.diff(lines.first))) == 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[pairs], truth[pairs + 1]), 1)
    walk, n = list(steps(lines.first)), max(1, len(truth))
    moved = [np.full(len(FEATURES), 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        score = np.exp(np.stack([np.zeros(n), np.clip(lines.features @ model.emission, -30, 30)], axis=1))
        jump = np.exp(model.transition)
        forward, backward = np.ones((n, 2)), np.ones((n, 2))
        for i, (_, at) in enumerate(walk):
            forward[at] = score[at] * (forward[at - 1] @ jump if i else 1)
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        for (_, at) in reversed(walk[1:]):
            backward[at - 1] = (backward[at] * score[at]) @ jump.T
            backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(axis=1, keepdims=True)
        both = forward[pairs][:, :, None] * jump * (score * backward)[pairs + 1][:, None, :]
        expected = (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        for value, slope, total in ((model.emission, lines.features.T @ (truth - chance[:, 1]) / n, moved[0]),
                                    (model.transition, (seen - expected) / n, moved[1])):
            slope -= 1e-3 * value
            total += slope**2
            value += rate * slope / np.sqrt(total)
    return model


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", sample_rows: int = 2000) -> ChainModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without an id or label are ignored.  Of several documents with one
    id, the text first in order is learned from, once for each label.  Without labelled
    documents all weights are zero, and decoding calls every line boilerplate's equal.
    """
    chosen = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropna()
              .orderBy(F.xxhash64("_id"), "_label").limit(sample_rows))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            table = table.sort_by([("order", "ascending"), ("text", "ascending")])
            model = train(read_lines(table["text"].combine_chunks()), table["_label"].to_numpy())
            yield pa.RecordBatch.from_pydict({"emission": [model.emission.tolist()],
                                              "transition": [model.transition.ravel().tolist()]})

    sample = rows.groupBy("_id", "_label").agg(F.min("text").alias("text"))
    sample = sample.select(F.xxhash64("_id").alias("order"), "_label", "text").repartition(1)
    found = sample.mapInArrow(learn, "emission array<double>, transition array<double>").collect()
    if not found:
        return ChainModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    return ChainModel(np.array(found[0].emission), np.array(found[0].transition).reshape(2, 2))


def judge(docs: DataFrame, model: ChainModel, *, doc_id: str = "doc_id", text: str = "text",
          least_words: int = 10, most_repeated: int = 20, least_content: float = 0.5) -> DataFrame:
    """Label the lines of every text and decide whether to keep it.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words in 5-word windows that the text has twice or more),
    ``base_failed`` (under ``least_words`` words, or over ``most_repeated`` percent of
    them repeated), ``kept``, ``content_share`` of the words, and ``content_lines``, the
    labels of the lines that have a word.  NULL and empty texts have no words and fail.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_text"):
                lines = read_lines(piece.column("_text"))
                content = model.decode(lines)
                sums = np.append(0, np.cumsum(lines.words * content))
                n = lines.stats["n_words"]
                share = (sums[lines.first[1:]] - sums[lines.first[:-1]]) / np.maximum(n, 1)
                failed = (n < least_words) | (100 * lines.stats["n_repeat_words"] > most_repeated * n)
                yield pa.RecordBatch.from_pydict(
                    {doc_id: piece.column(0)} | {k: pa.array(v.astype(np.int64)) for k, v in lines.stats.items()}
                    | {"base_failed": pa.array(failed), "kept": pa.array(~failed & (share >= least_content)),
                       "content_share": pa.array(share), "content_lines": pa.ListArray.from_arrays(
                           pa.array(lines.first.astype(np.int32)), pa.array(content))})

    return docs.select(doc_id, F.col(text).alias("_text")).mapInArrow(
        run, f"`{doc_id}` {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, base_failed boolean, kept boolean, content_share double, "
             "content_lines array<boolean>")
