"""Removal of word sequences that occur more than once in a corpus, by recompression.

Recompression names runs of equal words and then, round by round, pairs of
neighbouring symbols.  A name is a fingerprint of what it stands for, so all tasks
give the same names without exchanging a dictionary, and a symbol's surroundings
alone decide whether it is paired.  Equal passages therefore have equal symbols
inside.  Each symbol remembers the words that decided about it; a window of words
may use every symbol whose deciding words all lie within the window.

Every window goes under the highest symbol it may use.  Equal windows choose equal
symbols and so meet in one place, where fingerprints of the windows verify the repeat.

A phrase that very many texts contain would gather all windows around it in one place.
A sample of rows shows such symbols beforehand, and windows under them meet by their own
fingerprint instead.  Windows that are frequent themselves are known to repeat, so they
aren't compared at all.  The sample decides only where windows meet, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cairn.llm.storage import stored
from cairn.llm.words import mix, pieces, span_hashes, text_buffer, window_hashes, word_spans

ROUNDS = 6
#: Symbols of this many words or more rank alike, so that each serves many windows.
LONG = 6
FAR = 1 << 40
HASH_BYTES = 8
MASK_BITS = 63
#: Tasks get the fingerprints of at most this many frequent symbols and windows.
MOST_FREQUENT = 1_000_000


def symbols(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The symbols of each round: name, number of words, and the range of deciding words.

    ``text`` tells which text a word is from.  Symbols at the edge of a text depend
    on the edge and get a range that no window contains."""
    at = np.arange(len(words))
    name, size, low, high, owner = words, np.ones(len(words), np.int64), at, at + 1, text
    yield name, size, low, high

    def neighbour(values: np.ndarray, step: int, edge: int) -> np.ndarray:
        """The value of the symbol before (-1) or after (1), or ``edge`` if there is none."""
        out = np.full(len(values), edge)
        here, there = (slice(1, None), slice(None, -1)) if step < 0 else (slice(None, -1), slice(1, None))
        same = owner[here] == owner[there]
        out[here][same] = values[there][same]
        return out

    # Runs: the words next to a run decide where it ends.
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(name)))
    low, high = neighbour(low, -1, -FAR)[start], neighbour(high, 1, FAR)[start + size - 1]
    name, owner = np.where(size > 1, mix(name[start] + size.astype(np.uint64), 1), name[start]), owner[start]
    for number in range(ROUNDS):
        yield name, size, low, high
        right = (mix(name, 50 + number) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(name), bool)
        joined[:-1] = ~right[:-1] & right[1:] & (owner[1:] == owner[:-1])
        taken = np.append(False, joined[:-1])
        # A pair is decided by its two halves, a single symbol also by the neighbour it didn't join.
        low = np.where(right & ~taken, np.minimum(low, neighbour(low, -1, -FAR)),
                       np.minimum(low, neighbour(low, 1, FAR)))
        high = np.where(right & ~taken, np.maximum(high, neighbour(high, -1, -FAR)),
                        np.maximum(high, neighbour(high, 1, FAR)))
        paired = np.flatnonzero(joined)
        name, size = name.copy(), size.copy()
        name[paired] = mix(name[paired] * np.uint64(5) + name[paired + 1], 3)
        size[paired] += size[paired + 1]
        name, size, low, high, owner = (x[~taken] for x in (name, size, low, high, owner))
    yield name, size, low, high


def anchors(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The highest symbol that each window of ``width`` words may use, by the window's start."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    levels = width.bit_length()
    best = np.zeros((levels, len(words)), np.uint64)
    for name, size, low, high in symbols(words, text):
        fits = np.flatnonzero(high - low <= width)
        name, size, low, high = name[fits], size[fits], low[fits], high[fits]
        value = np.minimum(size, LONG).astype(np.uint64) << np.uint64(60) | mix(name, 7) >> np.uint64(4)
        # The windows that contain the deciding words: from ``start`` to ``low``.
        start, stop = np.maximum(high - width, first[text[low]]), np.minimum(low, first[text[low] + 1] - width)
        some = stop >= start
        start, stop, value = start[some], stop[some], value[some]
        # Two overlapping blocks of 2^level windows cover them; blocks are handed down below.
        level = np.frexp((stop - start + 1).astype(float))[1] - 1
        flat = best.reshape(-1)
        np.maximum.at(flat, level * len(words) + start, value)
        np.maximum.at(flat, level * len(words) + stop - (1 << level) + 1, value)
    for level in range(levels - 1, 0, -1):
        half = 1 << (level - 1)
        np.maximum(best[level - 1], best[level], out=best[level - 1])
        np.maximum(best[level - 1, half:], best[level, :-half], out=best[level - 1, half:])
    return best[0]


def windows(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Anchor and fingerprint of every window, whether it repeats within these texts, whether
    it must be compared with others (the first of its kind here), its text and start word."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(words)) + width <= first[text + 1]) if len(words) else np.zeros(0, np.int64)
    if not len(at):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),) * 2 + (np.zeros(0, np.int64),) * 2
    prints = window_hashes(words, width, 9)[at]
    order = np.argsort(prints, kind="stable")
    same = prints[order][1:] == prints[order][:-1]
    repeated, leads = np.zeros(len(at), bool), np.ones(len(at), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    leads[order[1:][same]] = False
    return anchors(words, first, width)[at], prints, repeated, leads, text[at], at - first[text[at]]


def runs(new: np.ndarray, longest: int) -> np.ndarray:
    """Starts of runs that begin where ``new`` says, cut after ``longest`` entries."""
    start = np.flatnonzero(new)
    since = np.arange(len(new)) - np.repeat(start, np.diff(np.append(start, len(new))))
    return np.flatnonzero(since % longest == 0)


def masks(flags: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The flags of each run as the bits of a number."""
    bit = np.arange(len(flags)) - np.repeat(start, np.diff(np.append(start, len(flags))))
    return np.add.reduceat(flags.astype(np.int64) << bit, start) if len(start) else np.zeros(0, np.int64)


def binary(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    wide = np.int64 if kind in (pa.large_string(), pa.large_binary()) else np.int32
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(wide)),
                                                          pa.py_buffer(np.ascontiguousarray(data))])


def frequent(docs: DataFrame, width: int, share: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of windows that occur ``least`` times or more in a ``share`` of the rows, and
    anchors that do so in as many texts (each serves up to ``width`` windows of a text).

    Both are in order, and together at most ``MOST_FREQUENT``: beyond that the rarer ones are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                anchor, prints, *_ = windows(piece.column("text"), width)
                for values, whole in ((anchor, False), (prints, True)):
                    key, n = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(np.full(len(key), whole)), pa.array(n)],
                        ["key", "whole", "n"])

    counts = docs.sample(share, seed=1).mapInArrow(run, "key long, whole boolean, n long")
    enough = F.when(F.col("whole"), max(2, least)).otherwise(least * width)
    counts = stored(counts.groupBy("key", "whole").agg(F.sum("n").alias("n")).where(F.col("n") >= enough),
                    "frequent-windows")
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") > total / MOST_FREQUENT).select("key", "whole").toArrow()
    key, whole = found["key"].to_numpy().view(np.uint64), found["whole"].to_numpy()
    return np.sort(key[~whole]), np.sort(key[whole])


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the ordered array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


SEGMENT = "anchor long, doc long, start int, mask long, prints binary"


def segments(width: int, crowded: np.ndarray, common: np.ndarray):
    """Rows for stretches of windows under one anchor, with their fingerprints; and rows
    without any for windows already known to repeat, with their bits in ``mask``.

    Windows under ``crowded`` anchors go by their own fingerprint; ``common`` ones are known to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                anchor, prints, repeated, leads, text, word = windows(piece.column("text"), width)
                known = among(prints, common)
                repeated, leads = repeated | known, leads & ~known
                anchor = np.where(among(anchor, crowded), prints, anchor)
                docs = piece.column("doc").to_numpy()
                for chosen in (leads, repeated):
                    at = np.flatnonzero(chosen)
                    if not len(at):
                        continue
                    a, t, w = anchor[at], text[at], word[at]
                    new = np.append(True, (t[1:] != t[:-1]) | (w[1:] != w[:-1] + 1))
                    if chosen is leads:
                        new[1:] |= a[1:] != a[:-1]
                    start = runs(new, MASK_BITS)
                    if chosen is leads:
                        mask = np.zeros(len(start), np.int64)
                        data = prints[at].view(np.uint8)
                        offsets = np.append(start, len(at)) * HASH_BYTES
                    else:  # spread like any other row
                        a[start] = mix(docs[t[start]].view(np.uint64) + w[start].astype(np.uint64), 4)
                        mask, data = masks(np.ones(len(at), bool), start), np.zeros(0, np.uint8)
                        offsets = np.zeros(len(start) + 1)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(a[start].view(np.int64)), pa.array(docs[t[start]]),
                        pa.array(w[start].astype(np.int32)), pa.array(mask), binary(data, offsets, pa.binary())],
                        ["anchor", "doc", "start", "mask", "prints"])

    return run


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those with repeated windows, marked in ``mask``."""
    def found(table: pa.Table) -> pa.RecordBatch:
        data, offsets = text_buffer(table["prints"].cast(pa.large_binary()).combine_chunks())
        owner = np.repeat(np.arange(table.num_rows), np.diff(offsets) // HASH_BYTES)
        anchor = table["anchor"].to_numpy().view(np.uint64)
        prints = np.frombuffer(data.tobytes(), np.uint64) + mix(anchor)[owner]
        order = np.argsort(prints)
        same = prints[order][1:] == prints[order][:-1]
        again = np.zeros(len(prints), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        mask = table["mask"].to_numpy().copy()
        full = np.flatnonzero(np.diff(offsets))
        mask[full] |= masks(again, offsets[full] // HASH_BYTES)
        keep = mask != 0
        return pa.RecordBatch.from_arrays([pa.array(values[keep]) for values in (
            table["doc"].to_numpy(), table["start"].to_numpy(), mask)], ["doc", "start", "mask"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        if not len(anchor):
            continue
        last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
        if waiting and waiting[-1].column("anchor")[-1].as_py() != anchor[0]:
            yield found(pa.Table.from_batches(waiting))
            waiting = []
        if last:
            yield found(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield found(pa.Table.from_batches(waiting))


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Each text under zstd, which takes a third less in a shuffle than Spark's own compression."""
    zstd = pa.Codec("zstd", compression_level=1)
    return pa.array([None if t is None else zstd.compress(t, asbytes=True)
                     for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def unpacked(texts: pa.Array, sizes: pa.Array) -> pa.Array:
    """The texts again; ``sizes`` are their lengths in bytes."""
    return pa.array([None if t is None else pa.decompress(t, n, "zstd", asbytes=True)
                     for t, n in zip(texts.to_pylist(), sizes.to_pylist())], pa.large_binary()).cast(pa.large_string())


def cut(texts: pa.Array, spans: pa.Array, width: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the marked windows, the words of each text, and those removed."""
    data, offsets = text_buffer(texts)
    starts, _, first = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy())
    flat = spans.flatten()
    begin, mask = first[owner] + flat.field("start").to_numpy(), flat.field("mask").to_numpy()
    change = np.zeros(len(starts) + width + MASK_BITS + 1, np.int64)
    for bit in range(MASK_BITS):
        at = begin[(mask >> bit & 1).astype(bool)] + bit
        change += np.bincount(at, minlength=len(change)) - np.bincount(at + width, minlength=len(change))
    gone = np.cumsum(change)[:len(starts)] > 0
    # A removed word goes with the white space behind it.
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    following = np.append(starts[1:], len(data))
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts[gone]] += 1
    np.subtract.at(edge, np.minimum(following, offsets[text + 1])[gone] if len(text) else [], 1)
    keep = np.cumsum(edge[:-1]) == 0
    left = np.append(0, np.cumsum(keep))[offsets]
    removed = np.append(0, np.cumsum(gone))
    return binary(data[keep], left, pa.large_string()), np.diff(first), removed[first[1:]] - removed[first[:-1]]


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 35,
                   sample: float = 0.01, least: int = 50) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words which also occurs elsewhere,
    in another text or the same one.  All occurrences go; windows are judged on the input.

    Returns all columns with the shortened ``text``, the number of words it had as
    ``n_words`` and of those removed as ``n_removed`` (columns of these names are
    replaced).  A NULL text stays NULL and has no words.  Repeated rows count as
    occurrences of their own.  An empty table gives an empty table.

    Phrases and windows found ``least`` times in a ``sample`` of the rows are spread over
    tasks; the two change the work, never the result.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    texts = docs.select(key.alias("doc"), F.col(text).alias("text"))
    rows = texts.mapInArrow(segments(width, *frequent(texts, width, sample, least)), SEGMENT)
    rows = rows.repartition("anchor").sortWithinPartitions("anchor")
    # Repeated rows share their key and find the same spans, so these are merged first.
    spans = (rows.mapInArrow(verify, "doc long, start int, mask long")
             .groupBy(F.col("doc").alias("_doc"), "start").agg(F.bit_or("mask").alias("mask"))
             .groupBy("_doc").agg(F.collect_list(F.struct("start", "mask")).alias("_spans")))
    other = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_packed"):
                old = unpacked(piece.column("_packed"), piece.column("_size"))
                new, words, removed = cut(old, piece.column("_spans"), width)
                new = pc.if_else(old.is_valid(), new.cast(pa.string()), pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*map(piece.column, other), new, pa.array(words), pa.array(removed)],
                                                 [*other, text, "n_words", "n_removed"])

    whole = docs.select(*other, key.alias("_doc"), F.octet_length(text).alias("_size"), packed(text).alias("_packed"))
    joined = whole.join(spans, "_doc", "left").drop("_doc")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*other, text).schema)
    return (joined.mapInArrow(run, f"{schema}, n_words long, n_removed long")
            .select(*[c for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed"))
