"""Words of many texts at once: boundaries and 64-bit fingerprints with numpy.

Texts arrive in Arrow batches, so all texts of a batch lie in one byte buffer.
The helpers here work on that buffer and never build a Python string per word.
A word is a maximal run of bytes other than space and the controls 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8: powers differ in all but a few low bits
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2^64."""
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[i] = np.cumprod(table)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h + np.uint64(salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019 & 2**64 - 1)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``most`` text bytes; a longer text stays whole."""
    column = batch.column(batch.schema.get_field_index(column))
    sizes = np.asarray(pc.binary_length(column).fill_null(0).cast(pa.int64()))
    part, start = np.cumsum(sizes) // most, 0
    for stop in [*(np.flatnonzero(np.diff(part)) + 1), len(sizes)]:
        if stop > start:
            yield batch.slice(start, stop - start)
        start = stop


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) in a row and the offset of each; NULL counts as empty."""
    texts = texts.cast(pa.large_string() if pa.types.is_string(texts.type) else pa.large_binary())
    texts = texts.fill_null("" if pa.types.is_large_string(texts.type) else b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text
    (with one more entry for the end)."""
    inside = ~SPACE[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    if len(data):
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                step: int = 1 << 20) -> np.ndarray:
    """A 64-bit fingerprint of each span of bytes; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + step)))
        part = data[at:ends[j - 1]]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - at] - sums[starts[i:j] - at]) * down[starts[i:j] - at]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, width: int, salt: int = 0) -> np.ndarray:
    """Fingerprint of the ``width`` words from each position on (those that fit)."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum((mix(words, salt) if salt else words) * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:len(words) - width + 1], salt)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z become a-z; all other bytes stay."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
