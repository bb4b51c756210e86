"""Exact token counts of texts and of all their prefixes, by dynamic programming.

Under byte-pair encoding exactly one token ends the encoding of each prefix of a
word: the one that can follow the last token of the encoding before it.  So
``count(prefix) = count(prefix without its last token) + 1``, and one pass over a
word gives the count at every prefix.  Truncation and budget questions are then
look-ups, without encoding anything again.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.bpe import byte_symbols, tokenizer_file
from cairn.llm.words import pieces

#: How the vocabulary's texts are cut before merging (the usual byte-level pattern).
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CACHED = 200  # longer words are rarely seen again


class PrefixCounter:
    """Token counts under a byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str, cache_size: int = 600_000):
        content = json.load(open(path, encoding="utf-8"))
        symbols = byte_symbols()
        self.ranks = {bytes([b]): b for b in range(256)}
        for pair in content["model"]["merges"]:
            self.ranks.setdefault(bytes(symbols[c] for c in "".join(pair)), len(self.ranks))
        self.longest = max(map(len, self.ranks))
        self.merge = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks,
                                       special_tokens={})._core_bpe.encode_single_piece
        self.special = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]) or "(?!)")
        self.split = regex.compile(SPLIT)
        #: A space inside a run of white space: the text can't be cut before it.
        self.run = re.compile(r"\s (?:\s|$)|  ").search
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.parts: dict[str, int] = {}
        self.chunks: dict[str, int] = {}
        self.cache_size = cache_size

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether both are tokens, and merging ``last + token`` leaves exactly these two."""
        if len(self.follows) >= self.cache_size:
            self.follows.clear()
        known = token in self.ranks and self.merge(last + token) == [self.ranks[t] for t in (last, token) if t]
        self.follows[last, token] = known
        return known

    def part_counts(self, part: bytes) -> list[int]:
        """Token count of every prefix of a part that is merged as a whole (empty one first)."""
        counts, last, known, token = [0], [b""], self.follows, b""
        for end in range(1, len(part) + 1):
            start = end - 1 - len(token)  # mostly the last token grows or a new one begins
            token = part[start:end]
            fits_here = known.get((last[start], token))
            if not (fits_here or fits_here is None and self._follows(last[start], token)):
                for start in range(end - 1, max(end - self.longest, 0) - 1, -1):  # only one token can be right
                    token = part[start:end]
                    fits_here = known.get((last[start], token))
                    if fits_here or fits_here is None and self._follows(last[start], token):
                        break
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def _chunk(self, text: str) -> int:
        """Tokens of a piece of text, special tokens included."""
        total, at = 0, 0
        for special in [*self.special.finditer(text), None]:
            for part in self.split.findall(text, at, special.start() if special else len(text)):
                count = self.parts.get(part)
                if count is None:
                    if len(self.parts) >= self.cache_size:
                        self.parts.clear()
                    count = self.part_counts(part.encode("utf-8"))[-1]
                    if len(part) < CACHED:
                        self.parts[part] = count
                total += count
            if special:
                total, at = total + 1, special.end()
        return total

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        if self.run(text):
            return self._chunk(text)
        first, *rest = text.split(" ")
        chunks = self.chunks
        try:
            return sum(map(chunks.__getitem__, rest)) + self._chunk(first)
        except KeyError:
            pass
        if len(chunks) > self.cache_size:
            chunks.clear()
        total = self._chunk(first)
        for chunk in rest:
            count = chunks.get(chunk)
            if count is None:
                count = self._chunk(" " + chunk)
                if len(chunk) < CACHED:
                    chunks[chunk] = count
            total += count
        return total

    def prefix_counts(self, text: str) -> np.ndarray:
        """Entry i: tokens of the first i characters, encoded as a text of their own."""
        out, at, total = np.zeros(len(text) + 1, np.int32), 0, 0
        for special in [*self.special.finditer(text), None]:
            stop = special.start() if special else len(text)
            for found in self.split.finditer(text, at, stop):
                part = found.group()
                counts = self.part_counts(part.encode("utf-8"))
                ends = np.cumsum([len(c.encode("utf-8")) for c in part])
                out[found.start() + 1:found.end() + 1] = total + np.array(counts)[ends]
                if part[0] == "'" and len(part) == 3 and part[1].isalpha():
                    out[found.start() + 2] = total + 2  # "'r" is no contraction yet
                total += counts[-1]
            for run in re.compile(r"\s\s+").finditer(text, at, stop):  # at its end, a run stands alone
                counts = self.part_counts(run.group().encode("utf-8"))
                ends = np.cumsum([len(c.encode("utf-8")) for c in run.group()])
                out[run.start() + 1:run.end() + 1] = out[run.start()] + np.array(counts)[ends]
            if special:
                before = out[at]
                for i in range(stop + 1, special.end()):
                    out[i] = before + self._chunk(text[at:i])
                total, at = total + 1, special.end()
                out[at] = total
        return out


def fits(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens, given its prefix counts."""
    highest_after = np.minimum.accumulate(counts[::-1])[::-1]
    return bisect_right(highest_after, budget) - 1


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per worker process and vocabulary file."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None, prefixes: bool = False) -> DataFrame:
    """Token count of every text, as the vocabulary's library gives it for whole texts.

    Returns the id, ``n_bytes`` (UTF-8) and ``n_tokens``; with ``prefixes`` also
    ``prefix_tokens``, the count at every prefix by its number of characters.
    NULL texts count as empty (0 tokens); every row gives one row, repeated or not.
    """
    path = tokenizer or tokenizer_file(None, "byte_bpe_50k.json")
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(path)
        for batch in batches:
            for piece in pieces(batch, "_text"):
                texts = [t or "" for t in piece.column(1).to_pylist()]
                columns = {doc_id: piece.column(0),
                           "n_bytes": pc.binary_length(piece.column(1)).fill_null(0).cast(pa.int64())}
                if prefixes:
                    every = [counter.prefix_counts(t) for t in texts]
                    columns["n_tokens"] = pa.array([int(c[-1]) for c in every], pa.int64())
                    columns["prefix_tokens"] = pa.array(every, pa.list_(pa.int32()))
                else:
                    columns["n_tokens"] = pa.array(map(counter.count, texts), pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{doc_id}` {id_type}, n_bytes long, n_tokens long" + ", prefix_tokens array<int>" * prefixes
    return docs.select(doc_id, F.col(text).alias("_text")).mapInArrow(run, schema)
