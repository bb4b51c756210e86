"""Alignment of the tokens of two vocabularies over the same texts.

Both encodings of a text are cut at the bytes where a token of each ends.  What lies
between two such places is a group: the smallest run of tokens that both
vocabularies spell with the same bytes.

Any byte range of a text gives a :class:`Fragment`: tokens that complete a group
begun before it, whole groups, and tokens of a group that ends behind it.
Fragments of neighbouring ranges add up, in any bracketing, to that of the joined
range.  So a very long document is cut into byte ranges that many tasks encode,
and a tree of sums puts its groups together.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm.bpe import tokenizer_file
from cairn.llm.sentencepieces import SPACE, piece_encoder
from cairn.llm.storage import stored
from cairn.llm.words import pieces, text_buffer

BRANCHES = 8  # fragments that one step of the tree puts together

#: The columns of :class:`Fragment`.
FRAGMENT = ("head_a array<int>, head_b array<int>, cut boolean, groups string, links binary, n_a long, n_b long, "
            "tail_a array<int>, tail_b array<int>, valid boolean")


class Fragment(NamedTuple):
    """What a byte range of a text adds to its groups: the tokens of both vocabularies that end in it.

    ``head`` has the tokens up to the first common end, ``groups`` the text of the
    whole groups after it, ``tail`` the tokens after the last common end.  Without a
    common end (``cut`` is false) all tokens are in ``head``.
    """

    head_a: list[int] = []
    head_b: list[int] = []
    cut: bool = False
    groups: str = ""
    links: bytes = b""
    n_a: int = 0
    n_b: int = 0
    tail_a: list[int] = []
    tail_b: list[int] = []
    valid: bool = True


class Aligner:
    """Groups of texts under a byte-level vocabulary (a) and a SentencePiece model (b).

    Both begin a new token at a space between two other characters, so each distinct
    word is aligned once, together with the other new words of a batch.  Their number
    is bounded; they only save time.
    """

    def __init__(self, path_a: str, path_b: str, cache_size: int = 400_000):
        self.a, self.b = Tokenizer.from_file(path_a), piece_encoder(path_b)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        size = max(self.a.get_vocab().values()) + 1
        self.lengths_a = [len(self.a.id_to_token(i) or "") for i in range(size)]  # one character a byte
        self.lengths_b = self.b.spoken_lengths[:len(self.b.surfaces)].tolist()
        self.names = [*map(str, range(max(size, len(self.lengths_b))))]
        self.kind = link_type(size, len(self.lengths_b))
        self.cuts = re.compile(r"(?!)" if self.b.spaced else r"(?<=\S) (?=\S)")
        self.odd = re.compile(r"" if self.b.spaced else r"\s\s|^\s|\s$").search
        #: Each id as text, with what follows it in a group: another id, those of b, or the next group.
        self.parts = pa.array([n + after for after in ",|;" for n in self.names], pa.large_string())
        self.places: dict[str, int] = {}  # words by their row in ``known``
        self.known: pa.RecordBatch | None = None
        self.cache_size = cache_size

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the space before it; other white space stays."""
        if self.odd(text):
            first, *others = self.cuts.split(" " + text)
            return [first[1:], *others]
        return text.split(" ")

    def comparable(self, text: str) -> bool:
        """Whether both vocabularies spell this text, with a space before it, as it stands."""
        return bool(text) and SPACE not in text and (
            self.b.plain or self.b.normalize(text)[0].decode() == (" " + text).replace(" ", SPACE))

    def tokens(self, words: list[str]) -> Iterator[tuple[list[int], list[int], list[int], list[int]]]:
        """Ids of each word (with a space before it) under a and the bytes where they end; the same under b."""
        for a, b in zip(self.a.encode_batch([" " + w for w in words], add_special_tokens=False),
                        self.b.merger.encode([SPACE + w.replace(" ", SPACE) for w in words], num_threads=1),
                        strict=True):
            a = a.ids
            yield (a, [*accumulate(map(self.lengths_a.__getitem__, a))],
                   b, [*accumulate(map(self.lengths_b.__getitem__, b))])

    def group(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """One group as text, and the number of the pair that ends it."""
        names = self.names.__getitem__
        return (f"{','.join(map(names, a))}|{','.join(map(names, b))}",
                (a[-1] * len(self.lengths_b) + b[-1]).to_bytes(self.kind.itemsize, "little"))

    def fragment(self, a: list[int], ends_a: list[int], b: list[int], ends_b: list[int],
                 after: int = 0, until: int | None = None) -> Fragment:
        """The fragment of those tokens of one word that end behind byte ``after``, up to ``until``."""
        valid = ends_a[-1] == ends_b[-1] and self.b.unknown not in b
        until = ends_a[-1] if until is None else until
        first_a, last_a = bisect_right(ends_a, after), bisect_right(ends_a, until)
        first_b, last_b = bisect_right(ends_b, after), bisect_right(ends_b, until)
        counts = last_a - first_a, last_b - first_b
        head = None if after else ([], [])  # a word begins with a new group
        found, i, j = [], first_a, first_b
        while i < last_a and j < last_b:
            if ends_a[i] < ends_b[j]:
                i += 1
            elif ends_a[i] > ends_b[j]:
                j += 1
            else:
                i, j = i + 1, j + 1
                if head is None:
                    head = a[first_a:i], b[first_b:j]
                else:
                    found.append(self.group(a[first_a:i], b[first_b:j]))
                first_a, first_b = i, j
        rest = a[first_a:last_a], b[first_b:last_b]
        if head is None:
            return Fragment(*rest, False, "", b"", *counts, [], [], valid)
        return Fragment(*head, True, ";".join([f[0] for f in found]), b"".join([f[1] for f in found]),
                        *counts, *rest, valid)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges; associative, with ``Fragment()`` as its neutral element."""
        sums = {"n_a": left.n_a + right.n_a, "n_b": left.n_b + right.n_b, "valid": left.valid and right.valid}
        if not left.cut:
            return right._replace(head_a=left.head_a + right.head_a, head_b=left.head_b + right.head_b, **sums)
        a, b = left.tail_a + right.head_a, left.tail_b + right.head_b
        if not right.cut:
            return left._replace(tail_a=a, tail_b=b, **sums)
        between = self.group(a, b) if a and b else ("", b"")
        return Fragment(left.head_a, left.head_b, True,
                        ";".join(filter(None, (left.groups, between[0], right.groups))),
                        left.links + between[1] + right.links, sums["n_a"], sums["n_b"],
                        right.tail_a, right.tail_b, sums["valid"])

    def learn(self, words: list[str]) -> pa.RecordBatch:
        """Counts, ``groups`` (each with a ``;`` after it) and ``links`` of some words, and whether they are valid."""
        sides = []
        for ids, lengths in (
                ([e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)],
                 self.lengths_a),
                (self.b.merger.encode([SPACE + w.replace(" ", SPACE) for w in words], num_threads=1), self.lengths_b)):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            ids = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
            ends = np.append(0, np.cumsum(np.array(lengths, np.int64)[ids]))
            stops = np.cumsum(counts)
            begins = ends[stops - counts]
            sides.append((ids, counts, ends[1:] - np.repeat(begins, counts), ends[stops] - begins))
        (a, n_a, ends_a, size_a), (b, n_b, ends_b, size_b) = sides
        number = np.arange(len(words))
        valid = (size_a == size_b) & (np.bincount(np.repeat(number, n_b), b == self.b.unknown, len(words)) == 0)
        in_a, in_b = np.repeat(valid, n_a), np.repeat(valid, n_b)
        n_a, n_b, a, b = n_a * valid, n_b * valid, a[in_a], b[in_b]
        # Ends of both, each with its word: where they are equal, a group ends.
        word = np.repeat(number, n_a)
        _, last_a, last_b = np.intersect1d(word << 32 | ends_a[in_a], np.repeat(number, n_b) << 32 | ends_b[in_b],
                                           assume_unique=True, return_indices=True)
        in_group_a, in_group_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        links = (a[last_a] * len(self.lengths_b) + b[last_b]).astype(self.kind)
        a[last_a] += len(self.names)
        b[last_b] += 2 * len(self.names)
        order = np.empty(len(a) + len(b), np.int64)  # the ids of a and then those of b, group by group
        order[np.arange(len(a)) + np.repeat(last_b + 1 - in_group_b, in_group_a)] = a
        order[np.arange(len(b)) + np.repeat(last_a + 1, in_group_b)] = b
        found = np.bincount(word[last_a], minlength=len(words)) * self.kind.itemsize
        return pa.record_batch({
            "n_a": n_a, "n_b": n_b, "valid": valid, "groups": joined(self.parts.take(pa.array(order)), n_a + n_b),
            "links": values(pa.large_binary(), np.append(0, np.cumsum(found)), links)})

    def whole(self, texts: list[list[str]]) -> pa.RecordBatch:
        """Counts, groups and links of each of some texts, given as words; none for a text that isn't ``valid``."""
        words = [*chain.from_iterable(texts)]
        missing = {w for w in words if w not in self.places}
        if self.known is None or len(self.places) + len(missing) > self.cache_size:
            self.places, self.known, missing = {}, self.learn([]), {*words}
        if missing:
            missing = [*missing]
            new = pa.Table.from_batches([self.known, self.learn(missing)])
            self.places.update(zip(missing, range(len(self.places), len(new)), strict=True))
            self.known = new.combine_chunks().to_batches()[0]
        rows = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        number = np.repeat(np.arange(len(texts)), counts)
        valid = np.bincount(number, ~np.asarray(self.known["valid"])[rows], len(texts)) == 0
        found, number, counts = self.known.take(pa.array(rows[valid[number]])), number[valid[number]], counts * valid
        return pa.record_batch({
            **{c: np.bincount(number, found[c], len(texts)).astype(np.int64) for c in ("n_a", "n_b")}, "valid": valid,
            "groups": pc.ascii_rtrim(joined(found["groups"], counts), ";").cast(pa.string()),
            "links": joined(found["links"], counts).cast(pa.binary())})

    def part(self, text: str, after: int, until: int) -> Fragment:
        """The fragment of the tokens of ``text`` that end behind byte ``after``, up to byte ``until``.

        Bytes are those of the text with a space before it; both places lie in its
        first and its last word.
        """
        first, *inner = self.words(text)
        if not inner:
            return self.fragment(*next(self.tokens([first])), after, until)
        *inner, last = inner
        until -= len(text.encode()) - len(last.encode())
        ends = [*self.tokens([first, last])]
        between = [Fragment(cut=True, **row) for row in self.whole([inner] if inner else []).to_pylist()]
        return reduce(self.join, [self.fragment(*ends[0], after), *between, self.fragment(*ends[1], 0, until)])

    def ranges(self, text: str, size: int) -> Iterator[tuple[int, str, int, int]]:
        """Cut a text into ranges of about ``size`` characters: a number, and the arguments of :meth:`part`.

        Ranges end anywhere, also within tokens; the text of a range goes on to the
        end of its last word.  At most one range ends in each word.
        """
        text = " " + text
        cuts = np.array([0, *(m.start() for m in self.cuts.finditer(text)), len(text)])
        places = np.arange(0, len(text), size)
        before = cuts[np.searchsorted(cuts, places, "right") - 1]
        places = places[np.unique(before, return_index=True)[1]]
        before = cuts[np.searchsorted(cuts, places, "right") - 1]
        behind = cuts[np.searchsorted(cuts, places)]
        stops = zip([*places[1:], len(text)], [*behind[1:], len(text)], strict=True)
        for i, (begin, place, (stop, end)) in enumerate(zip(before, places, stops, strict=True)):
            yield (i, text[begin + 1:end], len(text[begin:place].encode()), len(text[begin:stop].encode()))


def link_type(size_a: int, size_b: int) -> np.dtype:
    """Unsigned integers that hold every pair of ids."""
    return np.dtype("<u4" if size_a * size_b <= 2**32 else "<u8")


def values(kind: pa.DataType, offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Texts or binary values that lie in one buffer."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def joined(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Texts or binary values of so many neighbouring parts each."""
    data, offsets = text_buffer(parts)
    return values(parts.type, offsets[np.append(0, np.cumsum(counts))], data)


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process and pair of vocabulary files."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on every core
    return Aligner(path_a, path_b)


def fragment_rows(rows: list[tuple[int, int, Fragment]]) -> pa.Table:
    """Fragments of numbered parts of numbered texts, as a table."""
    types = {"groups": pa.string(), "links": pa.binary(), "cut": pa.bool_(), "valid": pa.bool_(),
             "n_a": pa.int64(), "n_b": pa.int64()}
    columns = {"_row": pa.array([r[0] for r in rows], pa.int64()), "part": pa.array([r[1] for r in rows], pa.int64())}
    for i, name in enumerate(Fragment._fields):
        columns[name] = pa.array([r[2][i] for r in rows], types.get(name, pa.list_(pa.int32())))
    return pa.table(columns)


def vocabulary_paths(a: str | None, b: str | None) -> tuple[str, str]:
    return a or tokenizer_file(None, "byte_bpe_50k.json"), b or tokenizer_file(None, "piece_bpe_32k.model")


def align(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", a: str | None = None,
          b: str | None = None, range_size: int = 1 << 16) -> DataFrame:
    """The groups of tokens that two vocabularies spell alike, for every text with a space before it.

    ``a`` is a byte-level vocabulary file, ``b`` a SentencePiece model.  Returns the id
    column and

    * ``n_a``, ``n_b``, ``n_groups``: tokens of each, and groups;
    * ``groups``: ids as text, such as ``5,7|9;3|2,4``: groups in order, ids of a before those of b;
    * ``links``: for each group the pair of tokens that ends it, as numbers for :func:`id_pairs`.

    NULL and empty texts have no tokens, nor have those that b would change (a
    literal U+2581, say): counts are 0 and ``groups`` is empty.  Every row gives one
    row, repeated or not.  Texts of over ``range_size`` characters are cut into
    ranges that are encoded by different tasks.
    """
    paths = vocabulary_paths(a, b)
    id_type = docs.schema[doc_id].dataType.simpleString()
    docs = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    is_long = F.coalesce(F.length("_text") > range_size, F.lit(False))
    aligned = "n_a long, n_b long, groups string, links binary"

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = aligner(*paths)
        for batch in batches:
            for piece in pieces(batch, "_text"):
                texts = [used.words(t) if t and used.comparable(t) else [] for t in piece.column(1).to_pylist()]
                found = used.whole(texts)
                names = ["n_a", "n_b", "groups", "links"]
                yield pa.RecordBatch.from_arrays([piece.column(0), *map(found.column, names)], ["_id", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = aligner(*paths)
        for batch in batches:
            for row in batch.to_pylist():
                if used.comparable(row["_text"]):
                    for part in used.ranges(row["_text"], range_size):
                        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (row["_row"], *part)],
                                                         ["_row", "part", "_text", "after", "until"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = aligner(*paths)
        for batch in batches:
            for row in batch.to_pylist():
                found = used.part(row["_text"], row["after"], row["until"])
                yield fragment_rows([(row["_row"], row["part"], found)]).to_batches()[0]

    def join(found: pa.Table) -> pa.Table:
        rows = sorted(found.to_pylist(), key=lambda r: r["part"])
        first = rows[0]["_row"], rows[0]["part"] // BRANCHES
        parts = [Fragment(*(r[c] for c in Fragment._fields)) for r in rows]
        return fragment_rows([(*first, reduce(aligner(*paths).join, parts))])

    short_ones = docs.where(~is_long).mapInArrow(short, f"_id {id_type}, {aligned}")
    # Stored, so that a repeated task finds the same row numbers.
    long_ones = stored(docs.where(is_long).withColumn("_row", F.monotonically_increasing_id()), "long-texts")
    ranges = long_ones.select("_row", "_text").mapInArrow(
        cut, "_row long, part long, _text string, after long, until long")
    parts = ranges.repartition("_row", "part").mapInArrow(encode, f"_row long, part long, {FRAGMENT}")
    left = (long_ones.agg(F.max(F.length("_text"))).first()[0] or 0) // range_size + 1
    while left > 1:
        parts = parts.groupBy("_row", F.floor(F.col("part") / BRANCHES)).applyInArrow(
            join, f"_row long, part long, {FRAGMENT}")
        left = -(-left // BRANCHES)
    joined = long_ones.select("_id", "_row").join(parts.where("valid"), "_row", "left").select(
        "_id", *(F.coalesce(c, F.lit(none)).alias(c) for c, none in (
            ("n_a", 0), ("n_b", 0), ("groups", ""), ("links", b""))))
    width = F.lit(aligner(*paths).kind.itemsize)
    return short_ones.unionByName(joined).select(
        F.col("_id").alias(doc_id), "n_a", "n_b", (F.octet_length("links") / width).cast("long").alias("n_groups"),
        "groups", "links")


def id_pairs(aligned: DataFrame, *, a: str | None = None, b: str | None = None) -> DataFrame:
    """How often each pair of ids ends a group, over all texts: ``link``, ``id_a``, ``id_b``, ``count``.

    Two tokens can only end together if one's bytes end with the other's, so the
    vocabularies bound the number of pairs, however large the corpus.
    """
    used = aligner(*vocabulary_paths(a, b))
    kind, width = used.kind, len(used.lengths_b)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            data, _ = text_buffer(batch.column(0))
            new, found = np.unique(data.view(kind), return_counts=True)
            links, place = np.unique(np.concatenate([links, new.astype(np.int64)]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, found]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])

    return (aligned.select("links").mapInArrow(count, "link long, count long")
            .groupBy("link").agg(F.sum("count").alias("count"))
            .select("link", F.floor(F.col("link") / width).cast("int").alias("id_a"),
                    (F.col("link") % width).cast("int").alias("id_b"), "count"))


def rate(aligned: DataFrame, *, a: str | None = None, b: str | None = None) -> DataFrame:
    """Replace ``links`` by how well each text's links agree with those of all texts.

    ``n_best`` counts the links whose pair is the most frequent one of its b token
    (ties included), ``count_sum`` adds up the frequencies of all links.  ``aligned``
    is read twice, so store it first.
    """
    pairs = id_pairs(aligned, a=a, b=b)
    best = F.max("count").over(Window.partitionBy("id_b"))
    found = pairs.select("link", "count", (F.col("count") == best).alias("best")).toArrow().sort_by("link")
    known = aligned.sparkSession.sparkContext.broadcast([c.to_numpy() for c in found.columns])
    kind = aligner(*vocabulary_paths(a, b)).kind

    @F.arrow_udf("struct<n_best long, count_sum long>")
    def agreement(links: pa.Array) -> pa.Array:
        numbers, counts, best = known.value
        data, offsets = text_buffer(links)
        at = np.searchsorted(numbers, data.view(kind))
        sums = [np.append(0, np.cumsum(v[at], dtype=np.int64))[offsets // kind.itemsize] for v in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], ["n_best", "count_sum"])

    return aligned.withColumn("links", agreement("links")).select(
        *(c for c in aligned.columns if c != "links"), "links.n_best", "links.count_sum")
