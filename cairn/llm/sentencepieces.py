"""Encoding and decoding with SentencePiece vocabularies, keeping the source bytes of every piece.

A text is first normalised: at each place the longest rule of the model's
compiled character map applies.  For every byte that comes out, the place in the
source is recorded, so each piece of the encoded text can be projected back to
the source bytes it stands for, however the normaliser rewrote them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from cairn.llm.bpe import tokenizer_file
from cairn.llm.words import pieces

SPACE = "▁"  # stands for a space in pieces


class CharacterMap:
    """The compiled rules of a normaliser: a double-array trie of source strings, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest rule that matches at ``at``."""
        units, found = self.units, None
        node = self._child(0)
        for end in range(at, len(source)):
            node ^= source[end]
            unit = units[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= self._child(node)
            if unit >> 8 & 1:  # a rule ends here
                found = units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        start, length = found
        return self.texts[start:self.texts.index(b"\0", start)], length

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return unit >> 10 << ((unit & 0x200) >> 6)


class Normalizer:
    """Rewrites texts as a model's normaliser does, with the source offset of every byte."""

    def __init__(self, spec, suffix: bool = False):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.trim = spec.remove_extra_whitespaces
        self.dummy = spec.add_dummy_prefix
        self.suffix = suffix
        self.space = (SPACE if spec.escape_whitespaces else " ").encode()

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text after the character map, and for each byte the offset of the characters it replaces."""
        if self.map is None:
            data = np.frombuffer(text, np.uint8)
            heads = (data & 0xC0) != 0x80
            return data, np.flatnonzero(heads)[np.cumsum(heads) - 1] if len(data) else np.zeros(0, np.int64)
        out, lengths, starts, at = [], [], [], 0
        while at < len(text):
            found = self.map.longest(text, at)
            if found is None:
                lead = text[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = text[at:at + size], size
            out.append(found[0])
            lengths.append(len(found[0]))
            starts.append(at)
            at += found[1]
        return np.frombuffer(b"".join(out), np.uint8), np.repeat(np.array(starts, np.int64), lengths)

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte it comes from."""
        raw = text.encode("utf-8")
        out, source = self._replaced(raw)
        end = len(raw)
        if self.trim and len(out):  # leading and repeated spaces go
            keep = out != 0x20
            keep[1:] |= keep[:-1]
            out, source = out[keep], source[keep]
        if not len(out):
            return b"", np.array([end])
        if self.dummy:
            where, place = (len(out), end) if self.suffix else (0, source[0] if self.trim else 0)
            out, source = np.insert(out, where, 0x20), np.insert(source, where, place)
        if len(self.space) > 1:
            source = np.repeat(source, np.where(out == 0x20, len(self.space), 1))
        normal = out.tobytes().replace(b" ", self.space)
        while self.trim and normal.endswith(self.space):
            normal = normal[:-len(self.space)]
            end = int(source[len(normal)])
        return normal, np.append(source[:len(normal)], end)


class PieceEncoder:
    """Ids and source spans of texts under a SentencePiece model file.

    Merging is left to the library, word by word: where no piece of the model has
    a space after another character, no piece can span two words, and each
    distinct word is merged once.  The cache has a bounded number of entries.
    """

    def __init__(self, path: str, cache_size: int = 800_000):
        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.normalize = Normalizer(model.normalizer_spec, model.trainer_spec.treat_whitespace_as_suffix)
        self.library = SentencePieceProcessor(model_file=path)
        kinds = [p.type for p in model.pieces]
        piece = proto.ModelProto.SentencePiece
        self.surfaces = [bytes([int(p.piece[3:-1], 16)]) if p.type == piece.BYTE else
                         b"" if p.type == piece.CONTROL else
                         model.trainer_spec.unk_surface.encode() if p.type == piece.UNKNOWN else
                         p.piece.encode() for p in model.pieces]
        self.lengths = np.array([*map(len, self.surfaces)], np.int32)
        self.unknown, self.fallback = kinds.index(piece.UNKNOWN), piece.BYTE in kinds
        self.partial = np.array([p.type == piece.BYTE and s >= b"\x80" for p, s in
                                 zip(model.pieces, self.surfaces, strict=True)])
        spoken = [s.replace(SPACE.encode(), b" ") for s in self.surfaces]
        self.spoken_lengths = np.array([*map(len, spoken)], np.int32)
        # Decoding takes the space put before a text away again: pieces as they stand, then as they begin a text.
        begins = [s.removeprefix(b" ") for s in spoken] if model.normalizer_spec.add_dummy_prefix else spoken
        self.spoken = pa.array(spoken + begins, pa.large_binary())
        self.spaced = any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        # One word with the spaces before it; the whole text if pieces can span words.
        self.words = re.compile(r"(?s).+" if self.spaced else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        rules = model.normalizer_spec
        self.plain = (rules.add_dummy_prefix and rules.escape_whitespaces and self.fallback and not (
            rules.precompiled_charsmap or rules.remove_extra_whitespaces or self.spaced or self.normalize.suffix))
        # The same pieces for texts that are normalised already.
        model.normalizer_spec.Clear()
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.merger = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.cache: dict[str, bytes] = {}  # words with a space before them, by what follows it
        self.others: dict[str, bytes] = {}
        self.cache_size = cache_size

    def _learn(self, texts: list[list[str]], cache: dict[str, bytes], before: str) -> None:
        """Merge the words of some texts that aren't known yet, each with ``before`` put before it."""
        missing = {w for words in texts for w in words if w not in cache}
        if len(cache) + len(missing) > self.cache_size:
            cache.clear()
            missing = {w for words in texts for w in words}
        missing = [*missing]
        found = self.merger.encode([before + w for w in missing], num_threads=1)
        for word, ids in zip(missing, found, strict=True):
            cache[word] = array("i", ids).tobytes()

    def encode_all(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """:meth:`encode` for each of some texts, which are held in memory together."""
        plain = [t.split(" ") if self.plain and t and SPACE not in t and "  " not in t else [] for t in texts]
        self._learn(plain, self.cache, SPACE)
        for text, words in zip(texts, plain, strict=True):
            if words and words[0] and words[-1]:
                yield self._plain_spans(text, b"".join(map(self.cache.__getitem__, words)))
            else:
                yield self.encode(text)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text, and the first and the end byte of each piece in the source.

        The space put before a text has no source: a piece of it alone has an empty
        span.  If several pieces come from one source character (the bytes of a rare
        one, the letters of a ligature), each has its whole span.
        """
        normal, source = self.normalize(text)
        normal = normal.decode("utf-8")
        words = self.words(normal)
        self._learn([words], self.others, "")
        ids = np.frombuffer(b"".join(map(self.others.__getitem__, words)), np.int32)
        if not len(ids):
            return ids, ids, ids
        lengths = self.lengths[ids]
        if not self.fallback and self.unknown in ids:  # an unknown piece can be of any length
            lengths = [len(p.encode()) for p in self.merger.encode(normal, out_type=str)]
        ends = np.cumsum(lengths)
        starts = source[np.append(0, ends[:-1])]
        stops = source[ends]
        inner = stops == source[ends - 1]  # the next piece comes from the same character
        stops[inner] = source[np.minimum(np.searchsorted(source, stops[inner], "right"), len(source) - 1)]
        if self.normalize.dummy and ends[0] == len(self.normalize.space):
            stops[0] = starts[0]
        return ids, starts.astype(np.int32), stops.astype(np.int32)

    def _plain_spans(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with their spans under a model without rules, where pieces are as long as their source."""
        ids = np.frombuffer(ids, np.int32)
        ends = np.cumsum(self.spoken_lengths[ids], dtype=np.int32) - np.int32(1)  # less the space before the text
        starts = np.append(np.int32(0), ends[:-1])
        if self.partial[ids].any():  # bytes of characters that have no piece
            inside = (np.frombuffer(text.encode("utf-8") + b" ", np.uint8) & 0xC0) == 0x80
            for _ in range(3):
                starts -= inside[starts]
                ends += inside[ends]
        return ids, starts, ends

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids, as the library decodes it."""
        offsets, which = np.asarray(ids.offsets, np.int64), np.array(ids.values, np.int64)
        which[offsets[:-1][np.diff(offsets) > 0]] += len(self.surfaces)  # the first piece of each text
        spoken = pa.LargeListArray.from_arrays(offsets, self.spoken.take(which))
        texts = pc.binary_join(spoken, pa.scalar(b"", pa.large_binary()))
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that are no text's: half characters
            return pa.array([self.library.decode(i) for i in ids.to_pylist()], pa.large_string())


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and model file."""
    return PieceEncoder(path)


def encode(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """The pieces of every text, exactly as the library encodes it, with the source bytes of each.

    Returns the id column, ``ids``, and ``starts`` and ``ends``: the UTF-8 bytes
    ``starts[i]`` to ``ends[i]`` of the text are those that piece i stands for.
    NULL texts count as empty and have no pieces; every row gives one row,
    repeated or not, and other columns don't matter.
    """
    path = model or tokenizer_file(None, "piece_bpe_32k.model")
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for piece in pieces(batch, "_text"):
                found = [*encoder.encode_all([t or "" for t in piece.column(1).to_pylist()])]
                offsets = np.cumsum([0, *(len(f[0]) for f in found)], dtype=np.int32)
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(part)) for part in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column(0), *lists], [doc_id, "ids", "starts", "ends"])

    schema = f"`{doc_id}` {id_type}, ids array<int>, starts array<int>, ends array<int>"
    return docs.select(doc_id, F.col(text).alias("_text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, *, ids: str = "ids", text: str = "text", model: str | None = None) -> DataFrame:
    """Add a column with the text of each list of ids (NULL for NULL); a column of that name is replaced."""
    path = model or tokenizer_file(None, "piece_bpe_32k.model")

    @F.arrow_udf("string")
    def spoken(lists: pa.Array) -> pa.Array:
        texts = piece_encoder(path).decode(lists).cast(pa.string())
        return pc.if_else(lists.is_valid(), texts, None)

    return encoded.withColumn(text, spoken(F.col(ids)))
