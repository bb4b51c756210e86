"""Byte-pair encoding with the public vocabularies, fast enough for whole corpora.

Words repeat, so texts are cut at white space and each distinct word is encoded
once per task; the cache has a bounded number of entries and only saves time.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

END_OF_WORD = "</w>"
END_BYTE = b"\xff"  # never occurs in UTF-8: stands for the end of a word


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of texts under a vocabulary whose tokens never span white space.

    ``encode(text)`` gives the ids, as little-endian 32-bit bytes, that the
    ``tokenizers`` library gives for the file without added special tokens.
    Plain words go through the merge table; a word with a special token's text,
    or with characters that the normalizer may change, goes to the library.
    """

    def __init__(self, path: str, cache_size: int = 150_000):
        self.library = Tokenizer.from_file(path)
        model = json.load(open(path, encoding="utf-8"))["model"]
        symbols = byte_symbols()

        def raw(token: str) -> bytes:
            ends = token.endswith(END_OF_WORD)
            return bytes(symbols[c] for c in token.removesuffix(END_OF_WORD)) + END_BYTE * ends

        ranks = {bytes([b]): b for b in range(256)} | {bytes([b]) + END_BYTE: 256 + b for b in range(256)}
        for left, right in model["merges"]:
            ranks.setdefault(raw(left) + raw(right), len(ranks))
        ids = {raw(token): i for token, i in model["vocab"].items()}
        self.ids = {rank: ids[token].to_bytes(4, "little") for token, rank in ranks.items() if token in ids}
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+", mergeable_ranks=ranks,
                                       special_tokens={})._core_bpe.encode_single_piece
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
        #: ASCII and precomposed Latin letters: the normalizer only lowers their case.
        self.plain = re.compile(r"[\x21-\x7eÀ-įı-ž]+").fullmatch
        self.cache: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.cache_size = cache_size

    def part(self, part: str) -> bytes:
        """The ids of one lower-case run of letters, digit or run of symbols."""
        found = self.parts.get(part)
        if found is None:
            if len(self.parts) >= self.cache_size:
                self.parts.clear()
            found = self.parts[part] = b"".join(map(self.ids.__getitem__, self.merge(part.encode() + END_BYTE)))
        return found

    def word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if "<|" in text or not self.plain(text):
            return b"".join(i.to_bytes(4, "little")
                            for i in self.library.encode(text, add_special_tokens=False).ids)
        text = text.lower()
        if text.isalpha():
            return self.part(text)
        if text[:-1].isalpha() and text[-1] in ",.;:!?":
            return self.part(text[:-1]) + self.part(text[-1])
        return b"".join(map(self.part, self.split(text)))

    def encode(self, text: str) -> bytes:
        cache, words = self.cache, text.encode("utf-8").split()
        try:
            return b"".join(map(cache.__getitem__, words))
        except KeyError:
            pass
        if len(cache) > self.cache_size:
            cache.clear()
        out = []
        for word in words:
            ids = cache.get(word)
            if ids is None:
                ids = cache[word] = self.word(word)
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary file."""
    return WordEncoder(path)


def tokenizer_file(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
