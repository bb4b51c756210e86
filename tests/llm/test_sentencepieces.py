"""SentencePiece encoding against the library: ids, source spans, normalisation rules, decoding."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from cairn.llm import queries
from cairn.llm.sentencepieces import Normalizer, PieceEncoder, decode, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", " ", "  ", "\n", "é", "中", "▁", "<s>", "<0x0A>", "😀", "\0", "hello", "the", "́", "ﬁ", "１",
         "\t", "def", "12", "<unk>", "ｶﾞ", "　", "①", "​", "­"]


def odd_texts(n: int, length: int) -> list[str]:
    """Made-up texts of random parts that normalisers and vocabularies treat specially."""
    rng = random.Random(n)
    return ["".join(rng.choices(PARTS, k=rng.randrange(length))) for _ in range(n)]


def test_ids_and_texts_equal_those_of_the_library():
    encoder, library = PieceEncoder(MODEL), SentencePieceProcessor(model_file=MODEL)
    texts = [*odd_texts(5000, 12), "", " ", " a", "a ", "word " * 3000, "x" * 20000]
    for text, (ids, starts, ends) in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids.tolist() == library.encode(text)
        one = encoder.encode(text)  # the way that applies rules gives the same spans
        assert [starts.tolist(), ends.tolist()] == [one[1].tolist(), one[2].tolist()], text


def test_spans_are_the_source_of_each_piece():
    encoder = PieceEncoder(MODEL)
    for text in odd_texts(2000, 12):
        raw, covered = text.encode(), 0
        for i, start, end in zip(*encoder.encode(text), strict=True):
            surface = encoder.surfaces[i]
            source = raw[start:end].decode().replace(" ", "▁").encode()
            if encoder.partial[i]:
                assert surface in source and len(source.decode()) == 1
            else:
                assert source in (surface, surface.removeprefix("▁".encode()) if start == 0 else surface)
            assert start <= covered <= end or encoder.partial[i]
            covered = end
        assert covered == len(raw)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("trim", [True, False])
def test_rules_of_the_compiled_map(rule, trim):
    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=trim,
                                      escape_whitespaces=True)
    spec = proto.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    normalize = Normalizer(spec)
    for text in odd_texts(1000, 10):
        found, source = normalize(text)
        expected, offsets = library.normalize(text, with_offsets=True)
        assert found.decode() == expected
        if found:
            heads = [i for i, byte in enumerate(found) if byte & 0xC0 != 0x80] + [len(found)]
            assert [len(text.encode()[:source[i]].decode()) for i in heads] == list(offsets)


def test_rows_without_text_repeated_rows_and_other_columns(spark):
    rows = [(1, "one two", 7), (1, "one two", 7), (None, "x", 8), (2, None, 9), (3, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = decode(encode(docs), text="spoken").select("doc_id", F.size("ids").alias("n"), "spoken").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, "one two"), (1, 2, "one two"), (2, 0, ""), (3, 0, ""),
                                                  (None, 1, "x")]
    assert encode(docs.limit(0)).count() == 0


def test_digests_of_documents(spark, small_dir):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = queries.piece_round_trip(spark, small_dir).collect()
    assert len(found) == len(texts)
    sha = hashlib.sha256
    for row in found:
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha(library.decode(ids).encode()).hexdigest()
        assert row.covered_bytes == len(texts[row.doc_id].encode())
