"""Web archives, nearest neighbours, source mixing, quality model and line labels."""

import base64
import hashlib
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cairn.llm import lines, quality
from cairn.llm.mixing import find_exponent, mix, unit_count
from cairn.llm.neighbours import nearest
from cairn.llm.warc import read_archives, read_records, record, write_archives


def test_archives_return_every_page(spark):
    html = {1: "<p>ä</p>", 2: "same", 3: "same", 4: None, 5: "", 6: "x" * 300_000, 7: "same"}
    pages = spark.createDataFrame([(i, f"http://example.org/{i}\r\nX: 1", h) for i, h in html.items()]
                                  + [(None, None, "same")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in read_archives(write_archives(pages.repartition(3), archive_bytes=500)).collect()}
    assert len(rows) == 8
    last = {"same": 7, "": 5}
    for i, text in html.items():
        data = (text or "").encode()
        revisit = last.get(text or "", i) != i
        assert rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (
            ("revisit", last[text or ""]) if revisit else ("response", None))
        assert rows[i].payload == (None if revisit else data)
    assert rows[None].record_type == "response"
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_damaged_archives_are_refused():
    good = record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert [p for _, _, p in read_records(io.BytesIO(good + good))] == [b"payload"] * 2
    with pytest.raises(Exception):
        list(read_records(io.BytesIO(good + good[:-12])))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = {i: rng.normal(size=6).round(1) for i in range(900)}
    points[7] = points[8] = points[9]
    rows = [(i, p.tolist()) for i, p in points.items()] + [(5, points[5].tolist())]
    odd = [(2000, None), (2001, [0.0] * 6), (2002, [None] * 6), (2003, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 100 == 0, shard_rows=300, query_rows=5).collect()
    exact = {i: p.astype(np.float32).astype(float) for i, p in points.items()}
    for q in range(0, 900, 100):
        near = sorted((float(np.sqrt(((exact[q] - p) ** 2).sum())), i) for i, p in exact.items() if i != q)[:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[1] for m in mine] == [i for _, i in near]
        assert np.allclose([m[2] for m in mine], [d for d, _ in near])


@pytest.mark.parametrize("shard_rows", [50, 16_384])
def test_id_with_many_vectors_takes_one_place(spark, shard_rows):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.001 * i]) for i in range(1, 400)] + [(i, [1.0, float(i)]) for i in range(2, 30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") == 0, shard_rows=shard_rows).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(i, i) for i in range(1, 11)]
    assert [round(r.score, 9) for r in got] == [0.001, *range(2, 11)]


def test_mix_evens_out_sources_and_keeps_every_document(spark):
    rows = [(i, "big" if i % 10 else (None if i % 20 else "small"), "a b c d") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mix(docs, entropy=None, repeats=2.5).groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("docs"), F.sum("tokens").alias("t")).collect()
    sizes = {r.source: r for r in out}
    assert (sizes["big"].n, sizes["big"].docs) == (7200, 7200)
    for name in ("small", None):
        assert sizes[name].docs == 400 and 980 <= sizes[name].n <= 1020 and sizes[name].t == 4 * sizes[name].n
    even = mix(docs, entropy=1.0, repeats=None).groupBy("source").count().collect()
    assert max(r["count"] for r in even) < 1.05 * min(r["count"] for r in even)
    assert mix(docs.limit(0)).count() == 0
    nameless = mix(docs.withColumns({"doc_id": F.lit(None).cast("long"), "text": F.concat("text", F.lit(" "), "doc_id")}),
                   entropy=None, repeats=2.5).groupBy("source").count().collect()
    assert all(900 < r["count"] < 1100 for r in nameless if r.source != "big")


def test_exponent_reaches_entropy_and_limit(spark):
    sizes = np.array([0.7, 0.2, 0.09, 0.01])
    shares = spark.createDataFrame([(float(s),) for s in sizes], "share double")

    def evenness(exponent):
        p = sizes**exponent / (sizes**exponent).sum()
        return -(p * np.log(p)).sum() / np.log(len(p))

    def repeats(exponent):
        return (sizes.max() / sizes.min()) ** (1 - exponent)

    assert abs(evenness(find_exponent(shares, 0.9, None)) - 0.9) < 1e-3
    assert abs(repeats(find_exponent(shares, None, 3.0)) - 3) < 1e-3
    both = find_exponent(shares, 0.9, 3.0)
    assert repeats(both) < 3.001 and abs(repeats(both) - 3) < 1e-3
    assert find_exponent(shares, None, None) == 1.0


@pytest.fixture(scope="module")
def labelled():
    """Invented texts: plain sentences, and menus or shouting as boilerplate."""
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "and", "sea", "hill", "road", "tree", "walks", "near", "old"]) + rng.choice(["", "s", "ly"])
    good = lambda: " ".join(word() for _ in range(12)).capitalize() + "."
    bad = lambda: rng.choice([" | ".join(word() for _ in range(6)), " ".join(word().upper() + "!!" for _ in range(6))])
    rows = [(i, "\n".join((good if i % 3 else bad)() for _ in range(8)), int(bool(i % 3))) for i in range(600)]
    return rows, good, bad


def test_quality_on_held_out_texts(spark, labelled):
    rows, _, _ = labelled
    docs = spark.createDataFrame(rows + [(9000, None, 1), (9001, "", 1)], "doc_id long, text string, quality int")
    weights = quality.fit(docs.drop("quality"), docs.where("doc_id % 5 > 0").select("doc_id", "quality"))
    scored = quality.score(docs, weights).collect()
    held = [r for r in scored if r.doc_id % 5 == 0 and r.text]
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(rows) + 2


def test_line_labels_and_counts(spark, labelled):
    rows, good, bad = labelled
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = lines.fit(docs.drop("quality"), docs.select("doc_id", "quality"))
    mixed = "\n".join([bad() for _ in range(4)] + [good() for _ in range(8)])
    found = model.decode(lines.read_lines(pa.array([mixed, None, ""])))
    assert found.tolist() == [False] * 4 + [True] * 8
    text = "é b c d e f\né b c d e f\n \n#1 $2"
    table = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = sorted(lines.judge(table, model).collect())
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (14, 16, 2, 1, 12)
    assert first.base_failed and not first.kept and second.base_failed and second.n_words == 0


def test_training_takes_one_row_of_a_repeated_id(spark, labelled):
    docs = spark.createDataFrame(labelled[0][:60], "doc_id long, text string, quality int")
    copies = docs.union(docs.where("doc_id = 7").withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("i"))
    labels = docs.select("doc_id", "quality")
    assert np.array_equal(quality.fit(copies, labels), quality.fit(docs, labels))
    once, again = lines.fit(docs.drop("quality"), labels), lines.fit(copies.drop("quality"), labels)
    assert np.array_equal(once.emission, again.emission) and np.array_equal(once.transition, again.transition)


def test_units_of_scripts_without_spaces(spark):
    rows = [("one two,three\n four", 3), ("中文字 かな ok", 6), ("", 0), (None, 0)]
    df = spark.createDataFrame(rows, "text string, n long")
    assert all(r.n == r.found for r in df.withColumn("found", unit_count("text")).collect())
