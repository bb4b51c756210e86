"""Stages of the corpus pipeline on repeated rows, rows without an id and shared ids."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def made_up_text(seed, words=80):
    """An invented text that shares no passage with those of other seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def test_one_row_of_each_group_survives_both_deduplicating_stages(spark):
    a, b, c, d, e = map(made_up_text, range(5))
    rows = [(5, a), (5, a), (3, a + " more"), (None, a),  # one group, smallest id 3
            (7, b), (7, b),  # a repeated row
            (None, c), (None, c),  # equal texts without an id
            (5, d),  # another text under the id of a removed row
            (8, e), (9, None), (10, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], SCHEMA).repartition(3)
    expected = sorted([(3, a + " more"), (7, b), (None, c), (5, d), (8, e), (9, None), (10, "")], key=str)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in once.collect()), key=str) == expected
    left = corpus_pipeline.cut_repeated_passages(spark, once, "")
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == expected


def test_no_sequence_holds_two_copies(spark):
    rows = [(i, made_up_text(i, 40), "small" if i % 10 == 0 else "large") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    pieces = corpus_pipeline.pack_sequences(spark, mixed.coalesce(1), "").drop("ids").collect()
    repeated = Counter((r.doc_id, r.start) for r in pieces)
    assert len({r.doc_id for r in pieces}) == 300 and max(repeated.values()) == 2
    assert max(Counter((r.sequence_id, r.doc_id, r.start) for r in pieces).values()) == 1


def test_all_stages_over_a_data_folder(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    end = F.max(F.col("offset") + F.col("length"))
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), end.alias("end"))
    assert pieces.count() > 0 and sequences.where("n > 4096 or n <> end").count() == 0
