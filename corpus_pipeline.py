"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder of the tables) and works on all that the
stage before it kept.  Every result is written to shared storage and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import mixing, near_duplicates, packing, quality, substring
from cairn.llm.queries import table
from cairn.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = quality.fit(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality.score(docs, weights, column="_score").where("_score >= 0.3").drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, so repeated rows and equal texts without
    an id are duplicates like any other, and different texts may share an id.  Texts
    without words are no duplicates and stay."""
    # Stored, since the numbers must be the same each time the rows are read.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(rows, doc_id="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words that repeat; documents of nothing else go."""
    left = substring.remove_repeats(docs, width=50).where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with those of small sources repeated, at most twice, in the order of the mix."""
    mixed = mixing.mix(docs, repeats=2.0)
    return mixed.repartitionByRange("mix_order").sortWithinPartitions("mix_order").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, placed in sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of one data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
