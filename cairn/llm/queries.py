"""The corpus jobs over the tables of one data folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (alignment, lines, mixing, near_duplicates, neighbours, packing, quality,
                       sentencepieces, substring, token_counts, training_order, warc)
from cairn.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table.  Texts are long, so Python workers get them in batches of fewer rows than usual."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token shards in a permuted order, then read from the shards:
    each sequence's slot, place in its shard, tokens and checksum."""
    found = training_order.read_shards(training_order.write_shards(table(spark, folder, "documents")))
    return found.select("slot", "shard", "offset", "n_tokens", F.crc32("tokens").alias("tokens_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, those removed in repeated 35-word windows, and a digest of the rest."""
    left = substring.remove_repeats(table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: size and digest of each payload, and
    for repeated payloads the page that holds it."""
    found = warc.read_archives(warc.write_archives(table(spark, folder, "pages")), payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are equal to 85 percent or more."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by a classifier trained on four fifths of the labels."""
    docs = table(spark, folder, "documents")
    weights = quality.fit(docs, table(spark, folder, "labels").where(~held_out()))
    scored = quality.score(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, those of small sources repeated, so that sources reach their target weights."""
    docs = table(spark, folder, "documents")
    return mixing.mix(docs, tokens=mixing.token_count("text")).select("doc_id", "source", "tokens", "copy", "mix_order")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbols and repetition of each document, and whether its lines are mostly content."""
    docs = table(spark, folder, "documents")
    model = lines.fit(docs, table(spark, folder, "labels"))
    return lines.judge(docs, model).drop("content_share", "content_lines")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded into pieces and decoded again: digests of both, and the source bytes covered."""
    encoded = sentencepieces.encode(table(spark, folder, "documents"))
    found = sentencepieces.decode(encoded, text="decoded")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
                        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("covered_bytes"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents under two vocabularies, the groups both spell alike, and how
    well the pairs that end together agree with those of the whole corpus."""
    aligned = alignment.align(table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    kept = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "links",
                                 digest.alias("groups_sha256")), "aligned")
    return alignment.rate(kept)
