"""Mixing of sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1 and
normalised.  A smaller exponent evens the sources out.  The exponent is found by
bisection, so that the mix reaches a target entropy or stays within a limit on
how often a document is repeated.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.bpe import tokenizer_file, word_encoder
from cairn.llm.packing import ID_BYTES
from cairn.llm.storage import stored

BLOCKS = 64
STEPS = 64


#: A word, or one character of a script that is written without spaces.
UNITS = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]|"
         r"[^\x20\x09-\x0D\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+")


def unit_count(text: str) -> Column:
    """Words and, where a script has no spaces, characters: needs no vocabulary and no Python worker."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(UNITS)).cast("long")


def token_count(text: str, tokenizer: str | None = None) -> Column:
    """Tokens of each text under the vocabulary that :mod:`cairn.llm.packing` uses; NULL has none."""
    path = tokenizer or tokenizer_file(None, "word_bpe_49k.json")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = word_encoder(path).encode
        return pa.array([len(encode(t.as_py() or "")) // ID_BYTES for t in texts], pa.int64())

    return count(F.col(text))


def find_exponent(shares: DataFrame, entropy: float | None, repeats: float | None) -> float:
    """The exponent for column ``share``: the largest that reaches ``entropy`` (as a part of
    the highest possible), raised as far as needed to keep within ``repeats``.

    Each pass over the shares tries ``STEPS`` exponents at once, which narrows the
    interval ``STEPS``-fold; nothing but one row of sums leaves the executors.
    """
    def bisect(measure, target: float) -> tuple[float, float]:
        """Both measures fall as the exponent grows: the interval in which ``target`` is crossed."""
        low, width = 0.0, 1.0
        for _ in range(3):
            tried = [low + width * i / STEPS for i in range(STEPS + 1)]
            row = shares.agg(*[measure(F.col("share"), a).alias(f"m{i}") for i, a in enumerate(tried)]).first()
            over = [a for a, m in zip(tried, row) if m is not None and m > target]
            if not over or over[-1] >= 1:
                return (over or [low])[-1], (over or [low])[-1]
            low, width = over[-1], width / STEPS
        return low, low + width

    def evenness(p: Column, a: float) -> Column:
        z, plogp = F.sum(F.pow(p, F.lit(a))), F.sum(F.pow(p, F.lit(a)) * F.log(p))
        return F.when(F.count(p) > 1, (F.log(z) - a * plogp / z) / F.log(F.count(p).cast("double"))).otherwise(1.0)

    def most_repeated(p: Column, a: float) -> Column:
        return F.pow(F.max(p) / F.min(p), F.lit(1 - a))

    if entropy is None:
        exponent = 1.0 if repeats is None else 0.0  # with only a limit: as even as that allows
    else:
        exponent = bisect(evenness, entropy - 1e-9)[0]
    return exponent if repeats is None else max(exponent, bisect(most_repeated, repeats + 1e-9)[1])


def mix(docs: DataFrame, *, source: str = "source", key: str = "doc_id", tokens: Column | None = None,
        text: str = "text", entropy: float | None = 0.95, repeats: float | None = 4.0,
        seed: int = 0) -> DataFrame:
    """Repeat documents of small sources until all sources have their target weight.

    The largest source appears once and no document is left out.  A source whose
    weight asks for r times its tokens appears floor(r) times in full; the rest
    takes whole hash blocks of it (1/64 each) in a permuted order, and of the last
    block the documents with the lowest hashes, so the budget is met up to the
    size of a few documents.

    ``tokens`` says how much a document counts: :func:`unit_count` by default, or exact
    tokens by :func:`token_count`.
    Adds ``copy`` (from 0), ``tokens`` and ``mix_order``, in place of columns of these
    names: in ascending order of it, every stretch of the mix holds the sources in their
    target weights.  A NULL source is a source of its own; NULL texts have no tokens, and
    documents of a source without any tokens appear once.  Rows without an id are told
    apart by their texts.
    """
    group = F.coalesce(F.col(source), F.lit("\0"))
    name = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed), F.col(text))).otherwise(
        F.xxhash64(F.lit(seed), F.col(key)))
    unit = F.pmod(name, F.lit(1 << 30)) / float(1 << 30)
    # Stored, so that tokens are counted once.
    rows = stored(docs.withColumns({"tokens": tokens if tokens is not None else unit_count(text)}), "counted")
    sizes = rows.groupBy(group.alias("_source")).agg(F.sum("tokens").alias("_size")).where("_size > 0")
    sizes = stored(sizes, "source-sizes")
    total, largest = sizes.agg(F.sum("_size"), F.max("_size")).first()
    exponent = find_exponent(sizes.select((F.col("_size") / F.lit(total or 1)).alias("share")), entropy, repeats)
    rates = sizes.select("_source", F.pow(F.lit(largest or 1) / F.col("_size"), F.lit(1 - exponent)).alias("_rate"))

    rows = rows.withColumns({"_source": group, "_unit": unit})
    rows = rows.join(rates, "_source", "left").withColumn("_rate", F.coalesce("_rate", F.lit(1.0)))
    full = F.floor(F.col("_rate") + 1e-9)
    # An odd multiplier permutes the blocks, differently for each copy.
    block = F.floor(F.col("_unit") * BLOCKS)
    inside = F.col("_unit") * BLOCKS - block
    turn = lambda copy: F.pmod(block * (2 * F.pmod(copy * 11 + seed, F.lit(BLOCKS // 2)) + 1) + copy * 29, F.lit(BLOCKS))
    place = lambda copy: (turn(copy) + inside) / BLOCKS
    extra = (place(full) < F.col("_rate") - full).cast("long")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), full + extra - 1)))
    order = F.least((F.col("copy") + place(F.col("copy"))) / F.col("_rate"), F.lit(1.0))
    return (rows.withColumns({"mix_order": order, "copy": F.col("copy").cast("int")})
            .drop("_source", "_unit", "_rate"))
