"""Mixing sources by temperature: small sources are repeated so that they weigh more.

A source with the share s of all tokens gets a weight proportional to s**a. An
exponent of 1 leaves the corpus as it is and 0 gives every source the same
weight. The exponent is found by bisection, either for a target entropy of the
weights or as the smallest one that repeats no document too often.

The mixture is an order of appearances, cut into blocks of a fixed number of
tokens. Every block has each source's weight as its share, filled from random
permutations of the source's documents, one permutation per pass over it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import tables

REPETITIONS = 2.0
BLOCK_TOKENS = 1_000_000
#: Documents per task when running totals are taken along a permutation.
SLICE_ROWS = 50_000
STEPS = 24


def bisect(reached: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] for which ``reached`` holds, if it holds from there up to 1."""
    low, high = 0.0, 1.0
    if reached(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def exponent_for_repetitions(shares: DataFrame, most: float) -> float:
    """The smallest exponent at which no source is repeated over ``most`` times, while the largest is used once."""
    ends = shares.agg(F.min("share"), F.max("share")).first()
    if ends[0] is None:
        return 1.0
    return bisect(lambda a: (ends[1] / ends[0]) ** (1 - a) <= most)


def exponent_for_entropy(shares: DataFrame, nats: float) -> float:
    """The largest exponent whose weights have an entropy of ``nats`` or more; 0 if none has."""
    def below(a: float) -> bool:
        power = F.pow("share", F.lit(a))
        total, dot = shares.agg(F.sum(power), F.sum(power * F.log("share"))).first()
        return total is None or math.log(total) - a * dot / total < nats

    return bisect(below)


def source_weights(sized: DataFrame, repetitions: float = REPETITIONS, entropy: float | None = None) -> DataFrame:
    """Per source: tokens, share, weight and ``passes``, how often its tokens are used.

    The source with the largest share is used exactly once, so no document is
    left out and the others are repeated.
    """
    totals = sized.groupBy("source_key").agg(F.sum("tokens").alias("source_tokens"))
    whole = totals.agg(F.sum("source_tokens")).first()[0] or 1
    shares = tables.stored(totals.withColumn("share", F.col("source_tokens") / F.lit(whole)), "shares")
    a = exponent_for_repetitions(shares, repetitions) if entropy is None else exponent_for_entropy(shares, entropy)
    norm, largest = shares.agg(F.sum(F.pow("share", F.lit(a))), F.max("share")).first()
    return shares.withColumn("weight", F.pow("share", F.lit(a)) / F.lit(norm or 1.0)).withColumn(
        "passes", F.pow(F.lit(largest or 1.0) / F.col("share"), F.lit(1 - a))
    )


def mixture(docs: DataFrame, repetitions: float = REPETITIONS, entropy: float | None = None,
            block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """Every appearance of a document in the mixture: its pass, block and place in the block.

    ``tokens`` are words, and a document counts as one at least, so empty and
    null texts take part. Rows without a source are a source of their own. Rows
    that share a doc_id appear once each. Sort by ``block`` and ``place`` for
    the order of training.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = tables.stored(
        docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
                    F.greatest(words, F.lit(1)).cast("long").alias("tokens")),
        "sized",
    )
    weights = tables.stored(source_weights(sized, repetitions, entropy), "weights")
    slices = max(1, sized.count() // SLICE_ROWS)
    drawn = (
        tables.join_counted(sized, weights, "source_key", "source_tokens", F.col("doc_id"))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("passes") - 1e-9).cast("int"))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "pass", "doc_id"))
        .withColumn("slice", F.pmod(F.shiftrightunsigned("draw", 20), F.lit(slices)))
    )
    inside = Window.partitionBy("source_key", "pass", "slice")
    ordered = inside.orderBy("draw", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_key").orderBy("pass", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy("source_key", "pass", "slice").agg(F.sum("tokens").alias("n")).select(
        "source_key", "pass", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    placed = (
        drawn.withColumn("ahead", F.coalesce(F.sum("tokens").over(ordered), F.lit(0)))
        .join(starts, ["source_key", "pass", "slice"])
        .withColumn("ahead", F.col("ahead") + F.col("start"))
    )
    block = F.floor(F.col("ahead") / (F.col("weight") * F.lit(block_tokens)))
    return (
        placed.where((F.col("pass") == 1) | (F.col("ahead") < F.col("passes") * F.col("source_tokens") - 0.5))
        .select("doc_id", "source", "tokens", "pass", block.alias("block"))
        .withColumn("place", F.xxhash64(F.lit(seed), "block", "pass", "doc_id"))
    )


def repeated(docs: DataFrame, repetitions: float = REPETITIONS) -> DataFrame:
    """``docs`` in the order of the mixture, with each row as often as the mixture uses it.

    Written to files, the first file holds the first blocks, so copies of a document
    lie apart. Every row stays at least once; those without doc_id come first. Rows
    that share a doc_id appear equally often.
    """
    places = mixture(docs.where("doc_id IS NOT NULL"), repetitions).groupBy("doc_id", "pass").agg(F.min(F.struct("block", "place")).alias("at"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(tables.stored(places, "places"), "doc_id", "left")
    return rows.repartitionByRange("at", "doc_id").sortWithinPartitions("at", "doc_id").select("row.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of the whole ``documents`` table with each document repeated at most twice."""
    return mixture(tables.read(spark, root, "documents"))
