"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full shingle sets decide.

Two texts are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.75; documents reachable over links form a
component. An odd sketch (Mitzenmacher, Pagh, Pham 2014) is a bitmap in which
every MinHash sample flips one bit. The bits in which two sketches differ
estimate how many samples differ, which is most precise for high similarity.

Copies and large groups: texts with equal shingle sets are joined into one
class before any pair is made. Inside a band bucket each class is compared
with the bucket's first class; only what stays apart is compared further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import shingles, tables
from ledgerlens.llm.components import components

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Pairs whose sketches put them below this are dropped. At a true similarity
#: of 0.75 the estimate is five standard deviations above it.
SIFT = 0.55
PERCENT = 75
#: Members of a crowded bucket's largest component that stand for it.
CENTRES = 8

_U = np.uint64
_MULTIPLIERS = shingles.mix(np.arange(1, SAMPLES + 1, dtype=_U) * shingles.BASE) | _U(1)

SIGNATURES = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("set_digest", pa.binary()),
    ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
])
SIGNATURES_DDL = "doc_id long, text_key long, n_shingles long, set_digest binary, bands array<long>, sketch array<long>"


def minhashes(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` hash functions."""
    low = np.full(SAMPLES, np.iinfo(_U).max)
    for i in range(0, len(shingle_set), 512):
        part = shingle_set[i : i + 512, None] * _MULTIPLIERS
        np.minimum(low, (part ^ (part >> _U(32))).min(axis=0), out=low)
    return low


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A row of 64-bit words per row of MinHash samples; each sample flips one bit."""
    bit = (shingles.mix(samples + np.arange(SAMPLES, dtype=_U) * shingles.BASE) % _U(SKETCH_BITS)).astype(np.int64)
    flips = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(flips, (np.arange(len(samples))[:, None], bit), 1)
    return np.packbits(flips, axis=1, bitorder="little").view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, lows = [], [], []
        for own in shingles.shingle_sets(batch.column("text")):
            sizes.append(len(own))
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            lows.append(minhashes(own))
        if not sizes:
            continue
        samples = np.array(lows)
        bands = shingles.sequence_hash(
            [np.broadcast_to(np.arange(BANDS, dtype=_U), (len(samples), BANDS))]
            + [samples[:, i::ROWS] for i in range(ROWS)]
        )
        columns = []
        for values in (bands.view(np.int64), odd_sketches(samples)):
            ends = np.arange(len(samples) + 1, dtype=np.int32) * values.shape[1]
            columns.append(pa.ListArray.from_arrays(ends, values.reshape(-1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *columns],
            schema=SIGNATURES,
        )


def signatures(docs: DataFrame) -> DataFrame:
    """Shingle count, set digest, band keys and odd sketch of every document."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(_sign, SIGNATURES_DDL)


def sketch_similarity(a: Column, b: Column) -> Column:
    """The Jaccard similarity that two odd sketches suggest."""
    words = SKETCH_BITS // 64
    differ = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(words)), F.lit(0))
    samples_apart = -F.lit(SKETCH_BITS / 2) * F.log(F.greatest(1 - 2 * differ / F.lit(SKETCH_BITS), F.lit(1e-9)))
    return 1 - samples_apart / F.lit(2 * SAMPLES)


def classes_of(signed: DataFrame) -> DataFrame:
    """One row per distinct shingle set: its digest, smallest doc_id, number of rows, bands and sketch."""
    return (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(F.col("set_digest").alias("class"))
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
             F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )


def _class_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, sets = [], []
        for name, own in zip(batch.column("class").to_pylist(), shingles.shingle_sets(batch.column("text")), strict=True):
            raw = own.tobytes()
            if hashlib.blake2b(raw, digest_size=16).digest() == name:  # rows can share a doc_id
                names.append(name)
                sets.append(raw)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(sets, pa.binary())], ["class", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            a, b = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose full shingle sets are similar enough."""
    with_sets = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    return with_sets.select("a", "b", "set_a", "set_b").mapInArrow(_confirm, "a binary, b binary")


def link_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``(id, component)`` of the classes that are similar to another one.

    First every member of a band bucket is compared with the bucket's first
    class. Where a bucket then still holds several components, the members
    outside its largest one are compared with the ``CENTRES`` most central
    members of that. Those still outside are paired by their rare shingles. So
    every similar pair that shares a band is inside one component or judged.

    Central are those whose bands are the most crowded: in a group of edited
    copies these are closest to the original, and so to all the others.
    """
    entries = classes.select("class", "first_id", "sketch", F.explode("bands").alias("band"))
    leaders = (
        entries.groupBy("band")
        .agg(F.count("*").alias("members"), F.min(F.struct("first_id", "class")).alias("lead"))
        .where("members > 1")
        .select("band", "lead.class", "members")
        .withColumnRenamed("class", "lead")
    )
    shared = tables.stored(entries.join(leaders, "band"), "buckets")
    contested = shared.select("class", "first_id").distinct()
    sets = tables.stored(
        docs.select("doc_id", "text").join(contested.withColumnRenamed("first_id", "doc_id"), "doc_id")
        .mapInArrow(_class_sets, "class binary, shingles binary").dropDuplicates(["class"]),
        "sets",
    )
    near_enough = sketch_similarity(F.col("sketch"), F.col("other")) >= SIFT
    first = (
        shared.where("class != lead").select(F.col("class").alias("a"), F.col("lead").alias("b"), "sketch").distinct()
        .join(classes.select(F.col("class").alias("b"), F.col("sketch").alias("other")), "b")
        .where(near_enough).select("a", "b")
    )
    links = tables.stored(confirmed(first, sets), "links")
    found = components(links)

    largest, outside = split_buckets(shared, found)
    crowds = shared.groupBy("class").agg(F.sum("members").alias("crowd"))
    most_central = Window.partitionBy("band").orderBy(F.desc("crowd"), "class")
    centres = (
        largest.join(crowds, "class").withColumn("nth", F.row_number().over(most_central)).where(F.col("nth") <= CENTRES)
        .select("band", F.col("class").alias("b"), F.col("sketch").alias("other"))
    )
    pairs = outside.join(centres, "band").where(near_enough).select(F.col("class").alias("a"), "b").distinct()
    more = confirmed(pairs, sets)
    links = tables.stored(links.union(more), "links")

    largest, outside = split_buckets(shared, components(links))
    members = largest.select("class", "component", F.lit(False).alias("apart")).union(outside.select("class", "component", F.lit(True)))
    rest = rare_pairs(members.groupBy("class", "component").agg(F.max("apart").alias("apart")), sets)
    return components(links.union(confirmed(rest, sets)))


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, raw in enumerate(batch.column("shingles")):
            own = pa.array(np.frombuffer(raw.as_buffer(), np.int64))
            same = pa.array(np.full(len(own), i, np.int32))
            rest = batch.select(["class", "component", "apart"]).take(same)
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(np.full(len(own), len(own))), own], ["class", "component", "apart", "n", "shingle"])


def rare_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of different components that can be similar enough, one of them ``apart``.

    With all sets in one order, rarest shingles first, the places of the first
    shingle that two sets share bound the size of their intersection. Many
    edited copies of one text share its common shingles, but those come too late
    to make a pair. No similar pair is lost.
    """
    each = members.join(sets, "class").select("class", "component", "apart", "shingles").mapInArrow(
        _explode, "class binary, component binary, apart boolean, n long, shingle long"
    )
    each = tables.stored(each, "set-members")
    shared = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("class")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "shingle"))
    begun = each.join(shared, "shingle").withColumn("place", place).where(100 * (F.col("n") - F.col("place") + 1) >= PERCENT * F.col("n"))
    begun = tables.stored(begun.select("shingle", "class", "component", "apart", "n", (F.col("n") - F.col("place") + 1).alias("ahead")), "set-beginnings")
    other = begun.select("shingle", F.col("class").alias("b"), F.col("component").alias("other"), F.col("n").alias("m"), F.col("ahead").alias("left"))
    most = F.least("ahead", "left")
    return (
        begun.where("apart").join(other, "shingle")
        .where((F.col("component") != F.col("other")) & (100 * most >= PERCENT * (F.col("n") + F.col("m") - most)))
        .select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")).distinct()
    )


def split_buckets(shared: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of the buckets that hold several components: members of the largest one, and all others."""
    placed = shared.join(found.withColumnRenamed("id", "class"), "class", "left").select(
        "band", "class", "sketch", F.coalesce("component", "class").alias("component")
    )
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("top"))
    members = placed.join(split.where("parts > 1").select("band", F.col("top.component").alias("top")), "band")
    members = tables.stored(members, "split-buckets")
    return members.where("component = top").drop("top"), members.where("component != top").drop("top")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: shingle count, component and whether it is the one that stays.

    ``component_id`` is the smallest doc_id of the component and ``kept`` says
    whether the row has it. A text that is null, empty or without words stays
    alone. A row without doc_id is kept and has no component. ``text_key``, a
    hash of the text, tells rows apart that share a doc_id. Other columns of
    ``docs`` are not read.
    """
    texts = docs.select("doc_id", "text")
    signed = tables.stored(signatures(texts), "signatures")
    classes = tables.stored(classes_of(signed), "classes")
    found = link_classes(texts, classes).withColumnRenamed("id", "class")
    labelled = tables.stored(
        classes.select("class", "first_id", "copies").join(found, "class", "left")
        .withColumn("component", F.coalesce("component", "class")),
        "labelled",
    )
    heads = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = tables.stored(
        labelled.join(heads, "component").select(F.col("class").alias("set_digest"), "copies", "component_id"), "named"
    )
    rows = signed.select("doc_id", "text_key", "n_shingles", "set_digest")
    joined = tables.join_counted(rows, named, "set_digest", "copies", F.col("doc_id"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), "text_key"
    ).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_key",
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay: one document of each component."""
    gone = near_duplicates(docs).where("NOT kept").select("doc_id", F.col("text_key").alias("_key")).distinct()
    return docs.withColumn("_key", F.xxhash64("text")).join(gone, ["doc_id", "_key"], "left_anti").drop("_key")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(tables.read(spark, root, "documents"))
