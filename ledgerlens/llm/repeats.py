"""Text that repeats across documents, removed byte by byte.

A byte goes when it lies in a 50-byte string that also starts in a document
with a smaller doc_id. All such strings are found, in four steps:

1. Texts are written to shards of a few megabytes in the shared folder.
2. Every 50-byte window has an anchor, the 16 bytes in it with the smallest
   hash, so equal windows have equal anchors. Neighbouring windows with one
   anchor form a stretch. Shards send a sorted run of their stretches to each
   part of the hash range, where runs are merged: a stretch that is whole in an
   earlier document goes at once.
3. Stretches that share only their anchor with other documents are compared as
   text, in suffix arrays (Larsson and Sadakane 2007), one per part. Neighbours
   with a common prefix of 50 bytes give the windows that repeat.
4. Every shard gets its own findings back and is cut.

Within a shard, and so within a run, equal stretches are merged first. A passage
that a third of all documents share is sent once per shard. An anchor that very
many stretches share, each in other surroundings, would fill a part by itself:
its windows are sent one by one, under the hash of all their 50 bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import shingles, tables

SPAN, ANCHOR = 50, 16
SHARD_BYTES = 2 << 20
#: Each part of the hash range gets the stretches of about so many bytes of text.
PART_BYTES = 8 << 20
#: An anchor is common when samples of so many bytes from each shard have it so many times: about a quarter of a part.
SAMPLE_BYTES, COMMON = SHARD_BYTES // 32, 1000
NO_ID = np.iinfo(np.int64).max
U = np.uint64

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class Stretches(NamedTuple):
    """Runs of windows with one anchor, or single windows of a common one; those that repeat a smaller doc_id's in the same shard are marked."""

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    known: np.ndarray


def stretches(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, common: np.ndarray) -> Stretches:
    n = len(data) - SPAN + 1
    if n <= 0:
        return Stretches(*(np.zeros(0, t) for t in (U, U, np.int64, np.int64, np.int64, bool)))
    prefixes = shingles.Prefixes(data, shingles.EXACT)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = prefixes.ranges(at, at + ANCHOR)
    mask = U((1 << max(22, len(data).bit_length())) - 1)
    low = (grams & ~mask) | at.astype(U)
    width, wanted = 1, SPAN - ANCHOR + 1
    while width < wanted:  # smallest of the next `width` grams; of equal ones the first
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchor = (low & mask).astype(np.int64)
    del low, at
    row = np.repeat(np.arange(len(ids)), np.diff(offsets))[:n]
    inside = np.arange(n) + SPAN <= offsets[row + 1]
    windows = np.flatnonzero(inside)
    if not len(windows):
        return stretches(data[:0], offsets[:1], ids[:0], common)
    new = np.concatenate(([True], (np.diff(anchor[windows]) != 0) | (np.diff(row[windows]) != 0)))
    start = windows[new]
    end = windows[np.concatenate((new[1:], [True]))] + SPAN
    single = np.isin(grams[anchor[start]], common)
    if single.any():
        n_windows = np.where(single, end - start - SPAN + 1, 1)
        first = np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        start, end, single = (np.repeat(x, n_windows) for x in (start, end, single))
        start = start + np.arange(len(start)) - first
        end = np.where(single, start + SPAN, end)
    doc = ids[row[start]]
    content = shingles.mix(prefixes.ranges(start, end) + (anchor[start] - start).astype(U))
    key = np.where(single, content, grams[anchor[start]])
    _, later = merged(key, content, doc)
    return Stretches(key, content, start, end, doc, later)


def merged(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches repeat no smaller doc_id's but share their anchor with other content; which do repeat one's."""
    order = np.lexsort((doc, content, anchor))
    a, c, d = anchor[order], content[order], doc[order]
    new_anchor = np.concatenate(([True], a[1:] != a[:-1]))
    new = new_anchor | np.concatenate(([True], c[1:] != c[:-1]))
    first = d[np.flatnonzero(new)][np.cumsum(new) - 1]
    kinds = np.add.reduceat(new, np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1] if len(a) else a
    later, partly = np.zeros(len(a), bool), np.zeros(len(a), bool)
    later[order] = d > first
    partly[order] = (d == first) & (kinds > 1)
    return partly, later


def suffix_array(data: np.ndarray, depth: int, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` bytes or more, and the first eight bytes of each.

    With ``starts``, only of the suffixes that begin there. Groups of suffixes that
    agree so far are sorted by the eight bytes that follow, until none is left or the
    depth is reached. As in Larsson and Sadakane's refinement, groups of one are
    left alone.
    """
    padded = np.concatenate((data, np.zeros(depth + 16, np.uint8))).astype(U)
    head = np.zeros(len(data) + depth + 8, U)
    for i in range(8):
        head = (head << U(8)) | padded[i : len(head) + i]
    order = np.arange(len(data)) if starts is None else starts
    order = order[np.argsort(head[order])]
    sorted_heads = head[order]
    group = np.concatenate(([True], sorted_heads[1:] != sorted_heads[:-1]))[: len(order)]
    places, number = np.arange(len(order)), np.cumsum(group)
    for known in range(8, depth + 8, 8):
        open_ = ~(group & np.concatenate((group[1:], [True])))  # in groups of two or more
        places, number = places[open_], number[open_]
        if not len(places):
            break
        some = order[places]
        following = head[some + known]
        by = np.lexsort((following, number))
        order[places], following = some[by], following[by]
        group = np.concatenate(([True], (number[1:] != number[:-1]) | (following[1:] != following[:-1])))
        number = np.cumsum(group)
    return order, head


def repeated_windows(data: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Starts of the windows that also start in a smaller doc_id's piece. Pieces lie one after another, up to ``ends``."""
    begins = np.concatenate(([0], ends[:-1]))
    counts = np.maximum(ends - begins - SPAN + 1, 0)
    order, head = suffix_array(data, SPAN, np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts))
    if not len(order):
        return order
    owner = doc[np.searchsorted(ends, order, "right")]
    same = np.ones(len(order) - 1, bool)
    for i in (*range(0, SPAN - 8, 8), SPAN - 8):  # common prefix of neighbours, eight bytes at a time
        own = head[order + i]
        same &= own[1:] == own[:-1]
    new = np.concatenate(([True], ~same))
    first = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
    return order[owner > first]


class Shards:
    """Folder of text shards, each one file: the number of texts, their ids, their offsets, their bytes."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, ids: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> str:
        store, base = fs.FileSystem.from_uri(self.folder)
        name = uuid.uuid4().hex
        with store.open_output_stream(f"{base}/{name}.zst", compression="zstd") as out:
            for part in (np.array([len(ids)], np.int64), ids, offsets, data):
                out.write(part.tobytes())
        return name

    def read(self, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        store, base = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(f"{base}/{name}.zst", compression="zstd") as file:
            raw = np.frombuffer(file.read(), np.uint8)
        n = int(raw[:8].view(np.int64)[0])
        numbers = raw[8 : 16 * n + 16].view(np.int64)
        return numbers[:n], numbers[n:], raw[16 * n + 16 :]

    def save(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            data, offsets = shingles.utf8(batch.column("text"))
            for a, b in shingles.blocks(offsets, SHARD_BYTES):
                own, text = offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]]
                name = self.write(ids[a:b], own, text)
                at = int(name, 16) % max(len(text) - SAMPLE_BYTES + 1, 1)
                some = text[at : at + SAMPLE_BYTES]
                anchors = stretches(some, np.clip(own - at, 0, len(some)), ids[a:b], np.zeros(0, U)).anchor
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([len(text)], pa.int64()), pa.array([anchors.view(np.int64)], pa.list_(pa.int64()))], ["shard", "size", "anchors"]
                )


def packed(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its length, removed bytes, removed spans and the bytes that are left.

    A null text is empty. Rows without doc_id come after all others; rows that
    share a doc_id don't remove each other's text. ``kept`` is binary because a
    cut can fall inside a character.
    """
    spark = docs.sparkSession
    shards = Shards(session.work_dir(spark, "text-shards"))
    listed = tables.stored(docs.select("doc_id", "text").mapInArrow(shards.save, "shard string, size long, anchors array<long>"), "shards")
    parts = int((listed.agg(F.sum("size")).first()[0] or 0) // PART_BYTES) + 1
    often = listed.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where(F.col("count") >= COMMON)
    common = often.select("anchor").toArrow().column("anchor").to_numpy().view(U)  # few, as each has a large share of a part

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("shard").to_pylist():
                ids, offsets, data = shards.read(name)
                found = stretches(data, offsets, ids, common)
                number = np.flatnonzero(~found.known)
                part = (found.anchor[number] % U(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                for some in np.split(number[order], np.flatnonzero(np.diff(part[order])) + 1):
                    if len(some):
                        yield pa.RecordBatch.from_pydict({
                            "part": [int(found.anchor[some[0]] % U(parts))], "shard": [name], "anchor": [packed(found.anchor[some])],
                            "content": [packed(found.content[some])], "doc": [packed(found.doc[some])], "number": [packed(some.astype(np.uint32))],
                        })

    def merge(runs: pa.Table) -> pa.Table:
        number = [np.frombuffer(x, np.uint32) for x in runs.column("number").to_pylist()]
        partly, later = merged(joined(runs.column("anchor"), U), joined(runs.column("content"), U), joined(runs.column("doc"), np.int64))
        cuts = np.cumsum([len(x) for x in number])[:-1]
        return pa.table({
            "shard": runs.column("shard"),
            "whole": pa.array([packed(x[y]) for x, y in zip(number, np.split(later, cuts))], pa.binary()),
            "partly": pa.array([packed(x[y]) for x, y in zip(number, np.split(partly, cuts))], pa.binary()),
        })

    def pieces(found: pa.Table) -> pa.Table:
        name = found.column("shard")[0].as_py()
        ids, offsets, data = shards.read(name)
        own = stretches(data, offsets, ids, common)
        number = joined(found.column("partly"), np.uint32)
        part = (own.anchor[number] % U(parts)).astype(np.int64)
        rows = []
        for p in np.unique(part):
            some = number[part == p]
            start, end = own.start[some], own.end[some]
            text = b"".join(data[a:b].tobytes() for a, b in zip(start, end))
            rows.append((int(p), name, packed(own.doc[some]), packed(start), packed(end - start), text))
        types = (pa.int64(), pa.string(), *[pa.binary()] * 4)
        columns = zip(*rows) if rows else [[]] * 6
        return pa.table([pa.array(x, t) for x, t in zip(columns, types)], ["part", "shard", "doc", "start", "size", "bytes"])

    def compare(runs: pa.Table) -> pa.Table:
        start, size, doc = (joined(runs.column(c), np.int64) for c in ("start", "size", "doc"))
        ends = np.cumsum(size)
        hits = np.sort(repeated_windows(joined(runs.column("bytes"), np.uint8), ends, doc))
        piece = np.searchsorted(ends, hits, "right")
        places = hits - (ends - size)[piece] + start[piece]
        owner = np.repeat(np.arange(len(runs)), [len(x) // 8 for x in runs.column("doc").to_pylist()])[piece]
        cuts = np.searchsorted(owner, np.arange(1, len(runs)))
        return pa.table({"shard": runs.column("shard"), "windows": pa.array([packed(x) for x in np.split(places, cuts)], pa.binary())})

    def cut(found: pa.Table) -> pa.Table:
        ids, offsets, data = shards.read(found.column("shard")[0].as_py())
        own = stretches(data, offsets, ids, common)
        number = np.concatenate((np.flatnonzero(own.known), joined(found.column("whole"), np.uint32)))
        windows = joined(found.column("windows"), np.int64)
        depth = np.bincount(np.concatenate((own.start[number], windows)), minlength=len(data) + 1)
        depth = depth - np.bincount(np.concatenate((own.end[number], windows + SPAN)), minlength=len(data) + 1)
        gone = np.cumsum(depth)[: len(data)] > 0
        rows = []
        for doc, a, b in zip(ids.tolist(), offsets, offsets[1:]):
            own_gone = gone[a:b]
            spans = int(own_gone[:1].sum() + (own_gone[1:] & ~own_gone[:-1]).sum())
            rows.append((None if doc == NO_ID else doc, int(b - a), int(own_gone.sum()), spans, data[a:b][~own_gone].tobytes()))
        types = (*[pa.int64()] * 4, pa.binary())
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), types)], [c.split()[0] for c in RESULT.split(", ")])

    runs = listed.select("shard").repartition(parts, "shard").mapInArrow(
        send, "part long, shard string, anchor binary, content binary, doc binary, number binary"
    )
    found = tables.stored(runs.groupBy("part").applyInArrow(merge, "shard string, whole binary, partly binary"), "repeats")
    # Few bytes name a shard's findings, but its whole text is read for them: so the number of tasks follows the text.
    texts = found.where("length(partly) > 0").select("shard", "partly").repartition(parts, "shard").groupBy("shard").applyInArrow(
        pieces, "part long, shard string, doc binary, start binary, size binary, bytes binary"
    )
    windows = texts.groupBy("part").applyInArrow(compare, "shard string, windows binary")
    nothing = F.lit(b"")
    everything = (
        listed.select("shard", nothing.alias("whole"), nothing.alias("windows"))
        .union(found.select("shard", "whole", nothing))
        .union(windows.select("shard", nothing, "windows"))
    )
    return everything.repartition(parts, "shard").groupBy("shard").applyInArrow(cut, RESULT)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document of the ``documents`` table, as a digest."""
    left = without_repeats(tables.read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
