"""Hard negatives for training an embedding model.

For each anchor the best rows of its own label are its positives. A hard negative
of a positive is a row of another label that scores somewhat below it: close
enough to teach something, far enough not to be a positive without a label.

The rows are read twice for every block of anchors. The first pass finds the
positives, whose scores bound the windows in which negatives count. The second
keeps, in each task, the best few rows of every window. Only those pairs are
shuffled: their key is (anchor, descending score, kind, id), so one pass over the
sorted pairs opens a window at each positive and gives out its negatives, without
ever holding all pairs of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import tables

#: Anchors scored at a time. Their vectors and windows are all that is broadcast.
ANCHORS = 50_000
#: Rows and anchors whose scores are held at a time.
TILE = 1024
#: Vector components are scaled by this and rounded down, so that scores are exact integers.
SCALE = 256

#: Score of a place that no pair has taken yet.
NONE = -(2**63 - 1)
PAIRS = "anchor_id long, score long, is_negative boolean, vec_id long, place int"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector whose components are all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )


def scaled(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as whole numbers, one per line, cut or filled with zeros to ``width``."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(column), width), np.int64)
    within = at < width
    # Larger components are held at the greatest size whose products fit 64 bits.
    most = int((2**62 / max(width, 1)) ** 0.5)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False)[within])
    out[row[within], at[within]] = np.clip(values, -most, most)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the lines of two integer matrices."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class Best:
    """For each of ``n`` anchors the first ``k`` pairs offered: highest score, then smallest id."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), NONE), np.full((n, k), np.iinfo(np.int64).max)

    def offer(self, anchors: slice, scores: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Pairs of some anchors (lines) with rows of ascending ``ids`` (columns), where ``counts`` is true."""
        k = self.scores.shape[1]
        scores = np.where(counts, scores, NONE)
        better = np.flatnonzero(scores.max(axis=1, initial=NONE) >= np.maximum(self.scores[anchors, -1], NONE + 1))
        if not len(better):
            return
        scores, ids = scores[better], np.broadcast_to(ids, (len(better), len(ids)))
        if scores.shape[1] > k:
            least = np.partition(scores, -k, axis=1)[:, -k, None]
            above, level = scores > least, scores == least
            kept = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
            scores, ids = scores[kept].reshape(-1, k), ids[kept].reshape(-1, k)
        lines = better + anchors.start
        scores, ids = np.hstack((self.scores[lines], scores)), np.hstack((self.ids[lines], ids))
        order = np.lexsort((ids, -scores))[:, :k]
        self.scores[lines] = np.take_along_axis(scores, order, axis=1)
        self.ids[lines] = np.take_along_axis(ids, order, axis=1)


def tiles(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple]:
    """Scores of every row with every anchor, in pieces: anchors, row ids in ascending order, labels, scores."""
    for batch in batches:
        for part in (batch.slice(i, TILE) for i in range(0, len(batch), TILE)):
            part = part.sort_by("vec_id")
            ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
            rows = scaled(part.column("vector"), anchors.shape[1])
            for i in range(0, len(anchors), TILE):
                yield slice(i, min(i + TILE, len(anchors))), ids, labels, products(anchors[i : i + TILE], rows)


def pairs(anchor_ids: np.ndarray, best: Best, window: int | None = None) -> pa.RecordBatch:
    """What ``best`` holds: positives, whose places are not known yet, or negatives of one ``window``."""
    line, at = np.nonzero(best.scores > NONE)
    columns = {
        "anchor_id": anchor_ids[line], "score": best.scores[line, at],
        "is_negative": np.full(len(line), window is not None), "vec_id": best.ids[line, at],
        "place": np.full(len(line), window or 0, np.int32),
    }
    return pa.RecordBatch.from_pydict(columns)


def windows(anchor_ids: np.ndarray, top: pa.Table, positives: int, least: int, most: int) -> np.ndarray:
    """For each anchor and positive the lowest and highest score of its negatives; (1, 0) if there is no positive."""
    out = np.empty((len(anchor_ids), positives, 2), np.int64)
    out[:] = (1, 0)
    line = {a: i for i, a in enumerate(anchor_ids.tolist())}
    for a, score, place in zip(*(top.column(c).to_pylist() for c in ("anchor_id", "score", "place"))):
        out[line[a], place - 1] = -(-least * score // 100), most * score // 100
    return out


def negatives_in_order(sorted_pairs: Iterator[tuple], negatives: int) -> Iterator[tuple]:
    """The first ``negatives`` negatives of every positive, from pairs sorted by anchor and descending score.

    A positive opens the window of its place. Its negatives come later: they score
    less, or as much where both scores are 0, and then their kind sorts last.
    """
    anchor, opened = None, {}
    for (of, minus_score, is_negative, vec_id), place in sorted_pairs:
        if of != anchor:
            anchor, opened = of, {}
        if not is_negative:
            opened[place] = [vec_id, -minus_score, 0]
        elif opened[place][2] < negatives:
            window = opened[place]
            window[2] += 1
            yield anchor, window[0], window[2], vec_id, window[1], -minus_score


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Per anchor and positive the ``negatives`` best rows of another label scoring ``least`` to ``most`` percent of it.

    Both tables have ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. An anchor's positives are the ``positives`` best rows of its label
    other than itself. A score is the inner product of the vectors, scaled and
    rounded down to whole numbers; ties go to the smaller vec_id. Rows with a null
    id, label or vector, or a null or non-finite component take no part. Where
    lengths differ, the shorter vector counts as filled with zeros. A row that is
    repeated counts each time, an anchor once. Without rows or anchors nothing is
    returned.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    asked = tables.stored(usable(anchors).dropDuplicates(["vec_id"]), "anchors")
    blocks = -(-asked.count() // ANCHORS)
    if not blocks:
        return spark.createDataFrame([], FOUND)
    out = session.work_dir(spark, "hard-negatives")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    for i in range(blocks):
        some = asked.where(block == i).toArrow().combine_chunks()
        if len(some):
            _of_block(rows, some, positives, negatives, least, most).write.parquet(f"{out}/block={i}")
    return spark.read.schema(FOUND).parquet(f"{out}/block=*")


def _of_block(rows: DataFrame, some: pa.Table, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    spark = rows.sparkSession
    anchor_ids, anchor_labels = (some.column(c).to_numpy() for c in ("vec_id", "label"))
    vectors = some.column("vector").combine_chunks()
    points = scaled(vectors, max(int(vectors.value_lengths().to_numpy().max()), 1))
    shared = spark.sparkContext.broadcast((anchor_ids, anchor_labels, points))

    def own_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, points = shared.value
        best = Best(len(points), positives)
        for part, ids, labels, scores in tiles(batches, points):
            best.offer(part, scores, (anchor_labels[part, None] == labels) & (anchor_ids[part, None] != ids), ids)
        yield pairs(anchor_ids, best)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    top = tables.stored(
        rows.mapInArrow(own_label, PAIRS).withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives),
        "positives",
    )
    bounds = spark.sparkContext.broadcast(windows(anchor_ids, top.toArrow(), positives, least, most))

    def other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, points = shared.value
        best = [Best(len(points), negatives) for _ in range(positives)]
        for part, ids, labels, scores in tiles(batches, points):
            other = anchor_labels[part, None] != labels
            for place, window in enumerate(best):
                low, high = (x[:, None] for x in bounds.value[part, place].T)
                window.offer(part, scores, other & (scores >= low) & (scores <= high), ids)
        for place, window in enumerate(best, start=1):
            yield pairs(anchor_ids, window, place)

    keyed = top.union(rows.mapInArrow(other_labels, PAIRS)).rdd.map(
        lambda pair: ((pair[0], -pair[1], pair[2], pair[3]), pair[4])
    )
    ordered = keyed.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: hash(key[:1])
    )
    found = ordered.mapPartitions(lambda part: negatives_in_order(part, negatives))
    return spark.createDataFrame(found, FOUND, verifySchema=False)
