"""Nearest neighbours by inner product over balanced posting lists.

Centroids come from halving a sample until all parts are small, so lists have
similar lengths. A vector near a border is filed in several lists. A query walks
a graph of the centroids in memory and reads only the lists whose centroid is
not much farther than the nearest one. Queries that find too few neighbours
there read more lists, up to all.

Inner products become distances by one more dimension that brings all vectors
to the same length; queries have 0 there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import tables

#: Centroids are fitted on at most so many vectors, until no part holds more than LEAF of them.
SAMPLE_ROWS, LEAF = 40_000, 48
#: A vector is filed in up to COPIES lists within this ratio of its nearest centroid's distance.
COPIES, FILE_RATIO = 4, 1.10
#: A query reads up to LISTS lists within this ratio, found with a beam of BEAM centroids.
LISTS, READ_RATIO, BEAM, NEIGHBOURS = 64, 1.35, 96, 24
#: Queries with too few neighbours read so many lists, then so many times more.
MORE_LISTS = 4
#: Lists are searched in blocks of about so many vectors.
BLOCK = 2048


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with a last coordinate that makes all of them ``longest`` long."""
    rest = np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.column_stack((vectors, np.sqrt(rest)))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def balanced_centroids(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Means of parts made by halving ``points`` along their widest spread."""
    todo, out = [np.unique(points, axis=0)], []
    while todo:
        part = todo.pop()
        if len(part) <= leaf:
            out.append(part.mean(axis=0))
            continue
        middle = part - part.mean(axis=0)
        axis = np.ones(part.shape[1]) + np.arange(part.shape[1]) / 97
        for _ in range(8):
            axis = middle.T @ (middle @ axis)
            axis /= np.linalg.norm(axis) or 1
        order = np.argsort(middle @ axis, kind="stable")
        todo += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return np.array(out)


def neighbour_graph(centroids: np.ndarray) -> np.ndarray:
    """For each centroid its nearest ones, and some far ones so that every part can be reached."""
    n = len(centroids)
    near = np.argsort(distances(centroids, centroids), axis=1, kind="stable")[:, : min(n, NEIGHBOURS)]
    far = (np.arange(n)[:, None] * 7919 + np.arange(1, 9) * (n // 9 + 1)) % n
    return np.column_stack((near, far))


def walk(queries: np.ndarray, centroids: np.ndarray, graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroids that a beam search over the graph finds, and their distances, nearest first."""
    width = min(BEAM, len(centroids))
    found = np.empty((len(queries), width), np.int64)
    away = np.empty((len(queries), width))
    for i, q in enumerate(queries):
        beam = np.unique(np.linspace(0, len(centroids) - 1, width).astype(np.int64))
        seen = np.zeros(len(centroids), bool)
        seen[beam] = True
        reach = np.linalg.norm(centroids[beam] - q, axis=1)
        fresh = beam
        while len(fresh):
            step = np.unique(graph[fresh])
            step = step[~seen[step]]
            seen[step] = True
            beam = np.concatenate((beam, step))
            reach = np.concatenate((reach, np.linalg.norm(centroids[step] - q, axis=1)))
            best = np.argsort(reach, kind="stable")[:width]
            beam, reach = beam[best], reach[best]
            fresh = step[np.isin(step, beam)]
        found[i], away[i] = beam, reach
    return found, away


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components and isn't zero, as doubles."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(
        finite & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query row its ``k`` nearest rows of ``vectors`` other than itself, or all if there are fewer.

    Both have ``vec_id`` and ``embedding``. Vectors that are null, zero or hold
    null or infinite parts are left out, and so are those of another length than
    most. Ties go to the smaller vec_id.
    """
    rows = usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, asked = rows.where(F.size("vector") == sizes["n"]), usable(queries).where(F.size("vector") == sizes["n"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    longest = rows.agg(F.max(norm)).first()[0]
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    points = lifted(matrix(sample.column("vector").combine_chunks()), longest)
    centroids = balanced_centroids(points)
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, neighbour_graph(centroids)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, _ = shared.value
        for whole in batches:
            for batch in (whole.slice(i, BLOCK) for i in range(0, len(whole), BLOCK)):
                away = distances(lifted(matrix(batch.column("vector")), longest), centroids)
                best = np.argsort(away, axis=1, kind="stable")[:, :COPIES]
                reach = np.take_along_axis(away, best, axis=1)
                row, at = np.nonzero(reach <= reach[:, :1] * FILE_RATIO + 1e-9)
                yield pa.RecordBatch.from_arrays([pa.array(best[row, at]), *batch.take(pa.array(row)).columns], ["list", "vec_id", "vector"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, graph = shared.value
        for batch in batches:
            points = matrix(batch.column("vector"))
            if not len(points):
                continue
            # Only a query's direction matters for the order of inner products.
            points = points * (longest / np.linalg.norm(points, axis=1))[:, None]
            found, away = walk(np.column_stack((points, np.zeros(len(points)))), centroids, graph)
            row, at = np.nonzero(away[:, :LISTS] <= away[:, :1] * READ_RATIO + 1e-9)
            yield pa.RecordBatch.from_arrays([pa.array(found[row, at]), *batch.take(pa.array(row)).columns], ["list", "vec_id", "vector"])

    def choose_more(lists: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centroids, _ = shared.value
            for whole in batches:
                for batch in (whole.slice(i, BLOCK) for i in range(0, len(whole), BLOCK)):
                    points = matrix(batch.column("vector"))
                    points = points * (longest / np.linalg.norm(points, axis=1))[:, None]
                    away = distances(np.column_stack((points, np.zeros(len(points)))), centroids)
                    best = np.argsort(away, axis=1, kind="stable")[:, :lists]
                    row = np.repeat(np.arange(len(batch)), best.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(best.ravel()), *batch.take(pa.array(row)).columns], ["list", "vec_id", "vector"])

        return choose

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, asked = (np.array(batch.column(c)[i].values) for c in ("ids", "query_ids"))
                own, points = (matrix(batch.column(c)[i].values) for c in ("vectors", "queries"))
                rough = points @ own.T
                rough[asked[:, None] == ids] = -np.inf
                for q, near in enumerate(rough):
                    least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                    some = np.flatnonzero((near >= least - 1e-9 * max(1.0, abs(least))) & (near > -np.inf)) if least > -np.inf else np.flatnonzero(near > -np.inf)
                    score = (own[some] * points[q]).sum(axis=1)
                    best = np.lexsort((ids[some], -score))[:k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), asked[q])), pa.array(ids[some][best]), pa.array(score[best])],
                        ["query_id", "vec_id", "score"],
                    )

    filed = tables.stored(rows.mapInArrow(file, "list long, vec_id long, vector array<double>"), "lists")
    lengths = filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))  # one row per centroid at most
    part = F.pmod(F.xxhash64("vec_id"), "parts")
    blocks = filed.join(F.broadcast(lengths), "list").groupBy("list", part.alias("part")).agg(
        F.collect_list("vec_id").alias("ids"), F.collect_list("vector").alias("vectors")
    )

    def search(asked: DataFrame, choose: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
        wanted = asked.mapInArrow(choose, "list long, vec_id long, vector array<double>")
        groups = wanted.groupBy("list", F.pmod(F.xxhash64("vec_id"), F.lit(16)).alias("group")).agg(
            F.collect_list("vec_id").alias("query_ids"), F.collect_list("vector").alias("queries")
        )
        found = groups.join(blocks, "list").select("ids", "vectors", "query_ids", "queries").mapInArrow(
            compare, "query_id long, vec_id long, score double"
        )
        return tables.stored(found.distinct(), "neighbours")

    found, lists = search(asked, choose), MORE_LISTS
    while True:
        enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
        short = tables.stored(asked.join(enough, asked["vec_id"] == enough["query_id"], "left_anti"), "short-queries")
        if short.isEmpty():
            break
        found = found.union(search(short, choose_more(lists))).distinct()
        if lists >= len(centroids):
            break
        lists *= MORE_LISTS
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    vectors = tables.read(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
