"""Nearest-neighbour search with an inverted multi-index.

Each vector is cut into two halves, and each half is quantised by its own small codebook, so k
centroids a half give k * k cells. A query walks the cells in order of the summed distance of
its halves to their centroids, by a heap, until it has seen a set share of all entries. The
entries of the visited cells are ranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the codebooks are fitted on, at most about so many. All vectors are indexed.
TRAIN_VECTORS = 20_000
#: Centroids for each half.
CENTROIDS = 16
#: Share of all entries that a query visits at least. Vectors without clusters need a large one;
#: this gives a recall above 0.9 on unit vectors of 64 random dimensions.
VISIT = 0.65
#: Entries, and queries, that one task compares at once, about.
BLOCK = 5_000


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(axis=1), 0)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced rows; a centroid left without vectors stays where it is."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(axis=1)
        sums, counts = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))[:, None]
        np.add.at(sums, nearest, x)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of entries in each cell."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray | None = None

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.left.shape[1]
        return _distances(x[:, :cut], self.left), _distances(x[:, cut:], self.right)

    def cells(self, x: np.ndarray) -> np.ndarray:
        left, right = self.halves(x)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)

    def walk(self, left: np.ndarray, right: np.ndarray, wanted: float) -> list[int]:
        """Cells by summed distance until they hold ``wanted`` entries; empty ones are left out."""
        by_left, by_right = left.argsort(), right.argsort()
        heap, met, seen, cells = [(left[by_left[0]] + right[by_right[0]], 0, 0)], {(0, 0)}, 0, []
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(by_left[i] * len(self.right) + by_right[j])
            if self.counts[cell]:
                seen += int(self.counts[cell])
                cells.append(cell)
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(left) and b < len(right) and (a, b) not in met:
                    met.add((a, b))
                    heapq.heappush(heap, (left[by_left[a]] + right[by_right[b]], a, b))
        return cells


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(rows, -1) if rows else np.zeros((0, 0))


def usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """Rows (id, vector) whose vector is not null or zero and holds only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vector_id: str = "vec_id", vector: str = "embedding",
            visit: float = VISIT) -> DataFrame:
    """The ``k`` nearest entries found for every query: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance of the original vectors in double precision; ties go to
    the smaller id. Entries with the id of the query are left out. Vectors that are null, zero,
    not finite, or of another length than the most common one in the sample take no part.
    Repeated rows are separate entries. Without entries or queries the result is empty.
    """
    entries, asked = usable(vectors, vector_id, vector), usable(queries, vector_id, vector)
    total = entries.count()
    sample = [r[0] for r in entries.where(F.pmod(F.xxhash64("id"), F.lit(-(-total // TRAIN_VECTORS) or 1)) == 0).select("vector").collect()]
    out = "query_id bigint, vec_id bigint, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lengths = [len(v) for v in sample]
    size = max(set(lengths), key=lambda n: (lengths.count(n), n))
    trained = np.array([v for v in sample if len(v) == size])
    index = MultiIndex(fit_centroids(trained[:, :size // 2], CENTROIDS), fit_centroids(trained[:, size // 2:], CENTROIDS))
    entries, asked = entries.where(F.size("vector") == size), asked.where(F.size("vector") == size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("vector"), batch.num_rows)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], names=["id", "vector", "cell"])

    placed = entries.mapInArrow(place, "id bigint, vector array<double>, cell int")
    counts = np.zeros(len(index.left) * len(index.right), np.int64)
    for row in placed.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    index.counts = counts
    query_blocks = -(-asked.count() // BLOCK) or 1

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = index.halves(_matrix(batch.column("vector"), batch.num_rows)) if batch.num_rows else ((), ())
            # Entries with the query's own id don't count towards the k wanted.
            cells = [index.walk(a, b, max(visit * counts.sum(), k + own)) for a, b, own in zip(left, right, batch.column("own").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cells, pa.list_(pa.int32()))], names=["id", "vector", "cells"])

    # A full cell is split into blocks of entries, and many queries into blocks of queries; each
    # pair of blocks meets in one group, so no group outgrows a task.
    blocks = F.greatest(F.lit(1), F.ceil(F.get(F.array(*map(F.lit, counts.tolist())), F.col("cell")) / BLOCK)).cast("int")
    repeated = entries.groupBy("id").agg(F.count("*").alias("own")).where("own > 1")
    walked = asked.join(repeated, "id", "left").select("id", "vector", F.coalesce("own", F.lit(1)).alias("own")).mapInArrow(visits, "id bigint, vector array<double>, cells array<int>").select(
        "id", "vector", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"), F.explode("cells").alias("cell")).select(
        "*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    split = placed.select("id", "vector", "cell", F.pmod(F.xxhash64("id", "vector"), blocks).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))

    def compare(asked: pa.Table, found: pa.Table) -> pa.Table:
        q, x = (_matrix(t.column("vector"), t.num_rows) for t in (asked, found))
        query_ids, ids = np.asarray(asked.column("id")), np.asarray(found.column("id"))
        order = ids.argsort(kind="stable")
        x, ids, rows = x[order], ids[order], []
        for i in range(len(q) if len(x) else 0):
            away = np.sqrt(((x - q[i])**2).sum(axis=1))
            away[ids == query_ids[i]] = np.inf
            best = away.argsort(kind="stable")[:k]
            rows += [(query_ids[i], ids[b], away[b]) for b in best if away[b] < np.inf]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    keys = ["cell", "block", "query_block"]
    found = walked.groupBy(*keys).cogroup(split.groupBy(*keys)).applyInArrow(compare, out)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
