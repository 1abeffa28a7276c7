"""Approximate nearest neighbours with an inverted multi-index.

Vectors are scaled to length one and cut into two halves. Each half has its own codebook of
centroids, so k centroids a half make k * k cells. A query walks through the cells in order of
the summed distance of their two centroids, with a heap, until the cells it has met hold enough
vectors. The distance of the last cell is its radius, and the vectors in all cells within the
radius are compared exactly.

The codebooks are fitted on a sample of at most about ``SAMPLE_ROWS`` vectors; every vector is
indexed. The index is dealt to tasks in blocks of about ``BLOCK_ROWS`` vectors with neighbouring
first halves, and each meets the queries in batches of about ``QUERY_ROWS``, so a task never holds
more than one of either. Of equal vectors only those with the smallest ids can ever be among the nearest, so
only that many are kept in the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.storage import stored

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 4_000
QUERY_ROWS = 5_000
# Centroids of a half, which bounds the codebooks and the list of cell sizes.
CENTROIDS = 64


@dataclass
class Codebooks:
    """Centroids of the two halves of a vector, and the number of indexed vectors in each cell."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of each vector to the centroids of that half."""
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        half = self.first.shape[1]
        parts = (vectors[:, :half], self.first), (vectors[:, half:], self.second)
        return tuple((v * v).sum(1)[:, None] - 2 * v @ c.T + (c * c).sum(1) for v, c in parts)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        a, b = self.distances(vectors)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def radius(self, vectors: np.ndarray, enough: int) -> np.ndarray:
        """For each vector, how far its nearest cells reach that together hold ``enough`` vectors."""
        return np.array([self._walk(a, b, enough) for a, b in zip(*self.distances(vectors))])

    def _walk(self, a: np.ndarray, b: np.ndarray, enough: int) -> float:
        sizes = self.sizes.reshape(len(a), len(b))[a.argsort()][:, b.argsort()].tolist()
        a, b = np.sort(a).tolist(), np.sort(b).tolist()
        heap, met, reach = [(a[0] + b[0], 0, 0)], 0, 0.0
        while heap and met < enough:
            reach, i, j = heappop(heap)
            met += sizes[i][j]
            # Each pair is reached once: along its row, or from the start of the row above.
            if j + 1 < len(b):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return reach + 1e-9


def _centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Up to ``count`` centroids by k-means."""
    if not points.shape[1]:
        return np.zeros((1, 0))
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(rounds):
        member = ((centres * centres).sum(1) - 2 * points @ centres.T).argmin(1)
        size = np.bincount(member, minlength=len(centres))
        sums = np.stack([np.bincount(member, points[:, d], len(centres)) for d in range(points.shape[1])], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.45, candidates: int = 4000,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of all other vectors, by cosine, for each row that ``is_query`` selects.

    Each query is compared with at least ``share`` of all vectors and at least ``candidates`` (all,
    if there are fewer). The default suits vectors that hardly cluster, whose nearest neighbours
    have cosines below 0.5; where neighbours are closer, a small share finds them. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the exact cosine in double precision; ties go to
    the smaller id.

    Null vectors, those with null or non-finite components, all-zero ones and rows with a null id
    take no part. Rows that repeat an id and vector count once. Vectors are compared only with those
    of their own length; few different lengths are expected, since each gets its own index.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("vec_id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(_usable(F.col("vector"))).dropDuplicates(["vec_id", "vector"])
    lengths = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_query").alias("queries")).where("queries > 0 AND total > 1").collect()
    if not lengths:
        kind = rows.schema["vec_id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    found = [_nearest_of_length(rows.where(F.size("vector") == n["width"]), **n.asDict(), k=k, share=share, candidates=candidates) for n in lengths]
    return reduce(DataFrame.unionByName, found)


def _nearest_of_length(rows: DataFrame, width: int, total: int, queries: int, k: int, share: float, candidates: int) -> DataFrame:
    """``nearest_vectors`` among ``total`` vectors of ``width`` components, of which ``queries`` are queries."""
    query_batches = -(-queries // QUERY_ROWS)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1_000_000
    sample = np.array([r[0] for r in rows.where(part < SAMPLE_ROWS / total).select("vector").toLocalIterator()] or
                      [r[0] for r in rows.select("vector").take(1)])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    half = width // 2
    books = Codebooks(_centroids(sample[:, :half], CENTROIDS), _centroids(sample[:, half:], CENTROIDS), np.zeros(0))

    def with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(books.cells(_matrix(batch.column(1))), pa.int32())],
                                                 ["vec_id", "vector", "cell"])

    # Of equal vectors, k + 1 are enough: a query may be one of them.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")
    kind = rows.schema["vec_id"].dataType.simpleString()
    entries = stored(entries.mapInArrow(with_cell, f"vec_id {kind}, vector array<double>, cell int"), "vector-index")
    books.sizes = np.zeros(len(books.first) * len(books.second), np.int64)
    for row in entries.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).collect():
        books.sizes[row["cell"]] = row["size"]
    enough = max(candidates, int(share * books.sizes.sum())) + k + 1

    # A block is a run of first centroids; one that is too large for that is cut by id.
    by_first = books.sizes.reshape(len(books.first), -1).sum(1)
    block_of = (np.cumsum(by_first) - by_first) // BLOCK_ROWS
    parts = np.array([-(-int(by_first[block_of == b].sum()) // (2 * BLOCK_ROWS)) for b in range(int(block_of.max()) + 1)])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = block_of[batch.column(2).to_numpy() // len(books.second)]
            part = batch.column(3).to_numpy() % np.maximum(parts[block], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(block, pa.int32()), pa.array(part, pa.int32())],
                                             ["vec_id", "vector", "cell", "block", "part"])

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column(1))
            reach, (a, b) = books.radius(vectors, enough), books.distances(vectors)
            met = a + b.min(1, keepdims=True) <= reach[:, None]
            sent = np.array([(i, block, part) for i in range(len(met)) for block in np.unique(block_of[met[i]])
                             for part in range(parts[block])], np.int32).reshape(-1, 3)
            rows = [c.take(pa.array(sent[:, 0])) for c in (*batch.columns, pa.array(reach))]
            yield pa.RecordBatch.from_arrays([*rows, pa.array(sent[:, 1]), pa.array(sent[:, 2])],
                                             ["query_id", "query", "reach", "block", "part"])

    def compare(entries: pa.Table, probes: pa.Table) -> pa.Table:
        rows, places, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(entries) and len(probes):
            entries = entries.sort_by("vec_id")
            points, own, cell = _matrix(entries["vector"]), entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
            length = np.sqrt(np.einsum("nd,nd->n", points, points))
            queries, ids, reach = _matrix(probes["query"]), probes["query_id"].to_numpy(), probes["reach"].to_numpy()
            a, b = books.distances(queries)
            for i, query in enumerate(queries):
                near = np.flatnonzero(((a[i][:, None] + b[i]).ravel() <= reach[i])[cell] & (own != ids[i]))
                # Each product is summed in the same order, so equal vectors have equal scores.
                score = np.einsum("nd,d->n", points[near], query) / (np.sqrt(np.einsum("d,d->", query, query)) * length[near])
                best = np.argsort(-score, kind="stable")[:k]
                rows.append(np.full(len(best), i))
                places.append(near[best])
                scores.append(score[best])
        rows, places = pa.array(np.concatenate(rows)), pa.array(np.concatenate(places))
        return pa.table({"query_id": probes["query_id"].take(rows), "vec_id": entries["vec_id"].take(places),
                         "score": pa.array(np.concatenate(scores))})

    blocks = entries.withColumn("draw", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))).mapInArrow(
        dealt, f"vec_id {kind}, vector array<double>, cell int, block int, part int")
    blocks = blocks.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(query_batches - 1))))
    sent = rows.where("is_query").select("vec_id", "vector").mapInArrow(
        probes, f"query_id {kind}, query array<double>, reach double, block int, part int")
    sent = sent.withColumn("batch", F.pmod(F.xxhash64("query_id"), F.lit(query_batches)).cast("int"))
    group = ["block", "part", "batch"]
    near = blocks.groupBy(*group).cogroup(sent.groupBy(*group)).applyInArrow(
        compare, f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
