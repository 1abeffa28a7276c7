"""Vector code compression: each part of a vector becomes the index of a codebook entry.

Components are turned into integers, so that every distance and every mean is exact and a rerun,
on any number of tasks, gives the same codes. Vectors are cut into equal parts, and each part
position has its own codebook, improved in rounds like k-means. A round reads the stored vectors
once and returns only sums for each codebook entry.

Finding the nearest entry is shortened by memoised grid cells. A part falls into a coarse cell, a
box of ``CELL`` units a side. For a cell met for the first time, the least and the largest distance
from each entry to the box are worked out. An entry that is farther from the whole box than another
one is from its farthest corner can't be nearest to any part in it. The other entries are kept
under the cell, and only those are compared with the parts that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.storage import stored
from pricebands.operators.joins import checked_broadcast

SCALE = 4096
# Larger components count as this large, so that squared distances fit in 64 bits.
LARGEST = 2**27
CELL = 256
# Cells that one task remembers for a part position before it starts anew.
CELLS_KEPT = 50_000
MAX_LABELS = 1_000_000


class GridMemo:
    """Nearest entries of one codebook, with the entries worth comparing remembered for each cell."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        self._known: dict[bytes, int] = {}
        self._worth = np.zeros((0, len(entries)), bool)
        self.compared = 0

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell (a row of box numbers), which entries can be nearest to a point in it."""
        low = cells[:, None, :] * self.cell
        high = low + self.cell - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        nearest, farthest = (nearest**2).sum(2), (farthest**2).sum(2)
        return nearest <= farthest.min(1, keepdims=True)

    def _worth_comparing(self, parts: np.ndarray) -> np.ndarray:
        cells = np.ascontiguousarray(parts // self.cell)
        keys = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        names = [k.tobytes() for k in distinct]
        if len(self._known) > CELLS_KEPT:
            self._known, self._worth = {}, self._worth[:0]
        new = [i for i, name in enumerate(names) if name not in self._known]
        if new:
            self._known.update((names[i], len(self._worth) + n) for n, i in enumerate(new))
            self._worth = np.concatenate([self._worth, self._candidates(cells[first[new]])])
        return self._worth[[self._known[name] for name in names]][which.ravel()]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry to each part, ties to the lower index, and the squared distance."""
        if not parts.shape[1]:
            return np.zeros(len(parts), int), np.zeros(len(parts), int)
        rows, entries = self._worth_comparing(parts).nonzero()
        self.compared += len(rows)
        distances = np.full((len(parts), len(self.entries)), np.iinfo(np.int64).max)
        distances[rows, entries] = ((parts[rows] - self.entries[entries]) ** 2).sum(1)
        best = distances.argmin(1)
        return best, distances[np.arange(len(parts)), best]


def _whole_vectors(vectors: DataFrame, parts: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """The vectors that take part, as integers and padded with zeros to one length that ``parts`` divides."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    longest = kept.agg(F.max(F.size(vector_col))).first()[0] or 0
    length = max(-(-longest // parts), 1) * parts

    def whole(x):
        scaled = F.floor(F.greatest(F.least(x.cast("double"), F.lit(LARGEST / SCALE)), F.lit(-LARGEST / SCALE)) * SCALE)
        return scaled.cast("int")

    padding = F.array_repeat(F.lit(0), F.lit(length) - F.size(vector_col))
    return kept.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                       F.concat(F.transform(vector_col, whole), padding).alias("whole"))


def _as_parts(column: pa.Array, parts: int) -> np.ndarray:
    """A column of equally long integer arrays as (part, vector, component)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), parts, -1).swapaxes(0, 1)


def _improve(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, size, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [GridMemo(book) for book in books]
        totals = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for memo, total, values in zip(memos, totals, _as_parts(batch.column(0), parts)):
                best, _ = memo.nearest(values)
                np.add.at(total, best, np.column_stack([values, np.ones(len(values), np.int64)]))
        slots = totals.reshape(-1)
        used = slots.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(slots[used])], ["slot", "total"])

    # At most one row for each number in the codebooks, whatever the number of vectors.
    found = vectors.select("whole").mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
    totals = np.zeros(parts * size * (width + 1), np.int64)
    for slot, total in found:
        totals[slot] = total
    totals = totals.reshape(parts, size, width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (part, entry, component).

    The codes have ``vec_id``, ``label``, ``code`` (an array with one entry index for each part) and
    ``error`` (the squared distance between the vector and what its code stands for, in units of
    1 / ``SCALE``). A codebook starts as the parts of the vectors with the smallest ids.

    Vectors that are null or hold a null or non-finite component are left out. Shorter vectors count as
    filled up with zeros. Components beyond 32,768 count as that large. One row per vector that takes
    part, also for repeated ones; null ids sort last. An empty table gives an empty result.
    """
    whole = stored(_whole_vectors(vectors, parts, id_col, vector_col, label_col), "whole-vectors")
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()
    if not first:
        return whole.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), \
            np.zeros((parts, 0, 0), np.int64)
    books = np.array([row["whole"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        books = _improve(whole, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [GridMemo(book) for book in books]
        for batch in batches:
            found = [memo.nearest(values) for memo, values in zip(memos, _as_parts(batch.column(2), parts))]
            codes = pa.array(list(np.array([best for best, _ in found], np.int32).T), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), codes, pa.array(sum(d for _, d in found))],
                                             ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code array<int>, error long"), books


def add_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all vectors of the label; nulls are one label."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    sums = checked_broadcast(sums, MAX_LABELS)
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas, by part, entry and position."""
    return sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
