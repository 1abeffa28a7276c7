"""Packing documents into training sequences of a fixed length, planned on the length histogram.

Documents are tokenised, ended with a separator and cut into pieces of at most ``length`` tokens.
How pieces share sequences depends only on how many there are of each length, so the plan is made
on that histogram, whose size does not grow with the corpus:

1. Combinations of up to three lengths that fill a sequence exactly are listed.
2. Non-negative least squares finds how often to use each so that together they use up the
   histogram; the counts are rounded down.
3. What is left is packed greedily, largest lengths first, again in whole batches of equal
   sequences.

The pieces of a length are then numbered across the cluster and each number looks up its place
in the plan.
"""

from __future__ import annotations

import base64
import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.storage import stored

# How a byte-level BPE vocabulary of this family splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that one task numbers at a time.
BUCKET_ROWS = 100_000
TRIPLES_PER_LENGTH = 6


@lru_cache(maxsize=4)
def encoder(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    """Byte-level BPE from the contents of a rank file: a base64 token and its id on each line.

    ``added`` holds tokens that are found in a text before it is split, with their ids.
    """
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs},
                             special_tokens=dict(added))


def _token_ids(vocabulary: tuple, text: str | None, end_id: int) -> np.ndarray:
    """Ids of one text and the separator. An added token that stands in the text gets its own id."""
    return np.array([*encoder(*vocabulary).encode(text or "", allowed_special="all"), end_id], "<u4")


def _read_vocabulary(ranks_path: str) -> tuple[bytes, tuple[tuple[str, int], ...]]:
    """The rank file, and the added tokens that the tokenizer's JSON file beside it lists."""
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as f:
        return ranks, tuple((t["content"], t["id"]) for t in json.load(f)["added_tokens"])


def cut_documents(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Tokenise and cut every document.

    The tokenizer's JSON file, which lists its added tokens, lies beside ``ranks_path`` under the same name.
    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and ``doc_tokens``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read_vocabulary(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, sizes, sums, totals = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = _token_ids(vocabulary.value, text.as_py(), end_id)
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows.append(i)
                    starts.append(start)
                    sizes.append(len(piece))
                    sums.append(crc32(piece.data))
                    totals.append(len(ids))
            columns = [pa.array(x, pa.int64()) for x in (starts, sizes, sums, totals)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def non_negative_least_squares(columns: list[tuple[int, ...]], target: np.ndarray, sweeps: int = 200) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - target|``, by coordinate descent.

    Column j of ``a`` counts how often each row is named in ``columns[j]``. The number of sweeps
    bounds the precision only: what the solution leaves over is packed greedily.
    """
    left = target.astype(float).tolist()
    entries = [(Counter(c), sum(n * n for n in Counter(c).values())) for c in columns]
    x = [0.0] * len(columns)
    for _ in range(sweeps):
        largest = 0.0
        for j, (counts, norm) in enumerate(entries):
            step = max(sum(n * left[i] for i, n in counts.items()) / norm, -x[j])
            if step:
                x[j] += step
                for i, n in counts.items():
                    left[i] -= n * step
                largest = max(largest, abs(step))
        if largest < 0.01:
            break
    return np.array(x)


def combinations(length: int) -> list[tuple[int, ...]]:
    """The whole length, all pairs, and for each smallest part some evenly spaced triples that fill it."""
    found = {(length,), *((a, length - a) for a in range(1, length // 2 + 1))}
    for a in range(1, length // 3 + 1):
        for b in np.linspace(a, (length - a) // 2, TRIPLES_PER_LENGTH).astype(int).tolist():
            found.add((a, b, length - a - b))
    return sorted(found)


def plan_sequences(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Which lengths share a sequence, and how many sequences are filled that way.

    ``histogram[n]`` is the number of pieces of length n; sequences hold ``len(histogram) - 1``
    tokens. All pieces are used, each once.
    """
    length, left = len(histogram) - 1, histogram.copy()
    plan: list[tuple[list[int], int]] = []

    def use(parts: list[int], wanted: int) -> None:
        kinds, counts = np.unique(parts, return_counts=True)
        repeats = min(wanted, int((left[kinds] // counts).min()))
        if repeats > 0:
            left[kinds] -= repeats * counts
            plan.append((parts, repeats))

    options = [c for c in combinations(length) if histogram[list(c)].all()]
    if options:
        times = non_negative_least_squares(options, histogram)
        for j in np.argsort(-times, kind="stable"):
            use(list(options[j]), int(times[j]))
    while left.any():
        parts, room, free = [], length, left.copy()
        while (fits := np.flatnonzero(free[:room + 1])).size:
            size = int(fits[-1])
            count = min(int(free[size]), room // size)
            parts += [size] * count
            free[size] -= count
            room -= size * count
        use(parts, int(left.max()))
    return plan


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Give every piece of every document its place in a sequence of at most ``length`` tokens.

    Returns the columns of ``cut_documents`` with ``sequence_id`` and ``offset``. Places in a
    sequence have no gaps. A null or empty text is the separator alone. Repeated rows are packed
    as often as they occur; rows with a null id are packed too. Other columns are ignored.
    """
    pieces = stored(cut_documents(docs, ranks_path, length, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    histogram = np.array([counts.get(n, 0) for n in range(length + 1)], np.int64)

    # One entry per place in a planned batch: the pieces of its length from number ``first`` on.
    used, sequence, places = np.zeros(length + 1, np.int64), 0, []
    for parts, repeats in plan_sequences(histogram):
        offset = 0
        for size in parts:
            places.append((size, used[size], sequence, offset))
            used[size] += repeats
            offset += size
        sequence += repeats
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    table = docs.sparkSession.sparkContext.broadcast(places)

    buckets = -(-int(histogram.sum()) // BUCKET_ROWS)
    rows = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(buckets, 1))))
    before = rows.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).drop("n")
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start"))
    numbered = rows.withColumn("number", within).join(before, ["length", "bucket"]).select(
        *pieces.columns, (F.col("before") + F.col("number") - 1).alias("number"))

    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, firsts, sequences, offsets = table.value.T
        starts = np.searchsorted(sizes, np.arange(length + 2))
        for batch in batches:
            size, number = batch.column(2).to_numpy(), batch.column(5).to_numpy()
            found = np.empty(len(size), np.int64)
            for n in np.unique(size):
                own = size == n
                found[own] = starts[n] + np.searchsorted(firsts[starts[n]:starts[n + 1]], number[own], "right") - 1
            columns = [*batch.columns[:5], pa.array(sequences[found] + number - firsts[found]), pa.array(offsets[found])]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                      "sequence_id long, offset long")
