"""Substring de-duplication by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends wherever the hash falls below a
limit. Whether it does depends only on the ``WINDOW`` bytes before, so a passage is cut at the
same places wherever it stands, and an insertion moves no boundary beyond its own chunk. Where
boundaries are far apart, as in texts that repeat themselves, the limit is raised step by step. Chunks
with equal digests are copies; the first one, by document id and position, stays. Neighbouring
copies are joined while the first ones are neighbours too, so the whole span stands in one earlier
document. It counts as a repeated passage when it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.storage import stored

WINDOW = 16
# Mean number of bytes in a chunk, the size from which one is cut more finely, and the largest.
MEAN_BYTES = 36
WIDE_BYTES = 128
MAX_BYTES = 4096
# Chunks that are handed over at a time.
CHUNKS_AT_ONCE = 1 << 16
# One random value for each byte.
GEAR = np.random.default_rng(2016).integers(0, 1 << WINDOW, 256).astype(np.uint32)
# Texts are hashed in pieces of this many bytes, which bounds the memory that a long text takes.
PIECE = 1 << 20


def rolling_hash(text: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: the shifted gear values of the last ``WINDOW`` bytes, summed."""
    total, span = GEAR[text], 1
    while span < WINDOW:
        earlier = total[:-span] << np.uint32(span)
        total = total.copy()
        total[span:] += earlier
        span *= 2
    return total & np.uint32((1 << WINDOW) - 1)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end, never inside a character."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return []
    hashes = np.empty(len(data), np.uint16)
    for start in range(0, len(data), PIECE):
        before = max(start - WINDOW + 1, 0)
        hashes[start:start + PIECE] = rolling_hash(data[before:start + PIECE])[start - before:]
    hashes[:-1][data[1:] & 0xC0 == 0x80] = (1 << WINDOW) - 1
    limit = (1 << WINDOW) // MEAN_BYTES
    cuts = np.union1d(np.flatnonzero(hashes < limit) + 1, [len(data)])
    # A passage without a boundary of its own could not be found, so wide gaps are cut more finely.
    while (limit := 2 * limit) < 1 << WINDOW - 1 and (wide := np.diff(cuts, prepend=0) > WIDE_BYTES).any():
        more = np.flatnonzero(hashes < limit) + 1
        cuts = np.union1d(cuts, more[wide[np.searchsorted(cuts, more)]])
    found, last = [], 0
    for cut in cuts.tolist():
        while cut - last > MAX_BYTES:
            last += MAX_BYTES
            while data[last] & 0xC0 == 0x80:
                last -= 1
            found.append(last)
        found.append(cut)
        last = cut
    return found


def chunk_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chunks of every document: ``doc_id``, ``start`` and ``end`` in bytes of UTF-8, and ``digest``."""

    def table(ids: pa.Array, parts: list[tuple[int, bytes, list[int]]]) -> pa.RecordBatch:
        starts = [a for _, _, ends in parts for a in (0, *ends[:-1])]
        digests = [blake2b(data[a:b], digest_size=16).digest() for _, data, ends in parts for a, b in zip((0, *ends[:-1]), ends)]
        rows = np.repeat([i for i, _, _ in parts], [len(ends) for _, _, ends in parts])
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
             pa.array([b for _, _, ends in parts for b in ends], pa.int64()), pa.array(digests, pa.binary())],
            ["doc_id", "start", "end", "digest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                data = text.as_py()
                if data:
                    parts.append((i, data, chunk_ends(data)))
                    size += len(parts[-1][2])
                if size >= CHUNKS_AT_ONCE:
                    yield table(batch.column(0), parts)
                    parts, size = [], 0
            if parts:
                yield table(batch.column(0), parts)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, end long, digest binary")


def find_repeats(docs: DataFrame, min_bytes: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that already stand in a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``end`` (bytes of UTF-8) of every passage made of copied
    chunks that is at least ``min_bytes`` long, and ``kept_doc_id`` and ``kept_start``, where the
    same bytes stand in an earlier document. A passage repeated only inside one document is left alone.

    Null and empty texts have no passages, rows with a null id are left out, and repeated rows
    count once. Other columns are ignored.
    """
    chunks = chunk_documents(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last"))
    # Tables of their own meet the chunks in a plain join, where Spark splits a hot digest.
    shared = stored(shared.where(F.col("kept_doc_id") < F.col("last")).drop("last"), "shared-chunks")
    places = stored(chunks.join(shared, "digest"), "shared-places")
    first = places.where(F.col("doc_id") == F.col("kept_doc_id")).groupBy("digest").agg(F.min("start").alias("kept_start"))
    first = stored(first, "first-places")
    copies = places.where(F.col("doc_id") != F.col("kept_doc_id")).join(first, "digest")
    copies = copies.repartition("doc_id").groupBy("doc_id", "start", "end").agg(
        F.min("kept_doc_id").alias("kept_doc_id"), F.min("kept_start").alias("kept_start"))
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    # The copy before ends here, and so does its first occurrence there.
    follows = (F.lag("end").over(in_text) == F.col("start")) & (F.lag("kept_doc_id").over(in_text) == F.col("kept_doc_id")) & (
        F.lag(F.col("kept_start") + F.col("end") - F.col("start")).over(in_text) == F.col("kept_start"))
    opens = F.when(follows, 0).otherwise(1)
    return (copies.withColumn("passage", opens)
            .withColumn("passage", F.sum("passage").over(in_text))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min("kept_doc_id").alias("kept_doc_id"), F.min("kept_start").alias("kept_start"))
            .where(F.col("end") - F.col("start") >= min_bytes).drop("passage"))


def cut_repeats(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that ``find_repeats`` lists; other columns are unchanged.

    Null and empty texts and rows with a null id stay as they are. Repeated rows are all cut alike.
    """

    @F.pandas_udf("string")
    def without(texts, starts, ends):
        def cut(text, starts, ends):
            if text is None or starts is None:
                return text
            data, kept, last = text.encode(), [], 0
            for a, b in sorted(zip(starts, ends)):
                kept.append(data[last:a])
                last = b
            return b"".join([*kept, data[last:]]).decode()

        return texts.combine(starts.combine(ends, lambda a, b: (a, b)), lambda t, s: cut(t, *s))

    spans = repeats.groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_list("start").alias("__starts"), F.collect_list("end").alias("__ends"))
    joined = docs.join(spans, F.col(id_col) == F.col("__id"), "left")
    return joined.select(*(without(text_col, "__starts", "__ends").alias(c) if c == text_col else F.col(f"`{c}`")
                           for c in docs.columns))
