"""Near-duplicate detection by SimHash, with a Gray-order hierarchical index.

Each text is reduced to a 64-bit fingerprint; fingerprints with at most ``max_bits`` differing
bits are linked, and linked documents form groups. The search is exact:

1. Equal fingerprints collapse to one row, so a text copied a million times is searched once.
2. The 64 bits are cut into ``max_bits + 1`` parts. Linked fingerprints agree on at least one
   part, so each fingerprint is sent to one bucket per part. A bucket with more than
   ``bucket_rows`` rows is cut again in the same way on the bits that are still free, up to
   ``SPLITS`` times. What is still larger, a dense cluster of near copies, is dealt into blocks and
   searched by pairs of blocks, so a task never holds more than two blocks of it. No row is dropped.
3. A task sorts the fingerprints of its buckets by Gray rank, which puts similar bit patterns
   side by side, and builds an index on them. An upper node holds the bits that all its members
   share; lower nodes add only what their parent lacks. The index is searched from the top,
   adding up the differences of node pairs, and a pair of whole groups is dropped as soon as the
   sum exceeds ``max_bits``. Groups whose free bits cannot exceed it are linked at once.
4. Each task returns its links as a forest (at most one link per row), and the forests are
   merged by the library's connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricebands.llm.storage import stored
from pricebands.operators.graph import connected_components

SEED = 42
BITS = 64
# Children of an index node, and node pairs that a task compares at a time.
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 19
# How often a large bucket is cut again. Each time takes five rows for one, and the buckets of
# evenly spread fingerprints become about a thousand times smaller.
SPLITS = 2
# Shingles whose bits are counted at a time, which bounds the memory that a long text takes.
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one UTF-8 text.

    A-Z are lower-cased and ASCII white space separates words. A bit is 1 if it is set in more
    than half of the hashes of all word shingles, repeats included. A text with fewer words than
    a shingle has its whole sequence of words as its only shingle; one without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    joined, total = b" ".join(words), len(words) - size + 1
    spans = zip(starts[:total].tolist(), ends[size - 1:].tolist())
    counts = np.zeros(BITS, np.int64)
    for done in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - done)
        hashes = np.fromiter((xxh64_intdigest(joined[s:e], SEED) for (s, e), _ in zip(spans, range(n))), "<u8", n)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every document, both as signed 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash bigint, fingerprint bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index of the fingerprints of many buckets, sorted by bucket and Gray rank.

    Level 0 holds the fingerprints. A node of a higher level covers up to ``FAN_OUT`` neighbours
    of the level below within one bucket: ``shared`` marks the bits on which all of them agree,
    and ``value`` has those bits. The highest level has one node per bucket.
    """

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        self.size = len(codes)
        self.levels = [(codes, np.full(len(codes), ~np.uint64(0)), np.arange(len(codes) + 1))]
        group = buckets
        while len(group) and (group[1:] == group[:-1]).any():
            values, shared, _ = self.levels[-1]
            first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
            starts = np.flatnonzero(place % FAN_OUT == 0)
            on = np.bitwise_and.reduceat(values & shared, starts)
            off = np.bitwise_and.reduceat(~values & shared, starts)
            self.levels.append((on, on | off, np.append(starts, len(group))))
            group = group[starts]

    def links(self, max_bits: int) -> np.ndarray:
        """For each fingerprint, the position of the first one that it is linked to, directly or not.

        Pairs of groups that are already linked as a whole are not searched again, so a dense
        cluster of near copies costs about as much as its links, not as its pairs.
        """
        label = np.arange(self.size)
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        nothing = np.zeros(len(roots), np.uint64)
        work = [(top, roots, roots, np.zeros(len(roots), np.uint8), nothing)]
        spans = [np.arange(self.size + 1)]
        for _, _, starts in self.levels[1:]:
            spans.append(spans[-1][starts])
        while work:
            level, a, b, differ, seen = work.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                work += [(level, *(x[half:] for x in (a, b, differ, seen))), (level, *(x[:half] for x in (a, b, differ, seen)))]
                continue
            values, shared, _ = self.levels[level]
            both = shared[a] & shared[b]
            differ = differ + np.bitwise_count((values[a] ^ values[b]) & both & ~seen)
            near = differ <= max_bits
            a, b, differ, both = a[near], b[near], differ[near], both[near]
            sure = differ + np.bitwise_count(~both) <= max_bits
            self._unite_groups(label, spans[level], a[sure], b[sure])
            if level == 0:
                continue
            a, b, differ, both = a[~sure], b[~sure], differ[~sure], both[~sure]
            lowest = np.minimum.reduceat(label, spans[level][:-1])
            whole = lowest == np.maximum.reduceat(label, spans[level][:-1])
            open_ = ~(whole[a] & whole[b] & (lowest[a] == lowest[b]))
            work.append((level - 1, *self._children(level, a[open_], b[open_], differ[open_], both[open_])))
        return label

    def _children(self, level: int, a: np.ndarray, b: np.ndarray, differ: np.ndarray, seen: np.ndarray):
        """All pairs of a child of ``a`` and a child of ``b``, each pair once."""
        starts = self.levels[level][2]
        wide = starts[b + 1] - starts[b]
        count = (starts[a + 1] - starts[a]) * wide
        pair = np.repeat(np.arange(len(a)), count)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        left, right = starts[a][pair] + place // wide[pair], starts[b][pair] + place % wide[pair]
        once = left <= right
        return left[once], right[once], differ[pair][once], seen[pair][once]

    @staticmethod
    def _unite_groups(label: np.ndarray, span: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Link all members of each pair of groups."""
        groups = np.unique(np.concatenate((a, b)))
        groups = groups[span[groups + 1] - span[groups] > 1]
        sizes = span[groups + 1] - span[groups]
        heads = np.repeat(span[groups], sizes)
        members = heads + np.arange(len(heads)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        other = a != b
        left, right = np.concatenate((span[a[other]], heads)), np.concatenate((span[b[other]], members))
        while len(left):
            x, y = label[left], label[right]
            open_ = x != y
            left, right, x, y = left[open_], right[open_], x[open_], y[open_]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(after := label[label], label):
                label[:] = after


def _bit_parts(free: int, parts: int) -> list[int]:
    """Cut the set bits of ``free`` into ``parts`` masks of neighbouring bits."""
    bits = [i for i in range(BITS) if free >> i & 1]
    return [sum(1 << i for i in bits[len(bits) * k // parts: len(bits) * (k + 1) // parts]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _buckets(codes: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    """``codes`` with the buckets each row belongs to: ``mask``, the bits that agree, ``pattern`` and ``block``."""
    everything = (1 << BITS) - 1
    masks = _bit_parts(everything, max_bits + 1)

    def dealt(rows: DataFrame, masks) -> DataFrame:
        return rows.withColumn("mask", F.explode(masks)).withColumns(
            {"pattern": F.col("fingerprint").bitwiseAND(F.col("mask")), "block": F.lit(0).cast("long")})

    rows = dealt(codes, F.array(*(F.lit(_signed(m)) for m in masks)))
    done = []
    for split in range(SPLITS + 1):
        counts = rows.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("n"))
        blocks = F.ceil(F.col("n") / bucket_rows)
        large = stored(counts.where(F.col("n") > bucket_rows).select("mask", "pattern", blocks.alias("blocks")), "large-buckets")
        if large.isEmpty():
            break
        done.append(rows.join(large, ["mask", "pattern"], "left_anti"))
        if split == SPLITS:
            rows = _pairs_of_blocks(rows.join(large, ["mask", "pattern"])).select(rows.columns)
            break
        finer = {m: [m | part for part in _bit_parts(everything & ~m, max_bits + 1)] for m in masks}
        choices = F.create_map(*(x for m, children in finer.items()
                                 for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(c)) for c in children)))))
        rows = rows.join(large, ["mask", "pattern"], "left_semi").withColumn("finer", choices[F.col("mask")])
        rows = dealt(rows.drop("mask", "pattern"), F.col("finer")).drop("finer")
        masks = [c for children in finer.values() for c in children]
    for more in done:
        rows = rows.unionByName(more)
    return rows


def _pairs_of_blocks(rows: DataFrame) -> DataFrame:
    """Deal each bucket into ``blocks`` blocks and repeat every row for each pair that its block is in.

    Any two rows of a bucket meet in at least one pair.
    """
    own, other, blocks = F.col("own"), F.col("other"), F.col("blocks")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).where(own != other)
    return rows.withColumn("block", F.least(own, other) * blocks + F.greatest(own, other))


def linked_codes(codes: DataFrame, max_bits: int, bucket_rows: int = 20_000) -> DataFrame:
    """Links between the rows of ``codes`` (``first_id``, ``fingerprint``, each fingerprint once).

    Returns ``(a, b)`` pairs of ids whose connected groups are those of all pairs with at most
    ``max_bits`` differing bits.
    """
    if max_bits >= BITS:
        raise ValueError("max_bits must be below 64")
    kind = codes.schema["first_id"].dataType.simpleString()
    keys = ["mask", "pattern", "block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        table = pa.Table.from_batches([first, *batches])
        codes = table["fingerprint"].to_numpy().view(np.uint64)
        bucket = np.unique(np.stack([table[c].to_numpy() for c in keys]), axis=1, return_inverse=True)[1]
        order = np.lexsort((gray_rank(codes), bucket.reshape(-1)))
        label = GrayIndex(bucket.reshape(-1)[order], codes[order]).links(max_bits)
        moved = np.flatnonzero(label != np.arange(len(label)))
        ids = table["first_id"].combine_chunks()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(order[moved])), ids.take(pa.array(order[label[moved]]))], ["a", "b"])

    rows = _buckets(codes, max_bits, bucket_rows).select("first_id", "fingerprint", *keys)
    return rows.repartition(*keys).mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit), ``component_id``, the smallest id of the
    group, and ``text_hash`` (64 bits, which tells texts of one id apart). Null and empty texts have fingerprint 0 and are linked like any other. Rows with
    a null id are left out; repeated rows are returned as often as they occur. Other columns are
    ignored; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs.where(F.col(id_col).isNotNull()), shingle_words, id_col, text_col), "fingerprints")
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    labels = connected_components(linked_codes(codes, max_bits), "a", "b")
    groups = codes.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("label", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest id.

    All columns are returned unchanged; documents with a null id stay. Where texts share an id, only
    those that are near copies of a smaller id go.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("__dropped_id"), F.col("text_hash").alias("__dropped_hash"))
    same = (F.col(id_col) == F.col("__dropped_id")) & (F.xxhash64(text_col) == F.col("__dropped_hash"))
    return docs.join(dropped, same, "left_anti")
