"""Cross-tokenizer alignment: which tokens of two tokenizers stand for the same bytes of a text.

Wherever a token of both tokenizers ends at the same byte, the text is cut; what lies between two
cuts is a group. Most of a text is a run of groups with one token on either side. In such a run the
ends of both token sequences are equal at a constant shift between their indices, so the run is
skipped by exponential probing: stretches of 1, 2, 4, ... ends are compared at the current shift, and
the stretch that differs is halved until the first difference is found. There the group is irregular;
it is resolved end by end, and the shift changes.

Tokens whose bytes overlap are linked. How often each pair of ids is linked in the whole corpus is
counted in a second step on the links of each document, of which equal ones are stored once. The
tokenizers run once for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.packing import encoder
from pricebands.llm.storage import stored
from pricebands.operators.joins import checked_broadcast

# Pairs of ids whose counts are sent to every executor; with more of them the join shuffles.
BROADCAST_PAIRS = 3_000_000
# Links that a task holds before it hands them on.
LINKS_AT_ONCE = 500_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Pieces:
    """A SentencePiece model with the bytes and the length of each piece."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.tokens = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in zip(ids, map(self.model.id_to_piece, ids))]
        self.lengths = np.array(list(map(len, self.tokens)))


@lru_cache(maxsize=2)
def _tokenizers(ranks: bytes, model: bytes):
    """Both tokenizers, the token lengths of the first, and each id as text with the sign that follows it."""
    first, second = encoder(ranks, ()), Pieces(model)
    lengths = np.zeros(first.max_token_value + 1, np.int64)
    for token in first.token_byte_values():
        lengths[first.encode_single_token(token)] = len(token)
    size = max(len(lengths), len(second.lengths))
    signs = np.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], dtype=object)
    return first, lengths, second, signs.reshape(3, size)


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Cut two token sequences over the same bytes into groups.

    ``a`` and ``b`` hold the byte at which each token ends. Returns the number of tokens of either
    sequence up to the end of each group.
    """
    cuts: list[int] = []
    shifts: list[int] = []
    at, shift, size = 0, 0, len(a)
    while at < size:
        start, step = at, 1
        while at < size and a[at:at + step] == b[at + shift:at + shift + step]:
            at += step
            step *= 2
        at = min(at, size)
        while step > 1:
            step //= 2
            if at < size and a[at:at + step] == b[at + shift:at + shift + step]:
                at = min(at + step, size)
        cuts.extend(range(start + 1, at + 1))
        shifts.extend([shift] * (at - start))
        if at < size:
            other = at + shift
            end, other_end = a[at], b[other]
            while end != other_end:
                if end < other_end:
                    at += 1
                    end = a[at]
                else:
                    other += 1
                    other_end = b[other]
            at += 1
            shift = other + 1 - at
            cuts.append(at)
            shifts.append(shift)
    cuts = np.array(cuts, np.int64)
    return cuts, cuts + np.array(shifts, np.int64)


def _groups_digest(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, signs: np.ndarray) -> str:
    """SHA-256 of all groups, written as ``a1,a2|b1;a3|b2,b3``."""
    sign_a, sign_b = np.zeros(len(ids_a), int), np.zeros(len(ids_b), int)
    sign_a[cuts_a - 1], sign_b[cuts_b - 1] = 1, 2
    # A token of the first sequence stands behind all groups before its own, one of the second also behind its group's first part.
    group_a = np.concatenate([[0], np.cumsum(sign_a == 1)[:-1]])
    group_b = np.concatenate([[0], np.cumsum(sign_b == 2)[:-1]])
    place_a = np.arange(len(ids_a)) + np.concatenate([[0], cuts_b])[group_a]
    place_b = np.arange(len(ids_b)) + cuts_a[group_b]
    text = np.empty(len(ids_a) + len(ids_b), dtype=object)
    text[place_a], text[place_b] = signs[sign_a, ids_a], signs[sign_b, ids_b]
    return sha256("".join(text.tolist())[:-1].encode()).hexdigest()


def align_text(text: str | None, ranks: bytes, model: bytes) -> tuple[list[int], str, np.ndarray, np.ndarray]:
    """Align one text: the numbers named in ``COUNTS``, the digest of its groups, and its different linked
    pairs of ids, as ``id_a * pieces + id_b``, with how often each occurs."""
    first, lengths, second, signs = _tokenizers(ranks, model)
    none = np.zeros(0, np.int64)
    if not text:
        return [0] * 4, "", none, none
    whole = b" " + text.encode()
    a, b = first.encode_ordinary(" " + text), second.model.encode(text)
    if first.decode_bytes(a) != whole or b"".join(map(second.tokens.__getitem__, b)) != whole:
        return [0] * 4, "", none, none
    a, b = np.array(a), np.array(b)
    ends_a, ends_b = np.cumsum(lengths[a]), np.cumsum(second.lengths[b])
    cuts_a, cuts_b = common_ends(ends_a.tolist(), ends_b.tolist())
    # Between two neighbouring ends of any kind lie the bytes of exactly one linked pair.
    stretches = np.union1d(ends_a, ends_b)
    linked = a[np.searchsorted(ends_a, stretches)] * len(second.lengths) + b[np.searchsorted(ends_b, stretches)]
    pairs, times = np.unique(linked, return_counts=True)
    return [len(a), len(b), len(cuts_a), len(linked)], _groups_digest(a, b, cuts_a, cuts_b, signs), pairs, times


def _align_documents(docs: DataFrame, ranks_path: str, model_path: str, id_col: str, text_col: str) -> DataFrame:
    """One row per document with its counts, the digest of its groups and its linked pairs."""
    def contents(path: str) -> bytes:
        with open(path, "rb") as f:
            return f.read()

    vocabularies = docs.sparkSession.sparkContext.broadcast((contents(ranks_path), contents(model_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, found, held = 0, [], 0
            for i, text in enumerate(batch.column(2), 1):
                found.append(align_text(text.as_py(), *vocabularies.value))
                held += len(found[-1][2])
                if held > LINKS_AT_ONCE or i == len(batch):
                    numbers, digests, pairs, times = zip(*found)
                    offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                    columns = [pa.array(n, pa.int64()) for n in zip(*numbers)]
                    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int64())) for x in (pairs, times)]
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(start, len(found)) for c in (0, 1)), *columns, pa.array(digests), *lists],
                        ["row", "doc_id", *COUNTS, "groups_sha256", "pairs", "times"])
                    start, found, held = i, [], 0

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(run, f"row long, doc_id {kind}, {numbers}, groups_sha256 string, pairs array<long>, times array<long>")


def align_tokenizers(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level BPE (a rank file) with a SentencePiece model on every document.

    The second puts a space before each text, so the first gets one too. Strings of special tokens are
    plain text. Returns ``doc_id``, the tokens of both (``n_a``, ``n_b``), ``n_groups``, ``n_links``,
    ``groups_sha256``, ``n_best`` (links whose pair is linked at least as often in the corpus as any other
    pair with the same second id) and ``count_sum`` (how often the pairs of all its links are linked in the
    corpus, added up).

    Texts that are null, empty or not kept whole by one of the tokenizers have no tokens: their numbers are
    0 and the digest is empty. One row per input row, also for repeated ones; an empty table gives an
    empty result.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size()
    aligned = stored(_align_documents(docs, ranks_path, model_path, id_col, text_col), "aligned")
    links = F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))
    counts = aligned.select(F.inline(links)).groupBy("pair").agg(F.sum("times").alias("count"))
    # A second id meets each first id once here, so its rows are bounded by the vocabulary.
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % pieces))
    counts = checked_broadcast(counts.select("pair", "count", (F.col("count") == highest).alias("best")), BROADCAST_PAIRS)
    own = ["row", "doc_id", *COUNTS, "groups_sha256"]
    return aligned.select(*own, F.inline_outer(links)).join(counts, "pair", "left").groupBy(*own).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("count")), F.lit(0)).alias("count_sum")).drop("row")
