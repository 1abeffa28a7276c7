"""Language identification by nearest centroid.

A text becomes the TF-IDF vector of its byte n-grams (one to three bytes of lower-cased words),
hashed into a fixed number of columns and scaled to length one. Every language has several
centroids, found by clustering its training vectors, so that registers of one language need not
share a centre. A text gets the language of the centroid with the largest cosine, and is rejected
if even that one is further away than nearly all training texts of about its length were from
theirs: short texts have few n-grams and lie far from every centroid.

Document frequencies are counted over all training texts. Only the clustering uses a sample, of
at most about ``sample_per_language`` texts of each language, chosen by a hash of the id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = 4096
UNDETERMINED = "und"
# Texts are counted in pieces of this many bytes, which bounds the memory that a long text takes.
PIECE = 1 << 20
# Texts are compared with those whose number of n-grams has as many binary digits, up to this many,
# and with at least so many training texts, the nearest in length.
LENGTHS = 48
LEAST_TEXTS = 30
# One entry per byte: letters A-Z in lower case, all other ASCII characters as one space.
FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint64)


def ngram_counts(text: bytes) -> np.ndarray:
    """Number of times each hashed n-gram column occurs in ``text``."""
    counts = np.zeros(COLUMNS)
    for start in range(0, len(text), PIECE):
        one = FOLD[np.frombuffer(text, np.uint8, min(PIECE, len(text) - start), start)]
        one = one[np.concatenate(([True], (one[1:] != 32) | (one[:-1] != 32)))]
        two = one[:-1] << np.uint64(8) | one[1:]
        three = two[:-1] << np.uint64(8) | one[2:]
        for size, grams in enumerate((one, two, three), 1):
            mixed = (grams + np.uint64(size << 24)) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((mixed >> np.uint64(52)).astype(np.int64), minlength=COLUMNS)
    return counts


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / max(np.linalg.norm(weighted), 1e-12)


def has_letter(text: bytes | None) -> bool:
    return text is not None and any(c.isalpha() for c in text.decode("utf-8", "replace"))


def length_class(counts: np.ndarray) -> int:
    return min(int(counts.sum()).bit_length(), LENGTHS - 1)


def least_cosines(lengths: np.ndarray, cosines: np.ndarray, quantile: float) -> np.ndarray:
    """For each length class, the ``quantile`` of the cosines of the texts in it.

    A class with fewer than ``LEAST_TEXTS`` texts takes in those of the nearest classes.
    """
    found = np.zeros(LENGTHS)
    for k in range(LENGTHS):
        away = np.abs(lengths - k)
        reach = np.sort(away)[min(LEAST_TEXTS, len(away)) - 1]
        found[k] = np.quantile(cosines[away <= reach], quantile)
    return found


@dataclass
class LanguageModel:
    """Inverse document frequencies, centroids with their languages, and the least accepted cosine of each length class."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, cosine to the nearest centroid (0 to 1), and whether the text is rejected."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        counts = ngram_counts(text)
        near = self.centroids @ _vector(counts, self.idf)
        best = int(near.argmax())
        return self.languages[best], float(min(max(near[best], 0.0), 1.0)), bool(near[best] < self.least[length_class(counts)])


def _clusters(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Up to ``count`` centroids of length one, by spherical k-means from randomly drawn vectors."""
    drawn = np.random.default_rng(0).permutation(len(vectors))[:count]
    centres = vectors[drawn]
    for _ in range(rounds):
        member = (vectors @ centres.T).argmax(1)
        sums = np.array([vectors[member == k].sum(0) for k in range(len(centres))])
        length = np.linalg.norm(sums, axis=1)
        centres = sums[length > 0] / length[length > 0, None]
    return centres


def fit_languages(docs: DataFrame, sample_per_language: int = 400, clusters: int = 4, reject_below: float = 0.6,
                  quantile: float = 0.01, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn centroids from the rows of ``docs`` that name a language and have a text.

    A text is rejected if its cosine is below ``reject_below`` times the ``quantile`` of the cosines
    that sampled texts of about its length have with their own language. Ties and repeated rows
    need no care; without any labelled text the model finds no language.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(COLUMNS), 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen += ngram_counts(text.as_py()) > 0
            total += len(batch)
        if total:
            columns = np.append(np.arange(COLUMNS), -1)
            yield pa.RecordBatch.from_arrays([pa.array(columns), pa.array(np.append(seen, total).astype(np.int64))], ["gram", "docs"])

    totals = rows.select("text").mapInArrow(frequencies, "gram bigint, docs bigint").groupBy("gram").agg(F.sum("docs").alias("docs"))
    found = {r["gram"]: r["docs"] for r in totals.collect()}
    idf = np.array([np.log((1 + found.get(-1, 0)) / (1 + found.get(i, 0))) + 1 for i in range(COLUMNS)])

    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(idf, np.zeros((0, COLUMNS)), [], np.zeros(LENGTHS))
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))))
    position = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(position < shares[F.col("lang")]).select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(t.as_py()) for t in batch.column(1).cast(pa.binary())]
            made = [_vector(c, idf).astype(np.float32).tobytes() for c in counts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([length_class(c) for c in counts], pa.int32()),
                                              pa.array(made, pa.binary())], ["lang", "length", "vector"])

    by_language: dict[str, list[tuple[bytes, int]]] = {}
    for row in sample.mapInArrow(vectors, "lang string, length int, vector binary").toLocalIterator():
        by_language.setdefault(row["lang"], []).append((bytes(row["vector"]), row["length"]))
    centroids, languages, lengths, cosines = [], [], [], []
    for lang in sorted(by_language):
        texts = sorted(by_language[lang])
        own = np.array([np.frombuffer(v, np.float32) for v, _ in texts], float)
        used = np.linalg.norm(own, axis=1) > 0
        if used.any():
            centres = _clusters(own[used], clusters)
            centroids.extend(centres)
            languages.extend([lang] * len(centres))
            lengths.extend(np.array([n for _, n in texts])[used])
            cosines.extend((own[used] @ centres.T).max(1))
    least = reject_below * least_cosines(np.array(lengths), np.array(cosines), quantile) if lengths else np.zeros(LENGTHS)
    return LanguageModel(idf, np.array(centroids).reshape(-1, COLUMNS), languages, least)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every document from its text alone.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest
    centroid, 0 to 1) and ``rejected``. Texts that are null or have no letter are ``und`` with
    score 0 and rejected. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1).cast(pa.binary())]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose language is rejected; all columns are returned unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary())
            yield batch.filter(pa.array([not model.predict(t.as_py())[2] for t in texts], pa.bool_()))

    place = docs.columns.index(text_col)
    return docs.mapInArrow(run, docs.schema)
