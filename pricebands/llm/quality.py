"""Quality scores from document statistics.

A document is reduced to a few statistics of its characters, words and lines. Random Fourier
features of these approximate a Gaussian kernel, so that a linear model on them can follow
curved borders. Its ridge weights come from the normal equations, which every partition sums up
for its own rows. Isotonic regression on a separate part of the labelled rows then turns the
linear score into a share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.storage import stored

FEATURES = 256
RIDGE = 1e-2
CALIBRATION_BINS = 1000
# Bytes that are read as word separators, and the classes of ASCII characters that are counted.
SPACES = b" \t\n\r\x0b\x0c"
CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": SPACES,
           "stop": b".,;:'\"()-", "bang": b"!?", "mark": b"#$%&*+/<=>@[\\]^_`{|}~", "wide": range(128, 256)}
MEMBERS = np.array([[b in group for b in range(256)] for group in CLASSES.values()], float)


def statistics(text: bytes | None) -> np.ndarray:
    """Shares and averages that describe one UTF-8 text; all zero for an empty one."""
    text = text or b""
    words = text.split()
    if not words:
        return np.zeros(len(CLASSES) + 9)
    lines = [line for line in text.split(b"\n") if line.strip()]
    sizes = np.fromiter(map(len, words), float, len(words))
    same_as_before = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    kinds = MEMBERS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    n = len(words)
    return np.array([
        *np.sqrt(kinds), np.log1p(n), np.log(sizes.mean()), sizes.std() / sizes.mean(),
        np.log(len(set(words))) / np.log(n) if n > 1 else 1.0, np.sqrt(same_as_before), len(set(lines)) / len(lines),
        np.log(n / len(lines)), text.count(b".") / n, 1.0])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, stats)`` of every row of ``docs``, from the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [statistics(t.as_py()).astype(np.float32) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.list_(pa.float32()))], ["doc_id", "stats"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, stats array<float>")


@dataclass
class QualityModel:
    """Scaling of the statistics, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def linear(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores between 0 and 1."""
        return np.interp(self.linear(stats), self.raw, self.share)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] > pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools.pop()
            pools.append([(v * w + u * x) / (w + x), w + x, n + m])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the products of features with each other and with the label, over ``(stats, label)`` rows."""
    width = FEATURES + 2

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width - 1, width))
        for batch in batches:
            if len(batch):
                z = model.features(np.array(batch.column(0).to_pylist(), float))
                sums += z.T @ np.hstack([z, batch.column(1).to_numpy().reshape(-1, 1)])
        yield pa.RecordBatch.from_arrays([pa.array(range(width - 1), pa.int32()), pa.array(list(sums))], ["line", "sums"])

    def total(rows: pa.Table) -> pa.Table:
        return pa.table({"line": rows["line"][:1], "sums": pa.array([np.array(rows["sums"].to_pylist()).sum(0)])})

    kind = "line int, sums array<double>"
    lines = rows.select("stats", F.col("label").cast("double")).mapInArrow(partial, kind).groupBy("line").applyInArrow(total, kind)
    sums = np.array([r["sums"] for r in sorted(lines.collect())]).reshape(-1, width)
    return sums[:, :-1], sums[:, -1]


def fit_quality(labelled: DataFrame, seed: int = 5) -> QualityModel:
    """Learn from rows of ``doc_id``, ``stats`` and ``label`` (1 good, 0 bad; others are ignored).

    A fifth of the rows, chosen by a hash of the id, only calibrates the scores. Without any
    labelled row every score is 0.5.
    """
    labelled = labelled.where(F.col("label").isin(0, 1) & F.col("stats").isNotNull())
    labelled = stored(labelled.select("stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")), "labelled")
    moments = labelled.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x")).orderBy("i").collect()
    width = len(moments) or len(statistics(b"a"))
    mean = np.array([m[1] for m in moments] or [0.0] * width)
    scale = np.array([m[2] if m[2] > 1e-6 else 1.0 for m in moments] or [1.0] * width)
    random = np.random.default_rng(seed)
    model = QualityModel(mean, scale, random.normal(0, 1 / np.sqrt(width), (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not moments:
        return model
    products, target = _normal_equations(labelled.where(~F.col("calibrates")), model)
    rows = max(products[-1, -1], 1.0)
    model.weights = np.linalg.solve(products / rows + RIDGE / FEATURES * np.eye(len(products)), target / rows)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                raw = np.clip(model.linear(np.array(batch.column(0).to_pylist(), float)), -1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(np.round(raw * CALIBRATION_BINS).astype(np.int32)), batch.column(1)], ["bin", "label"])

    bins = labelled.where("calibrates").select("stats", F.col("label").cast("double")).mapInArrow(placed, "bin int, label double")
    found = bins.groupBy("bin").agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    if found:
        model.raw = np.array([r["bin"] for r in found]) / CALIBRATION_BINS
        model.share = isotonic(np.array([r["share"] for r in found]), np.array([r["n"] for r in found], float))
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for the rows of ``document_statistics``; null and empty texts have a score too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = model.score(np.array(batch.column(1).to_pylist(), float))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")
