"""Vector codes against a plain k-means on exact integers."""

import math
from hashlib import sha256

import numpy as np
import pytest

from pricebands.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, whole string, code string"


def _plain(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks, one vector and one entry at a time."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v in cut:
                groups.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else e for n, e in enumerate(books[p])]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut}
    return {i: ([n for _, n in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    centres = random.normal(0, 0.2, (30, 32))
    made = [(i, np.float32(centres[i % 30] + random.normal(0, 0.05, 32)).tolist(), [None, 1, 2][i % 3], "x", "y") for i in range(400)]
    odd = [None, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [0.0] * 32, [0.0] * 32, [-0.0001] * 32, made[0][1]]
    return [(1000 - i, *r[1:]) for i, r in enumerate(made)] + [(2000 + i, v, None, "x", "y") for i, v in enumerate(odd)]


def test_codes_equal_plain_search(spark, rows):
    found, books = codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected, expected_books = _plain(rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()} == expected
    assert books.tolist() == expected_books
    text = ",".join(str(x) for book in expected_books for entry in book for x in entry)
    assert codes.codebooks_digest(books) == sha256(text.encode()).hexdigest()


def test_errors_are_summed_by_label(spark, rows):
    found = codes.add_label_errors(codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), rounds=1)[0]).collect()
    for label in (None, 1, 2):
        same = [r for r in found if r["label"] == label]
        assert {r["label_error"] for r in same} == {sum(r["error"] for r in same)}
    assert len(found) == 404


def test_grid_skips_entries_but_never_the_nearest():
    random = np.random.default_rng(1)
    entries, parts = random.integers(-4000, 4000, (16, 4)), random.integers(-5000, 5000, (3000, 4))
    memo = codes.GridMemo(entries)
    for _ in range(2):
        best, distance = memo.nearest(parts)
        every = ((parts[:, None] - entries) ** 2).sum(2)
        assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert memo.compared < 0.5 * 2 * every.size


def test_few_short_long_and_no_vectors(spark):
    rows = [(1, [0.5] * 3, 1, "", ""), (1, [0.5] * 3, 1, "", ""), (None, [1e30] * 20, 1, "", ""), (3, [], 1, "", "")]
    found, books = codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (8, 4, 3)
    assert [(len(r["code"]), r["error"]) for r in found.collect()] == [(8, 0)] * 4
    nothing, books = codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.add_label_errors(nothing).count() == 0 and books.size == 0
