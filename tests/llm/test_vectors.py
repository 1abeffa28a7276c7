import numpy as np
from pyspark.sql import functions as F

from pricebands.llm import vectors
from pricebands.llm.vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, cell string"


def exact(points, queries, k):
    ids = sorted(points)
    matrix = np.array([np.array(points[i], np.float32) for i in ids], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    found = {}
    for q in queries:
        score = matrix @ matrix[ids.index(q)]
        order = sorted((-round(s, 12), i) for s, i in zip(score, ids) if i != q)[:k]
        found[q] = [i for _, i in order]
    return found


def test_finds_nearly_all_true_neighbours(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(10, 32))
    points = {i: (centres[i % 10] + random.normal(size=32)).tolist() for i in range(6000)}
    table = spark.createDataFrame([(i, v, "x") for i, v in points.items()], SCHEMA)
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0, k=5, candidates=2000).collect()
    true = exact(points, range(0, 6000, 50), 5)
    hits = sum(r["vec_id"] in true[r["query_id"]] for r in found)
    assert len(found) == 5 * len(true) and hits >= 0.9 * len(found)


def test_ties_copies_and_unusable_vectors(spark):
    same = [1.0, 2.0, 3.0, 4.0]
    rows = [(i, same, "x") for i in range(0, 40)] + [(100, [1.0, 2.0, 3.0, 4.5], "x"), (150, [2.0, 4.0, 6.0, 8.0], "x")]
    odd = [(50, None, "x"), (200, [0.0] * 4, "x"), (201, [1.0, None, 1.0, 1.0], "x"), (202, [float("nan")] * 4, "x"),
           (203, [float("inf"), 0.0, 0.0, 0.0], "x"), (250, [1.0, 2.0], "x"), (None, same, "x"), (3, same, "x")]
    found = nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    by_query = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 100, 150)}
    assert len(found) == 15
    assert by_query == {0: [1, 2, 3, 4, 5], 100: [0, 1, 2, 3, 4], 150: [0, 1, 2, 3, 4]}


def test_recall_on_given_embeddings(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    points = {r["vec_id"]: r["embedding"] for r in table.where("embedding IS NOT NULL").collect()}
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    true = exact(points, sorted({r["query_id"] for r in found}), 5)
    assert sum(r["vec_id"] in true[r["query_id"]] for r in found) >= 0.9 * 5 * len(true)


def test_batches_of_queries_and_lengths_of_their_own(spark, monkeypatch):
    random = np.random.default_rng(6)
    points = {i: random.normal(size=4 if i % 3 else 6).tolist() for i in range(300)}
    table = spark.createDataFrame([(i, v, "x") for i, v in points.items()], SCHEMA)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 7)
    found = nearest_vectors(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect()
    for third in (True, False):
        same = {i: v for i, v in points.items() if (i % 3 == 0) == third}
        true = exact(same, [i for i in same if i % 5 == 0], 5)
        assert {q: [r["vec_id"] for r in found if r["query_id"] == q] for q in true} == true


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0, 0.0], "x"), (1, [0.5, 0.5, 0.0], "x")], SCHEMA)
    assert [(r["query_id"], r["vec_id"], r["rank"]) for r in nearest_vectors(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
