from collections import defaultdict

import numpy as np
import pytest

from pricebands.llm.mixing import mix_sources, plan_sources, round_in_pairs, share_targets, take_mix
from tests.llm.odd_rows import documents, no_documents, rows


def test_full_sources_pass_their_excess_on(spark):
    def targets(*sources):
        rows = spark.createDataFrame([(i, *s) for i, s in enumerate(sources)], "i long, source_size long, weight double")
        return [r["target"] for r in share_targets(rows).orderBy("i").collect()]

    assert targets((10, 5.0), (1000, 2.0), (1000, 1.0)) == [30.0, 1980 * 2 / 3, 660.0]
    # What the first source leaves fills the second one.
    assert targets((10, 8.0), (60, 2.0), (930, 1.0)) == [30.0, 180.0, 790.0]
    assert targets((0, 5.0), (10, 2.0)) == [0.0, 10.0]
    assert targets((0, 5.0)) == [0.0] and targets() == []


def test_sources_are_weighed_in_code_point_order(spark):
    names = [None, "", "Z", "a", "é", "\uffee", "\U0001f600", *(f"s{i:03}" for i in range(300))]
    sized = spark.createDataFrame([(n, 7) for n in names], "source string, size long").repartition(9)
    expected = {n: i for i, n in enumerate(sorted(names[1:]) + [None])}
    plan = plan_sources(sized, (5, 2, 1)).collect()
    assert {r["source"]: r["source_no"] for r in plan} == expected
    shares = {r["source"]: r["target"] for r in plan}
    assert sum(shares.values()) == pytest.approx(7 * len(names))
    assert [shares[n] / shares["a"] for n in ("", "Z", "s000")] == pytest.approx([5, 2, 5])


def test_pairs_keep_the_expected_words():
    random = np.random.default_rng(2)
    sizes, chances = random.integers(1, 500, 400), random.random(400)
    rounded = round_in_pairs(sizes, chances, random.random(400))
    assert ((rounded > 0) & (rounded < 1)).sum() <= 1
    assert abs((sizes * rounded).sum() - (sizes * chances).sum()) < 1e-3
    taken = [round_in_pairs(np.array([3, 5, 2]), np.array([0.3, 0.6, 0.5]), random.random(3)) for _ in range(20_000)]
    assert np.allclose(np.mean(taken, axis=0), [0.3, 0.6, 0.5], atol=0.02)


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('word ', cast(1 + id * 7919 % 300 AS int)) AS text",
        "if(id % 3 = 0, 'a', if(id % 50 = 1, null, concat('s', id % 7))) AS source")
    mix = mix_sources(docs)
    first = {r["doc_id"]: r for r in mix.collect()}
    assert first == {r["doc_id"]: r for r in mix_sources(docs.repartition(5)).collect()}
    taken, targets = defaultdict(int), {}
    for r in first.values():
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = r["target"]
    assert len(targets) == 9
    assert all(abs(taken[s] - targets[s]) <= 151 for s in targets)


def test_odd_rows(spark):
    docs = documents(spark, [rows()[10], (None, "a b c", None, None, "x", 1, "y", "z")])
    mix = mix_sources(docs).collect()
    assert len(mix) == len(rows()) + 2
    assert all(r["size"] == len((rows()[r["doc_id"]][1] or "").encode().split()) for r in mix if r["doc_id"] is not None)
    taken = take_mix(documents(spark))
    assert taken.columns == docs.columns
    expected = {r["doc_id"]: r["copies"] for r in mix_sources(documents(spark)).collect() if r["copies"]}
    assert {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()} == expected
    assert mix_sources(no_documents(spark)).count() == take_mix(no_documents(spark)).count() == 0


def test_equal_rows_are_taken_as_often_as_planned(spark):
    # Made up for the test: one source, so every row is wanted once, also if it is repeated.
    docs = spark.createDataFrame([(1, "one two", "a")] * 3 + [(1, "two three", "a"), (2, "one two", "a")], "doc_id long, text string, source string")
    assert sorted(tuple(r) for r in take_mix(docs).collect()) == sorted(tuple(r) for r in docs.collect())


def test_documents_without_an_id_are_taken(spark):
    # Made up for the test: one source, so every document is wanted once.
    docs = spark.createDataFrame([(None, "one two", "a"), (None, "three four", "a"), (1, "five", "a")],
                                 "doc_id long, text string, source string")
    assert sorted(r["text"] for r in take_mix(docs).collect()) == ["five", "one two", "three four"]
