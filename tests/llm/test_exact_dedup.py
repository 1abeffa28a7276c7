import hashlib
import re
from collections import defaultdict

import pytest

from pricebands.llm.exact_dedup import drop_copies, find_copies
from tests.llm.odd_rows import documents, no_documents, rows


def normal(text):
    return re.sub("[\x20\x09-\x0D]+", " ", text or "")


def test_every_document_names_the_smallest_id_with_its_text(spark):
    groups = defaultdict(list)
    for row in rows():
        groups[normal(row[1])].append(row[0])
    found = {r["doc_id"]: r for r in find_copies(documents(spark)).collect()}
    assert len(found) == len(rows())
    for text, ids in groups.items():
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (min(ids), len(ids), i == min(ids))
            assert bytes(found[i]["digest"]) == hashlib.sha256(text.encode()).digest()


def test_more_runs_than_one_round_can_merge(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "70")
    try:
        docs = spark.range(300).selectExpr("id AS doc_id", "if(id % 3 = 0, 'hot', cast(id AS string)) AS text")
        found = find_copies(docs).where("keep_id = 0").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(found) == 100 and {r["group_size"] for r in found} == {100}


def test_kept_rows_are_unchanged_and_repeated_rows_stay_once(spark):
    again = rows()[10]
    nameless = (None, "without an id", None, None, "x", 1, "y", "z")
    docs = documents(spark, [again, nameless, nameless])
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [normal(r["text"]) for r in kept.collect()]
    assert sorted(texts) == sorted({normal(r[1]) for r in rows()} | {"without an id"})


def test_empty_table(spark):
    assert find_copies(no_documents(spark)).count() == 0
    assert drop_copies(no_documents(spark)).count() == 0


def test_uses_no_python(spark):
    plan = find_copies(documents(spark))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("text", ["a b", "a\x0bb", "a\x0c\r\n b"])
def test_only_ascii_white_space_is_folded(spark, text):
    docs = spark.createDataFrame([(1, "a b"), (2, text), (3, "a b")], "doc_id long, text string")
    assert {r["doc_id"]: r["keep_id"] for r in find_copies(docs).collect()} == {1: 1, 2: 1, 3: 3}


def test_every_result_verifies_the_digests(spark):
    for result in (find_copies, drop_copies):
        assert "one digest stands for two texts" in result(documents(spark))._jdf.queryExecution().optimizedPlan().toString()
