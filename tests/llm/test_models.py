import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebands.llm.language import UNDETERMINED, fit_languages, identify_languages, keep_identified
from pricebands.llm.quality import document_statistics, fit_quality, isotonic, score_quality
from pricebands.llm.queries import document_languages, quality_scores
from tests.llm.odd_rows import documents, no_documents


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def test_held_out_languages(spark, large):
    truth = spark.read.parquet(f"{large}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, large).where("held_out").join(truth, "doc_id")
    right, accepted = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int"))).first()
    assert right > 0.98 and accepted > 0.999


def test_texts_unlike_any_language_are_rejected(spark, large):
    model = fit_languages(spark.read.parquet(f"{large}/documents.parquet"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "съешь ещё этих мягких французских булок " * 9),
                                  (5, "The thing and the other that is on the hand")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == [UNDETERMINED] * 3
    assert [found[i]["rejected"] for i in range(1, 6)] == [True, True, True, True, False]
    assert [r["doc_id"] for r in keep_identified(docs, model).collect()] == [5]


@pytest.mark.parametrize("unknown", ["de", "es", "fr"])
def test_language_of_the_same_script_that_was_not_learnt_is_rejected(spark, large, unknown):
    docs = spark.read.parquet(f"{large}/documents.parquet").where("length(text) >= 100")
    held_out = F.col("doc_id") % 3 == 1
    model = fit_languages(docs.where(~held_out & (F.col("lang") != unknown)))
    found = identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    rejected = {r["new"]: r["part"] for r in found.groupBy((F.col("lang") == unknown).alias("new")).agg(
        F.avg(F.col("rejected").cast("int")).alias("part")).collect()}
    assert rejected[True] > 0.95 and rejected[False] < 0.002


def test_languages_of_odd_rows(spark):
    docs = documents(spark)
    assert identify_languages(docs, fit_languages(docs)).count() == docs.count()
    assert keep_identified(docs, fit_languages(docs)).columns == docs.columns
    nothing = fit_languages(no_documents(spark))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {UNDETERMINED}


def test_held_out_quality(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet")
    rows = quality_scores(spark, large).where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    score, predicted, truth = np.array(rows, float).T
    good, bad = score[truth == 1], score[truth == 0]
    above = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    print("quality auc", above, "kept good", predicted[truth == 1].mean(), "kept bad", predicted[truth == 0].mean())
    assert above > 0.95 and predicted[truth == 1].mean() > 0.98 and predicted[truth == 0].mean() < 0.3


def test_isotonic_pools_neighbours_out_of_order():
    assert isotonic(np.array([0.0, 1.0, 0.0, 1.0]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == [0.0, 0.25, 0.25, 1.0]


def test_quality_of_odd_rows(spark):
    stats = document_statistics(documents(spark))
    for labels in (F.lit(1), F.col("doc_id") % 2, F.lit(None).cast("int")):
        model = fit_quality(stats.withColumn("label", labels))
        scores = [r["score"] for r in score_quality(stats, model).collect()]
        assert len(scores) == documents(spark).count() and all(0 <= s <= 1 for s in scores)
    assert document_statistics(no_documents(spark)).count() == 0
