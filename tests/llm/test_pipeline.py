import os

import corpus_pipeline
from tests.llm.odd_rows import documents, no_documents


def test_stages_pass_documents_on_and_end_in_packed_pieces(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        assert after.join(docs, "doc_id", "left_anti").count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_stages_take_odd_and_empty_tables(spark):
    for make in (documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, make(spark), "").count()
