"""The corpus pipeline: from raw documents to packed training sequences.

Documents whose language is not recognised go, then exact copies, then all but one of each group
of near copies; what is left is mixed by source and packed. Every stage gets what the stage before
has kept, as a Parquet table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricebands.llm import exact_dedup, language, mixing, packing, simhash
from pricebands.llm.storage import read_documents, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    return language.keep_identified(docs, language.fit_languages(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for."""
    return mixing.take_mix(docs, weights=(5, 2, 1))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of at most 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, ranks, length=1024)


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
