"""Corpus jobs over a folder of tables, one function per job: ``(spark, folder) -> DataFrame``.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``) as Parquet tables. The jobs that tokenise read their vocabulary from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.llm import alignment, archive, chat, chunks, codes, exact_dedup, language, mixing, packing, quality, secrets, simhash, vectors
from pricebands.llm.storage import read_documents, stored
from pricebands.plans.workspace import run_folder


def _fold(id_col: Column, folds: int) -> Column:
    """A fold number that depends on the id alone."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def _hex64(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with an equal text stays, and how many share the text."""
    found = exact_dedup.find_copies(read_documents(spark, folder))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, storing each payload once, and list what the archive says of each page."""
    path = run_folder(spark, "web-archive")
    archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return archive.read_index(spark, path)


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document for quality with a model learnt from four fifths of the labels."""
    held_out = _fold(F.col("doc_id"), 5) == 0
    stats = stored(quality.document_statistics(read_documents(spark, folder)), "statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(stats.join(labels, "doc_id").where(~held_out))
    return quality.score_quality(stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    found = simhash.near_duplicate_groups(read_documents(spark, folder), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", _hex64(F.col("fingerprint")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 and so on."""
    mix = mixing.mix_sources(read_documents(spark, folder), weights=(5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and sum up what can be read back from them."""
    windows = chat.read_windows(chat.format_windows(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = windows.select("conv_id", "window", said.alias("said"), F.array_join("learnt", "").alias("learnt"),
                          F.size("turns").alias("turns"), F.length("text").alias("chars"))
    whole = rows.groupBy("conv_id").agg(
        F.sum("turns").cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learnt"))).alias("parts"))
    learnt = F.array_join("parts.learnt", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every embedding whose id is divisible by 50."""
    return vectors.nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that already stand in a document with a smaller id."""
    return chunks.find_repeats(read_documents(spark, folder))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    return packing.pack_documents(read_documents(spark, folder), _vocabulary("byte_bpe_50k.tiktoken"), length=1024)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model learnt from two thirds of them."""
    docs, held_out = read_documents(spark, folder), _fold(F.col("doc_id"), 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets of every document: those that patterns mark, and strings that are spelt like random ones."""
    docs = read_documents(spark, folder)
    found = secrets.find_secrets(docs, secrets.fit_models(secrets.labelled_samples(docs)))
    marked = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.spans_text(marked), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight half-bytes for every embedding, and how much is lost by it, also for each label."""
    found, books = codes.compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), parts=8, entries=16, rounds=6)
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.add_label_errors(found).select("vec_id", digits.alias("code"), "error", "label_error",
                                                F.lit(codes.codebooks_digest(books)).alias("codebooks_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model line up in every document."""
    return alignment.align_tokenizers(
        read_documents(spark, folder), _vocabulary("byte_bpe_50k.tiktoken"), _vocabulary("piece_bpe_32k.model"))
