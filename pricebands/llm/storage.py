"""Intermediate tables of a job, written to the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebands.plans.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table and return the table.

    Later reads start from shared files, so they neither repeat the work nor depend on the
    executors that did it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")
