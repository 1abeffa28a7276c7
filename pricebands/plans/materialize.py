"""Cutting lineage: small results are checkpointed to the session's reliable checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The checkpoint folder the session names in ``spark.checkpoint.dir``.

    ``fallback`` is set only when the session names none (for example in a local test).
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if target:
        spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def checkpoint_small(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the checkpoint folder, cutting its lineage.

    For small results read several times (for example a scored table feeding both a summary
    and a report): later reads neither recompute the plan nor depend on executors that may
    have been lost since.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    # Without a reliable folder, fall back to a cache that Spark rebuilds from lineage.
    df = df.persist()
    df.count()
    return df
