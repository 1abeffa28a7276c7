"""Streaming ingestion of listings and running statistics over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import month_start
from pricebands.operators.cleaning import first_broken_rule, is_clean
from pricebands.sources.tables import SCHEMAS

KEY = "phone_model_id"


def listing_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Listings arriving as Parquet files under ``source``, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["market_posts"])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def _run(writer, checkpoint: str, available_now: bool = True):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    q = query.start()
    q.awaitTermination()
    return q


def ingest_listings(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                    cfg: BandConfig = DEFAULT_CONFIG) -> None:
    """Store each listing once and set rejected listings aside with the first rule they break.

    Repeated deliveries are dropped by a stateful de-duplication on ``post_id`` whose state is
    part of the checkpoint. Each micro-batch is written to its own folder with overwrite, so a
    batch replayed after a stop replaces its own output instead of adding to it.
    """
    deduped = stream.dropDuplicates(["post_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        rejected = batch.withColumn("reason", first_broken_rule(cfg)).where(F.col("reason").isNotNull())
        rejected.select("post_id", KEY, "price", "reason").write.mode("overwrite").parquet(
            f"{quarantine}/batch={batch_id}"
        )
        batch.unpersist()

    _run(deduped.writeStream.foreachBatch(write_batch), checkpoint)


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Rows of all batch folders of a per-batch table, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder).drop("batch")


def clean_listing_counts(stream: DataFrame, table: str, checkpoint: str, cfg: BandConfig = DEFAULT_CONFIG) -> None:
    """Running count of distinct clean listings per variant and their newest posting time.

    The whole (small) per-variant result is rewritten after each micro-batch.
    """
    clean = stream.where(F.col(KEY).isNotNull() & is_clean(cfg)).select("post_id", KEY, "created_at")
    counts = clean.dropDuplicates(["post_id"]).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("clean_listings"), F.max("created_at").alias("latest_created_at")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def monthly_variant_stats(stream: DataFrame, table: str, checkpoint: str, cfg: BandConfig = DEFAULT_CONFIG) -> None:
    """Per variant and posting month: listings and price statistics, kept current as late
    listings arrive (each row counts in its own posting month, however late it comes)."""
    clean = stream.where(F.col(KEY).isNotNull() & is_clean(cfg) & F.col("created_at").isNotNull())
    stats = (
        clean.dropDuplicates(["post_id"])
        .groupBy(KEY, month_start("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("listings"), F.min("price").alias("min_price"),
            F.avg("price").alias("mean_price"), F.max("price").alias("max_price"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(stats.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def bargain_alerts(stream: DataFrame, history: DataFrame, table: str, checkpoint: str,
                   cfg: BandConfig = DEFAULT_CONFIG) -> None:
    """One alert per clean listing priced below its variant's band of the month before it was posted.

    ``history`` holds the month-end bands. Only bargains enter the de-duplication state, which is
    part of the checkpoint, so a listing that is delivered again, or after a restart, alerts once.
    Each micro-batch overwrites its own folder.
    """
    bands = history.where(F.col("lower_bound").isNotNull()).select(
        KEY, F.add_months("month", 1).alias("_month"), "lower_bound")
    clean = stream.where(F.col(KEY).isNotNull() & is_clean(cfg) & F.col("created_at").isNotNull()).select(
        "post_id", KEY, "created_at", "price", month_start("created_at").alias("_month"))
    cheap = clean.join(bands, [KEY, "_month"]).where(F.col("price") < F.col("lower_bound"))
    alerts = cheap.dropDuplicates(["post_id"]).select(
        "post_id", KEY, "created_at", "price", "lower_bound",
        ((1 - F.col("price") / F.col("lower_bound")) * 100).alias("discount_pct"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(alerts.writeStream.foreachBatch(write_batch), checkpoint)
