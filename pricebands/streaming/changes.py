"""Streaming application of listing edits and withdrawals, and alerts derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.operators.changes import latest_changes
from pricebands.sources.tables import SCHEMAS

KEY = "phone_model_id"


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 200) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["post_changes"])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def _run(stream: DataFrame, write_batch, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()


def changes_in_force(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Store, for each micro-batch, the change in force of every listing that the batch names.

    A batch writes only its own rows, into its own folder, and replaces them when it is replayed.
    The change in force of a listing is the newest one of all batches, whatever order they arrived
    in. Withdrawals are stored like edits, so an older edit that arrives late can't undo one.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = latest_changes(batch).withColumnsRenamed({"last_changed_at": "changed_at", "last_change_id": "change_id"})
        newest.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(stream, write_batch, checkpoint)


def withdrawal_alerts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Store the earliest withdrawal of each listing within each micro-batch.

    A batch writes only its own rows, into its own folder, and replaces them when it is replayed.
    ``alert_rows`` reduces the batches to one alert per listing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        withdrawn = batch.where("is_deleted").groupBy("post_id").agg(F.min("changed_at").alias("deleted_at"))
        withdrawn.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(stream, write_batch, checkpoint)


def alert_rows(listings: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """One alert per withdrawn listing, dated by its earliest withdrawal in any batch.

    Copies of a listing are dropped after the join, when only the withdrawn ones are left.
    """
    alerts = withdrawn.groupBy("post_id").agg(F.min("deleted_at").alias("deleted_at"))
    found = listings.select("post_id", KEY, "created_at").join(alerts, "post_id", "inner")
    return found.dropDuplicates(["post_id"]).select("post_id", KEY, "created_at", "deleted_at")


def collect_changes(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Store the changes of each micro-batch in a folder of its own, for order-free recomputation.

    A replayed batch replaces its rows. A change that is delivered in two batches is stored twice;
    readers count it once, by its change id.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.drop("description").dropDuplicates(["change_id"]).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(stream, write_batch, checkpoint)
