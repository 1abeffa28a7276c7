"""Named streaming queries: each runs its stream over the whole input, to completion, and
returns the table the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebands.config import DEFAULT_CONFIG
from pricebands.operators.changes import merge_changes, price_drop_alerts
from pricebands.plans.keyed_table import KeyedTable
from pricebands.plans.queries import monthly_band_history
from pricebands.sources.tables import SCHEMAS, read_table, stream_path
from pricebands.streaming import changes as SC
from pricebands.streaming import listings as SL
from pricebands.plans.workspace import run_folder

CFG = DEFAULT_CONFIG


def listings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings stored once each from a stream, with rejected listings set aside."""
    work = run_folder(spark, "ingest")
    SL.ingest_listings(SL.listing_stream(spark, stream_path(data_dir, "market_posts")),
                       f"{work}/listings", f"{work}/quarantine", f"{work}/_progress", CFG)
    return SL.read_batches(spark, f"{work}/listings").select(*SCHEMAS["market_posts"].names)


def stream_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of distinct clean listings per variant."""
    work = run_folder(spark, "clean-counts")
    SL.clean_listing_counts(SL.listing_stream(spark, stream_path(data_dir, "market_posts")),
                            f"{work}/counts", f"{work}/_progress", CFG)
    return spark.read.parquet(f"{work}/counts")


def stream_monthly_variant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-variant, per-month listing count and price statistics."""
    work = run_folder(spark, "monthly-stats")
    SL.monthly_variant_stats(SL.listing_stream(spark, stream_path(data_dir, "market_posts")),
                             f"{work}/stats", f"{work}/_progress", CFG)
    return spark.read.parquet(f"{work}/stats").select(
        "phone_model_id", "month", "listings", "min_price", "mean_price", "max_price"
    )


def stream_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing table kept current from a stream of edits and withdrawals.

    Micro-batches store only the listings that they touch; the listing table takes them in one merge.
    """
    work = run_folder(spark, "changes-upsert")
    SC.changes_in_force(SC.change_stream(spark, stream_path(data_dir, "post_changes")), f"{work}/changes", f"{work}/_progress")
    table = KeyedTable(spark, f"{work}/listings", ["post_id"])
    merge_changes(table, read_table(spark, data_dir, "market_posts"), SL.read_batches(spark, f"{work}/changes"))
    return table.read()


def stream_withdrawal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per withdrawn listing, from a stream of changes."""
    work = run_folder(spark, "withdrawal-alerts")
    SC.withdrawal_alerts(SC.change_stream(spark, stream_path(data_dir, "post_changes")), f"{work}/withdrawn", f"{work}/_progress")
    return SC.alert_rows(read_table(spark, data_dir, "market_posts"), SL.read_batches(spark, f"{work}/withdrawn"))


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits cutting a listing's price by at least ten percent, from a stream of changes."""
    work = run_folder(spark, "price-drops")
    SC.collect_changes(SC.change_stream(spark, stream_path(data_dir, "post_changes")), f"{work}/changes", f"{work}/_progress")
    return price_drop_alerts(read_table(spark, data_dir, "market_posts"), SL.read_batches(spark, f"{work}/changes"))


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings priced below their variant's band of the month before, as they stream in."""
    work = run_folder(spark, "bargains")
    monthly_band_history(spark, data_dir).write.parquet(f"{work}/bands")
    SL.bargain_alerts(SL.listing_stream(spark, stream_path(data_dir, "market_posts")), spark.read.parquet(f"{work}/bands"),
                      f"{work}/alerts", f"{work}/_progress", CFG)
    return SL.read_batches(spark, f"{work}/alerts")
