"""Per-variant bands refreshed as batches of new listings arrive.

A delivery is first counted by batch, variant, price and month. The counts are the input of a
stream whose state is, for every variant, its counted listings batch by batch. A variant is
recomputed only when a batch holds listings of it, from that state alone: no older listing is
read again. A batch that is delivered again takes the place of its earlier delivery, and a
micro-batch that failed starts from the state before it, so nothing counts twice.

The band of a variant does not depend on where the weights are anchored (a common shift of the
newest date scales all weights alike), so each variant is weighted from its own newest listing
and untouched variants never need recomputing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.operators.analytics import clean_rows
from pricebands.operators.history import month_index

KEY = "phone_model_id"
COUNTS = f"batch string, delivered timestamp, {KEY} long, price double, month int, rows long"
BANDS = f"{KEY} long, batch string, lower_bound double, upper_bound double, preprocess_posts_count long"
# The counted listings of one variant: its batches one after another, and how long each is.
STATE = "batches array<string>, sizes array<int>, price array<double>, month array<int>, rows array<long>"


def counted_band(price: np.ndarray, month: np.ndarray, rows: np.ndarray,
                 cfg: BandConfig = DEFAULT_CONFIG) -> tuple[float | None, float | None, int]:
    """Trimmed, recency-weighted band of one variant's counted listings, and its survivors.

    Bounds are None with one survivor. Without any there is no band and the count is 0.
    """
    def deviation(price, rows):
        centre = (price * rows).sum() / rows.sum()
        return np.sqrt((rows * (price - centre) ** 2).sum() / (rows.sum() - 1))

    if rows.sum() < 2:
        return None, None, 0
    weight = rows * np.exp(-cfg.decay_rate * (month.max() - month))
    (trim_low, trim_high), (band_low, band_high) = cfg.trim_sigmas, cfg.band_sigmas
    mean, sigma = (price * weight).sum() / weight.sum(), deviation(price, rows)
    keep = (price >= np.round(mean - trim_low * sigma)) & (price <= np.round(mean + trim_high * sigma))
    price, weight, rows = price[keep], weight[keep], rows[keep]
    if rows.sum() < 2:
        return None, None, int(rows.sum())
    mean, sigma = np.round((price * weight).sum() / weight.sum()), deviation(price, rows)
    return float(np.round(mean - band_low * sigma)), float(np.round(mean + band_high * sigma)), int(rows.sum())


def _refresh(cfg: BandConfig):
    """The stateful step: one variant's new counts in, its band after each of their batches out."""
    def refresh(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept: dict[str, np.ndarray] = {}
        if state.exists:
            batches, sizes, *columns = state.get
            parts = np.split(np.array(columns, dtype=float), np.cumsum(sizes)[:-1], axis=1)
            kept = dict(zip(batches, parts))
        new = pd.concat(list(deliveries))
        bands = []
        for batch, rows in new.groupby("batch", sort=True):
            rows = rows[rows["delivered"] == rows["delivered"].max()]
            kept[batch] = rows[["price", "month", "rows"]].to_numpy(float).T
            bands.append((key[0], batch, *counted_band(*np.concatenate(list(kept.values()), axis=1), cfg)))
        price, month, rows = np.concatenate(list(kept.values()), axis=1)
        state.update((list(kept), [part.shape[1] for part in kept.values()], price.tolist(),
                      month.astype(int).tolist(), rows.astype(int).tolist()))
        yield pd.DataFrame(bands, columns=[KEY, "batch", "lower_bound", "upper_bound", "preprocess_posts_count"])

    return refresh


class IncrementalBands:
    """A band table under ``folder``, kept up to date by batches of listings."""

    def __init__(self, spark: SparkSession, folder: str, cfg: BandConfig = DEFAULT_CONFIG, files_at_once: int = 64):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.cfg = cfg
        self.files_at_once = files_at_once

    def _deliver(self, listings: DataFrame, batch: Column) -> None:
        clean = clean_rows(listings, self.cfg).select(
            batch.alias("batch"), KEY, "price", month_index("created_at").cast("int").alias("month"))
        counts = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("rows"))
        # Ranges keep each batch in one file, so a micro-batch never sees a part of one.
        (counts.withColumn("delivered", F.current_timestamp()).repartitionByRange("batch")
         .write.mode("append").parquet(f"{self.folder}/counts"))
        stream = (self.spark.readStream.schema(COUNTS).option("maxFilesPerTrigger", self.files_at_once)
                  .parquet(f"{self.folder}/counts"))
        bands = stream.groupBy(KEY).applyInPandasWithState(
            _refresh(self.cfg), BANDS, STATE, "update", GroupStateTimeout.NoTimeout)

        def write(rows: DataFrame, number: int) -> None:
            rows.write.mode("overwrite").parquet(f"{self.folder}/bands/number={number}")

        query = bands.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
        query.option("checkpointLocation", f"{self.folder}/_progress").start().awaitTermination()

    def apply(self, listings: DataFrame, batch: str) -> None:
        """Refresh the bands of the variants that ``listings`` touch.

        Delivering the same ``batch`` again replaces the listings it held of these variants.
        Listings without a date are left out.
        """
        self._deliver(listings.where(F.col("created_at").isNotNull()), F.lit(batch))

    def apply_days(self, listings: DataFrame) -> None:
        """Apply the listings of each date as one batch, in date order; those without a date are left out."""
        self._deliver(listings.where(F.col("created_at").isNotNull()), F.date_format("created_at", "yyyy-MM-dd"))

    def history(self) -> DataFrame:
        """The band of every touched variant after each batch; no survivors means it lost its band."""
        return self.spark.read.schema(f"{BANDS}, number long").parquet(f"{self.folder}/bands")

    def read(self) -> DataFrame:
        """The current band of each variant."""
        bands = F.struct("lower_bound", "upper_bound", "preprocess_posts_count")
        latest = self.history().groupBy(KEY).agg(F.max_by(bands, F.struct("number", "batch")).alias("b"))
        return latest.select(KEY, "b.*").where(F.col("preprocess_posts_count") > 0)
