"""How good the bands are: the settings that fit the targets best, and how far chance moves a band."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import calendar_month_diff, exp_decay, round_half_even, sigma_band, weighted_mean
from pricebands.operators.analytics import band_midpoints
from pricebands.operators.bands import apply_overrides, merge_moments, partial_moments, score_bands
from pricebands.operators.catalogue import BAND_KEY
from pricebands.operators.joins import checked_broadcast
from pricebands.operators.stats import centred, price_deviation

KEY = "phone_model_id"
SETTINGS = ["decay_rate", "trim_width", "lower_width", "upper_width"]
# Cells of the (draws x counted listings) table that one task holds at a time.
CELLS_AT_ONCE = 4_000_000


def _each(values: Sequence[float]) -> Column:
    return F.explode(F.array(*(F.lit(float(v)) for v in values)))


def search_settings(enriched: DataFrame, overrides: DataFrame | None, anchor: Column, decay_rates: Sequence[float],
                    trim_widths: Sequence[float], lower_widths: Sequence[float], upper_widths: Sequence[float],
                    cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The error summary of all bands for every combination of settings, in one pass.

    ``enriched`` holds counted listings with their target bands. Only the decay rate and the trim
    width touch the listings; the band widths are tried on the statistics of each variant.
    """
    aged = enriched.select(*BAND_KEY, "price", "rows", calendar_month_diff(anchor, "created_at").alias("_age"),
                           _each(decay_rates).alias("decay_rate"))
    weighted = aged.withColumn("weight", exp_decay("_age", F.col("decay_rate")))
    weighted = centred(weighted, [KEY, "decay_rate"])
    stats = weighted.groupBy(KEY, "decay_rate").agg(
        weighted_mean("price", F.col("weight") * F.col("rows")).alias("_m"), price_deviation(weighted).alias("_s"))
    stats = stats.withColumn("trim_width", _each(trim_widths))
    low, high = sigma_band("_m", "_s", F.col("trim_width"), F.col("trim_width"))
    limits = checked_broadcast(stats.select(KEY, "decay_rate", "trim_width", low.alias("_lo"), high.alias("_hi")),
                               cfg.broadcast_max_rows)
    kept = weighted.join(limits, [KEY, "decay_rate"]).where(F.col("price").between(F.col("_lo"), F.col("_hi")))

    tried = ["decay_rate", "trim_width"]
    parts = merge_moments(partial_moments(centred(kept, [KEY, *tried]), [*BAND_KEY, *tried]), [KEY, *tried])
    parts = parts.withColumn("lower_width", _each(lower_widths)).withColumn("upper_width", _each(upper_widths))
    low, high = sigma_band(round_half_even("_M"), "_S", F.col("lower_width"), F.col("upper_width"))
    bands = parts.select(*BAND_KEY, *SETTINGS, "n", low.alias("lower_bound"), high.alias("upper_bound"))
    scores = score_bands(apply_overrides(bands, overrides, cfg)).where(F.col("error").isNotNull())

    means = scores.groupBy(*SETTINGS).agg(
        F.sum("n").alias("listings"), (F.sum(F.col("n") * F.col("error")) / F.sum("n")).alias("mean_error"))
    # One row per combination of settings, so both sides of these joins are known to be small.
    squares = F.sum(F.col("n") * F.pow(F.col("error") - F.col("mean_error"), 2))
    found = scores.join(F.broadcast(means), SETTINGS).groupBy(*SETTINGS, "listings", "mean_error").agg(squares.alias("_squares"))
    grid = enriched.sparkSession.range(1)
    for name, values in zip(SETTINGS, (decay_rates, trim_widths, lower_widths, upper_widths)):
        grid = grid.withColumn(name, _each(values))
    return grid.join(found, SETTINGS, "left").select(
        *SETTINGS, F.coalesce("listings", F.lit(0)).cast("long").alias("listings"), "mean_error",
        F.when(F.col("listings") >= 2, F.sqrt(F.col("_squares") / (F.col("listings") - 1))).alias("std"))


def band_confidence(weighted: DataFrame, bands: DataFrame, draws: int = 600, seed: int = 11,
                    cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Standard errors of each variant's bounds, by the bootstrap.

    Each draw takes as many listings as the variant has, with replacement, and gives them a band
    by the usual rules. ``weighted`` holds counted listings, so a draw is one multinomial sample of
    the counts and a variant is no larger than its distinct prices and months. Draws without a
    band are left out. The same seed gives the same result.
    """
    trim_low, trim_high = cfg.trim_sigmas
    band_low, band_high = cfg.band_sigmas

    def moments(taken: np.ndarray, price: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, total, mass = taken.sum(1), taken @ price, taken @ weight
        squares = np.maximum(taken @ price**2 - total**2 / n, 0)
        return (taken @ (price * weight)) / mass, np.sqrt(squares / np.where(n > 1, n - 1, np.nan))

    def bounds(taken: np.ndarray, price: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centre = price.mean()
        mean, spread = moments(taken, price - centre, weight)
        low, high = np.round(mean + centre - trim_low * spread), np.round(mean + centre + trim_high * spread)
        taken = taken * ((price >= low[:, None]) & (price <= high[:, None]))
        mean, spread = moments(taken, price - centre, weight)
        mean = np.round(mean + centre)
        return np.stack([np.round(mean - band_low * spread), np.round(mean + band_high * spread)])

    def errors(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["price", "weight"])
        price, rows, key = group["price"].to_numpy(float), group["rows"].to_numpy(), int(group[KEY].iloc[0])
        weight, listings = group["weight"].fillna(0).to_numpy(float), int(rows.sum())
        spread = [0.0, 0.0]
        if price[0] != price[-1]:
            random = np.random.default_rng((seed, key % (1 << 63)))
            at_once = max(1, CELLS_AT_ONCE // len(price))
            with np.errstate(invalid="ignore", divide="ignore"):
                drawn = np.concatenate([
                    bounds(random.multinomial(listings, rows / listings, min(at_once, draws - done)).astype(float), price, weight)
                    for done in range(0, draws, at_once)], axis=1)
            drawn = drawn[:, ~np.isnan(drawn).any(0)]
            spread = drawn.std(1).tolist() if drawn.size else [None, None]
        return pd.DataFrame([(key, listings, *spread)], columns=[KEY, "listings", "lower_se", "upper_se"])

    banded = weighted.join(band_midpoints(bands).select(KEY), KEY, "left_semi")
    return banded.select(KEY, "price", "weight", "rows").groupBy(KEY).applyInPandas(
        errors, f"{KEY} long, listings long, lower_se double, upper_se double")
