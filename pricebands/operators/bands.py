"""Outlier trim, band estimation, manual overrides and scoring.

Every per-group statistic is an aggregate joined back by broadcast, never a window partitioned
by the group key: one variant may hold a large share of all listings, and a window would send
all of them to one task. Partial aggregation spreads that variant over every task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import (
    abs_percent_error,
    band_error,
    round_half_even,
    sigma_band,
    weighted_mean,
)
from pricebands.operators.catalogue import BAND_KEY
from pricebands.operators.joins import attach_group_stats, checked_broadcast
from pricebands.operators.stats import centred, price_deviation, row_count

KEY = "phone_model_id"


def trim_bounds(df: DataFrame, keys: Sequence[str], cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per group: the rounded trim limits around the weighted mean (``_lo``, ``_hi``).

    The mean is weighted over rows with a weight; the deviation is the plain sample deviation
    of all rows. A group of one row, or with no weighted row, gets NULL limits.
    """
    k_lo, k_hi = cfg.trim_sigmas
    df = centred(df, keys)
    stats = df.groupBy(*keys).agg(
        weighted_mean("price", F.col("weight") * row_count(df)).alias("_m"), price_deviation(df).alias("_s")
    )
    lo, hi = sigma_band("_m", "_s", k_lo, k_hi)
    return stats.select(*keys, lo.alias("_lo"), hi.alias("_hi"))


def apply_trim(df: DataFrame, keys: Sequence[str], cfg: BandConfig = DEFAULT_CONFIG,
               known_groups: int | None = None) -> DataFrame:
    """Rows whose price lies within their group's trim limits, both ends included."""
    limits = checked_broadcast(trim_bounds(df, keys, cfg), cfg.broadcast_max_rows, known_groups)
    return (
        df.join(limits, list(keys), "inner")
        .where(F.col("price").between(F.col("_lo"), F.col("_hi")))
        .drop("_lo", "_hi")
    )


def trim_outliers(weighted: DataFrame, cfg: BandConfig = DEFAULT_CONFIG, known_groups: int | None = None) -> DataFrame:
    """Drop listings outside their variant's trim limits; add ``preprocess_posts_count``."""
    kept = apply_trim(weighted, [KEY], cfg, known_groups)
    return attach_group_stats(
        kept, [KEY], [F.count(F.lit(1)).alias("preprocess_posts_count")], cfg.broadcast_max_rows, known_groups
    ).select(*weighted.columns, "preprocess_posts_count")


def final_band(m: Column, s: Column, cfg: BandConfig = DEFAULT_CONFIG) -> tuple[Column, Column]:
    """The band around a rounded weighted mean: ``round(m - 0.8 s)`` and ``round(m + 1.2 s)``."""
    k_lo, k_hi = cfg.band_sigmas
    return sigma_band(round_half_even(m), s, k_lo, k_hi)


def partial_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mergeable per-group price moments: rows, weighted sums, mean and squared deviations.

    Counted listings must have been ``centred``, by these keys or by fewer.
    """
    rows, price = row_count(df), F.col("price")
    weight, priced = F.col("weight") * rows, F.sum(F.when(price.isNotNull(), rows))
    return df.groupBy(*keys).agg(
        F.sum(rows).alias("n"),
        F.sum(price * weight).alias("_pw"),
        F.sum(F.when(price.isNotNull(), weight)).alias("_w"),
        priced.alias("_np"),
        (F.sum(price * rows) / priced).alias("_mean"),
        F.coalesce(F.pow(price_deviation(df), 2) * (priced - 1), F.lit(0.0)).alias("_m2"),
    )


def merge_moments(parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Combine partial moments into group totals on every part row (a small table).

    Uses the pairwise formula for squared deviations, the same merge Spark applies to its
    partial aggregation buffers: M2 = sum(M2_i) + sum(n_i * (mean_i - mean)^2).
    """
    w = Window.partitionBy(*group)
    np_tot = F.sum("_np").over(w)
    out = parts.withColumns({
        "_N": F.sum("n").over(w),
        "_NP": np_tot,
        "_PW": F.sum("_pw").over(w),
        "_W": F.sum("_w").over(w),
        "_MEAN": F.try_divide(F.sum(F.col("_np") * F.col("_mean")).over(w), np_tot),
    })
    out = out.withColumn(
        "_M2", F.sum(F.col("_m2") + F.col("_np") * F.pow(F.col("_mean") - F.col("_MEAN"), 2)).over(w)
    )
    return out.withColumns({
        "_S": F.when(F.col("_NP") > 1, F.sqrt(F.col("_M2") / (F.col("_NP") - 1))),
        "_M": F.try_divide(F.col("_PW"), F.col("_W")),
    })


def apply_overrides(bands: DataFrame, overrides: DataFrame | None, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Multiply the bounds of listed variants by their factors (NULL factor means 1), then round."""
    if overrides is None:
        lf = uf = F.lit(1.0)
        out = bands
    else:
        rules = overrides.select(KEY, F.col("lower_factor").alias("_lf"), F.col("upper_factor").alias("_uf"))
        out = bands.join(rules, KEY, "left")
        lf, uf = F.coalesce(F.col("_lf"), F.lit(1.0)), F.coalesce(F.col("_uf"), F.lit(1.0))
    out = out.withColumns({
        "lower_bound": round_half_even(F.col("lower_bound") * lf),
        "upper_bound": round_half_even(F.col("upper_bound") * uf),
    })
    return out.drop("_lf", "_uf")


def estimate_bands(trimmed: DataFrame, overrides: DataFrame | None, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per variant and distinct target band among trim survivors, with its band.

    The survivors are aggregated once at (variant, target band) grain; the variant's weighted
    mean and deviation are merged from those few rows. ``n`` is the survivor rows behind each
    output row and ``preprocess_posts_count`` the variant's survivors.
    """
    parts = partial_moments(
        centred(trimmed, [KEY]), BAND_KEY + ["beginning_posts_count", "cleaned_posts_count"]
    )
    merged = merge_moments(parts, [KEY])
    lo, hi = final_band(F.col("_M"), F.col("_S"), cfg)
    bands = merged.select(
        *BAND_KEY,
        lo.alias("lower_bound"),
        hi.alias("upper_bound"),
        "n",
        "beginning_posts_count",
        "cleaned_posts_count",
        F.col("_N").alias("preprocess_posts_count"),
    )
    return apply_overrides(bands, overrides, cfg).select(
        *BAND_KEY, "lower_bound", "upper_bound", "n",
        "beginning_posts_count", "cleaned_posts_count", "preprocess_posts_count",
    )


def score_bands(bands: DataFrame) -> DataFrame:
    """Percentage errors of each band against its target; the divisor is the estimate."""
    return bands.withColumns({
        "lower_error": abs_percent_error("reference_lower_bound", "lower_bound"),
        "upper_error": abs_percent_error("reference_upper_bound", "upper_bound"),
    }).withColumn("error", band_error("lower_error", "upper_error"))


def error_summary(scores: DataFrame) -> DataFrame:
    """Listing-weighted mean and sample deviation of the band error over scored rows.

    Each scored row stands for its ``n`` listings; rows with a NULL error are left out. The
    mean is found first (a scalar subquery) so the deviation sums exact squared distances.
    """
    rows = scores.where(F.col("error").isNotNull())
    mean = rows.select(F.try_divide(F.sum(F.col("n") * F.col("error")), F.sum("n"))).scalar()
    listings = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return rows.agg(
        listings.alias("listings"),
        F.try_divide(F.sum(F.col("n") * F.col("error")), F.sum("n")).alias("mean_error"),
        F.when(
            listings >= 2,
            F.sqrt(F.sum(F.col("n") * F.pow(F.col("error") - mean, 2)) / (listings - 1)),
        ).alias("std"),
    )


REPORT_COLUMNS = [
    "nickname", "phone_id", "phone_model_id", "ram", "internal_memory", "lower_bound",
    "upper_bound", "lower_error", "upper_error", "error", "mean_error", "std",
    "cleaned_posts_count", "beginning_posts_count", "preprocess_posts_count",
]


def band_report(scores: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """The fifteen-column report: scored bands with the run's error summary on every row.

    The summary is one row; it is computed once and attached as constants.
    """
    summary = error_summary(scores) if summary is None else summary
    row = summary.first()
    out = scores.withColumns({
        "mean_error": F.lit(row["mean_error"]).cast("double"),
        "std": F.lit(row["std"]).cast("double"),
    })
    return out.select(*REPORT_COLUMNS).distinct()


def recency_band(weighted: DataFrame, keys: Sequence[str], cfg: BandConfig = DEFAULT_CONFIG,
                 known_groups: int | None = None, extra_aggs: Sequence = ()) -> DataFrame:
    """Trimmed, recency-weighted band per group, without targets or overrides.

    One row per group with at least one survivor: ``lower_bound``, ``upper_bound`` (NULL with
    one survivor) and ``survivors``.
    """
    kept = centred(apply_trim(weighted, keys, cfg, known_groups), keys)
    stats = kept.groupBy(*keys).agg(
        weighted_mean("price", F.col("weight") * row_count(kept)).alias("_m"),
        price_deviation(kept).alias("_s"),
        F.sum(row_count(kept)).alias("survivors"),
        *extra_aggs,
    )
    lo, hi = final_band(F.col("_m"), F.col("_s"), cfg)
    extra = [c for c in stats.columns if c not in (*keys, "_m", "_s", "survivors")]
    return stats.select(*keys, lo.alias("lower_bound"), hi.alias("upper_bound"), "survivors", *extra)


def converged_trim(weighted: DataFrame, cfg: BandConfig = DEFAULT_CONFIG, max_rounds: int = 50,
                   key: str = KEY) -> DataFrame:
    """Repeat the trim per group until a round drops nothing, the deviation is undefined, or
    ``max_rounds`` ran; then the band of the survivors.

    Takes counted listings (``stats.count_listings``), so a group is no larger than its distinct
    prices and months, and all its rounds run in one task. ``rounds`` counts the rounds in which
    the group dropped at least one listing.
    """
    trim_low, trim_high = cfg.trim_sigmas
    band_low, band_high = cfg.band_sigmas

    def rounds(group: pd.DataFrame) -> pd.DataFrame:
        price, weight, rows = (group[c].to_numpy(float) for c in ("price", "weight", "rows"))
        dropped = 0
        while True:
            n, weighed = rows.sum(), ~np.isnan(weight)
            mass = (weight * rows)[weighed]
            mean = (price[weighed] * mass).sum() / mass.sum() if mass.sum() else np.nan
            centre = (price * rows).sum() / max(n, 1)
            spread = np.sqrt((rows * (price - centre) ** 2).sum() / (n - 1)) if n > 1 else np.nan
            if dropped == max_rounds or np.isnan(spread):
                break
            keep = (price >= np.round(mean - trim_low * spread)) & (price <= np.round(mean + trim_high * spread))
            if keep.all():
                break
            price, weight, rows = price[keep], weight[keep], rows[keep]
            dropped += 1
        if not len(price):
            return pd.DataFrame(columns=columns)
        bounds = np.round(np.round(mean) - band_low * spread), np.round(np.round(mean) + band_high * spread)
        bounds = [None if np.isnan(b) else b for b in bounds]
        return pd.DataFrame([(group[key].iloc[0], *bounds, int(rows.sum()), dropped)], columns=columns)

    columns = [key, "lower_bound", "upper_bound", "survivors", "rounds"]
    return weighted.select(key, "price", "weight", "rows").groupBy(key).applyInPandas(
        rounds, f"{key} long, lower_bound double, upper_bound double, survivors long, rounds int")


def override_effect(before: DataFrame, after: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per overridden variant with a band: the bounds before and after its factors."""
    b = before.select(KEY, F.col("lower_bound").alias("lower_before"), F.col("upper_bound").alias("upper_before")).distinct()
    a = after.select(KEY, F.col("lower_bound").alias("lower_after"), F.col("upper_bound").alias("upper_after")).distinct()
    rules = overrides.select(KEY, "lower_factor", "upper_factor")
    out = rules.join(b, KEY, "inner").join(a, KEY, "inner")
    return out.select(
        KEY, "lower_factor", "upper_factor", "lower_before", "upper_before", "lower_after", "upper_after",
        (F.col("lower_after") > F.col("upper_after")).alias("inverted"),
    )


def quality_funnel(posts: DataFrame, targets: DataFrame, limits: DataFrame,
                   cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per variant: listings loaded, clean, matched to a target, and kept by the trim.

    One pass over the listings: each is flagged clean, matched (its variant and family have a
    target) and within its variant's trim limits, and the flags are counted per variant.
    """
    from pricebands.operators.cleaning import is_clean

    pairs = targets.select(KEY, "phone_id").distinct().withColumn("_matched", F.lit(True))
    rows = (
        posts.where(F.col(KEY).isNotNull())
        .select(KEY, "phone_id", "price", is_clean(cfg).alias("_clean"))
        .join(checked_broadcast(pairs, cfg.broadcast_max_rows), [KEY, "phone_id"], "left")
        .join(checked_broadcast(limits, cfg.broadcast_max_rows), KEY, "left")
    )
    matched = F.col("_clean") & F.col("_matched").isNotNull()
    kept = matched & F.coalesce(F.col("price").between(F.col("_lo"), F.col("_hi")), F.lit(False))
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col("_clean")).alias("cleaned"),
        F.count_if(matched).alias("matched"),
        F.count_if(kept).alias("trimmed"),
    )


def report_checks(report: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every (report row, broken rule) of a band report, for a check before release.

    Rules: counts_order (beginning >= cleaned >= preprocess >= 1 must hold), bounds_missing,
    band_inverted, error_mismatch (error is not the mean of the two errors, relatively) and
    summary_differs (the run's mean_error and std are not the same on every row).
    """
    b, c, p = F.col("beginning_posts_count"), F.col("cleaned_posts_count"), F.col("preprocess_posts_count")
    lo, hi = F.col("lower_bound"), F.col("upper_bound")
    mean = (F.col("lower_error") + F.col("upper_error")) / 2
    summaries = report.select(F.count_distinct(F.struct(F.col("mean_error"), F.col("std")))).scalar()
    rules = [
        ("counts_order", ~F.coalesce((b >= c) & (c >= p) & (p >= 1), F.lit(False))),
        ("bounds_missing", lo.isNull() | hi.isNull()),
        ("band_inverted", F.coalesce(lo > hi, F.lit(False))),
        ("error_mismatch", F.coalesce(
            F.abs(F.col("error") - mean) > F.lit(tolerance) * F.greatest(F.abs(mean), F.lit(1e-300)),
            F.col("error").isNull() != mean.isNull())),
        ("summary_differs", F.col("_summaries") > 1),
    ]
    broken = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]), lambda x: x.isNotNull())
    return report.withColumn("_summaries", summaries).select(
        KEY, "lower_bound", "upper_bound", F.explode(broken).alias("rule"))
