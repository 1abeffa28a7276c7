"""Bands for variants with few listings, drawn towards their family and the market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import round_half_even
from pricebands.operators.bands import partial_moments, trim_bounds
from pricebands.operators.joins import checked_broadcast
from pricebands.operators.stats import centred
from pricebands.plans.materialize import checkpoint_small

KEY = "phone_model_id"


def pooled_bands(weighted: DataFrame, phone_models: DataFrame, prior_listings: float = 4,
                 cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """A band for every catalogue variant with at least one dated listing, by partial pooling.

    Works on the logarithms of prices. How far a variant's level is drawn towards its family's
    depends on the variance within variants against that between variants of one family, and on how
    many listings it has. Its spread counts as if ``prior_listings`` more listings had the market's.

    Takes counted, weighted listings. Variants are trimmed as for their own band; a variant's only
    listing stays. Equal prices everywhere give bands of no width.
    """
    # Limits are missing for a single listing, and where no listing has a date.
    limits = checked_broadcast(trim_bounds(weighted, [KEY], cfg), cfg.broadcast_max_rows)
    inside = F.coalesce(F.col("price").between(F.col("_lo"), F.col("_hi")), F.lit(True))
    kept = weighted.join(limits, KEY).where(inside & F.col("created_at").isNotNull())
    moments = partial_moments(centred(kept.withColumn("price", F.log("price")), [KEY]), [KEY])
    families = phone_models.select(F.col("id").alias(KEY), "phone_id")
    variants = checkpoint_small(moments.join(families, KEY).select(
        KEY, "phone_id", "n", (F.col("_pw") / F.col("_w")).alias("level"), F.col("_m2").alias("squares")))

    n, level = F.col("n"), F.col("level")
    family = variants.groupBy("phone_id").agg(
        (F.sum(n * level) / F.sum(n)).alias("family_level"), (F.sum(n * n) / F.sum(n)).alias("_share"))
    variants = variants.join(family, "phone_id")
    away = level - F.col("family_level")
    total = variants.agg(
        F.sum(n).alias("listings"), F.count(F.lit(1)).alias("variants"), F.count_distinct("phone_id").alias("families"),
        F.sum("squares").alias("within"), F.sum(n * away * away).alias("between")).first()
    shares = family.agg(F.sum("_share")).first()[0]
    if not total["variants"]:
        within = between = 0.0
    else:
        free = total["listings"] - total["variants"]
        within = total["within"] / free if free else 0.0
        spare = total["listings"] - shares
        between = max((total["between"] - (total["variants"] - total["families"]) * within) / spare, 0.0) if spare else 0.0
    own = F.coalesce(F.try_divide(F.lit(between), F.lit(between) + F.lit(within) / n), F.lit(0.0))
    centre = F.col("family_level") + away * own
    spread = F.sqrt((F.col("squares") + prior_listings * within) / (n + prior_listings - 1))
    low, high = cfg.band_sigmas
    return variants.select(
        KEY, n.cast("long").alias("listings"), round_half_even(F.exp(centre - low * spread)).alias("lower_bound"),
        round_half_even(F.exp(centre + high * spread)).alias("upper_bound"))
