"""Approximate statistics that stay cheap on a hot variant and a long tail alike.

All of them are mergeable aggregates (quantile sketches, HyperLogLog) or exact counts
combined on the map side, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.functions.expressions import month_start
from pricebands.functions.text import strip_whitespace

KEY = "phone_model_id"
# Sketch accuracy: a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_quantiles(clean: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile prices per variant from a quantile sketch; exact counts."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("listings"), q.alias("_q"))
    return out.select(KEY, "listings", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def approx_distinct_descriptions(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct description texts per variant (HyperLogLog++), exact row counts."""
    text = strip_whitespace(F.col("description"))
    rows = clean.where(F.col("description").isNotNull())
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct(text, rsd).alias("distinct_estimate"),
    )


def heavy_hitters(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Variants holding at least ``share`` of all rows, with their share.

    One pass: per-variant counts are combined on the map side into a table with one row per
    variant, whose total is the input's row count.
    """
    counts = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.select(F.sum("_c")).scalar()
    out = counts.withColumn("share_estimate", F.col("_c") / total)
    return out.where(F.col("share_estimate") >= share).select(KEY, "share_estimate")


def approx_brand_monthly_median(branded: DataFrame) -> DataFrame:
    rows = branded.where(F.col("created_at").isNotNull())
    return rows.groupBy("brand", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).alias("median_price"),
    )


def stratified_sample(clean: DataFrame, per_group: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``per_group`` distinct listings per variant, uniformly at random without replacement.

    Each listing gets a pseudo-random key from a hash of (seed, post_id); a variant's sample is
    its ``per_group`` smallest keys. Spark keeps only that many rows of a variant in each task
    before it shuffles them, so a hot variant is never sorted as a whole.
    """
    rows = clean.select("post_id", KEY, "price").dropDuplicates(["post_id"])
    draw = Window.partitionBy(KEY).orderBy(F.xxhash64(F.lit(seed), F.col("post_id")), "post_id")
    picked = rows.withColumn("_r", F.row_number().over(draw)).where(F.col("_r") <= per_group)
    size = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    return picked.select("post_id", KEY, "price", size.alias("sample_size"))
