"""Analyses of clean listings and estimated bands: quantiles, monthly figures, trends,
distributions, positions against bands, and rollups.

Exact quantiles are computed from per-(group, price) counts: listings are first aggregated
to distinct prices, so an ordered window only ever sees one row per distinct price of a group
instead of every listing of a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import month_start
from pricebands.operators.cleaning import is_clean
from pricebands.operators.joins import checked_broadcast
from pricebands.operators.stats import row_count

KEY = "phone_model_id"


def clean_rows(posts: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listings with a variant that pass every quality rule; repeated rows stay."""
    return posts.where(F.col(KEY).isNotNull() & is_clean(cfg))


def nearest_rank_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank quantiles per group of listings, counted or not, with their number ``n``.

    ``quantiles`` maps an output name to a fraction ``(num, den)``; the quantile is the
    smallest value with at least ``num / den * n`` rows at or below it, compared in exact
    integer arithmetic.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(row_count(df)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumns({"_cum": F.sum("_c").over(upto), "_n": F.sum("_c").over(Window.partitionBy(*keys))})
    aggs = [
        F.min(F.when(F.col("_cum") * den >= F.col("_n") * num, F.col(value))).alias(name)
        for name, (num, den) in quantiles.items()
    ]
    return cum.groupBy(*keys).agg(F.max("_n").alias("n"), *aggs)


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """The median of ``value`` per group, the mean of the two middle values if their number is even.

    An approximate median tells between which two values the middle lies. Only the few rows between
    them are put in order; those below are counted. ``df`` is read twice. Nulls are left out.
    """
    df = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    around = F.percentile_approx("_v", [0.5 - 2 / accuracy, 0.5 + 2 / accuracy], accuracy)
    limits = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), around.alias("_a")).select(
        *keys, "_n", F.col("_a")[0].alias("_lo"), F.col("_a")[1].alias("_hi"))
    # All values below the middle count as one, which comes first in order.
    limits = checked_broadcast(limits, DEFAULT_CONFIG.broadcast_max_rows)
    near = df.join(limits, list(keys)).where(F.col("_v") <= F.col("_hi"))
    counts = near.groupBy(*keys, "_n", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_upto", F.sum("_c").over(upto))
    lower, upper = (F.min(F.when(F.col("_upto") >= rank, F.col("_v"))) for rank in (F.ceil(F.col("_n") / 2), F.floor(F.col("_n") / 2) + 1))
    return counts.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))


def variant_price_quantiles(clean: DataFrame) -> DataFrame:
    q = nearest_rank_quantiles(clean, [KEY], "price", {"p10": (1, 10), "p50": (1, 2), "p90": (9, 10)})
    return q.select(KEY, "n", "p10", "p50", "p90")


def monthly_variant_price(clean: DataFrame) -> DataFrame:
    """Listings, distinct listings and price level per variant and posting month."""
    return (
        clean.where(F.col("created_at").isNotNull())
        .groupBy(KEY, month_start("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("post_id").alias("posts"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def months_since(ts, year: int = 2023, month: int = 1) -> Column:
    """Calendar months from ``year``-``month`` to the month of ``ts`` (that month is 0)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) - year) * 12 + F.month(c) - month


def variant_price_trend(clean: DataFrame) -> DataFrame:
    """Least-squares line of price against posting month per variant (two months at least)."""
    rows = clean.where(F.col("created_at").isNotNull()).withColumn("_t", months_since("created_at").cast("double"))
    stats = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("price", "_t").alias("slope"),
        F.regr_intercept("price", "_t").alias("intercept"),
        F.avg("price").alias("_mean"),
        F.min("_t").alias("_t0"),
        F.max("_t").alias("_t1"),
    )
    return stats.where(F.col("_t0") < F.col("_t1")).select(
        KEY, "n", "slope", "intercept", (F.try_divide(F.col("slope"), F.col("_mean")) * 100).alias("slope_pct")
    )


def price_histogram(clean: DataFrame, width: float = 1_000_000.0) -> DataFrame:
    """Listings per variant in price buckets of ``width``, keyed by the bucket's lower edge."""
    bucket = (F.floor(F.col("price") / width) * width).cast("double")
    return clean.groupBy(KEY, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("listings"))


def band_midpoints(bands: DataFrame) -> DataFrame:
    both = bands.where(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull())
    return both.withColumn("mid", (F.col("lower_bound") + F.col("upper_bound")) / 2)


def storage_upgrade_premium(bands: DataFrame, phone_models: DataFrame) -> DataFrame:
    """Each variant's band midpoint against the cheapest variant of its catalogue family."""
    mids = band_midpoints(bands).join(
        phone_models.select(F.col("id").alias(KEY), "phone_id", "ram", "internal_memory"), KEY, "inner"
    )
    base = mids.groupBy("phone_id").agg(F.min("mid").alias("base_mid"))
    out = mids.join(base, "phone_id", "inner")
    return out.select(
        "phone_id", KEY, "ram", "internal_memory", "mid", "base_mid",
        F.when(F.col("base_mid") > 0, (F.col("mid") / F.col("base_mid") - 1) * 100).alias("premium_pct"),
    )


def price_position(clean: DataFrame, bands: DataFrame, cfg: BandConfig = DEFAULT_CONFIG,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Whether each distinct clean listing is priced below, within or above its variant's band.

    ``keep`` names further columns of the listings to return.
    """
    b = checked_broadcast(band_midpoints(bands).select(KEY, "lower_bound", "upper_bound"), cfg.broadcast_max_rows)
    rows = clean.select("post_id", KEY, "price", *keep).dropDuplicates(["post_id"]).join(b, KEY, "inner")
    position = (
        F.when(F.col("price") < F.col("lower_bound"), F.lit("below"))
        .when(F.col("price") > F.col("upper_bound"), F.lit("above"))
        .otherwise(F.lit("within"))
    )
    return rows.select("post_id", KEY, "price", "lower_bound", "upper_bound", position.alias("position"), *keep)


def band_calibration(clean: DataFrame, bands: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean listings, counted or not, below, inside and above their variant's band, per variant."""
    b = checked_broadcast(band_midpoints(bands).select(KEY, "lower_bound", "upper_bound"), cfg.broadcast_max_rows)
    rows = clean.select(KEY, "price", row_count(clean).alias("rows")).join(b, KEY, "inner")
    p, lo, hi = F.col("price"), F.col("lower_bound"), F.col("upper_bound")

    def count(condition) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0)).cast("long")

    out = rows.groupBy(KEY).agg(
        F.sum("rows").cast("long").alias("listings"), count(p < lo).alias("below"),
        count((p >= lo) & (p <= hi)).alias("inside"), count((p > hi) & (p >= lo)).alias("above"))
    # With an inverted band a price can be both below and above; it counts as below.
    return out.select(KEY, "listings", "below", "inside", "above",
                      (F.col("inside") / F.col("listings")).alias("inside_share"))


def price_typo_suspects(posts: DataFrame, bands: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listings priced outside their band that fit it after a tenfold slip of the decimal point."""
    price = F.col("price")
    rows = posts.where(
        F.col(KEY).isNotNull() & F.coalesce(F.col("is_original"), F.lit(False))
        & price.isNotNull() & ~F.isnan(price) & (price != 0)
    ).select("post_id", KEY, "price").dropDuplicates(["post_id"])
    b = checked_broadcast(band_midpoints(bands).select(KEY, "lower_bound", "upper_bound"), cfg.broadcast_max_rows)
    rows = rows.join(b, KEY, "inner")
    lo, hi = F.col("lower_bound"), F.col("upper_bound")
    up, down = (price * 10).between(lo, hi), (price / 10).between(lo, hi)
    factor = F.when(up, F.lit(10.0)).when(down, F.lit(0.1))
    return rows.where(~price.between(lo, hi) & (up | down)).select(
        "post_id", KEY, "price", factor.alias("factor"), (price * factor).alias("corrected_price")
    )


def top_variants_monthly(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most listed variants of each posting month (ties to the smaller id)."""
    counts = (
        clean.where(F.col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("month"), KEY)
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("listings"), F.asc(KEY))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", "rank", KEY, "listings"
    )


def with_catalogue_brand(clean: DataFrame, phone_models: DataFrame, phone_main: DataFrame,
                         cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean listings of catalogue variants with the catalogue family and its brand."""
    cat = phone_models.select(F.col("id").alias(KEY), F.col("phone_id").alias("_family")).join(
        phone_main.select(F.col("phone_id").alias("_family"), "brand"), "_family", "left"
    )
    cat = checked_broadcast(cat, cfg.broadcast_max_rows)
    return clean.drop("phone_id").join(cat, KEY, "inner").withColumnRenamed("_family", "phone_id")


def brand_monthly_volume(branded: DataFrame) -> DataFrame:
    rows = branded.where(F.col("created_at").isNotNull()).withColumn("month", month_start("created_at"))
    volume = rows.groupBy("brand", "month").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct(KEY).alias("variants")
    )
    med = nearest_rank_quantiles(rows, ["brand", "month"], "price", {"median_price": (1, 2)}).select(
        F.col("brand").alias("_brand"), F.col("month").alias("_month"), "median_price")
    # A missing brand is a group of its own, so it has to match itself.
    same = F.col("brand").eqNullSafe(F.col("_brand")) & (F.col("month") == F.col("_month"))
    return volume.join(med, same, "left").select("brand", "month", "listings", "variants", "median_price")


def catalogue_volume_rollup(branded: DataFrame) -> DataFrame:
    """Listing counts and mean price at variant, family, brand and overall level."""
    agg = branded.rollup("brand", "phone_id", KEY).agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price")
    )
    level = (
        F.when(F.col("_g") == 0, "variant").when(F.col("_g") == 1, "family")
        .when(F.col("_g") == 3, "brand").otherwise("all")
    )
    return agg.select(level.alias("level"), "brand", "phone_id", KEY, "listings", "mean_price")


def target_coverage_by_brand(branded: DataFrame, targets: DataFrame) -> DataFrame:
    covered = targets.select(KEY).distinct().withColumn("_covered", F.lit(True))
    rows = branded.join(covered, KEY, "left")
    out = rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.count_if(F.col("_covered").isNotNull()).alias("covered_rows")
    )
    return out.withColumn("coverage", F.col("covered_rows") / F.col("clean_rows"))


def untargeted_variants(clean: DataFrame, targets: DataFrame, phone_models: DataFrame) -> DataFrame:
    counts = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("clean_rows"))
    missing = counts.join(targets.select(KEY).distinct(), KEY, "left_anti")
    catalogue = phone_models.select(F.col("id").alias(KEY)).distinct().withColumn("_in", F.lit(True))
    return missing.join(catalogue, KEY, "left").select(
        KEY, "clean_rows", F.col("_in").isNotNull().alias("in_catalogue")
    )


def band_error_by_family(scores: DataFrame) -> DataFrame:
    rows = scores.where(F.col("error").isNotNull())
    return rows.groupBy("phone_id", "nickname").agg(
        F.count_distinct(KEY).alias("variants"),
        F.sum("n").alias("listings"),
        (F.sum(F.col("n") * F.col("error")) / F.sum("n")).alias("mean_error"),
        F.max("error").alias("worst_error"),
    )


def worst_bands(report: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` report rows with the largest error, ranked 1 to ``k``."""
    order = [F.desc("error"), F.asc(KEY), F.asc("lower_bound"), F.asc("upper_bound")]
    top = report.where(F.col("error").isNotNull()).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", KEY, "nickname", "lower_bound", "upper_bound", "error"
    )


def listing_null_profile(posts: DataFrame) -> DataFrame:
    """Missing, blank and distinct values of every listing column, over all rows.

    Each column is grouped by itself, so a task holds the values of one column and no others.
    """
    from pricebands.functions.text import strip_whitespace
    from pyspark.sql import types as T

    def profile(name: str, dtype: T.DataType) -> DataFrame:
        c = F.col(name)
        value, blank = c, F.lit(False)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(c), c)
        if isinstance(dtype, T.StringType):
            blank = strip_whitespace(c) == ""
            value = F.unhex(F.md5(c))  # long texts are told apart by a digest
        values = posts.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"), F.count_if(blank).alias("blank"))

        def total(rows: Column) -> Column:
            return F.coalesce(F.sum(rows), F.lit(0))

        return values.agg(
            F.lit(name).alias("column_name"), total(F.col("n")).alias("rows"),
            total(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            total(F.col("blank")).alias("blanks"), F.count("value").alias("distinct_values"))

    return reduce(DataFrame.unionByName, [profile(f.name, f.dataType) for f in posts.schema.fields])


def duplicate_listings(posts: DataFrame) -> DataFrame:
    """Listing ids delivered more than once, and whether all their copies are identical.

    Copies are compared by two 64-bit hashes of the whole row, so descriptions are not shuffled.
    """
    # Hashing skips nulls, so which columns are null is hashed as well.
    row = [*(F.col(c) for c in posts.columns), *(F.col(c).isNull() for c in posts.columns)]
    hashed = posts.select("post_id", F.xxhash64(*row).alias("_a"), F.xxhash64(F.lit(1), *row).alias("_b"))
    same = (F.min("_a") == F.max("_a")) & (F.min("_b") == F.max("_b"))
    return hashed.groupBy("post_id").agg(F.count(F.lit(1)).alias("copies"), same.alias("identical")).where(
        F.col("copies") > 1)


def dedup_listings(posts: DataFrame) -> DataFrame:
    """One row per listing id; copies of a listing are identical, so any one is kept.

    Listings are dealt out by id first. They are then sorted once, in partitions of the size that Spark
    aims at, and not also in the larger ones that it reads.
    """
    return posts.repartition("post_id").dropDuplicates(["post_id"])
