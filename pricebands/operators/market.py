"""Looking back and across the market: drift, backtests, a price index, time on the market, telling words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.text import compact_text, contains_any, distinct_words
from pricebands.operators.analytics import band_midpoints, exact_medians, nearest_rank_quantiles
from pricebands.operators.changes import latest_changes
from pricebands.operators.cleaning import is_clean
from pricebands.operators.history import band_month_over_month, month_index, month_of_index
from pricebands.operators.joins import checked_broadcast
from pricebands.operators.stats import row_count
from pricebands.plans.materialize import checkpoint_small

KEY = "phone_model_id"


def band_drift_alerts(history: DataFrame, share: float = 0.1) -> DataFrame:
    """Months in which a variant's band midpoint moved by more than ``share`` from the month before.

    A gap between months is never bridged, and a midpoint of 0 before gives no alert.
    """
    moved = F.abs(F.col("mid") - F.col("prev_mid")) > F.lit(share) * F.abs("prev_mid")
    return band_month_over_month(history).where(moved & (F.col("prev_mid") != 0)).select(
        KEY, "month", "prev_mid", "mid", "change_pct")


def backtest_bands(history: DataFrame, clean: DataFrame) -> DataFrame:
    """How the listings of the month after each band lie around it; both ends count as inside."""
    bands = history.where(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()).select(
        KEY, "month", "lower_bound", "upper_bound", (month_index("month") + 1).alias("_next"))
    rows, price = row_count(clean), F.col("price")
    later = clean.where(F.col("created_at").isNotNull()).select(KEY, "price", rows.alias("rows"), month_index("created_at").alias("_next"))

    def count(condition) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    out = later.join(bands, [KEY, "_next"]).groupBy(KEY, "month").agg(
        F.sum("rows").alias("listings"), count(price < F.col("lower_bound")).alias("below"),
        count(price.between(F.col("lower_bound"), F.col("upper_bound"))).alias("inside"),
        count(price > F.col("upper_bound")).alias("above"))
    return out.withColumn("inside_share", F.col("inside") / F.col("listings"))


def market_price_index(branded: DataFrame) -> DataFrame:
    """Monthly price index of the market and of each brand, 100 in the first month.

    A month is compared with the month before only over variants listed in both, weighted by
    their listings, so a changing mix of models moves nothing. Months without such a variant
    carry the index on. A missing brand is a brand of its own.
    """
    rows = branded.where(F.col("created_at").isNotNull()).select(KEY, "brand", "price", month_index("created_at").alias("m"))
    prices = nearest_rank_quantiles(rows, [KEY, "m"], "price", {"p": (1, 2)}).select(KEY, "m", "n", "p")
    brands = rows.select(KEY, "brand").distinct()
    before = prices.select(KEY, (F.col("m") + 1).alias("m"), F.col("n").alias("n0"), F.col("p").alias("p0"))
    links = prices.join(before, [KEY, "m"]).join(brands, KEY).withColumn("w", F.col("n") + F.col("n0"))
    levels = F.inline(F.array(F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("of")),
                              F.struct(F.lit("brand").alias("level"), F.col("brand").alias("of"))))
    links = links.select("m", "w", "p", "p0", levels).groupBy("level", "of", "m").agg(
        (F.sum(F.col("w") * F.log(F.col("p") / F.col("p0"))) / F.sum("w")).alias("link"), F.count(F.lit(1)).alias("matched"))

    span = rows.agg(F.min("m").alias("first"), F.max("m").alias("last")).where(F.col("first").isNotNull())
    groups = brands.select(levels).distinct()
    months = groups.join(F.broadcast(span)).select("level", "of", F.explode(F.sequence("first", "last")).alias("m"))
    links = links.select(F.col("level").alias("_level"), F.col("of").alias("_of"), F.col("m").alias("_m"), "link", "matched")
    same = (F.col("level") == F.col("_level")) & F.col("of").eqNullSafe(F.col("_of")) & (F.col("m") == F.col("_m"))
    upto = Window.partitionBy("level", "of").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(links, same, "left").select(
        "level", F.col("of").alias("brand"), month_of_index("m").alias("month"),
        (100 * F.exp(F.sum(F.coalesce("link", F.lit(0.0))).over(upto))).alias("price_index"),
        F.coalesce("matched", F.lit(0)).alias("matched_variants"))


def recover_variants(posts: DataFrame, phone_models: DataFrame) -> DataFrame:
    """Listings with no variant or an unknown one, with the variant that their other columns name.

    Candidates are the variants of the listing's family whose RAM and storage agree, ignoring
    case and white space; a missing text agrees with anything. ``recovered_id`` is set only when
    there is exactly one candidate.
    """
    known = phone_models.select(F.col("id").alias(KEY))
    lost = posts.join(known, KEY, "left_anti").dropDuplicates(["post_id"]).select("post_id", "phone_id", "ram", "internal_memory")
    # Few texts are in use, so candidates are sought once for each combination.
    wanted = lost.select("phone_id", compact_text("ram").alias("r"), compact_text("internal_memory").alias("s")).distinct()
    variants = phone_models.select("phone_id", "id", compact_text("ram").alias("_r"), compact_text("internal_memory").alias("_s"))
    agree = F.coalesce(F.col("r") == F.col("_r"), F.lit(True)) & F.coalesce(F.col("s") == F.col("_s"), F.lit(True))
    found = wanted.join(variants, "phone_id").where(agree).groupBy("phone_id", "r", "s").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("id").alias("_id")).withColumnRenamed("phone_id", "_family")
    same = (F.col("phone_id") == F.col("_family")) & compact_text("ram").eqNullSafe(F.col("r")) & compact_text("internal_memory").eqNullSafe(F.col("s"))
    return lost.join(found, same, "left").select(
        "post_id", "phone_id", "ram", "internal_memory", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_id")).alias("recovered_id"))


def price_model_quality(predicted: DataFrame, train: DataFrame) -> DataFrame:
    """Median error of predicted prices next to that of each variant's median training price.

    ``predicted`` has ``phone_model_id``, ``price`` and ``predicted_price`` of the held-out
    listings. A variant without training rows gets the median of all of them.
    """
    medians = exact_medians(train, [KEY], "price").withColumnRenamed("median", "_variant")
    overall = exact_medians(train.withColumn("_all", F.lit(1)), ["_all"], "price").select("median").scalar()

    def error(guess: str, of: Column) -> Column:
        return F.struct(F.lit(guess).alias("guess"), (F.abs(of - F.col("price")) / F.col("price")).alias("error"))

    errors = checkpoint_small(predicted.join(medians, KEY, "left").select(F.inline(F.array(
        error("model", F.col("predicted_price")), error("baseline", F.coalesce(F.col("_variant"), overall))))))
    return exact_medians(errors, ["guess"], "error").agg(
        F.lit(errors.where("guess = 'model'").count()).cast("long").alias("test_listings"),
        *[F.max(F.when(F.col("guess") == guess, F.col("median"))).alias(f"{guess}_error") for guess in ("model", "baseline")])


def time_on_market(positions: DataFrame, changes: DataFrame, end: Column) -> DataFrame:
    """How many listings of each price position are still up after so many days.

    ``positions`` has ``post_id``, ``position`` and ``created_at`` of each listing, and ``end`` is
    the last moment that the tables know of. Listings that were never withdrawn count until then
    (the Kaplan-Meier estimate), so recent ones do not make the market look faster than it is.
    One row per position and day on which a listing was withdrawn.
    """
    withdrawn = latest_changes(changes).where("is_deleted").select("post_id", F.col("last_changed_at").alias("_gone"))
    days = F.timestamp_diff("DAY", F.col("created_at"), F.coalesce(F.col("_gone"), end))
    rows = positions.where(F.col("created_at").isNotNull()).join(withdrawn, "post_id", "left")
    ages = rows.groupBy("position", F.greatest(days, F.lit(0)).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("_listings"), F.count("_gone").alias("withdrawn"))
    at_least = Window.partitionBy("position").orderBy(F.desc("day"))
    upto = Window.partitionBy("position").orderBy("day")
    return ages.withColumn("at_risk", F.sum("_listings").over(at_least)).where(F.col("withdrawn") > 0).select(
        "position", "day", "at_risk", "withdrawn",
        F.product(1 - F.col("withdrawn") / F.col("at_risk")).over(upto).alias("still_up"))


def blocked_term_candidates(posts: DataFrame, bands: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Words of descriptions, with how often their listings are priced below the variant's band.

    Listings pass every quality rule but the one on blocked terms. ``lift`` compares a word's share
    of cheap listings with that of all listings; ``blocked`` tells whether the word is caught now.
    """
    limits = checked_broadcast(band_midpoints(bands).select(KEY, "lower_bound"), cfg.broadcast_max_rows)
    rows = posts.where(is_clean(cfg, except_rule="blocked_text") & F.col("description").isNotNull())
    rows = rows.select("post_id", KEY, "price", "description").dropDuplicates(["post_id"]).join(limits, KEY)
    # The NULL word stands for all listings.
    words = F.array_append(distinct_words("description"), F.lit(None).cast("string"))
    counts = checkpoint_small(
        rows.select((F.col("price") < F.col("lower_bound")).alias("_below"), F.explode(words).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("listings"), F.count_if("_below").alias("below")))
    everything = counts.where(F.col("word").isNull()).select(F.col("below") / F.col("listings")).first()
    share = F.col("below") / F.col("listings")
    return counts.where(F.col("word").isNotNull()).select(
        "word", "listings", "below", share.alias("below_share"),
        F.try_divide(share, F.lit(everything[0] if everything else None).cast("double")).alias("lift"),
        contains_any("word", cfg.blocked_terms).alias("blocked"))
