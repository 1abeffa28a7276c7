"""Target bands, catalogue lookups and catalogue quality checks.

The catalogue tables (families, variants, targets, overrides) are small dimensions. Read
straight from files, they are broadcast by Spark's own size check on their file statistics;
derived ones are broadcast behind a row-count check, so the listing side is never shuffled
for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import is_grouped_whole_number, parse_grouped_number, try_parse_grouped_number
from pricebands.functions.text import name_key
from pricebands.operators.joins import checked_broadcast

KEY = "phone_model_id"
TARGET_COLUMNS = [
    "phone_model_id", "nickname", "ram", "internal_memory", "phone_id",
    "reference_lower_bound", "reference_upper_bound",
]
BAND_KEY = [
    "phone_model_id", "nickname", "phone_id", "ram", "internal_memory",
    "reference_lower_bound", "reference_upper_bound",
]


def not_ignored(cfg: BandConfig = DEFAULT_CONFIG) -> Column:
    """True unless the importance is exactly the ignore label; NULL importance is kept."""
    return ~F.col("importance").eqNullSafe(cfg.ignore_label)


def kept_targets(price_targets: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    return price_targets.where(not_ignored(cfg))


def parse_target_bounds(kept: DataFrame) -> DataFrame:
    """Numeric target bounds; raises when a kept row's bound text is not a number."""
    return kept.select(
        "nickname", "ram", "internal_memory",
        parse_grouped_number("lower_text", "target lower bound").alias("reference_lower_bound"),
        parse_grouped_number("upper_text", "target upper bound").alias("reference_upper_bound"),
    )


def join_family(targets: DataFrame, phone_main: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Resolve each target row's family name, exactly, to every family of that name."""
    return targets.join(phone_main.select("nickname", "phone_id"), "nickname", "inner")


def join_variant(with_family: DataFrame, phone_models: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Resolve (family, RAM, storage) to variants; a NULL RAM matches a NULL RAM."""
    pm = phone_models.select(
        F.col("id").alias("_vid"), F.col("phone_id").alias("_pid"),
        F.col("ram").alias("_ram"), F.col("internal_memory").alias("_mem"),
    )
    cond = (
        (with_family["phone_id"] == pm["_pid"])
        & (with_family["internal_memory"] == pm["_mem"])
        & with_family["ram"].eqNullSafe(pm["_ram"])
    )
    return with_family.join(pm, cond, "inner").withColumn(KEY, F.col("_vid")).drop(
        "_vid", "_pid", "_ram", "_mem"
    )


def resolve_targets(
    price_targets: DataFrame,
    phone_main: DataFrame,
    phone_models: DataFrame,
    cfg: BandConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Hand-typed target bands keyed by names, as numeric bands keyed by variant.

    Repeated target rows and names shared by two families multiply rows, as a bag join does.
    """
    parsed = parse_target_bounds(kept_targets(price_targets, cfg))
    return join_variant(join_family(parsed, phone_main, cfg), phone_models, cfg).select(*TARGET_COLUMNS)


def validate_targets(price_targets: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> None:
    """Raise ValueError when a kept target row has a bound that is not a whole number."""
    whole = is_grouped_whole_number("lower_text") & is_grouped_whole_number("upper_text")
    bad = kept_targets(price_targets, cfg).where(~whole)
    sample = bad.limit(3).collect()
    if sample:
        shown = "; ".join(f"{r.nickname} {r.ram} {r.internal_memory}: {r.lower_text!r}/{r.upper_text!r}" for r in sample)
        raise ValueError(f"target bands that are not whole numbers: {shown}")


def target_parse_problems(price_targets: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Target rows whose bound text is not a number, marked ignored or fatal."""
    bad = try_parse_grouped_number("lower_text").isNull() | try_parse_grouped_number("upper_text").isNull()
    ignored = F.col("importance").eqNullSafe(cfg.ignore_label)
    return price_targets.where(bad).select(
        *price_targets.columns, ignored.alias("ignored"), (~ignored).alias("fatal")
    )


def enrich_listings(clean: DataFrame, targets: DataFrame, cfg: BandConfig = DEFAULT_CONFIG,
                    target_rows: int | None = None) -> DataFrame:
    """Clean listings joined to the target bands of their variant and family.

    A listing whose family is NULL or differs from the target's matches nothing; a listing is
    repeated once per target row of its variant. Names come from the target, not the listing.
    """
    side = checked_broadcast(targets.select(*TARGET_COLUMNS), cfg.broadcast_max_rows, target_rows)
    listing_cols = [c for c in clean.columns if c not in ("ram", "internal_memory", "nickname")]
    joined = clean.select(*listing_cols).join(side, [KEY, "phone_id"], "inner")
    out = ["nickname", "ram", "internal_memory", "phone_id", KEY, "price", "created_at"]
    if "description" in clean.columns:
        out.append("description")
    if "rows" in clean.columns:
        out.append("rows")
    return joined.select(*out, "reference_lower_bound", "reference_upper_bound",
                         "cleaned_posts_count", "beginning_posts_count")


# Catalogue quality checks.

def unmatched_targets(price_targets, phone_main, phone_models, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept target rows that resolve to no variant: no_family or no_variant. Repeated rows stay."""
    kept = kept_targets(price_targets, cfg)
    families = phone_main.select(F.col("nickname").alias("_name"), "phone_id")
    variants = families.join(phone_models, "phone_id").select("_name", F.col("ram").alias("_ram"), F.col("internal_memory").alias("_mem")).distinct()
    named = families.select("_name").distinct()
    resolves = (F.col("nickname") == F.col("_name")) & F.col("ram").eqNullSafe(F.col("_ram")) & (F.col("internal_memory") == F.col("_mem"))
    missing = kept.join(variants, resolves, "left_anti")
    return missing.join(named, F.col("nickname") == F.col("_name"), "left").select(
        *price_targets.columns, F.when(F.col("_name").isNull(), "no_family").otherwise("no_variant").alias("reason"))


def duplicate_target_bands(targets: DataFrame) -> DataFrame:
    """Variants that resolve to more than one target band row."""
    return (
        targets.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("target_rows"),
            F.count_distinct(F.struct("reference_lower_bound", "reference_upper_bound")).alias("distinct_bands"),
        )
        .where(F.col("target_rows") > 1)
    )


def catalogue_orphans(phone_models: DataFrame, phone_main: DataFrame) -> DataFrame:
    """Variants whose family is missing from the family table."""
    return phone_models.join(phone_main.select("phone_id"), "phone_id", "left_anti").select(
        "id", "phone_id", "ram", "internal_memory"
    )


def variant_key_collisions(phone_models: DataFrame) -> DataFrame:
    """(family, RAM, storage) combinations held by several variant ids; NULL RAM is a group."""
    return (
        phone_models.groupBy("phone_id", "ram", "internal_memory")
        .agg(F.count("id").alias("variants"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("variants") > 1)
    )


def nickname_conflicts(phone_main: DataFrame) -> DataFrame:
    """Family names that are ambiguous or spelt inconsistently once spacing and case are ignored."""
    keyed = phone_main.withColumn("name_key", name_key("nickname"))
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("phone_id").alias("families"),
            F.count_distinct("nickname").alias("spellings"),
        )
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )


def family_mismatch_listings(posts: DataFrame, phone_models: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listings whose family is NULL or differs from their variant's catalogue family."""
    pm = checked_broadcast(
        phone_models.select(F.col("id").alias(KEY), F.col("phone_id").alias("catalogue_phone_id")),
        cfg.broadcast_max_rows,
    )
    rows = posts.select("post_id", KEY, F.col("phone_id").alias("listed_phone_id")).join(pm, KEY, "inner")
    rows = rows.where(~F.col("listed_phone_id").eqNullSafe(F.col("catalogue_phone_id")))
    return rows.dropDuplicates(["post_id"]).select("post_id", KEY, "listed_phone_id", "catalogue_phone_id")


def variant_brands(phone_models: DataFrame, phone_main: DataFrame) -> DataFrame:
    """Each catalogue variant with its family (from the catalogue) and that family's brand."""
    return phone_models.select(F.col("id").alias(KEY), "phone_id", "ram", "internal_memory").join(
        phone_main.select("phone_id", "brand"), "phone_id", "left"
    )
