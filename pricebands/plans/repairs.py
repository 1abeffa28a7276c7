"""How far repairing the inputs of the band job lowers its error."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.text import first_term, name_key
from pricebands.operators.catalogue import unmatched_targets
from pricebands.operators.changes import apply_changes
from pricebands.operators.market import recover_variants
from pricebands.plans.band_job import plan_band_run
from pricebands.plans.materialize import checkpoint_small
from pricebands.sources.tables import BandInputs

KEY = "phone_model_id"


def with_recovered_variants(posts: DataFrame, phone_models: DataFrame) -> DataFrame:
    """``posts`` in which listings without a known variant have the one that their other columns name.

    Only those listings are looked up; the others pass as they are.
    """
    known = phone_models.select(F.col("id").alias(KEY))
    found = recover_variants(posts, phone_models).where(F.col("recovered_id").isNotNull()).select("post_id", "recovered_id")
    lost = posts.join(known, KEY, "left_anti").join(found, "post_id", "left")
    lost = lost.withColumn(KEY, F.coalesce("recovered_id", KEY)).select(*posts.columns)
    return posts.join(known, KEY, "left_semi").select(*posts.columns).unionByName(lost)


def with_respelt_targets(inputs: BandInputs, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The target bands, with those that resolve to nothing also spelt as the catalogue spells them.

    Names are compared in lower case and single-spaced, RAM and storage in lower case without white
    space. A row that fits several spellings is there once for each.
    """
    def spelt(column: str) -> Column:
        return F.lower(F.regexp_replace(column, r"(?U)\s+", ""))

    catalogue = inputs.phone_main.join(inputs.phone_models, "phone_id").select("nickname", "ram", "internal_memory").distinct()
    catalogue = catalogue.withColumns({"_name": name_key("nickname"), "_ram": spelt("ram"), "_storage": spelt("internal_memory")})
    missing = unmatched_targets(inputs.price_targets, inputs.phone_main, inputs.phone_models, cfg).select(
        name_key("nickname").alias("name"), spelt("ram").alias("r"), spelt("internal_memory").alias("s"), "importance", "lower_text", "upper_text")
    same = (F.col("name") == F.col("_name")) & F.col("r").eqNullSafe(F.col("_ram")) & (F.col("s") == F.col("_storage"))
    return inputs.price_targets.unionByName(missing.join(catalogue, same).select(*inputs.price_targets.columns))


def _only_blocked_terms(rows: DataFrame, cfg: BandConfig) -> DataFrame:
    """``rows`` with each description cut to the first blocked term in it, which is all that the quality rules look for."""
    return rows.withColumn("description", first_term("description", cfg.blocked_terms))


def repair_effects(inputs: BandInputs, changes: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The error summary of the band job for each combination of three repairs.

    ``current`` applies edits and withdrawals, ``recovered`` finds lost variants and ``respelt`` the
    catalogue's spelling of targets. Raises ValueError when a kept target bound is not a whole number.

    Edits are applied once. Respelt targets include the others, so both runs over the same listings
    share one count of them.
    """
    respelt_targets = checkpoint_small(with_respelt_targets(inputs, cfg))
    delivered = _only_blocked_terms(inputs.market_posts, cfg)
    rows = []
    for current in (False, True):
        posts = delivered
        if current:
            posts = checkpoint_small(apply_changes(delivered, _only_blocked_terms(changes, cfg)).drop("last_changed_at"))
        for recovered in (False, True):
            repaired = replace(inputs, market_posts=with_recovered_variants(posts, inputs.phone_models) if recovered else posts)
            counted = None
            for respelt in (True, False):
                run = plan_band_run(replace(repaired, price_targets=respelt_targets) if respelt else repaired, cfg, counted=counted)
                counted = run.listings
                rows.append(run.summary.select(F.lit(current).alias("current"), F.lit(recovered).alias("recovered"),
                                               F.lit(respelt).alias("respelt"), "listings", "mean_error", "std"))
    return reduce(DataFrame.unionByName, rows)
