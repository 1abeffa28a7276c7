"""The band job: from raw listings and the catalogue to the scored per-variant band report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.operators.bands import (
    apply_trim,
    trim_bounds,
    band_report,
    error_summary,
    estimate_bands,
    score_bands,
)
from pricebands.operators.catalogue import enrich_listings, resolve_targets, validate_targets
from pricebands.operators.cleaning import is_clean
from pricebands.operators.joins import checked_broadcast
from pricebands.operators.stats import add_recency_weights, count_listings, latest_timestamp_value
from pricebands.plans.materialize import checkpoint_small
from pricebands.sources.tables import BandInputs

KEY = "phone_model_id"


class BandRun:
    """The band job over one set of inputs, declared stage by stage.

    Stages are lazy DataFrames built on first use. The resolved targets are a small dimension
    whose row count bounds every per-variant table of the job, so each of those is broadcast
    against the listings without a further check, and listings of variants without a target
    are dropped before any aggregation. The scored table is small and read by both the summary
    and the report, so it is computed once and checkpointed.
    """

    def __init__(self, inputs: BandInputs, cfg: BandConfig = DEFAULT_CONFIG, validate: bool = True,
                 materialize: bool = True, counted: DataFrame | None = None):
        self.inputs = inputs
        self.cfg = cfg
        self.counted = counted
        self.materialize = materialize
        self._cache: dict[str, DataFrame] = {}
        if validate:
            validate_targets(inputs.price_targets, cfg)
        self.targets = self._stage("targets", lambda: checkpoint_small(resolve_targets(
            inputs.price_targets, inputs.phone_main, inputs.phone_models, cfg)))
        self.target_rows = self.targets.count()

    def _stage(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def listings(self) -> DataFrame:
        """Listings of targeted variants, counted by quality, variant, family, price and month.

        This is the one scan of the listings; every later stage works on the counts. If another
        run has ``counted`` them for these variants and more, its counts are taken.
        """
        def build():
            cfg = self.cfg
            variants = self.targets.select(KEY).distinct()
            if self.target_rows <= cfg.broadcast_max_rows:
                variants = F.broadcast(variants)
            if self.counted is not None:
                return self.counted.join(variants, KEY, "left_semi")
            posts = self.inputs.market_posts.where(F.col(KEY).isNotNull()).join(variants, KEY, "left_semi")
            cols = [F.when(F.col("_clean"), F.col(c)).alias(c) for c in ("phone_id", "price", "created_at")]
            counts = count_listings(
                posts.withColumn("_clean", is_clean(cfg)).select(KEY, "_clean", *cols), [KEY, "_clean", "phone_id"])
            return checkpoint_small(counts) if self.materialize else counts
        return self._stage("listings", build)

    def _with_stage_counts(self, clean: DataFrame) -> DataFrame:
        """``clean`` with the starting and clean listing counts of its variants."""
        rows = F.col("rows")
        counts = self.listings.groupBy(KEY).agg(
            F.sum(rows).cast("long").alias("beginning_posts_count"),
            F.sum(F.when(F.col("_clean"), rows).otherwise(0)).cast("long").alias("cleaned_posts_count"),
        )
        return clean.join(checked_broadcast(counts, self.cfg.broadcast_max_rows, self.target_rows), KEY, "inner")

    @property
    def clean(self) -> DataFrame:
        """Clean listings of targeted variants with their starting and clean counts."""
        return self._stage("clean", lambda: self._with_stage_counts(
            self.listings.where(F.col("_clean")).drop("_clean")))

    @property
    def enriched(self) -> DataFrame:
        return self._stage("enriched", lambda: enrich_listings(
            self.clean, self.targets, self.cfg, target_rows=self.target_rows))

    @property
    def weighted(self) -> DataFrame:
        def build():
            # A common shift of all ages leaves every band as it is, so the anchor comes from the
            # table at hand instead of the join.
            return add_recency_weights(self.enriched, self.cfg, anchor=latest_timestamp_value(self.listings))
        return self._stage("weighted", build)

    @property
    def trim_limits(self) -> DataFrame:
        """Per targeted variant, the rounded trim limits ``_lo`` and ``_hi``."""
        return self._stage("trim_limits", lambda: trim_bounds(self.weighted, [KEY], self.cfg))

    @property
    def bands_before_overrides(self) -> DataFrame:
        return self._stage("bands_raw", lambda: estimate_bands(self.trimmed, None, self.cfg))

    @property
    def trimmed(self) -> DataFrame:
        return self._stage("trimmed", lambda: apply_trim(
            self.weighted, [KEY], self.cfg, known_groups=self.target_rows))

    @property
    def bands(self) -> DataFrame:
        return self._stage("bands", lambda: estimate_bands(self.trimmed, self.inputs.band_overrides, self.cfg))

    @property
    def scores(self) -> DataFrame:
        return self._stage("scores", lambda: checkpoint_small(score_bands(self.bands)))

    @property
    def summary(self) -> DataFrame:
        return self._stage("summary", lambda: checkpoint_small(error_summary(self.scores)))

    @property
    def report(self) -> DataFrame:
        return self._stage("report", lambda: band_report(self.scores, self.summary))

    # The listings themselves. Their statistics come from the counts above, so one more scan
    # carries the descriptions straight to the output and none is shuffled or stored on the way.

    @property
    def enriched_listings(self) -> DataFrame:
        """Each clean listing with its target bands, catalogue names and description."""
        posts = self.inputs.market_posts.where(F.col(KEY).isNotNull() & is_clean(self.cfg))
        return enrich_listings(self._with_stage_counts(posts), self.targets, self.cfg, target_rows=self.target_rows)

    @property
    def weighted_listings(self) -> DataFrame:
        """Enriched listings with their age in months from the newest of them, and its weight."""
        return add_recency_weights(self.enriched_listings, self.cfg, anchor=latest_timestamp_value(self.enriched))

    @property
    def trimmed_listings(self) -> DataFrame:
        """Weighted listings within their variant's trim limits, with the variant's survivor count."""
        weighted = self.weighted_listings
        price, limits = F.col("price"), self.trim_limits
        kept = self.weighted.join(limits, KEY).where(price.between(F.col("_lo"), F.col("_hi")))
        limits = limits.join(kept.groupBy(KEY).agg(F.sum("rows").alias("preprocess_posts_count")), KEY)
        limits = checked_broadcast(limits, self.cfg.broadcast_max_rows, self.target_rows)
        return weighted.join(limits, KEY).where(price.between(F.col("_lo"), F.col("_hi"))).select(
            *weighted.columns, "preprocess_posts_count")


def plan_band_run(inputs: BandInputs, cfg: BandConfig = DEFAULT_CONFIG, validate: bool = True,
                  materialize: bool = True, counted: DataFrame | None = None) -> BandRun:
    """Declare the band job over ``inputs``.

    ``counted`` may hold the ``listings`` of a run over the same listings that had all these targets.
    """
    return BandRun(inputs, cfg, validate, materialize, counted)
