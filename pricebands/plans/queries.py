"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the ``<table>.parquet`` inputs and
returns a lazy DataFrame; reading, filtering and joining are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG
from pricebands.operators import bands as B
from pricebands.operators import catalogue as C
from pricebands.operators import cleaning as Q
from pricebands.operators import stats as S
from pricebands.operators import analytics as A
from pricebands.operators import changes as CH
from pricebands.operators import history as H
from pricebands.operators import market as M
from pricebands.operators import relisting as RL
from pricebands.operators import sketches as SK
from pricebands.operators import tuning as T
from pricebands.operators.arrival import arrival_lateness
from pricebands.operators.effects import word_price_effects
from pricebands.operators.graph import text_components
from pricebands.operators.levels import price_levels
from pricebands.operators.ordering import order_bands
from pricebands.operators.pooling import pooled_bands
from pricebands.operators.suggestions import suggest_targets
from pricebands.operators.summaries import price_shifts, read_price_summaries, store_price_summaries
from pricebands.operators.supply import daily_supply
from pricebands.plans.band_job import plan_band_run
from pricebands.plans.incremental import IncrementalBands
from pricebands.plans.keyed_table import KeyedTable
from pricebands.plans.materialize import checkpoint_small
from pricebands.plans.repairs import repair_effects
from pricebands.plans.workspace import run_folder
from pricebands.sources.tables import read_inputs, read_table

CFG = DEFAULT_CONFIG
KEY = "phone_model_id"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_posts")


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.resolve_targets(
        read_table(spark, data_dir, "price_targets"),
        read_table(spark, data_dir, "phone_main"),
        read_table(spark, data_dir, "phone_models"),
        CFG,
    )


# The band job, stage by stage.

def listings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a variant and their variant's starting count."""
    return Q.load_listings(_posts(spark, data_dir), CFG)


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings passing the quality rules, with starting and clean counts per variant."""
    return Q.load_and_clean(_posts(spark, data_dir), CFG)


def targets_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target bands keyed by variant."""
    return _targets(spark, data_dir)


def listings_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings with their target bands and catalogue names."""
    return plan_band_run(read_inputs(spark, data_dir), CFG, validate=False).enriched_listings


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched listings with their age in calendar months and recency weight."""
    return plan_band_run(read_inputs(spark, data_dir), CFG, validate=False).weighted_listings


def outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted listings within their variant's two-sigma limits, with survivor counts."""
    return plan_band_run(read_inputs(spark, data_dir), CFG, validate=False).trimmed_listings


def band_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated band per variant and target band, after overrides."""
    return plan_band_run(read_inputs(spark, data_dir), CFG, validate=False).bands


def band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated bands with their percentage errors against the targets."""
    return plan_band_run(read_inputs(spark, data_dir), CFG, validate=False).scores


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-weighted mean and deviation of the band error."""
    return plan_band_run(read_inputs(spark, data_dir), CFG, validate=False).summary


def price_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen-column band report, written to a new folder and read back."""
    from pricebands.plans.jobs import REPORT_FOLDER, read_report_csv, write_band_report

    output = run_folder(spark, "report")
    write_band_report(spark, read_inputs(spark, data_dir), output, CFG)
    return read_report_csv(spark, f"{output}/{REPORT_FOLDER}")


def _clean(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Clean listings (repeats stay), optionally narrowed."""
    rows = A.clean_rows(_posts(spark, data_dir), CFG)
    return rows.select(*columns) if columns else rows


def _counted_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings counted by variant, price and month, for several passes."""
    return checkpoint_small(S.count_listings(_clean(spark, data_dir)))


def _weighted_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _counted_clean(spark, data_dir)
    return S.add_recency_weights(clean, CFG, anchor=S.latest_timestamp_value(clean))


def _variant_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.recency_band(_weighted_clean(spark, data_dir), [KEY], CFG)


def weighted_mean_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted mean price per variant over clean listings."""
    return S.group_weighted_mean(_weighted_clean(spark, data_dir), [KEY])


def variant_recency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed recency-weighted band of every variant, without targets or overrides."""
    return _variant_bands(spark, data_dir).withColumnRenamed("survivors", "preprocess_posts_count")


def family_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed recency-weighted band per catalogue family, pooling its variants."""
    clean = _counted_clean(spark, data_dir)
    anchor = S.latest_timestamp_value(clean)
    families = read_table(spark, data_dir, "phone_models").select(F.col("id").alias(KEY), F.col("phone_id"))
    rows = clean.join(families, KEY, "inner")
    weighted = S.add_recency_weights(rows, CFG, anchor=anchor)
    bands = B.recency_band(weighted, ["phone_id"], CFG, extra_aggs=[F.count_distinct(KEY).alias("variants")])
    return bands.select("phone_id", "lower_bound", "upper_bound", "variants", "survivors")


def converged_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sigma trim repeated per variant until stable, then the band of the survivors."""
    return B.converged_trim(_weighted_clean(spark, data_dir), CFG)


def monthly_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variant's band at the end of every month, from a six-month window."""
    return H.monthly_band_history(_counted_clean(spark, data_dir), CFG)


def band_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each variant's band midpoint."""
    return H.band_month_over_month(checkpoint_small(monthly_band_history(spark, data_dir)))


def band_forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variant's band forecast for the month after the data ends."""
    return H.forecast_next_month(checkpoint_small(monthly_band_history(spark, data_dir)))


def listing_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct clean listing priced below, within or above its variant's band."""
    bands = checkpoint_small(_variant_bands(spark, data_dir))
    return A.price_position(_clean(spark, data_dir), bands, CFG)


def band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings inside, below and above their variant's band."""
    clean = _counted_clean(spark, data_dir)
    weighted = S.add_recency_weights(clean, CFG, anchor=S.latest_timestamp_value(clean))
    return A.band_calibration(clean, B.recency_band(weighted, [KEY], CFG), CFG)


def price_typo_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings outside their band that fit it after a tenfold price slip."""
    bands = checkpoint_small(_variant_bands(spark, data_dir))
    return A.price_typo_suspects(_posts(spark, data_dir), bands, CFG)


def storage_upgrade_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each variant costs than its family's cheapest variant."""
    bands = checkpoint_small(_variant_bands(spark, data_dir))
    return A.storage_upgrade_premium(bands, read_table(spark, data_dir, "phone_models"))


def variant_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank 10th, 50th and 90th percentile prices per variant."""
    return A.variant_price_quantiles(_clean(spark, data_dir, [KEY, "price"]))


def monthly_variant_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly listing volume and price level per variant."""
    return A.monthly_variant_price(_clean(spark, data_dir, ["post_id", KEY, "price", "created_at"]))


def variant_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares monthly price trend per variant."""
    return A.variant_price_trend(_clean(spark, data_dir, [KEY, "price", "created_at"]))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings per variant and one-million-wide price bucket."""
    return A.price_histogram(_clean(spark, data_dir, [KEY, "price"]))


def top_variants_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most listed variants of each month."""
    return A.top_variants_monthly(_clean(spark, data_dir, [KEY, "created_at"]))


def _branded(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return A.with_catalogue_brand(
        _clean(spark, data_dir, list(columns)),
        read_table(spark, data_dir, "phone_models"), read_table(spark, data_dir, "phone_main"), CFG,
    )


def brand_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly clean listing volume and exact median price per brand."""
    return A.brand_monthly_volume(_branded(spark, data_dir, [KEY, "price", "created_at"]))


def catalogue_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing counts and mean price per variant, family, brand and overall."""
    return A.catalogue_volume_rollup(_branded(spark, data_dir, [KEY, "phone_id", "price"]))


def target_coverage_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean listings per brand whose variant has a target band."""
    return A.target_coverage_by_brand(_branded(spark, data_dir, [KEY, "phone_id"]), _targets(spark, data_dir))


def untargeted_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants with clean listings but no target band."""
    return A.untargeted_variants(
        _clean(spark, data_dir, [KEY]), _targets(spark, data_dir), read_table(spark, data_dir, "phone_models")
    )


def band_error_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-weighted band error per product family."""
    return A.band_error_by_family(plan_band_run(read_inputs(spark, data_dir), CFG).scores)


def worst_bands_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty report rows whose band misses its target most."""
    return A.worst_bands(plan_band_run(read_inputs(spark, data_dir), CFG).report, 20)


def override_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands of overridden variants before and after their manual correction."""
    run = plan_band_run(read_inputs(spark, data_dir), CFG, validate=False)
    return B.override_effect(run.bands_before_overrides, run.bands, run.inputs.band_overrides)


def listing_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per variant surviving each stage of the band job."""
    run = plan_band_run(read_inputs(spark, data_dir), CFG, validate=False)
    return B.quality_funnel(_posts(spark, data_dir), run.targets, run.trim_limits, CFG)


# Catalogue and delivery checks.

def unmatched_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept target rows that resolve to no catalogue variant, with the reason."""
    return C.unmatched_targets(
        read_table(spark, data_dir, "price_targets"), read_table(spark, data_dir, "phone_main"),
        read_table(spark, data_dir, "phone_models"), CFG,
    )


def duplicate_target_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants resolving to more than one target band row."""
    return C.duplicate_target_bands(_targets(spark, data_dir))


def catalogue_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants whose family is missing from the family table."""
    return C.catalogue_orphans(read_table(spark, data_dir, "phone_models"), read_table(spark, data_dir, "phone_main"))


def variant_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family, RAM and storage combinations held by several variant ids."""
    return C.variant_key_collisions(read_table(spark, data_dir, "phone_models"))


def nickname_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family names that are ambiguous or spelt inconsistently."""
    return C.nickname_conflicts(read_table(spark, data_dir, "phone_main"))


def family_mismatch_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose family disagrees with their variant's catalogue family."""
    return C.family_mismatch_listings(_posts(spark, data_dir), read_table(spark, data_dir, "phone_models"), CFG)


def targets_parse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose bound text is not a number, and whether the run would fail."""
    return C.target_parse_problems(read_table(spark, data_dir, "price_targets"), CFG)


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected listing with the first rule it breaks, written to a table of its own."""
    table = f"{run_folder(spark, 'quarantine')}/rejected_listings"
    rejected = Q.quarantine(_posts(spark, data_dir), CFG)
    rejected.write.parquet(table)
    return spark.read.schema(rejected.schema).parquet(table)


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and listings breaking each quality rule."""
    return Q.rejection_counts(_posts(spark, data_dir), CFG)


def blocked_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and variants whose description contains each blocked term."""
    return Q.blocked_term_counts(_posts(spark, data_dir), CFG)


def blocklist_spelling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings passing the blocked-term rule only through Arabic letter spellings."""
    return Q.blocklist_spelling_gaps(_posts(spark, data_dir), CFG)


def listing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct values per listing column."""
    return A.listing_null_profile(_posts(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings delivered more than once."""
    return A.duplicate_listings(_posts(spark, data_dir))


def listings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing id."""
    return A.dedup_listings(_posts(spark, data_dir))


def description_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search form of each listing's description."""
    from pricebands.functions.text import normalize_text

    rows = _posts(spark, data_dir).where(F.col("description").isNotNull()).select("post_id", "description")
    return rows.dropDuplicates(["post_id"]).select("post_id", normalize_text("description").alias("norm_text"))


def description_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description texts reused by at least three listings."""
    from pricebands.functions.text import squeeze_whitespace

    rows = _posts(spark, data_dir).select("post_id", KEY, F.lower(squeeze_whitespace("description")).alias("text_key"))
    rows = rows.where(F.col("text_key").isNotNull() & (F.col("text_key") != ""))
    out = rows.groupBy("text_key").agg(F.count_distinct("post_id").alias("posts"), F.count_distinct(KEY).alias("variants"))
    return out.where(F.col("posts") >= 3)


# Edits and withdrawals.

def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_changes")


def listing_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each listing: edits and withdrawals merged into a table keyed by listing."""
    table = KeyedTable(spark, run_folder(spark, "listing-table"), ["post_id"])
    CH.merge_changes(table, _posts(spark, data_dir), _changes(spark, data_dir))
    return table.read()


def current_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band report over the current state of the listings."""
    from dataclasses import replace

    inputs = read_inputs(spark, data_dir)
    current = CH.apply_changes(inputs.market_posts, _changes(spark, data_dir)).drop("last_changed_at")
    return plan_band_run(replace(inputs, market_posts=current), CFG).report


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history summary of each edited listing."""
    return CH.listing_price_changes(_posts(spark, data_dir), _changes(spark, data_dir))


def variant_withdrawal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each variant's listings that were withdrawn."""
    return CH.withdrawal_rate(_posts(spark, data_dir), _changes(spark, data_dir))


def time_to_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long listings of each variant stay up before withdrawal."""
    return CH.time_to_withdrawal(_posts(spark, data_dir), _changes(spark, data_dir))


def daily_market_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of each variant that are up at the end of each day, and their mean price."""
    posts, changes = _posts(spark, data_dir), _changes(spark, data_dir)
    times = posts.select("created_at").unionByName(changes.select(F.col("changed_at").alias("created_at")))
    return daily_supply(posts, changes, F.to_date(S.latest_timestamp_value(times)), CFG)


# Approximate statistics.

def approx_variant_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched 10th, 50th and 90th percentile prices per variant."""
    return SK.approx_quantiles(_clean(spark, data_dir, [KEY, "price"]))


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct description texts per variant."""
    return SK.approx_distinct_descriptions(_clean(spark, data_dir, [KEY, "description"]))


def heavy_hitter_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants drawing at least one percent of clean listings."""
    return SK.heavy_hitters(_clean(spark, data_dir, [KEY]))


def approx_brand_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median clean price per brand and month."""
    return SK.approx_brand_monthly_median(_branded(spark, data_dir, [KEY, "price", "created_at"]))


def stratified_listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to one hundred random clean listings per variant, reproducible by seed."""
    return SK.stratified_sample(_clean(spark, data_dir, ["post_id", KEY, "price"]), 100, seed=42)


def listing_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings delivered more than a day after newer ones."""
    from pricebands.sources.tables import SCHEMAS, table_path

    rows = spark.read.schema(SCHEMAS["market_posts"]).parquet(table_path(data_dir, "market_posts")).select(
        "post_id", "created_at", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    return arrival_lateness(rows, ["_file", "_row"])


def reposted_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of variants linked by sellers reusing the same description text."""
    return text_components(_posts(spark, data_dir), 20)


# Jobs that write: report sink, job runs, restarts and partitioned tables.

def report_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band report written twice into its own folder as one CSV file, read back."""
    from pricebands.plans.jobs import read_report_csv
    from pricebands.sources.csv import write_report_csv

    folder = f"{run_folder(spark, 'report-sink')}/band_report"
    report = plan_band_run(read_inputs(spark, data_dir), CFG).report
    write_report_csv(report, folder)
    write_report_csv(report, folder)
    return read_report_csv(spark, folder)


def band_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole band job into a fresh output folder; one row of status and error summary."""
    from pricebands.plans.jobs import run_band_job

    return run_band_job(spark, data_dir, run_folder(spark, "band-job"), CFG).to_frame(spark)


def price_band_report_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band job stopped after each of its stages in turn and started again until it is done."""
    from pricebands.plans.jobs import REPORT_FOLDER, STAGES, StageStop, read_report_csv, write_band_report

    inputs = read_inputs(spark, data_dir)
    work, output = run_folder(spark, "resume-work"), run_folder(spark, "resume-out")
    for stage in (*STAGES, None):
        try:
            write_band_report(spark, inputs, output, CFG, work_dir=work, stop_after=stage)
        except StageStop:
            pass
    return read_report_csv(spark, f"{output}/{REPORT_FOLDER}")


def listings_monthly_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings written (twice) to a table partitioned by posting month; rows per month."""
    from pricebands.plans.jobs import partitioned_monthly_write

    folder = run_folder(spark, "monthly-listings")
    clean = listings_clean(spark, data_dir)
    partitioned_monthly_write(clean, folder)
    partitioned_monthly_write(clean, folder)
    table = spark.read.parquet(folder)
    return table.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("post_id").alias("posts"))


# Point-in-time tables, incremental refresh and learnt models.

def _month_span(df: DataFrame, *cols: str) -> tuple[int, int]:
    """First and last absolute month number over the timestamp columns ``cols``."""
    first = df.agg(*[F.min(H.month_index(c)).alias(f"a{i}") for i, c in enumerate(cols)],
                   *[F.max(H.month_index(c)).alias(f"b{i}") for i, c in enumerate(cols)]).first()
    lows = [first[f"a{i}"] for i in range(len(cols)) if first[f"a{i}"] is not None]
    highs = [first[f"b{i}"] for i in range(len(cols)) if first[f"b{i}"] is not None]
    return min(lows), max(highs)


def monthly_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-month state of all live listings, written partitioned by snapshot month."""
    from pricebands.operators.snapshots import month_end_snapshots

    posts, changes = _posts(spark, data_dir), _changes(spark, data_dir)
    first, _ = _month_span(posts, "created_at")
    _, last = _month_span(posts.select("created_at").unionByName(changes.select(F.col("changed_at").alias("created_at"))), "created_at")
    snaps = month_end_snapshots(posts, changes, first, last)
    folder = run_folder(spark, "snapshots")
    # With a file open for each month, a task needn't sort its rows by month before it writes them.
    open_files = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(open_files)
    spark.conf.set(open_files, last - first + 2)  # at the limit itself, Spark begins to sort
    try:
        (snaps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_month").parquet(folder, compression="zstd"))
    finally:
        spark.conf.set(open_files, before)
    return spark.read.parquet(folder).select("snapshot_month", "post_id", KEY, "price", "is_original")


def band_table_merge(spark: SparkSession, data_dir: str, runs: int = 6) -> DataFrame:
    """A band table keyed by variant, merged from the monthly runs of the data's last months."""
    from pricebands.operators.snapshots import cumulative_monthly_bands

    clean = _counted_clean(spark, data_dir)
    _, last = _month_span(clean, "created_at")
    months = list(range(last - runs + 1, last + 1))
    all_runs = checkpoint_small(cumulative_monthly_bands(clean, months, CFG))
    table = KeyedTable(spark, run_folder(spark, "band-table"), [KEY])
    for version, m in enumerate(months):
        run = all_runs.where(F.col("as_of") == H.month_of_index(F.lit(m)))
        table.merge(run.select(KEY, "lower_bound", "upper_bound", "preprocess_posts_count", "as_of"), version)
    return table.read().select(KEY, "lower_bound", "upper_bound", "preprocess_posts_count", "as_of")


def incremental_band_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands of all variants, refreshed day by day as listings arrive."""
    bands = IncrementalBands(spark, run_folder(spark, "daily-bands"), CFG)
    bands.apply_days(_posts(spark, data_dir))
    return bands.read()


def _price_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Held-out clean listings (post_id divisible by 5) with predicted prices, and the training rows."""
    from pricebands.operators.learning import fit_price_model, predict_price

    families = read_table(spark, data_dir, "phone_models").select(F.col("id").alias(KEY), F.col("phone_id").alias("family"))
    rows = _clean(spark, data_dir, ["post_id", KEY, "price", "created_at"]).where(F.col("created_at").isNotNull())
    rows = checkpoint_small(rows.dropDuplicates(["post_id"]).join(families, KEY, "left"))
    test = F.col("post_id") % 5 == 0
    return predict_price(rows.where(test), fit_price_model(rows.where(~test))), rows.where(~test)


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted asking price of held-out clean listings."""
    predicted, _ = _price_predictions(spark, data_dir)
    return predicted.where(F.col("predicted_price") > 0).select("post_id", "predicted_price")


def listing_price_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out median error of the price model next to that of per-variant medians."""
    return M.price_model_quality(*_price_predictions(spark, data_dir))


def band_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants whose band midpoint moved by more than a tenth within a month."""
    return M.band_drift_alerts(checkpoint_small(monthly_band_history(spark, data_dir)))


def band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's bands against the listings of the following month."""
    clean = _counted_clean(spark, data_dir)
    return M.backtest_bands(H.monthly_band_history(clean, CFG), clean)


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly like-for-like price index of the market and of each brand."""
    return M.market_price_index(_branded(spark, data_dir, [KEY, "price", "created_at"]))


def listing_variant_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that name no known variant, with the one their family, RAM and storage leave."""
    return M.recover_variants(_posts(spark, data_dir), read_table(spark, data_dir, "phone_models"))


def listing_authenticity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that listings without an originality flag are for genuine phones."""
    from pricebands.operators.learning import fit_authenticity, score_authenticity

    posts = _posts(spark, data_dir).dropDuplicates(["post_id"])
    model = fit_authenticity(posts.where(F.col("is_original").isNotNull()))
    scored = score_authenticity(posts.where(F.col("is_original").isNull()), model)
    return scored.select("post_id", KEY, "p_original", (F.col("p_original") >= 0.5).alias("predicted_original"))


def report_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each row of the band report breaks, checked before release."""
    return B.report_checks(plan_band_run(read_inputs(spark, data_dir), CFG).report)


def band_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of all bands against the targets for each combination of decay rate, trim and band widths."""
    run = plan_band_run(read_inputs(spark, data_dir), CFG, validate=False)
    return T.search_settings(
        run.enriched, run.inputs.band_overrides, S.latest_timestamp_value(run.listings), decay_rates=(0, 0.05, 0.1, 0.2, 0.4),
        trim_widths=(1.5, 2, 3), lower_widths=(0.4, 0.8, 1.2), upper_widths=(0.8, 1.2, 1.6), cfg=CFG)


def band_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the bounds of each variant would move by chance alone."""
    weighted = _weighted_clean(spark, data_dir)
    return T.band_confidence(weighted, B.recency_band(weighted, [KEY], CFG), cfg=CFG)


def time_on_market_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether listings below their band are withdrawn sooner than those within or above it."""
    posts, changes = _posts(spark, data_dir), _changes(spark, data_dir)
    bands = checkpoint_small(_variant_bands(spark, data_dir))
    positions = A.price_position(_clean(spark, data_dir), bands, CFG, keep=["created_at"])
    end = posts.select("created_at").unionByName(changes.select(F.col("changed_at").alias("created_at")))
    return M.time_on_market(positions, changes, S.latest_timestamp_value(end))


def blocklist_term_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose listings are priced below the band unusually often."""
    return M.blocked_term_candidates(_posts(spark, data_dir), checkpoint_small(_variant_bands(spark, data_dir)), CFG)


def description_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each word of a description raises or lowers the price of the same variant in the same month."""
    rows = _clean(spark, data_dir).where(F.col("description").isNotNull() & F.col("created_at").isNotNull())
    return word_price_effects(rows.dropDuplicates(["post_id"]), cfg=CFG)


# Bands made more useful: thin variants, price levels, capacities, deliveries and lost names.

def _trimmed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted clean listings within their variant's trim limits."""
    return B.apply_trim(_weighted_clean(spark, data_dir), [KEY], CFG)


def pooled_variant_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands of all variants, those of few listings drawn towards their family and the market."""
    return pooled_bands(_weighted_clean(spark, data_dir), read_table(spark, data_dir, "phone_models"), cfg=CFG)


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting price levels of each variant, with the months they cover."""
    return price_levels(_trimmed_clean(spark, data_dir))


def capacity_ordered_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands changed as little as possible so that more RAM or storage never costs less."""
    return order_bands(variant_recency_band(spark, data_dir), read_table(spark, data_dir, "phone_models"))


def price_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's prices lie from those of the six months before, from stored summaries."""
    folder = run_folder(spark, "price-summaries")
    store_price_summaries(_posts(spark, data_dir), folder)
    return price_shifts(read_price_summaries(spark, folder))


def relisted_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawn phones that were listed again."""
    return RL.relisted_phones(_posts(spark, data_dir), _changes(spark, data_dir))


def target_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue variants with the most similar names for each target that resolves to none."""
    return suggest_targets(unmatched_targets(spark, data_dir), read_table(spark, data_dir, "phone_main"),
                           read_table(spark, data_dir, "phone_models"))


def input_repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error of the band job with each combination of repaired inputs."""
    return repair_effects(read_inputs(spark, data_dir), _changes(spark, data_dir), CFG)
