"""The building blocks of the band job, each as a query over the input tables.

They expose one operator at a time on whole tables, for inspection and testing of that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG
from pricebands.functions.expressions import (
    calendar_month_diff, exp_decay, normalize_key, parse_grouped_number, round_half_even, sigma_band,
)
from pricebands.operators import catalogue as C
from pricebands.operators import cleaning as Q
from pricebands.operators import stats as S
from pricebands.operators.joins import attach_group_stats
from pricebands.plans.band_job import plan_band_run
from pricebands.sources.tables import read_inputs, read_table

CFG = DEFAULT_CONFIG
KEY = "phone_model_id"


def _posts(spark, data_dir):
    return read_table(spark, data_dir, "market_posts")


def filter_original(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.filter_original(_posts(spark, data_dir))


def filter_price_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.filter_price_present(_posts(spark, data_dir))


def filter_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.filter_price_range(_posts(spark, data_dir), CFG)


def filter_price_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.filter_price_sentinel(_posts(spark, data_dir), CFG)


def filter_text_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.filter_text_blocklist(_posts(spark, data_dir), CFG)


def filter_not_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.kept_targets(read_table(spark, data_dir, "price_targets"), CFG)


def join_family(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = C.parse_target_bounds(C.kept_targets(read_table(spark, data_dir, "price_targets"), CFG))
    return C.join_family(targets, read_table(spark, data_dir, "phone_main"), CFG)


def join_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.join_variant(join_family(spark, data_dir), read_table(spark, data_dir, "phone_models"), CFG)


def parse_grouped_number_query(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = C.kept_targets(read_table(spark, data_dir, "price_targets"), CFG)
    return kept.select("lower_text", parse_grouped_number("lower_text").alias("lower"),
                       "upper_text", parse_grouped_number("upper_text").alias("upper"))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "post_id", normalize_key(F.col("phone_id").cast("string")).alias("phone_id"),
        normalize_key(F.col(KEY).cast("string")).alias(KEY))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.group_count(_posts(spark, data_dir).where(F.col(KEY).isNotNull()), [KEY])


def group_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the clean prices of each variant."""
    return S.group_stddev(Q.load_and_clean(_posts(spark, data_dir), CFG), [KEY])


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).agg(F.max("created_at").alias("latest_created_at"))


def calendar_age(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    anchor = S.latest_timestamp_value(posts)
    months = calendar_month_diff(anchor, "created_at")
    return posts.select("post_id", "created_at", months.alias("month_diff"),
                        exp_decay(months, CFG.decay_rate).alias("weight"))


def join_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Q.load_and_clean(_posts(spark, data_dir), CFG).select(KEY, "post_id", "price")
    return attach_group_stats(rows, [KEY], [F.count(F.lit(1)).alias("rows"), F.stddev_samp("price").alias("stddev")],
                              CFG.broadcast_max_rows)


def window_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    run = plan_band_run(read_inputs(spark, data_dir), CFG, validate=False)
    return S.window_group_stats(run.weighted_listings, [KEY])


def attach_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    run = plan_band_run(read_inputs(spark, data_dir), CFG)
    return S.attach_global_stats(run.scores.where(F.col("error").isNotNull()), "error")


def sigma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Q.load_and_clean(_posts(spark, data_dir), CFG)
    stats = rows.groupBy(KEY).agg(F.avg("price").alias("m"), F.stddev_samp("price").alias("s"))
    lo, hi = sigma_band("m", "s", *CFG.band_sigmas)
    return stats.select(KEY, round_half_even("m").alias("mean"), lo.alias("lower_bound"), hi.alias("upper_bound"))
