"""Recency weights, group statistics and table-wide scalars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import calendar_month_diff, exp_decay, weighted_mean

KEY = "phone_model_id"


def latest_timestamp(df: DataFrame, ts: str = "created_at"):
    """The newest timestamp of the table, as a scalar-subquery column."""
    return df.select(F.max(ts)).scalar()


def latest_timestamp_value(df: DataFrame, ts: str = "created_at"):
    """The newest timestamp of the table, computed now and returned as a literal column.

    One small aggregation job; plans that use the anchor in several places then carry a
    constant instead of re-running a subquery in each of them.
    """
    value = df.agg(F.max(ts).alias("a")).first()["a"]
    return F.lit(value).cast("timestamp_ntz") if value is not None else F.lit(None).cast("timestamp_ntz")


def add_recency_weights(df: DataFrame, cfg: BandConfig = DEFAULT_CONFIG, ts: str = "created_at",
                        anchor=None) -> DataFrame:
    """Add ``month_diff`` (calendar months back from the anchor) and ``weight``.

    The anchor defaults to the newest timestamp of ``df`` itself, computed once as a scalar
    subquery; rows without a timestamp get NULL for both.
    """
    a = latest_timestamp(df, ts) if anchor is None else anchor
    return df.withColumn("month_diff", calendar_month_diff(a, ts)).withColumn(
        "weight", exp_decay("month_diff", cfg.decay_rate)
    )


def count_listings(listings: DataFrame, keys=("phone_model_id",)) -> DataFrame:
    """Listings as counts: ``keys``, ``price``, ``created_at`` (start of the month) and ``rows``.

    Everything the band rules ask of a listing is its price and its calendar month, so listings
    that agree in these become one row. A variant with a million listings shrinks to its
    distinct prices and months before anything is shuffled or kept.
    """
    month = F.date_trunc("month", "created_at").cast("timestamp_ntz").alias("created_at")
    return listings.groupBy(*keys, "price", month).agg(F.count(F.lit(1)).alias("rows"))


def row_count(df: DataFrame):
    """How many listings each row of ``df`` stands for: its column ``rows``, or 1 without one."""
    return F.col("rows") if "rows" in df.columns else F.lit(1)


def centred(df: DataFrame, keys) -> DataFrame:
    """Counted listings with ``_centre``, their group's mean price; other listings unchanged.

    ``price_deviation`` measures distances from it. Sums of squared prices would lose the spread
    of a group whose prices are large and lie close together. Rows with a NULL key are left out.
    """
    if "rows" not in df.columns:
        return df
    df = df.drop("_centre")
    return df.join(df.groupBy(*keys).agg(weighted_mean("price", "rows").alias("_centre")), list(keys))


def price_deviation(df: DataFrame):
    """Aggregate: sample deviation of ``price`` over the listings of ``df``; NULL for one listing.

    Counted listings must have been ``centred``.
    """
    if "rows" not in df.columns:
        return F.stddev_samp("price")
    price, rows, off = F.col("price"), F.col("rows"), F.col("price") - F.col("_centre")
    n, rest = F.sum(F.when(price.isNotNull(), rows)), F.sum(off * rows)
    squares = F.greatest(F.sum(off * off * rows) - rest * rest / n, F.lit(0.0))
    return F.when(n > 1, F.when(F.min(price) == F.max(price), 0.0).otherwise(F.sqrt(squares / (n - 1))))


def group_weighted_mean(df: DataFrame, keys, value: str = "price", weight: str = "weight") -> DataFrame:
    """Per-group ``sum(value * weight) / sum(weight)`` over rows with a weight, and that row count."""
    rows = row_count(df)
    return df.groupBy(*keys).agg(
        weighted_mean(value, F.col(weight) * rows).alias("weighted_mean"),
        F.coalesce(F.sum(F.when(F.col(weight).isNotNull(), rows)), F.lit(0)).cast("long").alias("weighted_rows"),
    )


def group_stddev(df: DataFrame, keys, value: str = "price") -> DataFrame:
    """Per-group sample standard deviation (n - 1); NULL for a single row."""
    return df.groupBy(*keys).agg(F.stddev_samp(value).alias("stddev"))


def group_count(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def window_group_stats(df: DataFrame, keys, value: str = "price", weight: str = "weight") -> DataFrame:
    """Each row with its group's count, weighted mean and sample deviation.

    The groups are aggregated first and joined back, so a group that holds a large share of the
    rows is never sorted in one task. Rows with a NULL key are left out.
    """
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_rows"), weighted_mean(value, weight).alias("group_weighted_mean"),
        F.stddev_samp(value).alias("group_stddev"))
    return df.join(stats, list(keys)).select(*df.columns, "group_rows", "group_weighted_mean", "group_stddev")


def attach_global_stats(df: DataFrame, value: str) -> DataFrame:
    """Each row with the table-wide mean and sample deviation of ``value`` (scalar subqueries)."""
    stats = df.agg(F.avg(value).alias("m"), F.stddev_samp(value).alias("s"))
    return df.withColumns({
        f"global_mean_{value}": stats.select("m").scalar(),
        f"global_stddev_{value}": stats.select("s").scalar(),
    })
