"""Bands through time: month-end bands from a trailing window, and their month-over-month change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import exp_decay
from pricebands.operators.bands import recency_band
from pricebands.operators.stats import row_count

KEY = "phone_model_id"


def month_index(ts) -> Column:
    """Absolute calendar month number (year * 12 + month - 1) of a timestamp or date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 12 + F.month(c) - 1


def month_of_index(idx) -> Column:
    """First day of the month with absolute number ``idx``."""
    c = F.col(idx) if isinstance(idx, str) else idx
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def monthly_band_history(clean: DataFrame, cfg: BandConfig = DEFAULT_CONFIG, window_months: int = 6) -> DataFrame:
    """Each variant's band at every month M, from listings of M and the months before it.

    Every listing is copied into the (at most ``window_months``) months whose window holds it,
    weighted by its age at that month; one grouped trim and band per (variant, month) follows.
    Months run from the first to the last posting month of the input.
    """
    rows = clean.where(F.col("created_at").isNotNull()).select(
        KEY, "price", month_index("created_at").alias("_mi"), row_count(clean).alias("rows"))
    last = rows.select(F.max("_mi")).scalar()
    months = F.sequence(F.col("_mi"), F.least(F.col("_mi") + (window_months - 1), last))
    exploded = rows.select(KEY, "price", "_mi", "rows", F.explode(months).alias("_at"))
    weighted = exploded.withColumn("weight", exp_decay(F.col("_at") - F.col("_mi"), cfg.decay_rate))
    bands = recency_band(weighted, [KEY, "_at"], cfg)
    return bands.select(KEY, month_of_index("_at").alias("month"), "lower_bound", "upper_bound", "survivors")


def band_month_over_month(history: DataFrame) -> DataFrame:
    """Change of each variant's band midpoint from the calendar month before."""
    mids = history.where(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()).select(
        KEY, "month", ((F.col("lower_bound") + F.col("upper_bound")) / 2).alias("mid")
    )
    prev = mids.select(KEY, F.add_months("month", 1).alias("month"), F.col("mid").alias("prev_mid"))
    out = mids.join(prev, [KEY, "month"], "left")
    pm = F.col("prev_mid")
    return out.select(
        KEY, "month", "mid", "prev_mid",
        F.when(pm.isNotNull() & (pm != 0), (F.col("mid") - pm) / F.abs(pm) * 100).alias("change_pct"),
    )


def forecast_next_month(history: DataFrame, months_used: int = 6) -> DataFrame:
    """Each variant's band for the month after the history ends.

    The midpoint follows the least-squares line through the variant's own last ``months_used``
    month-end midpoints to the month after them (carried forward when there is only one), and the
    band keeps their average width. A variant that was not listed lately keeps that value: its
    trend is not drawn out over the months without listings. ``basis_months`` tells how many
    months the forecast rests on, and ``last_month`` which was the last.
    """
    rows = history.where(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()).select(
        KEY, month_index("month").alias("_mi"),
        ((F.col("lower_bound") + F.col("upper_bound")) / 2).alias("_mid"),
        ((F.col("upper_bound") - F.col("lower_bound")) / 2).alias("_half"),
    )
    last = history.select(F.max(month_index("month"))).scalar()
    target = last + 1
    newest = Window.partitionBy(KEY).orderBy(F.desc("_mi"))
    recent = rows.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= months_used)
    fit = recent.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("basis_months"),
        F.regr_slope("_mid", "_mi").alias("_slope"),
        F.regr_intercept("_mid", "_mi").alias("_icpt"),
        F.max_by("_mid", "_mi").alias("_last_mid"),
        F.max("_mi").alias("_last"),
        F.avg("_half").alias("_half"),
    )
    mid = F.when(F.col("_slope").isNotNull(), F.col("_icpt") + F.col("_slope") * (F.col("_last") + 1)).otherwise(F.col("_last_mid"))
    return fit.select(
        KEY, month_of_index(target).alias("month"),
        F.bround(mid - F.col("_half"), 0).alias("lower_bound"),
        F.bround(mid + F.col("_half"), 0).alias("upper_bound"),
        F.bround(mid, 0).alias("mid"),
        "basis_months", month_of_index("_last").alias("last_month"),
    )
