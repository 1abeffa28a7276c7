"""Point-in-time views of listings: month-end snapshots and cumulative monthly band runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.expressions import exp_decay
from pricebands.operators.bands import recency_band
from pricebands.operators.history import month_index, month_of_index
from pricebands.operators.stats import row_count

KEY = "phone_model_id"


def month_end_snapshots(listings: DataFrame, changes: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """State of every live listing at the end of each month from ``first_month`` to ``last_month``
    (absolute month numbers), after the changes made by then.

    Each listing's history is cut into intervals in which one state holds (its own values until
    its first change, then each change until the next one); every interval is expanded to the
    month ends it covers, so the work is proportional to the output. Listings and changes are
    brought together once, as one time line for each listing.
    """
    own = listings.where(F.col("created_at").isNotNull()).select(
        "post_id", KEY, "created_at", F.lit(None).cast("timestamp_ntz").alias("_from"), F.lit(None).cast("long").alias("change_id"),
        "price", "is_original", F.lit(False).alias("is_deleted"))
    later = changes.select("post_id", F.col("changed_at").alias("_from"), "change_id", "price", "is_original", "is_deleted")
    line = Window.partitionBy("post_id").orderBy("_from", "change_id")  # the listing itself comes first
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = F.struct("_from", "change_id")
    spans = own.unionByName(later, allowMissingColumns=True).select(
        "post_id", "price", "is_original", "is_deleted", "_from", event.alias("_event"), F.lead(event).over(line).alias("_then"),
        *[F.first(c).over(so_far).alias(c) for c in (KEY, "created_at")])
    # Of copies, the last one holds. Changes of unknown listings have no date of posting.
    spans = spans.where(F.col("created_at").isNotNull() & ~F.col("is_deleted") & ~F.col("_event").eqNullSafe(F.col("_then")))
    start = F.greatest(
        F.coalesce(month_index("_from"), F.lit(first_month)), month_index("created_at"), F.lit(first_month)
    )
    stop = F.least(F.coalesce(month_index("_then._from") - 1, F.lit(last_month)), F.lit(last_month))
    out = spans.where(start <= stop).select("post_id", KEY, "price", "is_original", F.explode(F.sequence(start, stop)).alias("_m"))
    return out.select(month_of_index("_m").alias("snapshot_month"), "post_id", KEY, "price", "is_original")


def cumulative_monthly_bands(clean: DataFrame, months: list[int], cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """``variant_recency_band`` as of the end of each month in ``months`` (absolute numbers).

    Each listing joins every run whose month it does not postdate; every run is weighted from
    its own newest listing. One grouped trim and band over (run, variant) gives all runs.
    """
    rows = clean.where(F.col("created_at").isNotNull()).select(
        KEY, "price", "created_at", row_count(clean).alias("rows"), month_index("created_at").alias("_mi"))
    runs = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m >= F.col("_mi"))
    tagged = rows.select(KEY, "price", "created_at", "rows", F.explode(runs).alias("_run"))
    anchors = tagged.groupBy("_run").agg(F.max("created_at").alias("_anchor"))
    tagged = tagged.join(F.broadcast(anchors), "_run")
    diff = (F.year("_anchor") - F.year("created_at")) * 12 + F.month("_anchor") - F.month("created_at")
    weighted = tagged.withColumn("weight", exp_decay(diff, cfg.decay_rate))
    bands = recency_band(weighted, ["_run", KEY], cfg)
    return bands.select(month_of_index("_run").alias("as_of"), KEY, "lower_bound", "upper_bound",
                        F.col("survivors").alias("preprocess_posts_count"))
