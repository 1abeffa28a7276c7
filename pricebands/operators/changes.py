"""Listing edits and withdrawals: the current state of each listing and its change history.

Each change row is the whole new image of a listing. The change in force is the one with
the greatest ``changed_at``, ties broken by the greater ``change_id``; a repeated delivery of
a change is the same change. Picking it is a ``max_by`` aggregate, so a listing with many
changes is combined on the map side rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.operators.analytics import exact_medians
from pricebands.plans.materialize import checkpoint_small

KEY = "phone_model_id"
STATE_COLUMNS = ["price", "is_original", "description", "is_deleted"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change id (repeated deliveries are identical)."""
    return changes.dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame, known_posts: DataFrame | None = None) -> DataFrame:
    """The change in force per listing: ``post_id``, its values and ``last_changed_at``.

    Works on repeated deliveries as they are: a repeat is equal in every column, so it
    cannot change which change wins.
    """
    order = F.struct("changed_at", "change_id")
    latest = changes.groupBy("post_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS, "changed_at", "change_id"), order).alias("c")
    )
    out = latest.select(
        "post_id", *[F.col(f"c.{c}").alias(c) for c in STATE_COLUMNS],
        F.col("c.changed_at").alias("last_changed_at"), F.col("c.change_id").alias("last_change_id"),
    )
    if known_posts is not None:
        out = out.join(known_posts.select("post_id"), "post_id", "left_semi")
    return out


def apply_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of each distinct listing: edits applied, withdrawn listings removed."""
    base = listings.dropDuplicates(["post_id"])
    latest = latest_changes(changes)
    joined = base.join(latest.select("post_id", *[F.col(c).alias(f"_{c}") for c in STATE_COLUMNS],
                                     "last_changed_at"), "post_id", "left")
    changed = F.col("last_changed_at").isNotNull()
    out = joined.where(~F.coalesce(F.col("_is_deleted"), F.lit(False)))
    return out.select(
        "post_id", "phone_id", KEY, "ram", "internal_memory",
        *[F.when(changed, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("price", "is_original", "description")],
        "created_at", "last_changed_at",
    )


def merge_changes(table, listings: DataFrame, changes: DataFrame, version: int = 0) -> None:
    """Merge listings and their changes into ``table``, keyed by ``post_id``.

    Listings that the table does not have are added, and every listing named by a change takes
    its newest state or is removed. Merging the same version again leaves the table unchanged.
    """
    def combine(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        if current is None:
            return updates
        touched = listings.select("post_id").distinct()
        return current.join(touched, "post_id", "left_anti").unionByName(updates)

    table.merge(apply_changes(listings, changes), version, combine)


def withdrawn_listings(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct listings whose change in force is a withdrawal, with that change's time."""
    base = listings.dropDuplicates(["post_id"]).select("post_id", KEY, "created_at")
    latest = latest_changes(changes).where(F.col("is_deleted")).select("post_id", F.col("last_changed_at").alias("deleted_at"))
    return base.join(latest, "post_id", "inner")


def withdrawal_rate(listings: DataFrame, changes: DataFrame) -> DataFrame:
    base = listings.where(F.col(KEY).isNotNull()).dropDuplicates(["post_id"]).select("post_id", KEY)
    latest = latest_changes(changes).select("post_id", "is_deleted")
    rows = base.join(latest, "post_id", "left")
    out = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.coalesce(F.col("is_deleted"), F.lit(False))).alias("withdrawn")
    )
    return out.withColumn("rate", F.col("withdrawn") / F.col("posts"))


def time_to_withdrawal(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Days from posting to withdrawal per variant: count, median and maximum."""
    rows = withdrawn_listings(listings, changes).where(F.col(KEY).isNotNull() & F.col("created_at").isNotNull())
    days = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("deleted_at")) / 1e6 / 86400
    rows = checkpoint_small(rows.select(KEY, days.alias("days")))
    medians = exact_medians(rows, [KEY], "days").withColumnRenamed("median", "median_days")
    return rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("withdrawn"), F.max("days").alias("max_days")).join(medians, KEY).select(
        KEY, "withdrawn", "median_days", "max_days")


def listing_price_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per edited listing: its own price, the latest edited price and the number of price edits."""
    priced = distinct_changes(changes).where(~F.col("is_deleted") & F.col("price").isNotNull())
    per_post = priced.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("price_changes"),
        F.max_by("price", F.struct("changed_at", "change_id")).alias("last_price"),
    )
    base = listings.dropDuplicates(["post_id"]).select("post_id", F.col("price").alias("first_price"))
    out = base.join(per_post, "post_id", "inner")
    fp = F.col("first_price")
    pct = F.when(fp.isNotNull() & ~F.isnan(fp) & (fp != 0), (F.col("last_price") / fp - 1) * 100)
    return out.select("post_id", "first_price", "last_price", "price_changes", pct.alias("change_pct"))


def _positive(c):
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def price_drop_alerts(listings: DataFrame, changes: DataFrame, cut: float = 0.9) -> DataFrame:
    """Edits that cut a listing's price to at most ``cut`` times the price before them."""
    from pyspark.sql import Window

    ch = distinct_changes(changes)
    base = listings.dropDuplicates(["post_id"]).select("post_id", F.col("price").alias("_listing_price"))
    ch = ch.join(base, "post_id", "left")
    # A listing's changes are few; ordering them per listing is a small sort per key.
    w = Window.partitionBy("post_id").orderBy("changed_at", "change_id")
    prev = F.lag("price").over(w)
    first = F.row_number().over(w) == 1
    ch = ch.withColumn("old_price", F.when(first, F.col("_listing_price")).otherwise(prev))
    old, new = F.col("old_price"), F.col("new_price")
    ch = ch.withColumn("new_price", F.col("price"))
    return ch.where(~F.col("is_deleted") & _positive(old) & _positive(new) & (new <= F.lit(cut) * old)).select(
        "post_id", "change_id", "changed_at", "old_price", "new_price"
    )
