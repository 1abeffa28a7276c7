"""How many listings of each variant are up on each day, and what they ask, after edits and withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig

KEY = "phone_model_id"
# Cents of cents: sums of such decimals are exact, so adding and taking away prices leaves no rest.
MONEY = "decimal(20,8)"


def listing_states(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """The states of each listing with the days on whose ends they hold: ``since`` up to before ``until``.

    A listing starts with its own price on the day it was created. Of the changes of one day only the
    last one lasts until its end, so a listing has at most one state for each day, however often it was
    edited. Changes dated before the listing was created take effect with it. ``until`` is null for the
    state that still holds.
    """
    own = listings.where(F.col("created_at").isNotNull() & F.col(KEY).isNotNull()).dropDuplicates(["post_id"]).select(
        "post_id", KEY, F.to_date("created_at").alias("created"), F.lit(None).cast("date").alias("day"),
        F.struct(F.lit(False).alias("is_deleted"), "price").alias("state"))
    edits = changes.groupBy("post_id", F.to_date("changed_at").alias("day")).agg(
        F.max_by(F.struct("is_deleted", "price"), F.struct("changed_at", "change_id")).alias("state"))
    # A listing's own row has no day and comes first.
    in_order = Window.partitionBy("post_id").orderBy(F.asc_nulls_first("day"))
    rows = own.unionByName(edits, allowMissingColumns=True).withColumns(
        {name: F.first(name).over(in_order) for name in (KEY, "created")} | {"next": F.lead("day").over(in_order)})
    return rows.where(F.col("created").isNotNull()).select(
        "post_id", KEY, F.greatest("created", "day").alias("since"),
        F.when(F.col("next").isNotNull(), F.greatest("created", "next")).alias("until"), "state.*")


def daily_supply(listings: DataFrame, changes: DataFrame, last_day: Column, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listings up at the end of each day, how many of them have a valid price, and their mean price.

    One row per variant and day, from its first listing to ``last_day``, also where nothing is up.
    Every state adds to the day it starts and takes away from the day it ends. These steps are summed
    by variant and day before any window, so a popular variant has no more rows than there are days.
    """
    price = F.col("price")
    valid = F.coalesce(price.between(cfg.min_price, cfg.max_price) & ~price.isin(*cfg.placeholder_prices), F.lit(False))
    up = listing_states(listings, changes).where(~F.col("is_deleted")).select(
        KEY, "since", "until", valid.cast("long").alias("valid"),
        F.when(valid, price).otherwise(0).cast(MONEY).alias("asked"))

    def step(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(sign).alias("up"), (sign * F.col("valid")).alias("valid"),
                        (sign * F.col("asked")).cast(MONEY).alias("asked"))

    steps = up.select(KEY, F.inline(F.array(step("since", 1), step("until", -1)))).where(F.col("day").isNotNull())
    steps = steps.groupBy(KEY, "day").agg(*[F.sum(c).alias(c) for c in ("up", "valid", "asked")])
    by_day = Window.partitionBy(KEY).orderBy("day")
    totals = steps.select(KEY, "day", F.lead("day").over(by_day).alias("next"), F.sum("up").over(by_day).alias("listings"),
                          F.sum("valid").over(by_day).alias("priced"), F.sum("asked").over(by_day).alias("asked"))
    # Nothing changes until the next step.
    days = F.sequence("day", F.coalesce(F.date_sub("next", 1), last_day))
    return totals.select(KEY, F.explode(days).alias("day"), "listings", "priced",
                         F.when(F.col("priced") > 0, F.col("asked").cast("double") / F.col("priced")).alias("mean_price"))
