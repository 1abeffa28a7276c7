"""Withdrawn phones that were listed again, each paired with one later listing.

Taking all possible pairs by shortest gap first gives the pairs of brackets in a text: on the time
line of one variant and description, a withdrawal opens a bracket and a new listing closes the one
opened last. Brackets that belong together stand at one height of the running number of open ones,
one right after the other, so running sums and neighbours find them without comparing listings. Both
are worked out by day first, so a description used by very many listings is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.functions.text import name_key
from pricebands.plans.materialize import checkpoint_small

KEY = "phone_model_id"
GROUP = [KEY, "_text"]


def _place(at: str, kind: int, post: str, turn: int):
    """Where an event stands in its group. Of withdrawals at one time, that of the smallest id comes last."""
    tie = -F.col(post) if kind == 0 else F.col(post)
    return F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), tie.alias("tie"), F.lit(turn).alias("turn"))


def _pair_brackets(events: DataFrame) -> DataFrame:
    """Pairs of withdrawals and listings among ``events`` (``place``, ``opens``, ``post_id``, ``at``)."""
    events = events.withColumns({"_day": F.to_date("place.at"), "_step": F.when(F.col("opens"), 1).otherwise(-1)})
    upto = Window.partitionBy(*GROUP, "_day").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*GROUP).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*GROUP, "_day").agg(F.sum("_step").alias("_sum"))
    days = days.select(*GROUP, "_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    height = F.col("_before") + F.sum("_step").over(upto) + F.when(F.col("opens"), 0).otherwise(1)
    events = events.join(days, [*GROUP, "_day"]).withColumn("_height", height)

    level = [*GROUP, "_height"]
    event = F.struct("place", "post_id", "at")
    events = events.withColumn("_next", F.lead(event).over(Window.partitionBy(*level, "_day").orderBy("place")))
    firsts = events.groupBy(*level, "_day").agg(F.min(event).alias("_first"))
    firsts = firsts.select(*level, "_day", F.lead("_first").over(Window.partitionBy(*level).orderBy("_day")).alias("_later"))
    pairs = events.where("opens").join(firsts, [*level, "_day"]).withColumn("_other", F.coalesce("_next", "_later"))
    return pairs.where(F.col("_other").isNotNull()).select(
        *GROUP, "place", F.col("post_id").alias("withdrawn_post_id"), F.col("at").alias("withdrawn_at"),
        F.col("_other.post_id").alias("relisted_post_id"), F.col("_other.at").alias("relisted_at"))


def relisted_phones(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each withdrawn listing with the later listing of the same phone, if there is one.

    Both have the same variant and the same description, ignoring case and extra white space, and the new
    one was posted at or after the withdrawal. Pairs go by shortest gap, then by smaller ids. Listings
    without a variant or description have no pair, and none without a date is a new listing.
    """
    text = name_key("description")
    posts = listings.where(F.col(KEY).isNotNull() & (text != "")).select(
        "post_id", KEY, F.unhex(F.md5(text)).alias("_text"), "created_at").dropDuplicates(["post_id"])
    newest = changes.groupBy("post_id").agg(F.max(F.struct("changed_at", "change_id", "is_deleted")).alias("c"))
    gone = newest.where("c.is_deleted").select("post_id", F.col("c.changed_at").alias("_gone"))
    posts = checkpoint_small(posts.join(gone, "post_id", "left"))
    withdrawn = posts.where(F.col("_gone").isNotNull()).select(
        *GROUP, "post_id", F.col("_gone").alias("at"), F.lit(True).alias("opens"), _place("_gone", 0, "post_id", 1).alias("place"))
    # Only listings that follow the first withdrawal of their phone can pair, which leaves few of them.
    first = withdrawn.groupBy(*GROUP).agg(F.min("at").alias("_first"))
    later = checkpoint_small(posts.join(first, GROUP).where(F.col("created_at") >= F.col("_first")).drop("_first"))

    # A few changes are dated before their listing, which must not follow itself. Such a listing is moved right
    # before its own withdrawal, where it closes what an earlier one opened.
    moved = later.select("post_id").limit(0)
    while True:
        new = later.join(moved.withColumn("_moved", F.lit(True)), "post_id", "left").select(
            *GROUP, "post_id", F.col("created_at").alias("at"), F.lit(False).alias("opens"),
            F.when(F.col("_moved"), _place("_gone", 0, "post_id", 0)).otherwise(_place("created_at", 1, "post_id", 0)).alias("place"))
        pairs = checkpoint_small(_pair_brackets(withdrawn.unionByName(new)))
        itself = pairs.where(F.col("withdrawn_post_id") == F.col("relisted_post_id"))
        # One inside another goes first, since the outer one may then pair with it.
        inner = F.lead("withdrawn_at").over(Window.partitionBy(*GROUP).orderBy("place")) <= F.col("relisted_at")
        itself = checkpoint_small(itself.select(F.col("withdrawn_post_id").alias("post_id"), F.coalesce(inner, F.lit(False)).alias("_outer")))
        if itself.isEmpty():
            break
        moved = moved.unionByName(itself.where(~F.col("_outer")).select("post_id"))
    gap = F.timestamp_diff("MICROSECOND", F.col("withdrawn_at"), F.col("relisted_at")) / 1e6 / 86400
    return pairs.select("withdrawn_post_id", "relisted_post_id", KEY, gap.alias("gap_days"))
