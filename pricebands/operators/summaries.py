"""Price summaries stored per variant and month, and months whose prices changed as a whole.

A summary is a quantile sketch of bounded size. A new month is summarised from its own listings and
compared with the stored summaries of the months before; no older listing is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.functions.expressions import month_start

KEY = "phone_model_id"
SUMMARY = f"{KEY} long, listings long, sketch binary, month date"
# Size of a sketch: shares of listings below a price are right within about 0.003.
SKETCH_SIZE = 1000
# Points at which two distributions are compared.
POINTS = 200


def store_price_summaries(posts: DataFrame, folder: str) -> None:
    """Summarise the prices of each variant and month of ``posts`` and store them by month.

    The months of ``posts`` take the place of what is stored for them; others stay. Every listing
    counts once, before any quality rule. Missing prices, variants and dates are left out.
    """
    rows = posts.where(F.col(KEY).isNotNull() & F.col("created_at").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    rows = rows.select("post_id", KEY, "price", month_start("created_at").alias("month")).dropDuplicates(["post_id"])
    summaries = rows.groupBy(KEY, "month").agg(
        F.count(F.lit(1)).alias("listings"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("sketch"))
    summaries.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(folder)


def read_price_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(folder)


def _distance(a: Column, b: Column) -> Column:
    """The largest difference between the shares of two distributions at or below any price."""
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])

    def steps(sketch: Column, step: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("price"), F.lit(step).alias("step")))

    start = F.struct(F.lit(None).cast("double").alias("price"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))

    def walk(so_far: Column, point: Column) -> Column:
        # Equal prices count together, so the difference is looked at only where the price rises.
        most = F.when(point["price"] > so_far["price"], F.greatest(so_far["most"], F.abs(so_far["ahead"]))).otherwise(so_far["most"])
        return F.struct(point["price"].alias("price"), (so_far["ahead"] + point["step"]).alias("ahead"), most.alias("most"))

    return F.aggregate(F.array_sort(F.concat(steps(a, 1), steps(b, -1))), start, walk, lambda end: end["most"] / POINTS)


def price_shifts(summaries: DataFrame, months_before: int = 6, since: dt.date | None = None) -> DataFrame:
    """How far each month's prices of a variant lie from those of the months before, taken together.

    ``distance`` goes from 0 (same distribution) to 1 (no overlap), right within about 0.01. Months
    without earlier listings are left out. With ``since``, only months from that day on are compared,
    and only their summaries and those of the months before them are read.
    """
    if since is not None:
        summaries = summaries.where(F.col("month") >= F.add_months(F.lit(since), -months_before))
    later = F.explode(F.sequence(F.lit(1), F.lit(months_before)))
    earlier = summaries.select(KEY, "month", "listings", "sketch", later.alias("_after")).groupBy(
        KEY, F.add_months("month", F.col("_after")).alias("month")).agg(
        F.sum("listings").alias("earlier_listings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_earlier"))
    if since is not None:
        summaries = summaries.where(F.col("month") >= F.lit(since))
    return summaries.join(earlier, [KEY, "month"]).select(
        KEY, "month", "listings", "earlier_listings", _distance(F.col("sketch"), F.col("_earlier")).alias("distance"))
