"""What each word of a description adds to the price of the same variant in the same month.

The logarithm of a price is explained by its variant, its month and the words of its description,
all of them features of the listing. One scan counts how often two features occur together. These counts
hold everything that least squares needs, so the solution is worked out on them, by conjugate
gradients, without reading a listing again: their number follows the vocabulary, not the listings.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.text import distinct_words
from pricebands.operators.joins import checked_broadcast
from pricebands.plans.materialize import checkpoint_small

KEY = "phone_model_id"
# Steps whose gains are added up to judge how far the solution still is.
LOOKBACK = 5


def _feature(kind: str, name):
    return F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"))


def count_pairs(listings: DataFrame) -> DataFrame:
    """For each two features of a listing, also equal ones: ``listings`` with both, and their sum of ``ln(price)``.

    Pairs are formed within one description at a time and counted before they are shuffled.
    """
    words = F.transform(distinct_words("description"), lambda w: _feature("word", w))
    features = F.concat(F.array(_feature("variant", F.col(KEY)), _feature("month", F.trunc("created_at", "month"))), words)
    rows = listings.select(F.log("price").alias("log_price"), features.alias("features"))
    rows = rows.select("log_price", "features", F.explode("features").alias("feature"))
    return rows.select("log_price", "feature", F.explode("features").alias("other")).groupBy("feature", "other").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("log_price").alias("log_price"))


def word_price_effects(listings: DataFrame, penalty: float = 10.0, accuracy: float = 1e-5,
                       cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The factor by which each word changes the price: ``word``, ``listings`` with it, ``price_factor``.

    Minimises the squared error of ``ln(price)`` plus ``penalty`` (above zero) times the sum of the squared
    effects of words, which keeps those of rare words small. ``accuracy`` is the error allowed in the logarithm of
    a factor. Listings need a variant, a price above zero, a time and a description, and count as often as they occur.
    """
    pairs = checkpoint_small(count_pairs(listings))
    own = pairs.where(F.col("feature") == F.col("other"))
    # Each listing has one month. Prices relative to the mean keep the numbers small.
    mean = own.where("feature.kind = 'month'").select(F.try_divide(F.sum("log_price"), F.sum("listings"))).first()[0] or 0.0
    ridge = F.when(F.col("feature.kind") == "word", penalty).otherwise(0.0)
    zero = F.lit(0.0)
    state = own.select("feature", "listings", ridge.alias("ridge"), (F.col("log_price") - mean * F.col("listings")).alias("rest"),
                       zero.alias("effect"), zero.alias("direction"), zero.alias("image"))
    features, together = own.count(), pairs.select("feature", "other", F.col("listings").alias("both"))

    # The gain of a step is by how much it lowers the squared distance to the solution, in a measure in which an
    # error e of one word's effect counts at least penalty * e^2.
    scaled = F.col("rest") / (F.col("listings") + F.col("ridge"))
    gains, before, step = [inf] * LOOKBACK, None, None
    while sum(gains[-LOOKBACK:]) > penalty * accuracy**2:
        sides = checked_broadcast(state.select(F.col("feature").alias("other"), scaled.alias("scaled")), cfg.broadcast_max_rows, features)
        products = together.join(sides, "other").groupBy("feature").agg(F.sum(F.col("both") * F.col("scaled")).alias("product"))
        state = checkpoint_small(state.join(products, "feature").withColumn("product", F.col("product") + F.col("ridge") * scaled))
        size, curve = state.agg(F.sum(F.col("rest") * scaled), F.sum(F.col("product") * scaled)).first()
        if not size:
            break
        keep = size / before if before else 0.0
        step = size / (curve - (keep * size / step if step else 0.0))
        before = size
        gains.append(step * size)
        direction, image = scaled + keep * F.col("direction"), F.col("product") + keep * F.col("image")
        state = state.select("feature", "listings", "ridge", (F.col("rest") - step * image).alias("rest"),
                             (F.col("effect") + step * direction).alias("effect"), direction.alias("direction"), image.alias("image"))
    return state.where("feature.kind = 'word'").select(
        F.col("feature.name").alias("word"), "listings", F.exp("effect").alias("price_factor"))
