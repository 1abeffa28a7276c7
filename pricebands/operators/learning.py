"""Models learnt with Spark aggregates: an asking-price model and an authenticity classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.functions.text import normalize_text
from pricebands.operators.history import month_index

KEY = "phone_model_id"
ACCURACY = 2000


def _median(c):
    return F.percentile_approx(c, 0.5, ACCURACY)


def fit_price_model(train: DataFrame) -> dict[str, DataFrame]:
    """A multiplicative price model: a level per variant (falling back to its family, then to all
    listings) times a level per posting month, all as medians of log price.

    ``train`` has price, created_at, phone_model_id and the catalogue family ``family``.
    """
    rows = train.where(F.col("price") > 0).withColumn("_lp", F.log("price")).withColumn("_mi", month_index("created_at"))
    variant = rows.groupBy(KEY).agg(_median("_lp").alias("_v"))
    family = rows.groupBy("family").agg(_median("_lp").alias("_f"))
    overall = rows.agg(_median("_lp").alias("_g"))
    resid = rows.join(variant, KEY).withColumn("_r", F.col("_lp") - F.col("_v"))
    month = resid.groupBy("_mi").agg(_median("_r").alias("_mo"))
    return {"variant": variant, "family": family, "overall": overall, "month": month}


def predict_price(rows: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """``predicted_price`` for rows with phone_model_id, family and created_at."""
    g = model["overall"].select("_g").scalar()
    out = (
        rows.withColumn("_mi", month_index("created_at"))
        .join(model["variant"], KEY, "left")
        .join(model["family"], "family", "left")
        .join(model["month"], "_mi", "left")
    )
    level = F.coalesce(F.col("_v"), F.col("_f"), g)
    return out.withColumn("predicted_price", F.exp(level + F.coalesce(F.col("_mo"), F.lit(0.0))))


def tokens(text) -> DataFrame:
    """Distinct whitespace-separated tokens of a normalised text, as an array column."""
    return F.array_distinct(F.split(normalize_text(text), " "))


def fit_authenticity(train: DataFrame) -> dict[str, DataFrame]:
    """Naive Bayes over description tokens and a price band, from listings with a known flag.

    Token statistics are counts per (token, class), combined on the map side; the smoothing keeps
    rare tokens from weighing much.
    """
    rows = train.select("post_id", F.col("is_original").cast("int").alias("_y"), "description", "price")
    classes = rows.groupBy("_y").agg(F.count(F.lit(1)).alias("_n"))
    toks = rows.select("_y", F.explode(tokens(F.coalesce(F.col("description"), F.lit("")))).alias("token"))
    toks = toks.where(F.col("token") != "")
    counts = toks.groupBy("token").agg(
        F.count_if(F.col("_y") == 1).alias("_t1"), F.count_if(F.col("_y") == 0).alias("_t0")
    )
    n1 = F.lit(classes.where("_y = 1").select("_n").scalar())
    n0 = F.lit(classes.where("_y = 0").select("_n").scalar())
    weights = counts.select(
        "token",
        (F.log((F.col("_t1") + 1) / (n1 + 2)) - F.log((F.col("_t0") + 1) / (n0 + 2))
         - F.log((n1 - F.col("_t1") + 1) / (n1 + 2)) + F.log((n0 - F.col("_t0") + 1) / (n0 + 2))).alias("_w"),
    )
    band = F.floor(F.log10(F.greatest(F.coalesce(F.col("price"), F.lit(1.0)), F.lit(1.0))) * 4)
    prices = rows.groupBy(band.alias("_pb")).agg(
        F.count_if(F.col("_y") == 1).alias("_p1"), F.count_if(F.col("_y") == 0).alias("_p0")
    ).select("_pb", (F.log((F.col("_p1") + 1) / (n1 + 2)) - F.log((F.col("_p0") + 1) / (n0 + 2))).alias("_pw"))
    # Absent tokens contribute log P(absent | class); summing those over the vocabulary gives a constant.
    absent = counts.agg(F.sum(F.log((n1 - F.col("_t1") + 1) / (n1 + 2)) - F.log((n0 - F.col("_t0") + 1) / (n0 + 2))).alias("_a"))
    prior = F.log(n1 / n0)
    return {"weights": weights, "prices": prices, "absent": absent, "prior": classes.select(prior.alias("_prior")).limit(1)}


def score_authenticity(rows: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Probability that each listing is for a genuine phone, from the fitted model."""
    base = model["prior"].select("_prior").scalar() + F.coalesce(model["absent"].select("_a").scalar(), F.lit(0.0))
    band = F.floor(F.log10(F.greatest(F.coalesce(F.col("price"), F.lit(1.0)), F.lit(1.0))) * 4)
    toks = rows.select("post_id", F.explode(tokens(F.coalesce(F.col("description"), F.lit("")))).alias("token"))
    tok_score = toks.join(model["weights"], "token", "inner").groupBy("post_id").agg(F.sum("_w").alias("_ts"))
    scored = (
        rows.withColumn("_pb", band)
        .join(model["prices"], "_pb", "left")
        .join(tok_score, "post_id", "left")
    )
    logit = base + F.coalesce(F.col("_pw"), F.lit(0.0)) + F.coalesce(F.col("_ts"), F.lit(0.0))
    return scored.withColumn("p_original", 1 / (1 + F.exp(-logit)))
