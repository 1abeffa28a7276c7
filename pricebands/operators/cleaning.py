"""Listing quality rules, the loaded and clean listing stages, and delivery checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.functions.text import contains_any, contains_term, first_term, normalize_letters
from pricebands.operators.joins import attach_group_stats

KEY = "phone_model_id"


def _nn(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule_breaks(cfg: BandConfig = DEFAULT_CONFIG) -> list[tuple[str, Column]]:
    """The listing quality rules in the order they are checked, each as (name, broken?).

    Each predicate is NULL-safe and true when the listing breaks the rule on its own terms;
    the price range rule only judges prices that are present and not zero.
    """
    price = F.col("price")
    present = price.isNotNull() & ~F.isnan(price)
    return [
        ("not_original", ~_nn(F.col("is_original"))),
        ("price_missing", ~present),
        ("price_zero", _nn(present & (price == 0))),
        (
            "price_out_of_range",
            _nn(present & (price != 0) & ~price.between(cfg.min_price, cfg.max_price)),
        ),
        ("price_placeholder", _nn(present & price.isin(*cfg.placeholder_prices))),
        ("blocked_text", _nn(contains_any(F.col("description"), cfg.blocked_terms))),
    ]


def is_clean(cfg: BandConfig = DEFAULT_CONFIG, except_rule: str | None = None) -> Column:
    """True when a listing passes every quality rule, or all but ``except_rule``; never NULL."""
    out = F.lit(True)
    for name, broken in rule_breaks(cfg):
        if name != except_rule:
            out = out & ~broken
    return out


def first_broken_rule(cfg: BandConfig = DEFAULT_CONFIG, key: str = KEY) -> Column:
    """Name of the first rule a listing breaks (``no_variant`` first), NULL when it passes."""
    rules = [("no_variant", F.col(key).isNull())] + rule_breaks(cfg)
    return F.coalesce(*[F.when(b, F.lit(name)) for name, b in rules])


# Individual filters, usable on their own.
def filter_original(df: DataFrame) -> DataFrame:
    """Keep listings whose original flag is true; false and missing drop."""
    return df.where(_nn(F.col("is_original")))


def filter_price_present(df: DataFrame) -> DataFrame:
    """Drop missing, NaN and zero prices."""
    p = F.col("price")
    return df.where(p.isNotNull() & ~F.isnan(p) & (p != 0))


def filter_price_range(df: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep prices within the configured range, both ends included."""
    return df.where(F.col("price").between(cfg.min_price, cfg.max_price))


def filter_price_sentinel(df: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop placeholder prices."""
    return df.where(~_nn(F.col("price").isin(*cfg.placeholder_prices)))


def filter_text_blocklist(df: DataFrame, cfg: BandConfig = DEFAULT_CONFIG, text: str = "description") -> DataFrame:
    """Drop rows whose text contains a blocked term; missing text stays; no-op without the column."""
    if text not in df.columns:
        return df
    return df.where(~_nn(contains_any(F.col(text), cfg.blocked_terms)))


def load_listings(posts: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listings with a variant, each carrying its variant's starting listing count."""
    with_key = posts.where(F.col(KEY).isNotNull())
    return attach_group_stats(
        with_key, [KEY], [F.count(F.lit(1)).alias("beginning_posts_count")], cfg.broadcast_max_rows
    ).select(*posts.columns, "beginning_posts_count")


def clean_listings(loaded: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Loaded listings that pass every quality rule, with the variant's clean listing count."""
    kept = loaded.where(is_clean(cfg))
    return attach_group_stats(
        kept, [KEY], [F.count(F.lit(1)).alias("cleaned_posts_count")], cfg.broadcast_max_rows
    ).select(*loaded.columns, "cleaned_posts_count")


def load_and_clean(posts: DataFrame, cfg: BandConfig = DEFAULT_CONFIG,
                   known_groups: int | None = None) -> DataFrame:
    """``clean_listings(load_listings(posts))`` with one aggregation pass instead of two.

    The quality rules collapse to one boolean before the aggregation, so descriptions never
    travel through a shuffle.
    """
    flagged = posts.where(F.col(KEY).isNotNull()).withColumn("_clean", is_clean(cfg))
    counts = attach_group_stats(
        flagged,
        [KEY],
        [
            F.count(F.lit(1)).alias("beginning_posts_count"),
            F.count_if(F.col("_clean")).alias("cleaned_posts_count"),
        ],
        cfg.broadcast_max_rows,
        known_groups,
    )
    return counts.where(F.col("_clean")).select(
        *posts.columns, "beginning_posts_count", "cleaned_posts_count"
    )


def quarantine(posts: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every listing the band job rejects, with the first rule it breaks."""
    return (
        posts.withColumn("reason", first_broken_rule(cfg))
        .where(F.col("reason").isNotNull())
        .select("post_id", KEY, "price", "reason")
    )


def rejection_counts(posts: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and distinct listings breaking each quality rule, each rule tested on its own.

    One pass: every rule becomes a conditional count and a conditional distinct count.
    """
    rules = rule_breaks(cfg)
    keyed = posts.where(F.col(KEY).isNotNull())
    aggs = []
    for i, (_, broken) in enumerate(rules):
        aggs += [
            F.count_if(broken).alias(f"r{i}"),
            F.count_distinct(F.when(broken, F.col("post_id"))).alias(f"p{i}"),
        ]
    wide = keyed.agg(*aggs)
    stack = ", ".join(f"'{name}', r{i}, p{i}" for i, (name, _) in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, rows, posts)")


def blocked_term_counts(posts: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct listings and variants whose description contains each blocked term."""
    text = F.col("description")
    aggs = []
    for i, term in enumerate(cfg.blocked_terms):
        hit = F.coalesce(contains_term(text, term), F.lit(False))
        aggs += [
            F.count_distinct(F.when(hit, F.col("post_id"))).alias(f"p{i}"),
            F.count_distinct(F.when(hit, F.col(KEY))).alias(f"v{i}"),
        ]
    wide = posts.where(text.isNotNull()).agg(*aggs)
    terms = [F.struct(F.lit(t).alias("term"), F.col(f"p{i}").alias("posts"), F.col(f"v{i}").alias("variants"))
             for i, t in enumerate(cfg.blocked_terms)]
    return wide.select(F.explode(F.array(*terms)).alias("t")).select("t.*")


def blocklist_spelling_gaps(posts: DataFrame, cfg: BandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listings that pass the blocked-term rule only because a term is spelt with Arabic letters."""
    text = F.col("description")
    rows = posts.where(F.col(KEY).isNotNull() & text.isNotNull())
    rows = rows.where(~contains_any(text, cfg.blocked_terms))
    rows = rows.withColumn("term", first_term(normalize_letters(text), cfg.blocked_terms))
    rows = rows.where(F.col("term").isNotNull()).select("post_id", KEY, "term")
    # Copies of a listing are identical, so any one represents it.
    return rows.dropDuplicates(["post_id"])
