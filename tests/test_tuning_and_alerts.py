"""Settings search, bootstrap errors, time on the market, telling words and bargain alerts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebands.operators import market, tuning
from pricebands.operators.changes import price_drop_alerts
from pricebands.plans import queries
from pricebands.sources.tables import SCHEMAS, read_table
from pricebands.streaming.changes import alert_rows, change_stream, collect_changes, withdrawal_alerts
from pricebands.streaming.listings import bargain_alerts, listing_stream, read_batches

T0 = dt.datetime(2025, 1, 5)


def test_usual_settings_give_the_usual_error_summary(spark, sf001):
    found = queries.band_settings_search(spark, sf001).collect()
    assert len({tuple(r)[:4] for r in found}) == len(found) == 135
    usual = next(r for r in found if tuple(r)[:4] == (0.1, 2.0, 0.8, 1.2))
    assert tuple(usual)[4:] == pytest.approx(tuple(queries.error_summary(spark, sf001).first()), rel=1e-9)


def _band(price, weight):
    """The band of listings by the rules, one listing at a time."""
    for lower, upper, centre in ((2, 2, lambda m: m), (0.8, 1.2, np.round)):
        if len(price) < 2:
            return None
        mean, spread = centre((price * weight).sum() / weight.sum()), price.std(ddof=1)
        low, high = np.round(mean - lower * spread), np.round(mean + upper * spread)
        keep = (price >= low) & (price <= high)
        if lower == 2:
            price, weight = price[keep], weight[keep]
    return low, high


def test_bootstrap_errors_match_plain_resampling(spark):
    random = np.random.default_rng(1)
    price, weight = np.round(random.normal(5e6, 4e5, 40), -5), np.exp(-0.1 * random.integers(0, 6, 40))
    rows = [(1, float(p), float(w), 1) for p, w in zip(price, weight)] + [(2, 3e6, 1.0, 9), (3, 3e6, 1.0, 1)]
    weighted = spark.createDataFrame(rows, "phone_model_id long, price double, weight double, rows long")
    bands = spark.createDataFrame([(1, 1.0, 2.0), (2, 3e6, 3e6), (3, None, None)], "phone_model_id long, lower_bound double, upper_bound double")
    found = {r[0]: tuple(r)[1:] for r in tuning.band_confidence(weighted, bands).collect()}
    drawn = [_band(price[i], weight[i]) for i in random.integers(0, 40, (4000, 40))]
    assert found.keys() == {1, 2} and found[2] == (9, 0.0, 0.0)
    assert found[1][0] == 40 and found[1][1:] == pytest.approx(np.std(drawn, axis=0).tolist(), rel=0.15)
    assert found == {r[0]: tuple(r)[1:] for r in tuning.band_confidence(weighted.repartition(3), bands).collect()}


def test_listings_still_up_count_until_the_end(spark):
    positions = spark.createDataFrame(
        [(1, "below", T0), (2, "below", T0), (3, "below", T0), (4, "below", T0 + dt.timedelta(days=9)), (5, "above", T0),
         (6, "above", T0), (7, "above", None)], "post_id long, position string, created_at timestamp_ntz")
    changes = [(1, 1, T0 + dt.timedelta(days=2, hours=23), True), (2, 2, T0 + dt.timedelta(days=5), True),
               (3, 3, T0 + dt.timedelta(days=1), True), (4, 3, T0 + dt.timedelta(days=3), False),
               (5, 5, T0 - dt.timedelta(days=3), True), (5, 5, T0 - dt.timedelta(days=3), True)]
    changes = spark.createDataFrame([(c, p, at, None, None, None, gone) for c, p, at, gone in changes],
                                    "change_id long, post_id long, changed_at timestamp_ntz, price double, is_original boolean, "
                                    "description string, is_deleted boolean")
    end = F.lit(T0 + dt.timedelta(days=10)).cast("timestamp_ntz")
    found = sorted(tuple(r) for r in market.time_on_market(positions, changes, end).collect())
    assert found == [("above", 0, 2, 1, 0.5), ("below", 2, 3, 1, pytest.approx(2 / 3)), ("below", 5, 2, 1, pytest.approx(1 / 3))]


def _posts(spark, rows):
    """Made-up listings of (post_id, variant, price, description, created_at)."""
    return spark.createDataFrame([(i, 1, v, None, None, p, True, text, at) for i, v, p, text, at in rows], SCHEMAS["market_posts"])


def test_words_of_cheap_listings_stand_out(spark):
    posts = _posts(spark, [(1, 7, 2e6, "طرح Phone2phone PHONE", T0), (1, 7, 2e6, "طرح Phone2phone PHONE", T0), (2, 7, 5e6, "phone new", T0),
                           (3, 7, 5e6, None, T0), (4, 8, 5e6, "new", T0), (5, 7, 5e5, "new", T0), (6, 7, 3e6, "", T0)])
    bands = spark.createDataFrame([(7, 3e6, 6e6), (8, None, None)], "phone_model_id long, lower_bound double, upper_bound double")
    found = {r["word"]: tuple(r)[1:] for r in market.blocked_term_candidates(posts, bands).collect()}
    assert found == {"طرح": (1, 1, 1.0, pytest.approx(3.0), True), "phone": (2, 1, 0.5, pytest.approx(1.5), False), "new": (1, 0, 0.0, 0.0, False)}
    assert market.blocked_term_candidates(posts.limit(0), bands).count() == 0


def test_bargains_alert_once_across_batches_and_restarts(spark, scratch):
    history = spark.createDataFrame([(7, dt.date(2024, 12, 1), 3e6), (7, dt.date(2025, 1, 1), 9e6), (8, dt.date(2024, 12, 1), None)],
                                    "phone_model_id long, month date, lower_bound double")
    first = [(1, 7, 1.5e6, None, T0), (2, 7, 3e6, None, T0), (3, 8, 2e6, None, T0), (4, 7, 2e6, None, None)]
    later = [(1, 7, 1.5e6, None, T0), (5, 7, 6e6, None, dt.datetime(2025, 2, 1)), (6, 7, 5e5, None, T0)]
    for delivery in (first, later, []):
        _posts(spark, delivery).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        bargain_alerts(listing_stream(spark, f"{scratch}/in", 1), history, f"{scratch}/alerts", f"{scratch}/progress")
    found = sorted((r["post_id"], r["lower_bound"], round(r["discount_pct"], 6)) for r in read_batches(spark, f"{scratch}/alerts").collect())
    assert found == [(1, 3e6, 50.0), (5, 9e6, 33.333333)]


def test_change_alerts_are_the_same_for_any_batches_and_restarts(spark, data_root, scratch):
    listings, changes = (read_table(spark, f"{data_root}/sf0.001", t) for t in ("market_posts", "post_changes"))
    for part in (2, 0, 1):
        # The second delivery repeats some changes of the first.
        changes.where((F.col("change_id") % 3 == part) | (F.col("change_id") % 7 == 0)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        withdrawal_alerts(change_stream(spark, f"{scratch}/in", 1), f"{scratch}/gone", f"{scratch}/p1")
        collect_changes(change_stream(spark, f"{scratch}/in", 1), f"{scratch}/all", f"{scratch}/p2")
    alerts = alert_rows(listings, read_batches(spark, f"{scratch}/gone")).select("post_id", "deleted_at")
    first = changes.where("is_deleted").groupBy("post_id").agg(F.min("changed_at")).join(listings, "post_id", "left_semi")
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, first.collect())) != []
    drops = price_drop_alerts(listings, read_batches(spark, f"{scratch}/all"))
    assert sorted(map(str, drops.collect())) == sorted(map(str, price_drop_alerts(listings, changes).collect())) != []
