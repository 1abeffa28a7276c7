"""Queries on small tables with nulls, ties and repeated rows; every expected value was worked out by hand."""

import datetime as dt
import tempfile
from dataclasses import replace
from statistics import median, stdev

import pytest

from pricebands.operators.analytics import exact_medians
from pricebands.operators.changes import apply_changes
from pricebands.plans import operator_queries, queries
from pricebands.plans.band_job import plan_band_run
from pricebands.plans.repairs import repair_effects
from pricebands.sources.tables import SCHEMAS, read_inputs, read_table
from tests.small_tables import write_small_tables

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
M = 1e6


@pytest.fixture(scope="module")
def folder(spark):
    return write_small_tables(spark, tempfile.mkdtemp(prefix="pricebands-small-"))


@pytest.mark.parametrize("name, posts", [
    ("filter_original", [1, 1, 2, 3, 4, 5, 6, 7, 9, 11]), ("filter_price_present", [1, 1, 2, 3, 4, 5, 7, 9, 10]),
    ("filter_price_range", [1, 1, 2, 3, 4, 5, 7, 9]), ("filter_price_sentinel", [1, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11]),
    ("filter_text_blocklist", [1, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11]),
])
def test_single_filters(spark, folder, name, posts):
    assert sorted(r["post_id"] for r in getattr(operator_queries, name)(spark, folder).collect()) == posts


EXPECTED = {
    "group_stddev": {(1, stdev([10 * M, 10 * M, 12 * M, 14 * M])), (2, stdev([30 * M, 34 * M]))},
    "rejection_counts": {("blocked_text", 1, 1), ("not_original", 2, 2), ("price_missing", 2, 2), ("price_out_of_range", 1, 1),
                         ("price_placeholder", 1, 1), ("price_zero", 1, 1)},
    "blocked_term_counts": {("کپی", 1, 1), ("فروشی نیست", 0, 0), ("طرح", 1, 1), ("تستی", 0, 0), ("تست است", 0, 0), ("اقساطی", 0, 0)},
    "blocklist_spelling_gaps": {(10, 1, "کپی")},
    "description_normalize": {(1, "box and charger"), (2, "box and charger"), (4, "box and charger"), (5, ""), (6, "x"), (7, "x"),
                              (8, "طرح کپی"), (9, "x"), (10, "کپی"), (11, "x")},
    "description_duplicates": {("box and charger", 3, 2), ("x", 4, 2)},
    "family_mismatch_listings": {(5, 2, 99, 10)},
    "nickname_conflicts": {("alpha", 2, 2)},
    "variant_price_trend": {(1, 4, 3 * M, -62 * M, 300 / 11.5)},
    "top_variants_monthly": {(JAN, 1, 1, 2), (FEB, 1, 1, 2), (FEB, 2, 2, 1)},
    "catalogue_volume_rollup": {("all", None, None, None, 6, 110 * M / 6), ("brand", "x", None, None, 6, 110 * M / 6),
                                ("family", "x", 10, None, 6, 110 * M / 6), ("variant", "x", 10, 1, 4, 11.5 * M), ("variant", "x", 10, 2, 2, 32 * M)},
    "target_coverage_by_brand": {("x", 6, 4, 4 / 6)},
    "untargeted_variants": {(2, 2, True)},
    "duplicate_target_bands": {(1, 2, 2)},
    "listing_price_changes": {(1, 10 * M, 8 * M, 2, -20.0), (3, 14 * M, M, 1, (1 / 14 - 1) * 100), (4, 30 * M, 31 * M, 1, 100 / 30)},
    "variant_withdrawal_rate": {(1, 7, 3, 3 / 7), (2, 2, 0, 0.0), (3, 1, 0, 0.0)},
    "time_to_withdrawal": {(1, 3, 4.0, 10.0)},
    "listings_monthly_partitioned_write": {(None, 1, 1), (JAN, 2, 1), (FEB, 3, 3)},
    "listing_quality_funnel": {(1, 8, 4, 4, 4), (2, 2, 2, 0, 0), (3, 1, 0, 0, 0)},
    "price_typo_suspects": {(7, 1, 1_111_111.0, 10.0, 11_111_110.0)},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_results(spark, folder, name):
    query = getattr(queries, name, None) or getattr(operator_queries, name)
    found = sorted((tuple(r) for r in query(spark, folder).collect()), key=str)
    assert len(found) == len(EXPECTED[name])
    for row, expected in zip(found, sorted(EXPECTED[name], key=str)):
        assert list(row) == [pytest.approx(v) if isinstance(v, float) else v for v in expected]


def test_statistics_of_groups_and_of_the_whole_table(spark, folder):
    # Both target bands of variant 1 meet its four listings. A month ago counts e^-0.1 of this month.
    old = 0.9048374180359595
    rows = operator_queries.window_group_stats(spark, folder).collect()
    assert len(rows) == 8
    for r in rows:
        assert (r["group_rows"], r["group_weighted_mean"], r["group_stddev"]) == (
            8, pytest.approx((20 * old + 26) / (2 * old + 2) * M), pytest.approx(stdev([10 * M, 10 * M, 12 * M, 14 * M] * 2)))
    scored = operator_queries.attach_global_stats(spark, folder).collect()
    errors = [r["error"] for r in scored]
    assert len(scored) == 2
    for r in scored:
        assert (r["global_mean_error"], r["global_stddev_error"]) == (pytest.approx(sum(errors) / 2), pytest.approx(stdev(errors)))


def test_snapshots_hold_the_state_at_the_end_of_each_month(spark, folder):
    found = {(r["snapshot_month"], r["post_id"]): r["price"] for r in queries.monthly_listing_snapshots(spark, folder).collect()}
    assert {i for m, i in found if m == JAN} == {1, 7, 8, 9, 10, 11} and {i for m, i in found if m == FEB} == {1, 4, 7, 8, 9, 10, 11}
    assert found[JAN, 1] == 8 * M and found[FEB, 4] == 31 * M


def test_repairs_change_the_error_as_repaired_inputs_do(spark, folder):
    def rows(table, *made):
        return spark.createDataFrame(made, SCHEMAS[table])

    # Made up for the test: the target of variant 2 in another spelling, and a listing of variant 1 that names an unknown one.
    plain = replace(read_inputs(spark, folder), phone_models=rows("phone_models", (1, 10, "4GB", "64GB"), (2, 10, None, "128GB"), (3, 20, "4GB", "64GB")))
    targets = {right: plain.price_targets.unionByName(rows("price_targets", (name, None, storage, None, "29,000,000", "33000000")))
               for right, name, storage in ((False, " ALPHA", "128 gb"), (True, "Alpha", "128GB"))}
    at = dt.datetime(2025, 2, 1)
    posts = {right: plain.market_posts.unionByName(rows(
        "market_posts", (20, 10, variant, "4 gb", "64gb", 11e6, True, "x", at), (21, 10, 2, None, None, 31e6, True, "x", at)))
        for right, variant in ((False, 555), (True, 1))}
    changes = read_table(spark, folder, "post_changes")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in repair_effects(replace(plain, market_posts=posts[False], price_targets=targets[False]), changes).collect()}
    assert len(found) == 8 and len({found[False, a, b] for a in (False, True) for b in (False, True)}) == 4
    for current, recovered, respelt in found:
        listings = apply_changes(posts[recovered], changes).drop("last_changed_at") if current else posts[recovered]
        run = plan_band_run(replace(plain, market_posts=listings, price_targets=targets[respelt]))
        assert found[current, recovered, respelt] == pytest.approx(tuple(run.summary.first()))


def test_exact_medians_order_only_the_middle(spark):
    values = {1: [5.0], 2: [1.0, 2.0], 3: [i * i % 997 / 7 for i in range(5000)], 4: [3.0] * 40 + [9.0] * 40, 5: [1.0, 2.0, 2.0, 50.0, 7.0]}
    table = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [(1, None), (6, None)], "g long, v double")
    for accuracy in (20, 10_000):
        assert {r["g"]: r["median"] for r in exact_medians(table, ["g"], "v", accuracy).collect()} == {g: median(v) for g, v in values.items()}


def test_supply_of_each_day(spark, folder):
    rows = {(r["phone_model_id"], r["day"]): tuple(r)[2:] for r in queries.daily_market_supply(spark, folder).collect()}
    # One row for each day until the newest change, on 12 February.
    first = {1: dt.date(2025, 1, 5), 2: dt.date(2025, 2, 10), 3: dt.date(2025, 1, 7)}
    last = dt.date(2025, 2, 12)
    assert set(rows) == {(v, f + dt.timedelta(n)) for v, f in first.items() for n in range((last - f).days + 1)}
    assert rows[1, dt.date(2025, 1, 5)] == (1, 1, 10 * M)
    # Three listings more on the 6th and a dear one on the 7th, none of them with a valid price.
    assert rows[1, dt.date(2025, 1, 6)] == (4, 1, 10 * M) and rows[1, dt.date(2025, 1, 9)] == (5, 1, 10 * M)
    # Edited on the 10th and 12th; a listing without a price is withdrawn on the 16th.
    assert rows[1, dt.date(2025, 1, 11)] == (5, 1, 9 * M) and rows[1, dt.date(2025, 1, 16)] == (4, 1, 8 * M)
    # Listing 3 was edited before it was created, and is withdrawn a day after; listing 2 is gone since the 7th.
    assert rows[1, dt.date(2025, 2, 6)] == (5, 2, 10 * M) and rows[1, dt.date(2025, 2, 9)] == (5, 2, 4.5 * M)
    assert rows[1, dt.date(2025, 2, 10)] == (4, 1, 8 * M)
    # Withdrawn and listed again at the same moment: the greater change id counts.
    assert rows[2, dt.date(2025, 2, 11)] == (1, 1, 30 * M) and rows[2, last] == (1, 1, 31 * M)
    assert rows[3, last] == (1, 0, None)
