"""Rules of the band job on small tables built here, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebands.config import BandConfig
from pricebands.functions import abs_percent_error, calendar_month_diff, round_half_even
from pricebands.operators import stats
from pricebands.operators.bands import recency_band
from pricebands.operators.catalogue import resolve_targets, validate_targets
from pricebands.operators.cleaning import is_clean
from pricebands.plans.band_job import plan_band_run
from pricebands.sources.tables import SCHEMAS, BandInputs

T0 = dt.datetime(2025, 1, 5, 10, 0, 0)


def _posts(spark, rows):
    full = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["market_posts"])


def test_round_half_even_in_doubles(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (45 * 0.7,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [2.0, 4.0, 31.0, -2.0]


def test_calendar_months_count_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 2, 1, 0, 0), dt.datetime(2025, 1, 31, 23, 59, 59)),
         (dt.datetime(2025, 1, 31), dt.datetime(2025, 1, 1))], "a timestamp_ntz, t timestamp_ntz")
    assert [r[0] for r in df.select(calendar_month_diff("a", "t")).collect()] == [1, 0]


def test_error_divides_by_estimate_and_zero_is_null(spark):
    df = spark.createDataFrame([(35000000.0, 35311715.0), (10.0, 0.0), (10.0, None)], "t double, e double")
    got = [r[0] for r in df.select(abs_percent_error("t", "e")).collect()]
    assert math.isclose(got[0], 0.8827523670260717, rel_tol=1e-12)
    assert got[1] is None and got[2] is None


@pytest.mark.parametrize("text,clean", [
    ("a کپی b", False),
    ("مطرح", False),          # a longer word containing a blocked term
    ("كپي", True),            # Arabic kaf and yeh: no letter normalisation
    (None, True),
    ("", True),
    ("اقساطی", False),
])
def test_blocklist_is_a_substring_match(spark, text, clean):
    df = _posts(spark, [(10, 1, "x", "x", 10_000_000.0, True, text, T0)])
    assert df.select(is_clean()).first()[0] is clean


@pytest.mark.parametrize("price,original,clean", [
    (None, True, False), (float("nan"), True, False), (0.0, True, False), (999_999.0, True, False),
    (1_000_000.0, True, True), (200_000_000.0, True, True), (200_000_001.0, True, False),
    (1_111_111.0, True, False), (10_000_000.0, False, False), (10_000_000.0, None, False),
])
def test_price_and_flag_rules(spark, price, original, clean):
    df = _posts(spark, [(10, 1, "x", "x", price, original, "ok", T0)])
    assert df.select(is_clean()).first()[0] is clean


def _fixture(spark):
    """The small end-to-end case: six variants, two families, one ignored and one unknown target."""
    d = dt.datetime.fromisoformat
    rows = [
        (10, 1, 9000000.0, True, 'two\nlines, "quoted" text'), (10, 1, 10000000.0, True, "ok"),
        (10, 1, 11000000.0, True, None), (99, 1, 10000000.0, True, "wrong family"),
        (10, 1, 10000000.0, False, "ok"), (10, 1, 10000000.0, None, "ok"), (10, 1, None, True, "ok"),
        (10, 1, 0.0, True, "ok"), (10, 1, 999999.0, True, "ok"), (10, 1, 200000001.0, True, "ok"),
        (10, 1, 1111111.0, True, "ok"), (10, 1, 10000000.0, True, "a کپی b"), (10, None, 10000000.0, True, "no variant"),
    ] + [(10, 2, 10000000.0, True, "ok")] * 5 + [(10, 2, 100000000.0, True, "outlier")]
    rows = [(*r, T0) for r in rows]
    rows += [(10, 3, 10000000.0, True, "ok", d("2024-12-31 23:59:59")), (10, 3, 20000000.0, True, "ok", d("2025-01-01 00:00:00")),
             (10, 3, 15000000.0, True, "no date", None), (10, 4, 10000000.0, True, "only listing", T0),
             (10, 5, 10000000.0, True, "ok", T0), (10, 5, 11000000.0, True, "ok", T0),
             (10, 6, 1000000.0, True, "ok", T0), (10, 6, 200000000.0, True, "ok", T0)]
    rows += [(20, v, p, True, "ok", T0) for v in (2259, 20509) for p in (9000000.0, 10000000.0, 11000000.0)]
    posts = _posts(spark, [(f, v, "x", "x", p, o, t, c) for f, v, p, o, t, c in rows])
    main = spark.createDataFrame([(10, "Alpha", None), (20, "Beta", None)], SCHEMAS["phone_main"])
    models = spark.createDataFrame([(1, 10, "4GB", "64GB"), (2, 10, "4GB", "128GB"), (3, 10, "4GB", "256GB"),
                                    (4, 10, "8GB", "64GB"), (5, 10, "8GB", "128GB"), (6, 10, "8GB", "256GB"),
                                    (2259, 20, None, "32GB"), (20509, 20, "8GB", "256GB")], SCHEMAS["phone_models"])
    targets = spark.createDataFrame([
        ("Alpha", "4GB", "64GB", "yes", "9,200,000", "14,000,000"), ("Alpha", "4GB", "128GB", None, "9,000,000", "12,000,000"),
        ("Alpha", "4GB", "256GB", "yes", "11,000,000", "21,000,000"), ("Alpha", "8GB", "64GB", "yes", "9,000,000", "12,000,000"),
        ("Alpha", "8GB", "128GB", "ignore", "unknown", "unknown"), ("Alpha", "8GB", "256GB", "yes", "1,000,000", "200,000,000"),
        ("Beta", None, "32GB", "yes", "6,440,000", "7,840,000"), ("Beta", "8GB", "256GB", "yes", "6,440,000", "11,200,000"),
        ("Gamma", "4GB", "64GB", "yes", "1,000,000", "2,000,000"),
    ], SCHEMAS["price_targets"])
    overrides = spark.createDataFrame([(2259, 0.7, 0.7), (20509, 1.4, None)], SCHEMAS["band_overrides"])
    return BandInputs(posts, main, models, targets, overrides)


def test_small_band_report_end_to_end(spark):
    report = plan_band_run(_fixture(spark), BandConfig()).report
    got = {r.phone_model_id: r for r in report.collect()}
    expected = {
        1: (12, 4, 3, 9200000.0, 11200000.0, 12.5),
        2: (6, 6, 5, 10000000.0, 10000000.0, 15.0),
        3: (3, 3, 3, 11249792.0, 21249792.0, 1.697959),
        6: (2, 2, 2, -12071400.0, 269357099.0, 67.016585),
        2259: (3, 3, 3, 6440000.0, 7840000.0, 0.0),
        20509: (3, 3, 3, 12880000.0, 11200000.0, 25.0),
    }
    assert set(got) == set(expected)
    for v, (b, c, p, lo, hi, err) in expected.items():
        r = got[v]
        assert (r.beginning_posts_count, r.cleaned_posts_count, r.preprocess_posts_count) == (b, c, p), v
        assert (r.lower_bound, r.upper_bound) == (lo, hi), v
        assert math.isclose(r.error, err, abs_tol=5e-7), v
        assert math.isclose(r.mean_error, 17.190897, abs_tol=5e-7)
        assert math.isclose(r.std, 19.500474, abs_tol=5e-7)


def test_repeated_target_row_doubles_survivors_but_not_rows(spark):
    inputs = _fixture(spark)
    doubled = inputs.price_targets.unionByName(inputs.price_targets.where(F.col("internal_memory") == "128GB"))
    report = plan_band_run(BandInputs(inputs.market_posts, inputs.phone_main, inputs.phone_models, doubled,
                                      inputs.band_overrides)).report
    row = report.where("phone_model_id = 2").collect()
    assert len(row) == 1 and row[0].preprocess_posts_count == 10


def test_null_importance_kept_and_ignore_dropped(spark):
    inputs = _fixture(spark)
    t = resolve_targets(inputs.price_targets, inputs.phone_main, inputs.phone_models)
    assert sorted(r[0] for r in t.select("phone_model_id").collect()) == [1, 2, 3, 4, 6, 2259, 20509]


def test_unparseable_kept_bound_fails(spark):
    # A made-up target row whose bound is not a number, on a row that is not ignored.
    bad = spark.createDataFrame([("Alpha", "4GB", "64GB", "Ignore", "n/a", "1,000")], SCHEMAS["price_targets"])
    with pytest.raises(ValueError):
        validate_targets(bad)


def test_report_unchanged_by_repartitioning(spark):
    inputs = _fixture(spark)
    a = plan_band_run(inputs).report.collect()
    shuffled = BandInputs(inputs.market_posts.repartition(5), inputs.phone_main, inputs.phone_models,
                          inputs.price_targets, inputs.band_overrides)
    b = plan_band_run(shuffled).report.collect()
    assert sorted(a, key=_report_key) == sorted(b, key=_report_key)


def _report_key(r):
    return (r.phone_model_id, r.lower_bound)


def test_spread_of_large_close_prices(spark):
    rows = [(1, 199_999_999.0, T0)] * 1000 + [(1, 200_000_000.0, T0)] * 1000
    listings = spark.createDataFrame(rows, "phone_model_id long, price double, created_at timestamp_ntz")
    weighted = stats.add_recency_weights(stats.count_listings(listings), anchor=F.lit(T0))
    found = recency_band(weighted, ["phone_model_id"]).first()
    assert tuple(found) == (1, 200_000_000.0, 200_000_001.0, 2000)


def test_spread_of_counted_listings_is_that_of_the_listings(spark):
    random = np.random.default_rng(5)
    rows = [(int(g), float(1e8 + p), int(n)) for g, p, n in zip(random.integers(0, 9, 300), random.integers(0, 50, 300), random.integers(1, 9, 300))]
    counted = spark.createDataFrame(rows, "g long, price double, rows long")
    found = {r[0]: r[1] for r in stats.centred(counted, ["g"]).groupBy("g").agg(stats.price_deviation(counted)).collect()}
    for g in found:
        assert found[g] == pytest.approx(np.std(np.repeat([p for k, p, _ in rows if k == g], [n for k, _, n in rows if k == g]), ddof=1), rel=1e-9)
