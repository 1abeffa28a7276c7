"""Small cases worked out by hand: nulls, ties, odd numbers, long chains, restarts and rewrites."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricebands.operators import analytics, catalogue, market
from pricebands.operators.arrival import arrival_lateness
from pricebands.operators.bands import converged_trim
from pricebands.operators.changes import merge_changes
from pricebands.operators.graph import connected_components
from pricebands.operators.history import forecast_next_month
from pricebands.plans.incremental import IncrementalBands
from pricebands.plans.jobs import STAGES, StageStop, read_report_csv, run_band_job, write_band_report
from pricebands.plans.keyed_table import KeyedTable
from pricebands.plans.queries import incremental_band_refresh, variant_recency_band
from pricebands.sources.csv import CSV_FILES, CSV_HEADERS, plain_number, write_listings_csv, write_report_csv
from pricebands.sources.tables import SCHEMAS, BandInputs, read_inputs, read_table

T0 = dt.datetime(2025, 1, 5)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(900, 901), (901, 902), (950, 950), (None, 3)], "a long, b long")
    labels = {r["node"]: r["label"] for r in connected_components(chain.unionByName(other), "a", "b").collect()}
    assert labels == {**{i: 1 for i in range(1, 401)}, 900: 900, 901: 900, 902: 900, 950: 950}


def _targets(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["price_targets"])


@pytest.mark.parametrize("text, number", [("1.5", True), ("1e3", True), ("12d", False), ("NaN", False), ("Infinity", False),
                                          ("", False), (" ", False), ("0x10", False)])
def test_only_whole_numbers_pass_as_target_bounds(spark, text, number):
    rows = _targets(spark, [("a", None, "1GB", None, text, "5"), ("b", None, "1GB", "ignore", "?", "5")])
    with pytest.raises(ValueError):
        catalogue.validate_targets(rows)
    listed = {r["nickname"]: r["fatal"] for r in catalogue.target_parse_problems(rows).collect()}
    assert listed == ({"b": False} if number else {"a": True, "b": False})
    catalogue.validate_targets(_targets(spark, [("a", None, "1GB", None, "35,000,000", "40000000")]))


def test_targets_without_ram_match_variants_without_ram(spark):
    families = spark.createDataFrame([(1, "A", None), (2, "B", "x")], SCHEMAS["phone_main"])
    models = spark.createDataFrame([(10, 1, None, "64GB"), (11, 2, "4GB", "64GB")], SCHEMAS["phone_models"])
    rows = [("A", None, "64GB", None, "1", "2"), ("A", "4GB", "64GB", None, "1", "2"), ("B", None, "64GB", None, "1", "2"),
            ("C", None, "64GB", None, "1", "2"), ("C", None, "64GB", None, "1", "2"), ("C", None, "64GB", "ignore", "1", "2")]
    found = sorted((r["nickname"], r["ram"], r["reason"]) for r in catalogue.unmatched_targets(_targets(spark, rows), families, models).collect())
    assert found == [("A", "4GB", "no_variant"), ("B", None, "no_variant"), ("C", None, "no_family"), ("C", None, "no_family")]


def test_missing_brand_has_volume_and_median(spark):
    rows = spark.createDataFrame([(None, 1, 5.0, T0), (None, 2, 7.0, T0), (None, 2, 9.0, T0), ("x", 3, 4.0, T0), ("x", 3, 4.0, None)],
                                 "brand string, phone_model_id long, price double, created_at timestamp_ntz")
    found = {r["brand"]: tuple(r)[2:] for r in analytics.brand_monthly_volume(rows).collect()}
    assert found == {None: (3, 2, 7.0), "x": (1, 1, 4.0)}


def test_lateness_counts_fractions_of_a_second(spark):
    late = T0 - dt.timedelta(days=1, milliseconds=500)
    rows = spark.createDataFrame([(1, T0, 0), (2, late, 1), (3, T0 - dt.timedelta(days=1), 2), (4, None, 3)],
                                 "post_id long, created_at timestamp_ntz, at long")
    assert [(r["post_id"], r["lateness_seconds"]) for r in arrival_lateness(rows, ["at"]).collect()] == [(2, 86400)]


def test_plain_numbers_read_back_exactly(spark):
    values = [0.0, 1.5e-7, -2.5e-9, 35311715.0, 1e22, 1.2345678901234567e-5, 0.1, None]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(plain_number(F.col("x"))).collect()]
    assert [t and float(t) for t in texts[1:]] == values[1:] and not any("E" in (t or "") for t in texts)


def test_forecast_covers_variants_without_recent_bands(spark):
    rows = [(1, dt.date(2025, m, 1), 90.0 + 10 * m, 110.0 + 10 * m) for m in range(1, 7)] + [(2, dt.date(2024, 1, 1), 10.0, 30.0)]
    history = spark.createDataFrame(rows, "phone_model_id long, month date, lower_bound double, upper_bound double")
    found = {r["phone_model_id"]: (r["month"], r["lower_bound"], r["upper_bound"]) for r in forecast_next_month(history).collect()}
    assert found == {1: (dt.date(2025, 7, 1), 160.0, 180.0), 2: (dt.date(2025, 7, 1), 10.0, 30.0)}


def test_repeated_trim_of_counted_listings(spark):
    rows = [(1, 100.0, 1.0, 50), (1, 101.0, 1.0, 50), (1, 150.0, 1.0, 1), (1, 1000.0, 1.0, 1), (2, 5.0, 1.0, 1)]
    found = converged_trim(spark.createDataFrame(rows, "phone_model_id long, price double, weight double, rows long")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 100.0, 101.0, 100, 2), (2, None, None, 1, 0)]


def test_daily_batches_drop_bands_that_are_lost_and_can_be_repeated(spark, scratch):
    def day(*rows):
        made = [(i, 1, v, None, None, p, True, None, T0) for i, (v, p) in enumerate(rows)]
        return spark.createDataFrame(made, SCHEMAS["market_posts"])

    bands = IncrementalBands(spark, f"{scratch}/bands")
    bands.apply(day((1, 2e6), (1, 2.1e6), (2, 3e6), (2, 3.2e6)), "2025-01-05")
    bands.apply(day((3, 4e6), (3, 4.1e6)), "2025-01-06")
    bands.apply(day((3, 4e6), (3, 4.1e6)), "2025-01-06")
    assert {r["phone_model_id"]: r["preprocess_posts_count"] for r in bands.read().collect()} == {1: 2, 2: 2, 3: 2}
    # The day is delivered again with one listing of variant 3, too few for a trimmed band.
    bands.apply(day((3, 4e6)), "2025-01-06")
    assert sorted(r["phone_model_id"] for r in bands.read().collect()) == [1, 2]


def test_bands_refreshed_day_by_day_equal_those_of_all_listings(spark, data_root, scratch):
    posts = read_table(spark, f"{data_root}/sf0.01", "market_posts")
    posts.where(F.col("created_at").isNotNull()).write.parquet(f"{scratch}/market_posts.parquet")
    daily, whole = ({r["phone_model_id"]: r for r in query(spark, scratch).collect()}
                    for query in (incremental_band_refresh, variant_recency_band))
    assert daily.keys() == whole.keys() and len(daily) > 1
    for key, row in whole.items():
        assert list(daily[key]) == pytest.approx([row[c] for c in daily[key].asDict()], abs=1)


def test_merging_the_same_changes_again_leaves_the_listing_table_unchanged(spark, data_root, scratch):
    posts, changes = (read_table(spark, f"{data_root}/sf0.001", t) for t in ("market_posts", "post_changes"))
    table = KeyedTable(spark, f"{scratch}/listings", ["post_id"])
    merge_changes(table, posts, changes)
    first = table.read().collect()
    merge_changes(table, posts, changes)
    merge_changes(table, posts, changes, version=1)
    assert sorted(map(str, first)) == sorted(map(str, table.read().collect()))


def test_report_survives_a_stop_after_every_stage(spark, data_root, scratch):
    inputs = read_inputs(spark, f"{data_root}/sf0.001")
    whole = write_band_report(spark, inputs, f"{scratch}/whole")
    stopped = 0
    for stage in STAGES:
        try:
            write_band_report(spark, inputs, f"{scratch}/parts", work_dir=f"{scratch}/work", stop_after=stage)
        except StageStop:
            stopped += 1
            assert not os.path.exists(f"{scratch}/parts/band_report/report.csv")
    write_band_report(spark, inputs, f"{scratch}/parts", work_dir=f"{scratch}/work")
    assert stopped >= 8 and whole.ok
    a, b = (read_report_csv(spark, f"{scratch}/{x}/band_report") for x in ("whole", "parts"))
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0 and a.count() == whole.rows_written


def test_job_runs_from_csv_files_and_a_failed_run_keeps_the_old_report(spark, data_root, scratch):
    folder, source = f"{scratch}/in", f"{data_root}/sf0.001"
    for name, file in CSV_FILES.items():
        written = {column: header for header, column in CSV_HEADERS.get(name, {}).items()}
        write_listings_csv(read_table(spark, source, name).withColumnsRenamed(written), f"{folder}/{file}")
    overrides = read_table(spark, source, "band_overrides")
    assert run_band_job(spark, folder, f"{scratch}/out", csv=True, overrides=overrides).ok
    report = read_report_csv(spark, f"{scratch}/out/band_report")
    write_band_report(spark, read_inputs(spark, source), f"{scratch}/parquet")
    assert report.exceptAll(read_report_csv(spark, f"{scratch}/parquet/band_report")).count() == 0
    before = report.count()
    assert os.listdir(f"{scratch}/out/band_report").count("report.csv") == 1
    bad = _targets(spark, [("a", None, "1GB", None, "?", "5")]).withColumnsRenamed({c: h for h, c in CSV_HEADERS["price_targets"].items()})
    write_listings_csv(bad, f"{folder}/{CSV_FILES['price_targets']}")
    assert not run_band_job(spark, folder, f"{scratch}/out", csv=True, overrides=overrides).ok
    assert not run_band_job(spark, f"{scratch}/nowhere", f"{scratch}/out", csv=True).ok
    assert read_report_csv(spark, f"{scratch}/out/band_report").count() == before


def test_rewritten_report_replaces_the_old_one(spark, scratch):
    for rows in ([("a", 1.5), ("b", None)], [("c", 2.5e-9)]):
        write_report_csv(spark.createDataFrame(rows, "name string, x double"), f"{scratch}/report")
    with open(f"{scratch}/report/report.csv") as f:
        assert f.read() == "name,x\nc,0.0000000025\n"


def test_drift_and_backtest(spark):
    schema = "phone_model_id long, month date, lower_bound double, upper_bound double, survivors long"
    history = spark.createDataFrame([(1, dt.date(2025, 1, 1), 90.0, 110.0, 5), (1, dt.date(2025, 2, 1), 100.0, 120.0, 5),
                                     (1, dt.date(2025, 3, 1), 70.0, 90.0, 5), (1, dt.date(2025, 5, 1), 10.0, 20.0, 5),
                                     (2, dt.date(2025, 1, 1), None, None, 1)], schema)
    alerts = [(r["month"], r["prev_mid"], r["mid"]) for r in market.band_drift_alerts(history).collect()]
    assert alerts == [(dt.date(2025, 3, 1), 110.0, 80.0)]
    clean = spark.createDataFrame([(1, p, dt.datetime(2025, 2, 9)) for p in (80.0, 90.0, 110.0, 111.0, 111.0)] + [(1, 1.0, None), (2, 5.0, T0)],
                                  "phone_model_id long, price double, created_at timestamp_ntz")
    assert [tuple(r) for r in market.backtest_bands(history, clean).collect()] == [(1, dt.date(2025, 1, 1), 5, 1, 2, 2, 0.4)]


def test_price_index_compares_like_with_like(spark):
    day = lambda m: dt.datetime(2025, m, 3)
    rows = [(1, None, 100.0, day(1)), (2, "x", 10.0, day(1)), (1, None, 110.0, day(2)), (3, "x", 999.0, day(2)), (1, None, 110.0, day(4))]
    found = market.market_price_index(spark.createDataFrame(rows, "phone_model_id long, brand string, price double, created_at timestamp_ntz"))
    index = {(r["level"], r["brand"], r["month"].month): (round(r["price_index"], 6), r["matched_variants"]) for r in found.collect()}
    up = {1: (100.0, 0), 2: (110.0, 1), 3: (110.0, 0), 4: (110.0, 0)}
    assert index == {**{("all", None, m): v for m, v in up.items()}, **{("brand", None, m): v for m, v in up.items()},
                     **{("brand", "x", m): (100.0, 0) for m in up}}


def test_lost_variants_are_recovered_only_without_doubt(spark):
    models = spark.createDataFrame([(10, 1, "4GB", "64GB"), (11, 1, "4GB", "128GB"), (12, 1, None, "1TB")], SCHEMAS["phone_models"])
    cases = [(None, 1, " 4 gb", "64 GB"), (99, 1, "4GB", None), (None, 1, "8GB", "1tb"), (None, None, "4GB", "64GB"), (10, 1, "4GB", "64GB")]
    posts = [(i, f, v, r, m, 1.0, True, None, T0) for i, (v, f, r, m) in enumerate(cases)]
    found = market.recover_variants(spark.createDataFrame(posts + posts[:1], SCHEMAS["market_posts"]), models).collect()
    assert sorted((r["post_id"], r["candidates"], r["recovered_id"]) for r in found) == [(0, 1, 10), (1, 3, None), (2, 1, 12), (3, 0, None)]
