"""What keeps the work of a task small on large tables, and that the results stay whole."""

import datetime as dt
import os

import pytest

from pricebands.operators.analytics import dedup_listings, listing_null_profile
from pricebands.operators.relisting import relisted_phones
from pricebands.operators.snapshots import month_end_snapshots
from pricebands.plans import repairs
from pricebands.sources.csv import CSV_FILES, CSV_HEADERS, read_csv_inputs, read_listings_csv, write_listings_csv
from pricebands.sources.tables import SCHEMAS, read_inputs, read_table
from pricebands.streaming.changes import alert_rows

T0 = dt.datetime(2025, 1, 5)


def _posts(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["market_posts"])


def _post(i, text="a\nb", at=T0, variant=1):
    return (i, 1, variant, "4GB", None, float(i), True, text, at)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch):
    posts = _posts(spark, [_post(i) for i in range(25)]).coalesce(1)
    write_listings_csv(posts, f"{scratch}/posts", rows_per_file=10)
    assert len([f for f in os.listdir(f"{scratch}/posts") if f.startswith("part-")]) == 3
    found = read_listings_csv(spark, f"{scratch}/posts")
    assert sorted(found.collect()) == sorted(posts.collect())


def test_band_job_reads_tables_of_many_csv_files(spark, data_root, scratch):
    for name, file in CSV_FILES.items():
        written = {column: header for header, column in CSV_HEADERS.get(name, {}).items()}
        write_listings_csv(read_table(spark, f"{data_root}/sf0.001", name).withColumnsRenamed(written), f"{scratch}/{file}", rows_per_file=500)
    assert len([f for f in os.listdir(f"{scratch}/{CSV_FILES['market_posts']}") if f.startswith("part-")]) > 5
    found = read_csv_inputs(spark, scratch)
    for name in CSV_FILES:
        expected = read_table(spark, f"{data_root}/sf0.001", name)
        assert sorted(map(str, getattr(found, name).collect())) == sorted(map(str, expected.collect())) != []


def test_profile_groups_each_column_by_itself(spark):
    nan = float("nan")
    rows = [_post(1, " "), _post(1, " "), _post(2, None), (3, None, None, "", None, nan, None, "x", None), (4, 1, 1, "", None, None, False, "x", T0)]
    found = listing_null_profile(_posts(spark, rows))
    assert "Expand" not in _plan(found)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "post_id": (5, 0, 0, 4), "phone_id": (5, 1, 0, 1), "phone_model_id": (5, 1, 0, 1), "ram": (5, 0, 2, 2),
        "internal_memory": (5, 5, 0, 0), "price": (5, 2, 0, 2), "is_original": (5, 1, 0, 2), "description": (5, 1, 2, 2),
        "created_at": (5, 1, 0, 1)}
    assert {tuple(r)[1:] for r in listing_null_profile(_posts(spark, [])).collect()} == {(0, 0, 0, 0)}


def test_listings_are_dealt_out_before_copies_are_dropped(spark):
    found = dedup_listings(_posts(spark, [_post(i % 7) for i in range(20)]))
    assert "RepartitionByExpression [post_id" in _plan(found)
    assert sorted(found.collect()) == sorted(_posts(spark, [_post(i) for i in range(7)]).collect())


def test_alerts_drop_copies_of_withdrawn_listings_only(spark):
    gone = spark.createDataFrame([(1, T0), (1, T0 - dt.timedelta(1)), (9, T0)], "post_id long, deleted_at timestamp_ntz")
    found = alert_rows(_posts(spark, [_post(1), _post(1), _post(2)]), gone)
    plan = _plan(found)
    assert plan.index("Aggregate") < plan.index("Join")
    assert [tuple(r) for r in found.collect()] == [(1, 1, T0, T0 - dt.timedelta(1))]


def test_snapshots_join_listings_and_changes_once(spark):
    day = lambda month, d: dt.datetime(2025, month, d)
    posts = [_post(1, at=day(1, 3)), _post(1, at=day(1, 3)), _post(2, at=day(2, 3), variant=None), _post(3, at=None), _post(4, at=day(3, 1))]
    changes = [(1, 1, day(2, 4), 7.0, False, None, False), (1, 1, day(2, 4), 7.0, False, None, False), (2, 1, day(2, 4), 8.0, None, None, False),
               (3, 1, day(4, 1), None, None, None, True), (4, 3, day(2, 1), 5.0, True, None, False), (5, 8, day(2, 1), 5.0, True, None, False),
               (6, 4, day(1, 1), 9.0, True, None, False)]
    first = 2025 * 12
    found = month_end_snapshots(_posts(spark, posts), spark.createDataFrame(changes, SCHEMAS["post_changes"]), first, first + 3)
    assert "Join" not in _plan(found)
    month = lambda m: dt.date(2025, m, 1)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (month(1), 1, 1, 1.0, True), (month(2), 1, 1, 8.0, None), (month(3), 1, 1, 8.0, None),
        *((month(m), 2, None, 2.0, True) for m in (2, 3, 4)), *((month(m), 4, 1, 9.0, True) for m in (3, 4))], key=str)


def test_only_listings_after_a_withdrawal_are_paired(spark, monkeypatch):
    from pricebands.operators import relisting

    seen, pair = [], relisting._pair_brackets
    monkeypatch.setattr(relisting, "_pair_brackets", lambda events: seen.append(events.count()) or pair(events))
    at = lambda d: T0 + dt.timedelta(d)
    posts = _posts(spark, [_post(1, "x", at(0)), _post(2, "x", at(3)), *[_post(i, f"other {i}", at(5)) for i in range(3, 40)]])
    changes = spark.createDataFrame([(1, 1, at(2), None, None, None, True)], SCHEMAS["post_changes"])
    assert [tuple(r) for r in relisted_phones(posts, changes).collect()] == [(1, 2, 1, 1.0)]
    assert seen == [2]


def test_repairs_apply_edits_once(spark, data_root, monkeypatch):
    folder, calls, apply = f"{data_root}/sf0.001", [], repairs.apply_changes
    monkeypatch.setattr(repairs, "apply_changes", lambda *a: calls.append(1) or apply(*a))
    found = repairs.repair_effects(read_inputs(spark, folder), read_table(spark, folder, "post_changes")).collect()
    assert len(calls) == 1 and len({tuple(r)[:3] for r in found}) == len(found) == 8
    plain = repairs.plan_band_run(read_inputs(spark, folder)).summary.first()
    assert next(tuple(r)[3:] for r in found if not any(tuple(r)[:3])) == pytest.approx(tuple(plain))
