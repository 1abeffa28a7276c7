"""Pooled and ordered bands, price levels, price shifts, relisted phones and suggested names."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebands.operators.levels import cut_levels, price_levels
from pricebands.operators.ordering import capacity_gb, order_bands, ordered_fit
from pricebands.operators.pooling import pooled_bands
from pricebands.operators.relisting import relisted_phones
from pricebands.operators.stats import add_recency_weights, count_listings
from pricebands.operators.suggestions import suggest_targets
from pricebands.operators.summaries import price_shifts, read_price_summaries, store_price_summaries
from pricebands.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 5)


def _distance(a, b):
    """Edits between two names, cell by cell."""
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggested_targets_are_those_of_a_comparison_with_all_variants(spark):
    names = ["Orbix Note 12", "orbix  note 12 pro", "Zeta 5", "Zeta 5G", "Q", "Kilo Ultra", "Ünal X"]
    main = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], SCHEMAS["phone_main"])
    storages, rams = ["64GB", "128 gb", "1TB"], ["4GB", None, " 8gb "]
    models = [(10 * i + j, i, rams[(i + j) % 3], storages[j]) for i in range(8) for j in range(3)]
    wanted = [(n, r, s, None, "1", "2") for n in ("Orbx Note 12", "zeta 6", "", "xyzxyzxyzxyz", "Kilo Ultra Max") for r, s in (
        ("4 GB", "128GB"), (None, "64gb"), ("12GB", "1TB"), ("4GB", "2TB"), ("8GB", " "))]
    found = suggest_targets(spark.createDataFrame(wanted + wanted[:3], SCHEMAS["price_targets"]), main,
                            spark.createDataFrame(models, SCHEMAS["phone_models"])).collect()

    def plain(text):
        return "".join((text or "").lower().split())

    expected = set()
    for name, ram, storage, *_ in wanted:
        near = [(_distance(" ".join(name.lower().split()), " ".join(names[f].lower().split())), i, names[f]) for i, f, r, s in models
                if f < len(names) and all(not plain(x) or not plain(y) or plain(x) == plain(y) for x, y in ((ram, r), (storage, s)))]
        expected |= {(name, ram, storage, i, n, d) for d, i, n in near if d == min(near)[0]} or {(name, ram, storage, None, None, None)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_thin_variants_are_drawn_towards_their_family(spark):
    rows = [(1, 1e7 * x, 20) for x in (0.9, 1.0, 1.1)] + [(2, 3e7, 1)] + [(3, 2e7, 5), (3, 2.2e7, 5)] + [(9, 5e6, 3)]
    listings = spark.createDataFrame([(v, p, T0) for v, p, n in rows for _ in range(n)] + [(4, 1e7, None)],
                                     "phone_model_id long, price double, created_at timestamp_ntz")
    models = spark.createDataFrame([(1, 1, "a", "b"), (2, 1, "a", "b"), (3, 2, "a", "b"), (4, 2, "a", "b")], SCHEMAS["phone_models"])
    found = {r[0]: tuple(r)[1:] for r in pooled_bands(add_recency_weights(count_listings(listings), anchor=F.lit(T0)), models).collect()}
    assert found.keys() == {1, 2, 3} and [found[v][0] for v in (1, 2, 3)] == [60, 1, 10]

    logs = {v: np.log([p for w, p, n in rows if w == v for _ in range(n)]) for v in (1, 2, 3)}
    n, level = {v: len(y) for v, y in logs.items()}, {v: y.mean() for v, y in logs.items()}
    squares = {v: ((y - y.mean()) ** 2).sum() for v, y in logs.items()}
    families = {1: (60 * level[1] + level[2]) / 61, 2: level[3]}
    away = {v: level[v] - families[1 if v < 3 else 2] for v in logs}
    within = sum(squares.values()) / (71 - 3)
    between = (sum(n[v] * away[v] ** 2 for v in logs) - (3 - 2) * within) / (71 - (60**2 + 1) / 61 - 10)
    for v in logs:
        centre = families[1 if v < 3 else 2] + away[v] * between / (between + within / n[v])
        spread = np.sqrt((squares[v] + 4 * within) / (n[v] + 3))
        assert found[v][1:] == pytest.approx((np.exp(centre - 0.8 * spread), np.exp(centre + 1.2 * spread)), abs=0.51)


def test_equal_prices_pool_to_bands_without_width(spark):
    rows = spark.createDataFrame([(1, 2e6, T0, 1.0, 1)], "phone_model_id long, price double, created_at timestamp_ntz, weight double, rows long")
    models = spark.createDataFrame([(1, 1, "a", "b")], SCHEMAS["phone_models"])
    assert [tuple(r) for r in pooled_bands(rows, models).collect()] == [(1, 1, 2e6, 2e6)]
    assert pooled_bands(rows.limit(0), models).collect() == []


def test_levels_cost_least_of_all_cuts():
    random = np.random.default_rng(3)
    for n in [*range(1, 12)] * 4:
        values = random.integers(0, 4, n) / 4
        if n < 6:
            assert cut_levels(values) == [0]
            continue
        cuts = []
        for k in range(n // 3):
            for starts in itertools.combinations(range(3, n), k):
                parts = np.split(values, starts)
                if min(map(len, parts)) >= 3:
                    cuts.append((round(sum(((p - p.mean()) ** 2).sum() + 0.1 for p in parts), 9), len(parts), [0, *starts]))
        assert cut_levels(values) == min(cuts)[2]


def test_price_levels_skip_months_without_listings(spark):
    price = {1: 1e7, 2: 1e7, 4: 1e7, 7: 2e7, 8: 2e7, 9: 2e7}
    rows = [(1, p * x, dt.datetime(2024, m, 9), k) for m, p in price.items() for x, k in ((1.0, 2), (1.5, 1))] + [(1, 5e7, None, 9), (2, 3e6, T0, 1)]
    found = price_levels(spark.createDataFrame(rows, "phone_model_id long, price double, created_at timestamp_ntz, rows long"))
    day = lambda m: dt.date(2024, m, 1)
    assert sorted(tuple(r)[:4] for r in found.collect()) == [
        (1, day(1), day(4), 3), (1, day(7), day(9), 3), (2, dt.date(2025, 1, 1), dt.date(2025, 1, 1), 1)]
    assert [r["change_pct"] and round(r["change_pct"], 6) for r in found.orderBy("phone_model_id", "first_month").collect()] == [None, 100.0, None]


def test_ordered_fit_is_in_order_and_closest():
    random = np.random.default_rng(8)
    for _ in range(60):
        n = int(random.integers(1, 8))
        ram, storage, value, weight = (random.integers(low, high, n).astype(float) for low, high in ((0, 3), (0, 3), (0, 20), (1, 5)))
        fit = ordered_fit(ram, storage, value, weight)
        below = (ram[:, None] <= ram) & (storage[:, None] <= storage)
        assert (np.where(below, fit[:, None] - fit, 0) <= 1e-9).all()
        # The closest ordered values are, for each variant, the largest over sets closed upwards of the smallest over sets closed
        # downwards of the mean of what both share.
        sets = [np.array(s) for s in itertools.product([False, True], repeat=n)]
        up = [s for s in sets if not (below & s[:, None] & ~s).any()]
        down = [~s for s in up]
        mean = lambda s: (value * weight)[s].sum() / weight[s].sum()
        for i in range(n):
            assert fit[i] == pytest.approx(max(min(mean(u & d) for d in down if d[i]) for u in up if u[i]), abs=1e-9)


def test_bands_in_order_of_capacity(spark):
    texts = ["128GB", " 1 tb", "x", None, "GB", "1.5 Gb"]
    sizes = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(capacity_gb("t")).collect()]
    assert sizes == [128.0, 1024.0, None, None, None, 1.5]
    models = spark.createDataFrame([(1, 7, "4GB", "64GB"), (2, 7, "4 gb", "128GB"), (3, 7, None, "64GB"), (4, 8, "4GB", "1TB"), (5, 7, "2GB", "1GB")],
                                   SCHEMAS["phone_models"])
    bands = spark.createDataFrame([(1, 90.0, 120.0, 3), (2, 60.0, 130.0, 1), (3, 500.0, 600.0, 2), (4, 1.0, 2.0, 2), (5, None, None, 1), (6, 1.0, 2.0, 9)],
                                  "phone_model_id long, lower_bound double, upper_bound double, preprocess_posts_count long")
    found = {r["phone_model_id"]: (r["lower_fit"], r["upper_fit"]) for r in order_bands(bands, models).collect()}
    assert found == {1: (82.5, 120.0), 2: (82.5, 130.0), 3: (500.0, 600.0), 4: (1.0, 2.0)}


def test_price_shifts_come_close_to_the_exact_distance(spark, scratch):
    random = np.random.default_rng(2)
    rows = [(v, m, float(np.round(random.lognormal(16, 0.3) * (10 if (v, m) == (1, 8) else 1), -5)))
            for v, size in ((1, 900), (2, 7), (3, 1)) for m in range(1, 10) for _ in range(size) if (v, m) != (2, 4)]
    made = [(i, 1, v, None, None, p, None, None, dt.datetime(2024, m, 3)) for i, (v, m, p) in enumerate(rows)]
    odd = [(-1, 1, None, None, None, 5.0, None, None, T0), (-2, 1, 1, None, None, float("nan"), None, None, T0), (-3, 1, 1, None, None, 5.0, None, None, None)]
    posts = spark.createDataFrame(made + made[:500] + odd, SCHEMAS["market_posts"])
    store_price_summaries(posts.where("created_at < '2024-09-01'"), scratch)
    store_price_summaries(posts.where("created_at >= '2024-09-01'"), scratch)
    summaries = read_price_summaries(spark, scratch)
    found = {(r[0], r[1].month): tuple(r)[2:] for r in price_shifts(summaries).collect()}
    for v, m in {(v, m) for v, m, _ in rows if m > 1}:
        now, before = (np.sort([p for w, k, p in rows if w == v and k in months]) for months in ([m], range(m - 6, m)))
        at = np.union1d(now, before)
        exact = np.abs(np.searchsorted(now, at, "right") / len(now) - np.searchsorted(before, at, "right") / len(before)).max()
        assert found[v, m][:2] == (len(now), len(before)) and found[v, m][2] == pytest.approx(exact, abs=0.02)
    assert len(found) == len({(v, m) for v, m, _ in rows if m > 1}) and found[1, 8][2] > 0.95
    newest = {(r[0], r[1].month): tuple(r)[2:] for r in price_shifts(summaries, since=dt.date(2024, 9, 1)).collect()}
    assert newest.keys() == {k for k in found if k[1] == 9}
    assert all(newest[k] == pytest.approx(found[k], abs=0.02) for k in newest)


def test_relisted_phones_equal_pairs_taken_by_shortest_gap(spark):
    random = np.random.default_rng(4)
    hours = lambda n: T0 + dt.timedelta(hours=7 * int(n))
    posts, changes = [], []
    for i in range(600):
        text = [None, "", " A  phone", "a phone ", "b"][random.integers(0, 5)]
        created = None if i % 29 == 0 else hours(random.integers(0, 30))
        posts.append((i, 1, None if i % 31 == 0 else int(random.integers(0, 9)), None, None, 1.0, True, text, created))
        if random.random() < 0.5:
            changes.append((i, i, hours(random.integers(0, 30)), None, None, None, True))
        if i % 10 == 0:
            changes.append((1000 + i, i, hours(15), 5.0, True, text, False))
    found = relisted_phones(spark.createDataFrame(posts + posts[:50], SCHEMAS["market_posts"]),
                            spark.createDataFrame(changes + changes[:50], SCHEMAS["post_changes"])).collect()

    last = {}
    for change in sorted(changes, key=lambda c: (c[2], c[0])):
        last[change[1]] = change
    group = {p[0]: (p[2], " ".join((p[7] or "").lower().split())) for p in posts}
    possible = sorted(((p[8] - c[2]).total_seconds(), c[1], p[0]) for c in last.values() if c[6] for p in posts
                      if p[0] != c[1] and p[8] and p[8] >= c[2] and group[p[0]] == group[c[1]] and group[p[0]][0] is not None and group[p[0]][1])
    taken, expected = (set(), set()), set()
    for gap, old, new in possible:
        if old not in taken[0] and new not in taken[1]:
            taken[0].add(old), taken[1].add(new)
            expected.add((old, new, group[old][0], gap / 86400))
    assert len(found) == len(expected) > 50 and {tuple(r) for r in found} == expected
