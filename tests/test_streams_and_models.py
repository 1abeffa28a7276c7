"""Streaming restarts, keyed merges, the learnt models and the approximate statistics."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricebands.operators.analytics import clean_rows
from pricebands.operators.changes import apply_changes
from pricebands.operators.learning import fit_price_model, predict_price
from pricebands.operators.sketches import approx_quantiles, stratified_sample
from pricebands.plans.keyed_table import KeyedTable
from pricebands.plans.stream_queries import listings_stream_ingest
from pricebands.sources.tables import SCHEMAS, read_table
from pricebands.streaming.changes import change_stream, changes_in_force
from pricebands.streaming.listings import ingest_listings, listing_stream, read_batches


def _split(spark, data_dir, folder, parts=3, table="market_posts", key="post_id"):
    """Write a table as ``parts`` files, so a stream sees several batches."""
    posts = read_table(spark, data_dir, table).withColumn("_part", F.col(key) % parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        posts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_ingest_restart_neither_loses_nor_duplicates(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    parts = _split(spark, data_dir, os.path.join(scratch, "src"))
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    table, quarantine, progress = (os.path.join(scratch, n) for n in ("table", "quarantine", "progress"))
    # First run sees two deliveries, then stops; the restart sees the third as well.
    for i, p in enumerate(parts[:2]):
        os.symlink(p, os.path.join(source, f"d{i}"))
    ingest_listings(listing_stream(spark, f"{source}/*", 1), table, quarantine, progress)
    os.symlink(parts[2], os.path.join(source, "d2"))
    ingest_listings(listing_stream(spark, f"{source}/*", 1), table, quarantine, progress)
    got = read_batches(spark, table).select(*SCHEMAS["market_posts"].names)
    expected = read_table(spark, data_dir, "market_posts").dropDuplicates(["post_id"])
    assert got.count() == expected.count() == got.select("post_id").distinct().count()
    assert got.exceptAll(expected).count() == 0


def test_changes_restart_gives_the_same_table(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    # Changes of one listing lie in several files, so older ones arrive after newer ones.
    parts = _split(spark, data_dir, os.path.join(scratch, "src"), table="post_changes", key="change_id")
    source, table, progress = (os.path.join(scratch, n) for n in ("incoming", "changes", "progress"))
    os.makedirs(source)
    for stop in ([2, 0], [1], []):
        for i in stop:
            os.symlink(parts[i], os.path.join(source, f"d{i}"))
        changes_in_force(change_stream(spark, f"{source}/*", 1), table, progress)
    stored = read_batches(spark, table)
    changes = read_table(spark, data_dir, "post_changes")
    assert stored.count() < changes.count()
    posts = read_table(spark, data_dir, "market_posts")
    got, expected = (Counter(map(str, apply_changes(posts, c).collect())) for c in (stored, changes))
    assert got == expected and got


def test_ingest_query_returns_each_listing_once(spark, data_root):
    expected = read_table(spark, f"{data_root}/odd", "market_posts").dropDuplicates(["post_id"])
    got = listings_stream_ingest(spark, f"{data_root}/odd")
    assert got.columns == expected.columns and got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_keyed_merge_rerun_is_idempotent(spark, scratch):
    t = KeyedTable(spark, os.path.join(scratch, "kt"), ["k"])
    t.merge(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), 0)
    t.merge(spark.createDataFrame([(2, "c")], "k long, v string"), 1)
    t.merge(spark.createDataFrame([(2, "c")], "k long, v string"), 1)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (2, "c")]


def test_price_model_beats_variant_median_baseline(spark, sf001):
    posts = read_table(spark, sf001, "market_posts")
    fam = read_table(spark, sf001, "phone_models").select(F.col("id").alias("phone_model_id"), F.col("phone_id").alias("family"))
    rows = clean_rows(posts).where(F.col("created_at").isNotNull()).dropDuplicates(["post_id"]).join(fam, "phone_model_id", "left")
    test = F.col("post_id") % 5 == 0
    train = rows.where(~test)
    pred = predict_price(rows.where(test), fit_price_model(train))
    ape = F.abs(F.col("predicted_price") - F.col("price")) / F.col("price")
    model_err = pred.select(F.median(ape)).first()[0]
    medians = train.groupBy("phone_model_id").agg(F.median("price").alias("_b"))
    overall = train.select(F.median("price")).first()[0]
    base = rows.where(test).join(medians, "phone_model_id", "left").withColumn("_b", F.coalesce("_b", F.lit(overall)))
    base_err = base.select(F.median(F.abs(F.col("_b") - F.col("price")) / F.col("price"))).first()[0]
    assert model_err <= 1.02 * base_err


def test_approx_quantiles_within_rank_error(spark, sf001):
    clean = clean_rows(read_table(spark, sf001, "market_posts"))
    approx = {r.phone_model_id: r for r in approx_quantiles(clean).collect()}
    prices = {}
    for r in clean.select("phone_model_id", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for v, ps in prices.items():
        ps.sort()
        n = len(ps)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            val = getattr(approx[v], name)
            ranks = [i + 1 for i, p in enumerate(ps) if p == val]
            exact = max(1, -(-int(q * 100) * n // 100))
            assert min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("seed", [1, 7])
def test_stratified_sample_sizes_and_seed(spark, sf001, seed):
    clean = clean_rows(read_table(spark, sf001, "market_posts"))
    a = stratified_sample(clean, 5, seed).collect()
    b = stratified_sample(clean, 5, seed).collect()
    assert sorted(r.post_id for r in a) == sorted(r.post_id for r in b)
    sizes = {r.phone_model_id: r[1] for r in clean.dropDuplicates(["post_id"]).groupBy("phone_model_id").count().collect()}
    got = {}
    for r in a:
        got[r.phone_model_id] = got.get(r.phone_model_id, 0) + 1
    assert got == {v: min(5, n) for v, n in sizes.items()}
