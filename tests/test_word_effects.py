"""Price effects of words, compared with a dense solution of the same least squares."""

import datetime as dt
import math
import re

import numpy as np
import pytest

from pricebands.operators.analytics import clean_rows
from pricebands.operators.effects import word_price_effects
from pricebands.plans.queries import description_price_effects
from pricebands.sources.tables import read_table

COLUMNS = "phone_model_id long, created_at timestamp_ntz, price double, description string"


def direct(rows, penalty=10.0):
    """Factors and counts of all words from the whole matrix of listings and features."""
    names, found = {}, []
    for variant, created, _, text in rows:
        words = {("word", w.lower()) for w in re.findall(r"[^\W\d_]+", text)}
        found.append([names.setdefault(f, len(names)) for f in {("variant", variant), ("month", created.year, created.month)} | words])
    x = np.zeros((len(rows), len(names)))
    for i, features in enumerate(found):
        x[i, features] = 1
    y = np.log([r[2] for r in rows])
    word = np.array([n[0] == "word" for n in names])
    effects = np.linalg.lstsq(x.T @ x + np.diag(penalty * word), x.T @ (y - y.mean()), rcond=None)[0]
    return {n[1]: (x[:, i].sum(), math.exp(effects[i])) for n, i in names.items() if n[0] == "word"}


def test_effects_equal_the_direct_solution(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = clean_rows(read_table(spark, folder, "market_posts")).where("description is not null and created_at is not null")
    expected = direct(rows.dropDuplicates(["post_id"]).select("phone_model_id", "created_at", "price", "description").collect())
    got = {r["word"]: (r["listings"], r["price_factor"]) for r in description_price_effects(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for word, (listings, factor) in expected.items():
        assert got[word][0] == listings and got[word][1] == pytest.approx(factor, rel=5e-5)


def test_effects_of_few_listings(spark):
    day = dt.datetime(2025, 1, 3)
    # Made up: "box box" doubles the price of variant 1; variant 2 has a word that nothing can be compared with.
    rows = [(1, day, 2e6, "Box box, new1new"), (1, day, 1e6, ""), (2, day, 9e6, "odd")]
    got = {r["word"]: r for r in word_price_effects(spark.createDataFrame(rows, COLUMNS), penalty=1.0).collect()}
    # Both words always come together, so they share ln(2) / 2 * d with d = 2 / (2 + penalty).
    assert set(got) == {"box", "new", "odd"} and all(r["listings"] == 1 for r in got.values())
    assert got["box"]["price_factor"] == pytest.approx(2 ** 0.25, rel=1e-4) == got["new"]["price_factor"]
    assert got["odd"]["price_factor"] == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("rows", [[], [(1, dt.datetime(2025, 1, d), 3e6, t) for d, t in ((1, "a b"), (1, "a"), (2, ""), (2, "a b"))]])
def test_equal_prices_have_no_effects(spark, rows):
    got = word_price_effects(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [r["price_factor"] for r in got] == pytest.approx([1.0] * (2 if rows else 0))
