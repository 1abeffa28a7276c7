"""Bands put in order within each family: more RAM or storage never costs less."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.functions.text import compact_text

KEY = "phone_model_id"


def capacity_gb(text: str) -> Column:
    """A capacity such as ``128GB`` or ``1 tb`` in gigabytes; NULL for any other text."""
    number, unit = (F.regexp_extract(compact_text(text), r"^([0-9]+(?:\.[0-9]+)?)(gb|tb)$", group) for group in (1, 2))
    return F.when(unit != "", number.try_cast("double") * F.when(unit == "tb", 1024).otherwise(1))


def ordered_fit(ram: np.ndarray, storage: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest values, by weighted squares, that never fall when neither capacity falls.

    Starts with one mean for all. If raising some of them, together with all that are at least as
    large, and lowering the rest brings the values closer, these two parts are fitted on their own;
    otherwise the mean is their fit. The part to raise is bounded by a staircase in the grid of both
    capacities, and the best staircase is found row by row.
    """
    rows, row = np.unique(ram, return_inverse=True)
    columns, column = np.unique(storage, return_inverse=True)
    mass, total = np.zeros((2, len(rows), len(columns)))
    np.add.at(mass, (row, column), weight)
    np.add.at(total, (row, column), weight * value)
    fit, least_gain = np.zeros_like(mass), 1e-12 * np.abs(total).sum()
    parts = [mass > 0]
    while parts:
        part = parts.pop()
        mean = total[part].sum() / mass[part].sum()
        gain = np.where(part, total - mean * mass, 0.0)
        # reach[r, c]: the gain of all rows up to r if row r is raised from column c on. Later rows start no later.
        from_column = np.pad(gain[:, ::-1].cumsum(1)[:, ::-1], ((0, 0), (0, 1)))
        reach, before = from_column.copy(), np.zeros(from_column.shape, int)
        for r in range(1, len(rows)):
            for c in range(len(columns) + 1):
                before[r, c] = c + reach[r - 1, c:].argmax()
                reach[r, c] += reach[r - 1, before[r, c]]
        start = reach[-1].argmax()
        if reach[-1, start] <= least_gain:
            fit[part] = mean
            continue
        raised = np.zeros_like(part)
        for r in range(len(rows) - 1, -1, -1):
            raised[r, start:] = True
            start = before[r, start]
        parts += [part & raised, part & ~raised]
    return fit[row, column]


def order_bands(bands: DataFrame, phone_models: DataFrame) -> DataFrame:
    """``lower_fit`` and ``upper_fit`` of every catalogue variant whose band has both bounds.

    Each bound is changed as little as possible, weighted by the listings behind it. A capacity that is
    no number of GB or TB is comparable only with others of that kind. Variants of one family with
    equal capacities get equal values. A group holds the variants of one family only.
    """
    def fit(family: pd.DataFrame) -> pd.DataFrame:
        ram, storage, weight = (family[c].to_numpy(float) for c in ("_ram", "_storage", "preprocess_posts_count"))
        for bound in ("lower", "upper"):
            family[f"{bound}_fit"] = ordered_fit(ram, storage, family[f"{bound}_bound"].to_numpy(float), weight)
        return family[columns]

    columns = ["phone_id", KEY, "lower_bound", "upper_bound", "lower_fit", "upper_fit"]
    variants = phone_models.select(F.col("id").alias(KEY), "phone_id", capacity_gb("ram").alias("_ram"), capacity_gb("internal_memory").alias("_storage"))
    rows = bands.where(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()).join(variants, KEY)
    # Variants of which only some have a known capacity can't be compared, so they are fitted apart.
    known = [F.col(c).isNull().alias(f"{c}_unknown") for c in ("_ram", "_storage")]
    return rows.select("*", *known).fillna(0.0, ["_ram", "_storage"]).groupBy("phone_id", "_ram_unknown", "_storage_unknown").applyInPandas(
        fit, f"phone_id long, {KEY} long, lower_bound double, upper_bound double, lower_fit double, upper_fit double")
