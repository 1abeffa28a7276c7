"""Lasting price levels of each variant: months between two jumps of its price."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.operators.analytics import nearest_rank_quantiles
from pricebands.operators.history import month_index

KEY = "phone_model_id"


def cut_levels(values: np.ndarray, shortest: int = 3, penalty: float = 0.1) -> list[int]:
    """Where each level of ``values`` starts, for the cut of least cost.

    The cost is the sum of squared distances from each level's mean, plus ``penalty`` a level. At
    equal cost fewer levels win, then earlier cuts. Every level has ``shortest`` values at least;
    fewer than twice as many are one level.
    """
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    # For each start, the best way to cut the rest: its cost, its number of levels and the next start.
    best: dict[int, tuple[float, int, int]] = {n: (0.0, 0, n)}
    for start in range(n - shortest, -1, -1):
        options = []
        for end in (e for e in range(start + shortest, n + 1) if e in best):
            apart = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            # Costs that differ only by rounding count as equal.
            options.append((round(apart + penalty + best[end][0], 10), best[end][1] + 1, end))
        if options:
            best[start] = min(options)
    starts = [0]
    while n >= 2 * shortest and best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def price_levels(kept: DataFrame, shortest: int = 3, penalty: float = 0.1) -> DataFrame:
    """The price levels of every variant, from listings that survived its trim, counted or not.

    A month's price is its median, the smallest price with half of the month's listings at or below
    it. Only these medians, one a month, are gathered by variant. Months without listings are
    skipped, and listings without a date are left out.
    """
    def levels(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        logs, month = np.log(months["price"].to_numpy()), months["month"].to_numpy()
        starts = cut_levels(logs, shortest, penalty)
        ends = [*starts[1:], len(logs)]
        price = np.array([np.exp(logs[a:b].mean()) for a, b in zip(starts, ends)])
        change = [None, *((price[1:] / price[:-1] - 1) * 100)]
        first, last = ([dt.date(m // 12, m % 12 + 1, 1) for m in month[at]] for at in (starts, np.array(ends) - 1))
        return pd.DataFrame({KEY: months[KEY].iloc[0], "first_month": first, "last_month": last,
                             "months": np.subtract(ends, starts), "level_price": price, "change_pct": change})

    dated = kept.where(F.col("created_at").isNotNull()).withColumn("month", month_index("created_at"))
    monthly = nearest_rank_quantiles(dated, [KEY, "month"], "price", {"price": (1, 2)}).select(KEY, "month", "price")
    return monthly.groupBy(KEY).applyInPandas(
        levels, f"{KEY} long, first_month date, last_month date, months long, level_price double, change_pct double")
