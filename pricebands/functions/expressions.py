"""Scalar and aggregate column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimal numbers, with or without an exponent. A cast alone would also take "12d" and "Infinity".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _without_commas(c) -> Column:
    return F.replace(_col(c), F.lit(","), F.lit(""))


def try_parse_grouped_number(c) -> Column:
    """Text such as ``35,000,000`` as a double; NULL when the text is not a number."""
    text = _without_commas(c)
    return F.when(F.rlike(text, F.lit(NUMBER)), text.try_cast("double"))


def is_grouped_whole_number(c) -> Column:
    """Whether text is made of digits, with or without comma thousands separators."""
    return F.coalesce(F.rlike(_without_commas(c), F.lit(r"^[0-9]+$")), F.lit(False))


def parse_grouped_number(c, what: str = "bound") -> Column:
    """Text with comma thousands separators as a double; raises on text that is not a number."""
    text = _col(c)
    parsed = try_parse_grouped_number(text)
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a number: "), F.coalesce(text, F.lit("NULL")))),
    ).otherwise(parsed)


def normalize_key(c) -> Column:
    """A key written as a number, possibly ``12043.0``, as an exact BIGINT."""
    return _col(c).cast("decimal(38,6)").cast("bigint")


def parse_timestamp(c, fmt: str | None = None) -> Column:
    """Wall-clock text as TIMESTAMP_NTZ; no time zone is applied."""
    return F.to_timestamp_ntz(_col(c), F.lit(fmt)) if fmt else F.to_timestamp_ntz(_col(c))


def calendar_month_diff(anchor, ts) -> Column:
    """Calendar month boundaries crossed from ``ts`` to ``anchor`` (31 Jan to 1 Feb is 1)."""
    a, t = _col(anchor), _col(ts)
    return ((F.year(a) - F.year(t)) * 12 + F.month(a) - F.month(t)).cast("int")


def exp_decay(age, rate: float | Column) -> Column:
    """``exp(-rate * age)``: the weight of something ``age`` periods old."""
    return F.exp(-F.lit(rate) * _col(age))


def round_half_even(c) -> Column:
    """Round a double to a whole number, ties to even."""
    return F.bround(_col(c), 0)


def sigma_band(mean, sigma, k_low: float | Column, k_high: float | Column) -> tuple[Column, Column]:
    """Rounded ``(mean - k_low * sigma, mean + k_high * sigma)``."""
    m, s = _col(mean), _col(sigma)
    return round_half_even(m - F.lit(k_low) * s), round_half_even(m + F.lit(k_high) * s)


def abs_percent_error(target, estimate) -> Column:
    """``|target / estimate * 100 - 100|``; NULL when the estimate is NULL or 0."""
    t, e = _col(target), _col(estimate)
    return F.when(e != 0, F.abs(t / e * 100 - 100))


def band_error(lower_error, upper_error) -> Column:
    """Mean of the lower and upper errors; NULL when either is NULL."""
    return (_col(lower_error) + _col(upper_error)) / 2


def weighted_mean(value, weight) -> Column:
    """Aggregate ``sum(value * weight) / sum(weight)`` over rows that have a weight.

    Usable in ``agg`` and over windows; NULL when no row of the group has a weight.
    """
    v, w = _col(value), _col(weight)
    return F.try_divide(F.sum(v * w), F.sum(F.when(v.isNotNull(), w)))


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "MM")
