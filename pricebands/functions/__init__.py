"""Column builders: the scalar maths, text predicates and aggregates of the band job."""

from pricebands.functions.expressions import (
    abs_percent_error,
    band_error,
    calendar_month_diff,
    exp_decay,
    month_start,
    normalize_key,
    parse_grouped_number,
    parse_timestamp,
    round_half_even,
    sigma_band,
    try_parse_grouped_number,
    weighted_mean,
)
from pricebands.functions.text import (
    contains_any,
    contains_term,
    first_term,
    normalize_letters,
    normalize_text,
    squeeze_whitespace,
    strip_whitespace,
)

__all__ = [
    "abs_percent_error",
    "band_error",
    "calendar_month_diff",
    "contains_any",
    "contains_term",
    "exp_decay",
    "first_term",
    "month_start",
    "normalize_key",
    "normalize_letters",
    "normalize_text",
    "parse_grouped_number",
    "parse_timestamp",
    "round_half_even",
    "sigma_band",
    "squeeze_whitespace",
    "strip_whitespace",
    "try_parse_grouped_number",
    "weighted_mean",
]
