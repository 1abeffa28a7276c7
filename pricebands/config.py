"""Parameters of the band job, with the defaults the job was designed around."""

from __future__ import annotations

from dataclasses import dataclass, field


# Terms whose presence in a description marks a listing as a copy, a lookalike, a test item,
# not for sale or sold by instalments. Matched as plain substrings, in this order.
BLOCKED_TERMS = ("کپی", "فروشی نیست", "طرح", "تستی", "تست است", "اقساطی")

# Manual corrections of estimated bands: (variant, lower factor, upper factor); None means 1.
DEFAULT_OVERRIDES = ((2259, 0.7, 0.7), (20343, 0.7, 0.7), (20509, 1.4, None))


@dataclass(frozen=True)
class BandConfig:
    """Every knob of the band job.

    The price rules reject listings outside ``[min_price, max_price]`` and the placeholder
    prices; ``decay_rate`` turns a listing's age in calendar months into the weight
    ``exp(-decay_rate * months)``; ``trim_sigmas`` sets the outlier trim around the weighted
    mean and ``band_sigmas`` the final band below and above it.
    """

    min_price: float = 1_000_000.0
    max_price: float = 200_000_000.0
    placeholder_prices: tuple[float, ...] = (1_111_111.0,)
    blocked_terms: tuple[str, ...] = BLOCKED_TERMS
    ignore_label: str = "ignore"
    decay_rate: float = 0.1
    trim_sigmas: tuple[float, float] = (2.0, 2.0)
    band_sigmas: tuple[float, float] = (0.8, 1.2)
    # Largest row count of a side that a join may broadcast; bigger sides are shuffled.
    broadcast_max_rows: int = 5_000_000
    overrides: tuple = field(default=DEFAULT_OVERRIDES)


DEFAULT_CONFIG = BandConfig()
