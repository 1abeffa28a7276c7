"""Reference SQL of the named queries, for checking them on DuckDB or another SQL engine.

Each statement reads the input tables as views named after them. Statements that build on
the cleaning or band stages get those stages prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_PARTS = {
    "clean": "_clean_listings.sql", "band": "_band_stages.sql", "variants": "_variant_bands.sql",
    "months": "_monthly_bands.sql", "states": "_listing_states.sql",
}
# Which shared stages each statement builds on.
_NEEDS = {
    "price_band_report": ("clean", "band"),
    "listings_clean": ("clean",),
    "targets_resolve": ("clean", "band"),
    "listings_enrich": ("clean", "band"),
    "recency_weights": ("clean", "band"),
    "outlier_trim": ("clean", "band"),
    "band_estimate": ("clean", "band"),
    "band_scores": ("clean", "band"),
    "error_summary": ("clean", "band"),
    "weighted_mean_check": ("clean",),
    "band_error_by_family": ("clean", "band"),
    "worst_bands_top_k": ("clean", "band"),
    "variant_recency_band": ("clean", "variants"),
    "family_price_band": ("clean", "variants"),
    "band_calibration": ("clean", "variants"),
    "listing_price_position": ("clean", "variants"),
    "storage_upgrade_premium": ("clean", "variants"),
    "pooled_variant_bands": ("clean", "variants"),
    "blocklist_term_candidates": ("clean", "variants"),
    "time_on_market_by_position": ("clean", "variants", "states"),
    "monthly_band_history": ("clean", "months"),
    "band_month_over_month": ("clean", "months"),
    "band_drift_alerts": ("clean", "months"),
    "band_backtest": ("clean", "months"),
    "stream_bargain_alerts": ("clean", "months"),
    "market_price_index": ("clean",),
    "stream_clean_counts": ("clean",),
    "stream_monthly_variant_stats": ("clean",),
    "listing_variant_recovery": ("states",),
    "listing_changes_upsert": ("states",),
    "stream_withdrawal_alerts": ("states",),
    "stream_price_drop_alerts": ("states",),
    "variant_price_quantiles": ("clean",),
    "monthly_variant_price": ("clean",),
    "price_histogram": ("clean",),
}


def _read(name: str) -> str:
    return resources.files("pricebands.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The reference SQL statement of the query ``name``."""
    body = _strip_comments(_read(f"{name}.sql"))
    parts = [_strip_comments(_read(_PARTS[p])) for p in _NEEDS.get(name, ())]
    if not parts:
        return body
    prefix = "WITH " + ",\n".join(p.strip() for p in parts)
    stripped = body.lstrip()
    if stripped.upper().startswith("WITH "):
        return prefix + ",\n" + stripped[5:]
    return prefix + "\n" + body


def reference_queries() -> list[str]:
    """Names of the queries that have a reference SQL statement."""
    folder = resources.files("pricebands.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def needs_targets(name: str) -> bool:
    """Whether the statement parses target bounds, and so fails on unparseable kept rows."""
    return "band" in _NEEDS.get(name, ())
