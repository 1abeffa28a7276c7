"""Joins that broadcast a side only behind a checked size bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.plans.materialize import checkpoint_small


# Largest size of a side that a join may broadcast, whatever its number of rows.
MAX_BROADCAST_BYTES = 256 << 20


def checked_broadcast(side: DataFrame, max_rows: int, known_rows: int | None = None) -> DataFrame:
    """Mark ``side`` for broadcast when it has at most ``max_rows`` rows and a bounded size.

    ``known_rows`` is a proven upper bound on its rows, for example the row count of the table
    whose keys it is grouped by; without one, the side is checkpointed and counted. A bigger side
    is returned unmarked, so Spark plans a shuffle join (with adaptive skew handling).
    """
    if known_rows is None:
        side = checkpoint_small(side)
        known_rows = side.count()
    size = known_rows * side._jdf.schema().defaultSize()
    return F.broadcast(side) if known_rows <= max_rows and size <= MAX_BROADCAST_BYTES else side


def attach_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence,
    max_rows: int,
    known_rows: int | None = None,
) -> DataFrame:
    """Aggregate ``df`` by ``keys`` and join the aggregates back to every row of its group.

    The aggregate is computed with map-side partial aggregation, so a key that holds a large
    share of the rows does not land in one task, and the small per-key table is broadcast
    back. Rows with a NULL key have no group and are dropped.
    """
    stats = df.groupBy(*keys).agg(*aggs)
    return df.join(checked_broadcast(stats, max_rows, known_rows), list(keys), "inner")
