"""How late listings arrive: each row against the newest posting time delivered before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per ordered chunk; a chunk is the unit of work of the running maximum.
CHUNK_ROWS = 1 << 22


def arrival_lateness(rows: DataFrame, order: list[str], allowance_seconds: int = 86400,
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows posted more than ``allowance_seconds`` before the newest earlier-delivered row.

    ``order`` names the columns giving delivery order, the last being a row position (for
    Parquet input, the file path and the row index within it). The running maximum of
    ``created_at`` is computed within fixed-size chunks of that order, and each chunk's start
    value is the maximum over all earlier chunks (a prefix over a small table of chunk
    maxima), so no task ever holds more than one chunk.
    """
    *outer, pos = order
    chunk = outer + [F.floor(F.col(pos) / chunk_rows).alias("_chunk")]
    rows = rows.select("post_id", "created_at", *order, *chunk[len(outer):])
    ckeys = outer + ["_chunk"]
    maxima = rows.groupBy(*ckeys).agg(F.max("created_at").alias("_cmax"))
    before = Window.orderBy(*ckeys).rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.withColumn("_prefix", F.max("_cmax").over(before)).drop("_cmax")
    within = Window.partitionBy(*ckeys).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.join(prefix, ckeys, "inner").withColumn(
        "high_mark", F.greatest(F.col("_prefix"), F.max("created_at").over(within))
    )
    lateness = F.timestamp_diff("SECOND", F.col("created_at"), F.col("high_mark"))
    allowed = F.col("created_at") + F.make_dt_interval(secs=F.lit(allowance_seconds))
    late = marked.where(F.col("high_mark") > allowed)
    return late.select("post_id", "created_at", lateness.alias("lateness_seconds"))
