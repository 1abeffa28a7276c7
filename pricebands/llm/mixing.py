"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target number of words. A document of a source is wanted
``target / source_size`` times; the whole part of that is taken for sure, and the fraction is a
probability. Rounding each probability on its own would let the total drift, so they are rounded
in pairs: the words that one document is expected to give are moved to the other until one of
the two is in or out for good. The expected words of the source stay the same in every step.

The pairing runs as a reduction tree. Documents are dealt into groups of about ``GROUP_ROWS``,
each group leaves at most one undecided document, and these meet in the next round until one per
source is left, which is rounded to the nearer side. A source's words therefore miss its target
by at most half of one document. The draw depends only on ids and the seed, so reruns agree, on
any number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.storage import stored

GROUP_ROWS = 2_000
MAX_REPEATS = 3.0
EXACT = 1e-9


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the total of ``source_size`` split by ``weight``, at most ``max_repeats`` times a source's size.

    What a full source cannot take is shared among the others by weight, until none is above
    its limit. Each step only sums up the sources, so there can be any number of them.
    """
    limit, weight, has_words = F.col("source_size") * float(max_repeats), F.col("weight"), F.col("source_size") > 0
    full, share, closed_before = F.lit(False), F.lit(0.0), -1
    while True:
        total, taken, open_weight, closed = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(has_words & ~full, weight)), F.count_if(full)).first()
        if not open_weight:
            break
        share = F.lit(total - taken) * weight / F.lit(open_weight)
        if closed == closed_before:
            break
        full, closed_before = has_words & (share > limit), closed
    return sources.withColumn("target", F.when(full, limit).when(has_words, share).otherwise(0.0))


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``source_no``, their place in code-point order from 0, null last."""
    parts = sources.repartitionByRange(F.asc_nulls_last("source")).withColumn("part", F.spark_partition_id())
    parts = stored(parts, "sources")
    # One row for each partition.
    before = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))) - 1
    return parts.withColumn("place", place).join(before, "part").withColumn("source_no", F.col("before") + F.col("place")).drop(
        "part", "before", "place")


def plan_sources(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """One row per source: its number, size, target, how often its words are wanted, and its number of groups."""
    sources = _ranked(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")))
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = stored(sources.withColumn("weight", F.get(turns, F.col("source_no") % len(weights))), "weighted-sources")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return share_targets(sources).select("source_no", "source", "source_size", "target", wanted.alias("wanted"),
                                         F.ceil(F.col("rows") / GROUP_ROWS).alias("groups"))


def round_in_pairs(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round ``chances`` to 0 or 1, keeping the sum of ``sizes * chances``; at most one stays open."""
    chances = chances.tolist()
    sizes, draws = sizes.tolist(), draws.tolist()
    held = None
    for i, p in enumerate(chances):
        if p <= EXACT or p >= 1 - EXACT:
            chances[i] = float(round(p))
            continue
        if held is None:
            held = i
            continue
        q, a, b = chances[held], sizes[held], sizes[i]
        to_held, to_new = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)
        moved = to_held if draws[i] * (to_held + to_new) < to_new else -to_new
        q, p = q + moved / a, p - moved / b
        chances[held], chances[i] = q, p
        if EXACT < p < 1 - EXACT:
            chances[held], held = float(round(q)), i
        else:
            chances[i] = float(round(p))
            if not EXACT < q < 1 - EXACT:
                chances[held], held = float(round(q)), None
    return np.array(chances)


def _round(rows: DataFrame, seed: int) -> DataFrame:
    """One round of the tree: rounds the open chances of each (source, group)."""

    def pairs(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("doc_id", "ascending"), ("text_hash", "ascending")])
        draws = np.random.default_rng((seed, *(k.as_py() for k in key))).random(len(rows))
        rounded = round_in_pairs(rows["size"].to_numpy(), rows["chance"].to_numpy(), draws)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(rounded))

    return rows.groupBy("source_no", "group").applyInArrow(pairs, rows.schema)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document is taken so that every source comes near its target.

    Sources in code-point order, null last, weigh ``weights``, repeating, and share the total
    number of words; see ``share_targets``.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted of the source), ``copies`` (0 to 3) and ``text_hash``
    (64 bits, which tells rows without an id apart). Documents
    without words, null texts included, are never taken. Repeated rows and null ids are drawn
    for like any other row. Other columns are ignored.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("text_hash")), "sizes")
    plan = stored(plan_sources(sized, weights), "source-plan")

    keys = plan.select("source_no", F.col("source").alias("_source"), "wanted", "groups")
    sure = F.floor(F.col("wanted") + EXACT).cast("int")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    rows = sized.join(keys, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "text_hash", "source_no", "size", F.when(F.col("size") > 0, sure).otherwise(0).alias("sure"),
        F.when(F.col("size") > 0, F.greatest(F.col("wanted") - sure, F.lit(0.0))).otherwise(0.0).alias("chance"),
        draw.alias("draw"), F.pmod(draw, F.col("groups")).alias("group"))

    is_open = (F.col("chance") > EXACT) & (F.col("chance") < 1 - EXACT)
    settled, rows = rows.where(~is_open), rows.where(is_open)
    groups = plan.agg(F.max("groups")).first()[0] or 1
    while True:
        rounded = stored(_round(rows, seed), "rounded")
        if groups == 1:
            settled = settled.unionByName(rounded)
            break
        settled = settled.unionByName(rounded.where(~is_open))
        rows = rounded.where(is_open).withColumn("group", F.floor(F.col("group") / GROUP_ROWS))
        groups = -(-groups // GROUP_ROWS)
    copies = (F.col("sure") + F.round("chance").cast("int")).alias("copies")
    return settled.join(plan, "source_no").select("doc_id", "source", "size", "source_size", "target", copies, "text_hash")


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 17, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: a document taken twice is there twice, one not taken is gone.

    All columns are returned unchanged. Rows are told apart by id and source, which can be null, and
    text. Of rows that share all three, one stands for all and is taken as often as they are together.
    """
    mix = mix_sources(docs, weights, seed, id_col, text_col, source_col).groupBy("doc_id", "source", "text_hash").agg(
        F.sum("copies").cast("int").alias("__copies"), F.count(F.lit(1)).alias("__rows")).where("__copies > 0")
    mix = stored(mix.withColumnsRenamed({"doc_id": "__id", "source": "__source", "text_hash": "__hash"}), "copies")
    same = F.col(id_col).eqNullSafe(F.col("__id")) & F.col(source_col).eqNullSafe(F.col("__source")) & (F.xxhash64(text_col) == F.col("__hash"))
    taken = docs.join(mix.where("__rows = 1"), same)
    if not (repeated := mix.where("__rows > 1")).isEmpty():
        taken = taken.unionByName(docs.join(repeated, same).dropDuplicates(["__id", "__source", "__hash"]))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(
        *(F.col(f"`{c}`") for c in docs.columns))
