"""Exact de-duplication: a tree merge of sorted digest runs, in DataFrame operations only.

Texts count as equal when they are identical after every run of ASCII white space is replaced
by one space. Each document is reduced to the SHA-256 digest of that normal form, and documents
are dealt by id into runs. In every round, ``FAN_IN`` neighbouring runs are merged: the rows of
a digest meet, and the smallest identifier goes on to the next round, together with the number
of documents it stands for. After the last round one run is left, spread over the cluster by
digest. A digest shared by a third of all documents is at most one row per run at any time,
and its documents get their answer back run by run, so no task ever holds the whole group.

Each merge also verifies the digest against a second, independent hash of the text and fails
the job if one digest stands for two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.llm.storage import stored

FAN_IN = 8


def normal_form(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normal form of ``text``, as 32 bytes."""
    return F.unhex(F.sha2(normal_form(text), 256))


def _run_count(partitions: int) -> int:
    runs = FAN_IN
    while runs < partitions:
        runs *= FAN_IN
    return runs


def _merge(rows: DataFrame, run: Column) -> DataFrame:
    """Merge rows of the same run and digest into one, keeping the smallest identifier."""
    merged = rows.groupBy(run.alias("run"), "digest").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.min("check").alias("check"), F.max("check").alias("_most")
    )
    agree = F.col("check") == F.col("_most")
    # The identifier is part of every result, so Spark never leaves the check out as unused.
    return merged.withColumn(
        "first", F.when(agree, F.col("first")).otherwise(F.raise_error(F.lit("one digest stands for two texts")))
    ).drop("_most")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tell for every document which document with an equal text stays.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size`` (documents in the
    group), ``kept`` and ``digest`` (SHA-256 of the normal form, 32 bytes).

    A null text counts as empty, and empty texts are copies of each other. Rows equal in id and
    text are one document and give one row. A null id is a valid id that sorts last. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    runs = _run_count(int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = normal_form(F.col(text_col))
    leaves = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                    F.xxhash64(text).alias("check")).distinct(),
        "digests",
    ).withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))

    first = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"))
    bottom = _merge(leaves.select("run", "digest", first.alias("first"), F.lit(1).cast("long").alias("copies"), "check"),
                    F.col("run"))
    top, left = bottom, runs
    while left > 1:
        top = _merge(top, F.floor(F.col("run") / FAN_IN))
        left //= FAN_IN
    answers = bottom.select("run", "digest").join(
        top.select("digest", F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size")), "digest"
    )
    return leaves.join(answers, ["run", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: that of the smallest id.

    All columns of ``docs`` are returned unchanged. Of rows that repeat both id and text, one
    stays. See ``find_copies`` for nulls and empty texts.
    """
    dropped = find_copies(docs, id_col, text_col).where(~F.col("kept")).select(
        F.col("doc_id").alias("__dropped_id"), F.col("digest").alias("__dropped_digest"))
    keyed = docs.withColumn("__digest", text_digest(F.col(text_col)))
    same = F.col(id_col).eqNullSafe(F.col("__dropped_id")) & (F.col("__digest") == F.col("__dropped_digest"))
    return keyed.join(dropped, same, "left_anti").dropDuplicates([id_col, "__digest"]).drop("__digest")
