"""Catalogue names for target bands that resolve to no variant, by edit distance.

A target is compared only with variants whose RAM and storage agree with it, and first only with
names that share three characters in a row with its own. One edit changes three such trigrams at
most, so a name without a shared one is at least a third of the name's trigrams away. Only a
target whose best name so far is farther than that is compared with all names that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.functions.text import compact_text, name_key
from pricebands.plans.materialize import checkpoint_small

KEY = "phone_model_id"
FORMS = {"ram": "_ram", "internal_memory": "_storage"}
EDGE = "\x01\x01"


def _trigrams(name: str) -> Column:
    padded = F.concat(F.lit(EDGE), name, F.lit(EDGE))
    starts = F.sequence(F.lit(1), F.length(name) + 2)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(3))))


def _with_forms(df: DataFrame, offered: bool) -> DataFrame:
    """One row for each form under which two texts agree: equal, or missing on either side.

    A variant offers its text and the form ``any``; a target looks for its text and for a missing one,
    or for ``any`` if its own is missing. So a variant that agrees is met exactly once.
    """
    for column, form in FORMS.items():
        text = compact_text(column)
        value = F.concat(F.lit("="), text)
        if offered:
            forms = F.array(F.coalesce(value, F.lit("missing")), F.lit("any"))
        else:
            forms = F.when(text.isNull(), F.array(F.lit("any"))).otherwise(F.array(value, F.lit("missing")))
        df = df.withColumn(form, F.explode(forms))
    return df


def suggest_targets(unmatched: DataFrame, phone_main: DataFrame, phone_models: DataFrame) -> DataFrame:
    """The variants with the most similar family name for each distinct unresolved target.

    ``distance`` counts inserted, deleted and replaced characters between the names, ignoring case
    and extra white space. All variants at a target's smallest distance are listed. A target without
    any variant of agreeing RAM and storage has one row of nulls.
    """
    targets = unmatched.select("nickname", *FORMS).distinct().withColumn("_target", F.monotonically_increasing_id())
    targets = checkpoint_small(targets)
    wanted = _with_forms(targets.withColumn("_key", name_key("nickname")), offered=False)
    families = phone_main.select("phone_id", F.col("nickname").alias("catalogue_nickname"), name_key("nickname").alias("_name"))
    variants = _with_forms(phone_models.join(families, "phone_id"), offered=True).select(
        F.col("id").alias(KEY), "catalogue_nickname", "_name", *FORMS.values())
    names = variants.select("_name", *FORMS.values()).distinct()

    def compared(wanted: DataFrame, names: DataFrame, *shared: str) -> DataFrame:
        pairs = wanted.join(names, [*FORMS.values(), *shared]).select("_target", "_key", "_name").distinct()
        return pairs.withColumn("distance", F.levenshtein("_key", "_name"))

    near = checkpoint_small(compared(wanted.withColumn("_gram", F.explode(_trigrams("_key"))),
                                     names.withColumn("_gram", F.explode(_trigrams("_name"))), "_gram"))
    settled = near.where(F.col("distance") * 3 < F.length("_key") + 2).select("_target").distinct()
    pairs = near.unionByName(compared(wanted.join(settled, "_target", "left_anti"), names)).distinct()
    smallest = pairs.groupBy("_target").agg(F.min("distance").alias("distance"))
    nearest = pairs.join(smallest, ["_target", "distance"]).select("_target", "_name", "distance")
    found = wanted.select("_target", *FORMS.values()).join(nearest, "_target").join(variants, ["_name", *FORMS.values()])
    return targets.join(found.drop(*FORMS.values()), "_target", "left").select(
        "nickname", *FORMS, KEY, "catalogue_nickname", "distance")
