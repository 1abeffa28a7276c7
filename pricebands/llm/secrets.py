"""Secret scans: patterns for the usual spellings, and character Markov models for the rest.

Three patterns find values assigned to names such as ``password``, access key ids and long
hexadecimal strings. Secrets without such a mark are found by how they are spelt. Two Markov
models of the first order, one of random strings and one of ordinary identifiers, are trained from
labelled samples. The sum over a string's character pairs of ``ln(P_random / P_ordinary)`` tells
which model explains it better, and by how much: an ordinary string reaches ``EVIDENCE`` with a
probability of at most ``exp(-EVIDENCE)`` under its own model, so the threshold does not depend on
the size of the corpus.

Everything runs in DataFrame functions. Only the few characters found travel through a shuffle,
never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds of spans in their order, each with its pattern.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    # Strings that the Markov models judge.
    "random": r"[A-Za-z0-9][A-Za-z0-9+/_-]{15,}={0,2}",
}
KINDS = list(PATTERNS)
# Ordinary strings to learn from: long words in one case but for a capital at the start, numbers, and
# words joined by a line.
ORDINARY = r"\b(?:[A-Z]?[a-z]{11,}|[A-Z]{12,}|[0-9]{5,}|[a-z]{3,}(?:[_-][a-z]+)+)\b"
SHORTEST_VALUE = 6
EVIDENCE = 20.0
# Characters are told apart by their ASCII code.
CODES = 128
# Share of the probability that is spread evenly over all characters, for pairs never seen.
FLOOR = 0.05
ALPHABET = 66


def labelled_samples(docs: DataFrame, text_col: str = "text", random_strings: int = 20_000) -> DataFrame:
    """Labelled strings to train from: ``string`` and ``random``.

    Ordinary strings are the distinct long words and numbers of all texts. Random ones are digests of running
    numbers, as secrets are usually written: in hexadecimal, in Base64 and in capitals and digits.
    Their number is fixed, since more of them would only repeat the same even distribution.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(ORDINARY), F.lit(0))).alias("string")).distinct()
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    spellings = F.array(digest, base64, F.regexp_replace(F.upper(base64), "[^A-Z0-9]", ""))
    drawn = docs.sparkSession.range(random_strings).select(F.get(spellings, F.col("id") % 3).alias("string"))
    return words.withColumn("random", F.lit(False)).unionByName(drawn.withColumn("random", F.lit(True)))


def _pairs(string: Column) -> Column:
    """The character pairs of a string as numbers; characters beyond ASCII count as code 0."""
    codes = F.transform(F.split(string, ""), lambda c: F.when(F.ascii(c) < CODES, F.ascii(c)).otherwise(0))
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * CODES + b)


def fit_models(samples: DataFrame) -> list[float]:
    """Both Markov models as one table: for each pair of characters, how much likelier the second
    follows the first in a random string than in an ordinary one, in nats.

    A pair takes its probability from how often it was seen and, where its first character is rare, from
    how often the second was seen at all. Null strings are ignored.
    """
    seen = samples.where(F.length("string") > 1).select("random", F.explode(_pairs(F.col("string"))).alias("pair"))
    counts = seen.groupBy("pair").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    # One row for each pair of ASCII codes, whatever the corpus.
    table = samples.sparkSession.range(CODES * CODES).withColumnRenamed("id", "pair").join(counts, "pair", "left")
    first, second = F.floor(F.col("pair") / CODES), F.col("pair") % CODES

    def likelihood(count: str) -> Column:
        n = F.coalesce(F.col(count), F.lit(0))
        after, at_all, total = (F.sum(n).over(Window.partitionBy(k)) for k in (first, second, F.lit(0)))
        usual = F.coalesce(F.try_divide(at_all, total), F.lit(1 / ALPHABET))
        return (1 - FLOOR) * (n + usual) / (after + 1) + FLOOR / ALPHABET

    table = table.select("pair", F.log(likelihood("r") / likelihood("o")).alias("ratio"))
    return [row["ratio"] for row in table.orderBy("pair").collect()]


def log_likelihood_ratio(string: Column, ratios: list[float]) -> Column:
    """How much likelier the string is a random one than an ordinary one, in nats."""
    # One text that Spark turns into a constant array when it plans the query.
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    return F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def _matches(docs: DataFrame) -> DataFrame:
    """One row per match with its kind and place; a document without any has one row of nulls.

    A pattern cuts the text into the stretches between its matches, so a match starts where the
    lengths of all stretches and matches before it end.
    """
    found = docs.select("row", "doc_id", *[
        F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_found") for k, p in PATTERNS.items()], "text")
    parts = [F.when(F.size(f"{k}_found") > 0, F.arrays_zip(
        F.col(f"{k}_found").alias("found"), F.transform(F.split("text", p, -1), F.length).alias("gap")))
        for k, p in PATTERNS.items()]
    kinds = F.filter(F.array(*[F.struct(F.lit(i).alias("kind"), p.alias("parts")) for i, p in enumerate(parts)]),
                     lambda k: k["parts"].isNotNull())
    rows = found.select("row", "doc_id", F.inline_outer(kinds))
    rows = rows.select("row", "doc_id", "kind", F.posexplode_outer("parts").alias("at", "part"))
    size = F.coalesce(F.length("part.found"), F.lit(0))
    end = F.sum(F.col("part.gap") + size).over(Window.partitionBy("row", "kind").orderBy("at"))
    # The last stretch has no match behind it.
    rows = rows.select("row", "doc_id", "kind", F.col("part.found").alias("found"), (end - size).alias("start"), end.alias("end"))
    return rows.where(F.col("kind").isNull() | F.col("found").isNotNull())


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every document.

    ``spans`` holds ``start`` and ``end`` (in characters from 0, end exclusive), ``kind`` (an index
    into ``KINDS``) and ``evidence`` (nats; null for the spans of patterns), in order of start and
    kind. Matches of one pattern never overlap. A string that only the models call random is left
    out where it overlaps a span of a pattern.

    One row per input row, also for repeated ones. A null text counts as empty and has no spans. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found, kind = F.col("found"), F.col("kind")
    judged = F.when(kind == KINDS.index("random"), log_likelihood_ratio(found, ratios))
    real = F.when(kind == KINDS.index("assign"), F.length(F.regexp_extract("found", ASSIGNED, 2)) >= SHORTEST_VALUE).when(
        kind == KINDS.index("random"), F.col("evidence") >= EVIDENCE).otherwise(kind.isNotNull())
    spans = _matches(rows).withColumn("evidence", judged).withColumn("real", real)

    # A running maximum of ends tells whether a pattern's span reaches into a random string from the left,
    # and a running minimum of starts whether one begins inside it.
    marked = F.col("real") & (kind < KINDS.index("random"))
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max(F.when(marked, F.col("end"))).over(before), F.lit(0))
    following = F.min(F.when(marked, F.col("start"))).over(behind)
    overlaps = (reach > F.col("start")) | F.coalesce(following < F.col("end"), F.lit(False))
    spans = spans.withColumn("overlaps", overlaps)
    keep = F.col("real") & ((kind < KINDS.index("random")) | ~F.col("overlaps"))
    span = F.when(keep, F.struct("start", "kind", "end", "evidence"))
    return spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
