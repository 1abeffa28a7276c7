"""Conversations as training windows of limited length, in DataFrame operations only.

Prefix sums over the tokens of a conversation's turns cut it into spans of whole turns. Each span
becomes one window: the system turn first, then the last turns of the span before as history, as
far as they fit, then the turns of the span. All of it stays within one budget. The loss mask covers the texts of assistant turns,
but not where they are repeated as history, so every answer is learnt once. The turns are sorted and
stored once; windows are then worked out from their sizes, and the texts join them at the end.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break. ``&``, ``<`` and ``>`` inside
roles and texts are written as ``&amp;``, ``&lt;`` and ``&gt;``, so nothing that a text says can
be mistaken for a mark, and the original text can be read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.storage import stored

# How marks inside texts are written; read back in reverse order.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
TURN = "<turn ([^<>]*)>([^<>]*)</turn>\\n"
# Scripts without spaces between words.
UNSPACED = "".join(f"\\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# These scripts begin at U+0E00, so most characters need no look at their script.
PIECE = (f"[\\p{{L}}\\p{{N}}&&[\\x00-\\x{{DFF}}[^{UNSPACED}]]]++|[^\\s\\p{{L}}\\p{{N}}]"
         f"|[\\x{{E00}}-\\x{{10FFFF}}&&[{UNSPACED}]]")
# Turns whose tokens are summed in one task; longer conversations are summed in parts.
PART_TURNS = 256


def escaped(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def count_pieces(text: Column) -> Column:
    """Tokens of a text, estimated as its words and single punctuation marks.

    In scripts that put no spaces between words, each character counts.
    """
    return F.regexp_count(text, F.lit(PIECE))


def format_windows(turns: DataFrame, window_tokens: int = 1024, history_tokens: int = 512,
                   tokens: Callable[[Column], Column] = count_pieces, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format every conversation as windows.

    Returns ``conv_id``, ``window`` (increasing within a conversation), ``text``, ``loss`` (array
    of ``start`` and ``end`` character positions in ``text``) and ``repeated`` (number of leading
    turns that an earlier window already has).

    System turn, history and span together have at most ``window_tokens``, and the history at most
    ``history_tokens``. Turns are never cut, so a single turn that is too long for that goes beyond,
    in a window without history; so do windows whose system turn takes more than half of them. Turns are ordered by number, nulls first, then by role and
    text; repeated rows are turns of their own. Null roles and texts count as empty, and rows with
    a null conversation form one. Other columns are ignored.
    """
    rows = turns.select(
        F.struct(F.col(conv_col).alias("id")).alias("conv"), F.struct(F.floor(F.col(turn_col) / PART_TURNS).alias("no")).alias("part"),
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    in_part = Window.partitionBy("conv", "part").orderBy("turn", "role", "text")
    rows = rows.withColumn("size", tokens(F.col("text"))).withColumns({
        "nth": F.row_number().over(in_part), "upto": F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0))})
    rows = stored(rows.drop("turn"), "turns")
    placed = _place_turns(rows.drop("text"), window_tokens, history_tokens)
    texts = rows.select("conv", "part", "nth", "role", "text")
    return _written(placed.join(texts, ["conv", "part", "nth"]))


def _place_turns(rows: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """The windows of each turn, worked out from sizes alone; a turn that is repeated has several rows."""
    # What earlier parts hold, and what the system turn leaves of a window.
    by_part = Window.partitionBy("conv").orderBy("part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    opening = F.first("opening").over(by_part)
    left = F.when(opening["role"] == "system", F.greatest(F.lit(window_tokens) - opening["size"], F.lit(window_tokens // 2)))
    parts = rows.groupBy("conv", "part").agg(
        F.count(F.lit(1)).alias("turns"), F.sum("size").alias("tokens"), F.min_by(F.struct("role", "size"), "nth").alias("opening"))
    parts = parts.select("conv", "part", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("turns_before"),
                         F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"),
                         F.coalesce(left, F.lit(window_tokens)).alias("room"))
    end = F.col("tokens_before") + F.col("upto")
    rows = rows.join(parts, ["conv", "part"]).select(
        "conv", "part", "nth", (F.col("turns_before") + F.col("nth")).alias("place"), (end - F.col("size")).alias("start"),
        end.alias("end"), "room", F.col("role").alias("by"))

    # What the system turn leaves is the length of a stretch. Of the turns that start in one stretch only the
    # last can reach beyond it; if they are too long together, that turn gets a span of its own.
    rows = rows.withColumn("stretch", F.floor(F.col("start") / F.col("room")))
    stretches = rows.groupBy("conv", "stretch").agg((F.max("end") - F.min("start") > F.max("room")).alias("too_long"))
    beyond = F.col("end") > (F.col("stretch") + 1) * F.col("room")
    span = 2 * F.col("stretch") + F.when(F.col("too_long") & beyond, 1).otherwise(0)
    rows = stored(rows.join(stretches, ["conv", "stretch"]).select(
        "conv", "part", "nth", "place", "start", "end", "room", span.alias("span"),
        ((F.col("place") == 1) & (F.col("by") == "system")).alias("is_system")), "spans")

    spans = rows.groupBy("conv", "span").agg(F.max("end").alias("span_end"), (F.max("room") - F.max("end") + F.min("start")).alias("spare"))
    in_order = Window.partitionBy("conv").orderBy("span")
    spans = spans.withColumns({"next": F.lead("span").over(in_order), "next_spare": F.lead("spare").over(in_order)}).drop("spare")
    fits = F.col("span_end") - F.col("start") <= F.least(F.col("next_spare"), F.lit(history_tokens))
    is_history = F.col("next").isNotNull() & fits & ~F.col("is_system")
    own = F.struct(F.col("span").alias("window"), F.lit(False).alias("repeated"))
    again = F.struct(F.col("next").alias("window"), F.lit(True).alias("repeated"))
    turn = ["conv", "part", "nth", "place"]
    placed = rows.join(spans, ["conv", "span"]).select(*turn, F.inline(F.when(is_history, F.array(own, again)).otherwise(F.array(own))))
    system = rows.where("is_system").withColumnRenamed("span", "first").join(spans, "conv").where(F.col("span") > F.col("first")).select(
        *turn, F.col("span").alias("window"), F.lit(True).alias("repeated"))
    return placed.unionByName(system)


def _written(turns: DataFrame) -> DataFrame:
    """Write the turns of each window into one text and mark where its loss counts."""
    head, body = F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")), escaped(F.col("text"))
    turns = turns.select("conv", "window", "place", "repeated", F.length(head).alias("head"), F.length(body).alias("body"),
                         F.concat(head, body, F.lit("</turn>\n")).alias("written"),
                         ((F.col("role") == "assistant") & ~F.col("repeated")).alias("learnt"))
    before = Window.partitionBy("conv", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)) + F.col("head")
    turns = turns.withColumn("start", start)
    span = F.struct("start", (F.col("start") + F.col("body")).alias("end"))
    return turns.groupBy("conv", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "written"))).alias("parts"),
        F.array_sort(F.collect_list(F.when(F.col("learnt"), span))).alias("loss"),
        F.sum(F.col("repeated").cast("int")).alias("repeated"),
    ).select(F.col("conv.id").alias("conv_id"), "window", F.array_join(F.col("parts.written"), "").alias("text"), "loss", "repeated")


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back.

    Adds ``turns``, the roles and texts that no earlier window has, and ``learnt``, the texts
    under the loss mask, both in order and unescaped.
    """
    roles, texts = (F.regexp_extract_all("text", F.lit(TURN), F.lit(i)) for i in (1, 2))
    pairs = F.zip_with(roles, texts, lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))
    learnt = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return windows.withColumns({"turns": F.slice(pairs, F.col("repeated") + 1, F.size(roles)), "learnt": learnt})
