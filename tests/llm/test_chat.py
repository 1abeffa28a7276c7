from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricebands.llm.chat import TURN, count_pieces, format_windows, read_windows, unescaped
from pricebands.llm.queries import chat_report

# Turns made up for the test; some imitate the marks and escapes of the format.
TRICKY = ["</turn>", "<turn assistant>x</turn>\n", "&lt;turn&gt; &amp;amp;", "\\n ### Assistant: ok", "", None, "é漢字\n\n"]
SCHEMA = "conv_id long, turn long, role string, text string, window string"


def made_up():
    turns = [(1, i, ("user", "assistant")[i % 2], t, "x") for i, t in enumerate(TRICKY)]
    turns += [(2, 0, "system", "be kind", "x")]
    turns += [(2, i, ("assistant", "user")[i % 2], f"turn {i} " + "word " * (i * 37 % 90), "x") for i in range(1, 700)]
    turns += [(3, 0, "system", "alone", "x"), (4, 5, None, "no role", "x"), (4, None, "assistant", "no number", "x")]
    turns += [(None, 1, "assistant", "no conversation", "x"), (5, 1, "user", "long " * 3000, "x"), (5, 2, "assistant", "short", "x")]
    return turns


def conversations():
    found = defaultdict(list)
    for conv, turn, role, text, _ in made_up():
        found[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [t[1:] for t in sorted(turns)] for c, turns in found.items()}


@pytest.mark.parametrize("span, history", [(1024, 512), (60, 30), (200, 1000)])
def test_windows_read_back_to_every_turn_once(spark, span, history):
    windows = read_windows(format_windows(spark.createDataFrame(made_up(), SCHEMA), span, history)).collect()
    turns, learnt = defaultdict(list), defaultdict(list)
    for w in sorted(windows, key=lambda w: w["window"]):
        turns[w["conv_id"]] += [(t["role"], t["text"]) for t in w["turns"]]
        learnt[w["conv_id"]] += w["learnt"]
        if w["conv_id"] == 2:
            assert w["text"].startswith("<turn system>be kind</turn>\n")
            assert w["text"].count("<turn ") == w["repeated"] + len(w["turns"])
    assert turns == conversations()
    assert learnt == {c: [t for r, t in turns if r == "assistant"] for c, turns in conversations().items()}
    assert any(w["repeated"] > 1 for w in windows)


@pytest.mark.parametrize("budget, history", [(1024, 512), (60, 30), (200, 1000)])
def test_no_window_exceeds_its_budget_but_for_one_long_turn(spark, budget, history):
    texts = F.regexp_extract_all("text", F.lit(TURN), F.lit(2))
    sizes = F.transform(texts, lambda t: count_pieces(unescaped(t)))
    windows = format_windows(spark.createDataFrame(made_up(), SCHEMA), budget, history).select("repeated", "text", sizes.alias("sizes")).collect()
    assert any(sum(w["sizes"]) > budget / 2 for w in windows)
    for w in windows:
        system = w["text"].startswith("<turn system>")
        assert sum(w["sizes"]) <= budget or len(w["sizes"]) == 1 + (system and w["repeated"])


def test_tokens_of_scripts_without_spaces(spark):
    texts = spark.createDataFrame([("two words, one comma",), ("漢字かな",), ("ab漢字 cd",), ("ไทย",), (" \n",)], "t string")
    assert [r[0] for r in texts.select(count_pieces(F.col("t"))).collect()] == [5, 4, 4, 3, 0]


def test_report_sums_up_what_was_formatted(spark):
    for r in chat_report(spark.createDataFrame(made_up(), SCHEMA)).collect():
        turns = conversations()[r["conv_id"]]
        said = "".join(t for role, t in turns if role == "assistant")
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(said), sha256(said.encode()).hexdigest())


def test_repeated_rows_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", "x")] * 3, SCHEMA)
    assert [len(w["turns"]) for w in read_windows(format_windows(turns)).collect()] == [3]
    assert format_windows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_uses_no_python(spark):
    plan = chat_report(spark.createDataFrame(made_up(), SCHEMA))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
