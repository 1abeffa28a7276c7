"""Alignment of two tokenizers against a comparison of every pair of tokens."""

import os
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from pricebands.llm import alignment
from tests.llm.odd_rows import documents, no_documents, prose, rows

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: strings of special tokens, unusual spaces and letters.
TEXTS = ["<|endoftext|> and <s> </s> <unk>", "a▁b", "two  spaces   three", " leads", "ends ", "naïve café 漢字 🙂 \u0000\ttab", "internationalisation unbelievably",
         "\r\n\r\n", "ﬁne Å", "0x1F 12345.678"]


def _plain(texts):
    """All results, by looking at every pair of tokens of a text."""
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def spans(ids, tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip(ids, [0, *ends], ends))

    groups, links = {}, {}
    for i, text in texts.items():
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(t)) for t in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
        groups[i], links[i] = [], []
        if not text or b"".join(bytes_a) != b"".join(bytes_b) or b"".join(bytes_a) != b" " + text.encode():
            continue
        a, b = spans(a, bytes_a), spans(b, bytes_b)
        start = 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            inside = [[t for t in side if start <= t[1] and t[2] <= end] for side in (a, b)]
            groups[i].append([[t[0] for t in side] for side in inside])
            links[i] += [(x[0], y[0]) for x in inside[0] for y in inside[1] if x[1] < y[2] and y[1] < x[2]]
            start = end
    counts = Counter(pair for found in links.values() for pair in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i in texts:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[i])
        yield i, (sum(len(g[0]) for g in groups[i]), sum(len(g[1]) for g in groups[i]), len(groups[i]), len(links[i]),
                  text and sha256(text.encode()).hexdigest(), sum(counts[p] == best[p[1]] for p in links[i]), sum(counts[p] for p in links[i]))


def test_alignment_equals_comparison_of_all_tokens(spark, monkeypatch):
    extra = [(100 + i, t, None, None, "x", 1, "y", "z") for i, t in enumerate(TEXTS)]
    small = [r for r in rows() if len(r[1] or "") < 20_000] + extra
    docs = documents(spark, extra).where("doc_id >= 100 or text is null or length(text) < 20000")
    expected = dict(_plain({r[0]: r[1] for r in small}))
    assert sum(v[0] > 0 for v in expected.values()) > 20 and expected[101][0] == 0
    for most in (alignment.BROADCAST_PAIRS, 0):
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", most)
        found = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, RANKS, MODEL).collect()}
        assert found == expected


def test_groups_of_random_cuts():
    random = Random(4)
    for _ in range(300):
        size = random.randint(1, 200)
        a, b = (sorted({size, *(i for i in range(1, size) if random.random() < share)}) for share in random.choices([0.02, 0.5, 0.97, 1], k=2))
        if random.random() < 0.3:
            b = sorted({*a[:-3], size})
        common = sorted(set(a) & set(b))
        cuts_a, cuts_b = alignment.common_ends(a, b)
        assert [a[i - 1] for i in cuts_a] == common == [b[i - 1] for i in cuts_b]


def test_long_texts_repeated_rows_and_empty_table(spark):
    assert alignment.align_tokenizers(no_documents(spark), RANKS, MODEL).count() == 0
    docs = documents(spark, [rows()[12], (None, prose(7, 9), None, None, "x", 1, "y", "z")])
    found = alignment.align_tokenizers(docs, RANKS, MODEL).collect()
    assert len(found) == len(rows()) + 2 and sum(r["doc_id"] is None and r["n_a"] > 0 for r in found) == 1
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] for r in found)
