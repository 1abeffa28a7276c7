import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricebands.llm.packing import cut_documents, pack_documents, plan_sequences
from tests.llm.odd_rows import documents, no_documents, rows

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_pieces_hold_every_token_once_and_fill_sequences_without_gaps(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(documents(spark), RANKS).collect():
        pieces[p["doc_id"]].append((p["start"], p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        own = ids[p["doc_id"]]
        assert p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == crc32(np.array(own[p["start"]:p["start"] + p["length"]], "<u4").tobytes())
    for parts, total in [*((pieces[i], len(own)) for i, own in ids.items()), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == total if total is not None else end <= 1024
    assert sorted(sequences) == list(range(len(sequences)))


def test_added_tokens_inside_texts_get_their_own_id(spark):
    # Made up for the test: texts that hold the vocabulary's added token.
    texts = ["<|endoftext|>", "one <|endoftext|>  two \n<|endoftext|><|endoftext|>'s", "<|endoftext <|endoftext|>|>"]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found = {r["doc_id"]: (r["doc_tokens"], r["ids_crc32"]) for r in cut_documents(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"), RANKS).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert 50256 in ids and found[i] == (len(ids), crc32(np.array(ids, "<u4").tobytes()))


@pytest.mark.parametrize("pieces", [300, 20_000])
def test_plan_uses_all_pieces_with_little_padding(pieces):
    lengths = np.clip(np.random.default_rng(1).lognormal(5.8, 1.2, pieces).astype(int), 1, 1024)
    histogram = np.bincount(lengths, minlength=1025)
    used, sequences = np.zeros(1025, int), 0
    for parts, repeats in plan_sequences(histogram):
        assert sum(parts) <= 1024
        np.add.at(used, parts, repeats)
        sequences += repeats
    assert (used == histogram).all()
    assert lengths.sum() > 0.98 * 1024 * sequences


def test_repeated_rows_and_empty_table(spark):
    assert pack_documents(no_documents(spark), RANKS).count() == 0
    docs = documents(spark, [rows()[12], (None, "no id", None, None, "x", 1, "y", "z")])
    places = [(r["sequence_id"], r["offset"]) for r in pack_documents(docs, RANKS).collect()]
    assert len(places) == len(set(places))
