from pricebands.llm.chunks import chunk_ends, cut_repeats, find_repeats
from tests.llm.odd_rows import documents, no_documents, prose

SCHEMA = "doc_id long, text string, digest string"
PASSAGE = " ".join(f"shared{i * i % 97}" for i in range(55))


def made_up():
    return [(i, prose(100 + i, 80) + (" " + "x" * i + PASSAGE + " " if i % 4 == 0 else " ") + prose(200 + i, 40), "x") for i in range(40)]


def test_chunks_cover_the_text_and_survive_insertions():
    text = ("héllo wörld " + PASSAGE * 3 + "漢字" * 500).encode()
    ends = chunk_ends(text)
    assert ends == sorted(set(ends)) and ends[-1] == len(text)
    for a, b in zip([0, *ends], ends):
        text[a:b].decode()
    moved = {e - 7 for e in chunk_ends(b"inserts" + text)}
    assert len(moved ^ set(ends)) <= 3
    assert chunk_ends(b"") == [] and max(b - a for a, b in zip([0], chunk_ends(b"a" * 9000))) <= 4096


def test_texts_that_repeat_themselves_have_boundaries():
    for phrase in ("of the ", "heti enstor ", "buy it now, "):
        text = (phrase * 60).encode()
        assert max(b - a for a, b in zip([0], chunk_ends(text))) < len(text) / 2


def test_passages_shared_by_documents_are_found_and_cut(spark):
    docs = spark.createDataFrame(made_up(), SCHEMA)
    found = find_repeats(docs)
    repeats = found.collect()
    assert {r["doc_id"] for r in repeats} == {i for i in range(4, 40, 4)}
    assert {r["kept_doc_id"] for r in repeats} == {0}
    texts = dict((i, t) for i, t, _ in made_up())
    assert all(same_bytes(texts, r) for r in repeats)
    cut = {r["doc_id"]: r["text"] for r in cut_repeats(docs, found).collect()}
    assert all(len(cut[i]) < len(t) if i in range(4, 40, 4) else cut[i] == t for i, t in texts.items())


def same_bytes(texts, r):
    own, kept = texts[r["doc_id"]].encode()[r["start"]:r["end"]], texts[r["kept_doc_id"]].encode()[r["kept_start"]:]
    return len(own) == r["end"] - r["start"] and kept.startswith(own)


def test_passages_stand_in_the_named_document(spark):
    # Made up for the test: the pieces of two documents stand one after the other in a third, and in another order in a fourth.
    a, b, c = (prose(900 + i, 60) for i in range(3))
    texts = {1: prose(1, 30) + a + b, 2: c + prose(2, 30), 3: a + b + c, 4: b + " " + a, 5: c + c}
    found = find_repeats(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)).collect()
    assert {r["doc_id"] for r in found} == {3, 4, 5} and all(same_bytes(texts, r) for r in found)
    assert {r["kept_doc_id"] for r in found if r["doc_id"] == 3} == {1, 2}


def test_given_documents_against_a_direct_search(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = find_repeats(docs).collect()
    assert found and all(r["kept_doc_id"] < r["doc_id"] and same_bytes(texts, r) for r in found)
    # Documents that share 400 bytes with an earlier one, found by looking up every such stretch.
    seen, shared = set(), set()
    for i, text in sorted(texts.items()):
        data = text.encode()
        own = {hash(data[a:a + 400]) for a in range(len(data) - 399)}
        if not own.isdisjoint(seen):
            shared.add(i)
        seen |= own
    assert len(shared - {r["doc_id"] for r in found}) <= 0.03 * len(shared)


def test_odd_rows(spark):
    docs = documents(spark, [(None, PASSAGE, None, None, "x", 1, "y", "z")] * 2)
    copies = {r["doc_id"] for r in find_repeats(docs).collect()}
    assert copies == {13, *range(18, 30)}
    assert cut_repeats(docs, find_repeats(docs)).columns == docs.columns
    assert find_repeats(no_documents(spark)).count() == 0
