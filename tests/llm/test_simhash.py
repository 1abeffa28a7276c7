import re

import numpy as np
import xxhash

from pricebands.llm import simhash
from pricebands.llm.simhash import GrayIndex, drop_near_duplicates, gray_rank, near_duplicate_groups
from tests.llm.odd_rows import documents, no_documents, rows


def slow_fingerprint(text, size=4):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(codes, max_bits):
    label = dict(codes)
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if label[j] < label[i] and bin(codes[i] ^ codes[j]).count("1") <= max_bits:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups_match_a_direct_computation(spark):
    expected = {r[0]: slow_fingerprint(r[1]) for r in rows()}
    found = near_duplicate_groups(documents(spark)).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == expected
    assert {r["doc_id"]: r["component_id"] for r in found} == slow_groups(expected, 4)


def test_index_finds_the_same_groups_as_all_pairs():
    random = np.random.default_rng(3)
    for trial in range(12):
        n = int(random.integers(1, 300))
        codes = random.integers(0, 1 << 63, 5, dtype=np.uint64)[random.integers(0, 5, n)]
        for _ in range(int(random.integers(1, 9))):
            codes = codes ^ (np.uint64(1) << random.integers(0, 64 if trial % 2 else 20, n).astype(np.uint64))
        buckets = random.integers(0, 3, n)
        buckets, codes = np.unique(np.stack([buckets, codes.view(np.int64)]), axis=1)
        codes = codes.view(np.uint64)
        order = np.lexsort((gray_rank(codes), buckets))
        codes, buckets = codes[order], buckets[order]
        expected = {}
        for bucket in range(3):
            own = {int(i): int(codes[i]) for i in np.flatnonzero(buckets == bucket)}
            expected |= slow_groups(own, 4)
        assert dict(enumerate(GrayIndex(buckets, codes).links(4).tolist())) == expected


def test_large_buckets_are_split_without_losing_links(spark):
    random = np.random.default_rng(8)
    codes = np.unique(np.int64(77) ^ (np.int64(1) << random.integers(0, 40, 400)) ^ (np.int64(1) << random.integers(0, 40, 400))
                      ^ (np.int64(1) << random.integers(20, 60, 400)))
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "first_id long, fingerprint long")
    # Some buckets stay large after all splits, and are searched in pairs of blocks.
    blocks = simhash._buckets(table, 4, 20).groupBy("mask", "pattern", "block").count()
    assert blocks.where("block > 0").count() > 0 and blocks.agg({"count": "max"}).first()[0] < 60
    links = simhash.linked_codes(table, 4, bucket_rows=20)
    found = {r["node"]: r["label"] for r in simhash.connected_components(links, "a", "b").collect()}
    expected = slow_groups({i: int(c) for i, c in enumerate(codes)}, 4)
    assert {i: found.get(i, i) for i in expected} == expected


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    groups = {r["component_id"] for r in near_duplicate_groups(docs).collect()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(groups)


def test_empty_table(spark):
    assert near_duplicate_groups(no_documents(spark)).count() == 0


def test_a_text_without_a_near_copy_stays_when_it_shares_an_id(spark):
    # Made up for the test: the id 2 names a copy of document 1 and another text.
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (2, "seven other words that have no copy")], "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_near_duplicates(docs).collect()) == [(1, "a b c d e f"), (2, "seven other words that have no copy")]
