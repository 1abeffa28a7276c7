import hashlib

import pytest

from pricebands.llm.archive import export_warc, read_index, read_records, write_archive

LONG, OTHER = "<p>é" * 400, "\r\n\r\nWARC/1.1\r\n" * 100
PAGES = [(1, "http://a/1", LONG, "x"), (2, None, LONG, "x"), (9, "http://a/9?\r\nWARC-Type: fake\r\n%0A", LONG, "x"),
         (3, "u", "short", "x"), (4, "u", "short", "x"), (5, "u", None, "x"), (6, "u", "", "x"), (7, "u", OTHER, "x"),
         (8, "u", OTHER, "x")]
SCHEMA = "page_id long, url string, html string, digest string"


@pytest.fixture()
def archive(spark, scratch):
    path = f"{scratch}/archive"
    write_archive(spark.createDataFrame(PAGES, SCHEMA), path)
    return path


def test_index_names_the_response_of_each_page(spark, archive):
    found = {r["page_id"]: r for r in read_index(spark, archive).collect()}
    assert len(found) == len(PAGES)
    for page_id, url, html, _ in PAGES:
        body, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"], row["url"]) == (len(body), hashlib.sha1(body).hexdigest(), url)
    refers = {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"}
    assert refers == {1: 9, 2: 9, 7: 8}


def test_records_are_rebuilt_and_each_payload_is_stored_once(spark, archive):
    records = {r["page_id"]: r for r in read_records(spark, archive).collect()}
    for page_id, _, html, _ in PAGES:
        record = bytes(records[page_id]["record"])
        assert bytes(records[page_id]["payload"]) == (html or "").encode()
        head, _, rest = record.partition(b"\r\n\r\n")
        length = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length")).split()[1])
        assert rest[length:] == b"\r\n\r\n"
        body = rest[:length].partition(b"\r\n\r\n")[2]
        assert body == (b"" if page_id in (1, 2, 7) else (html or "").encode())
    assert spark.read.parquet(f"{archive}/payloads").count() == 4


def test_export_holds_the_same_bytes(spark, archive, scratch):
    export_warc(spark, archive, f"{scratch}/files")
    text = b"".join(bytes(r["content"]) for r in spark.read.format("binaryFile").load(f"{scratch}/files/part-*").orderBy("path").collect())
    assert all(bytes(r["record"]) in text for r in read_records(spark, archive).collect())
    assert len(text) == sum(len(r["record"]) for r in read_records(spark, archive).collect())


def test_damaged_payload_is_noticed(spark, archive):
    spark.createDataFrame([(b"0" * 32, b"other")], "digest binary, payload binary").write.mode("append").parquet(f"{archive}/payloads")
    spark.createDataFrame([(0, "", b"0" * 32)], "page_id long, header string, digest binary").write.mode("append").parquet(f"{archive}/records")
    with pytest.raises(Exception, match="differs from its digest"):
        read_index(spark, archive).collect()


def test_odd_tables(spark, scratch):
    write_archive(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_index(spark, f"{scratch}/none").count() == 0
    write_archive(spark.createDataFrame([PAGES[0], PAGES[0], (None, None, LONG, None)], SCHEMA), f"{scratch}/odd")
    found = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in read_index(spark, f"{scratch}/odd").collect())
    assert found == [(0, "revisit", 1), (1, "response", None), (1, "response", None)]
