"""Content-addressed web archive.

An archive keeps WARC records in two tables. ``payloads`` holds the bytes of each distinct
payload once, under their SHA-256 digest; ``records`` holds the exact header block of every
record and the digest of its payload. Joining the two gives the original records back, byte for
byte. A page that a crawl meets a million times costs one payload and a million headers.

Of records with equal payloads of at least ``min_revisit_bytes``, the one with the largest id is
a ``response`` and the others are ``revisit`` records that refer to it. Shorter payloads are
always responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.llm.storage import stored

LINE = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# What a header value may not hold as it is, and how it is written; undone in reverse order.
ESCAPES = (("%", "%25"), ("\r", "%0D"), ("\n", "%0A"), (">", "%3E"))


def _escaped(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def _plain(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(_escaped(page_id.cast("string")), F.lit("")), F.lit(">"))


def _field(header: Column, name: str) -> Column:
    """Value of the header ``name``, or null where a record has none."""
    found = F.regexp_extract(header, f"\\r\\n{name}: ([^\\r]*)\\r\\n", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 1000,
                  id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write one record per row of ``pages`` to a new archive at ``path``.

    A null body is an empty payload; a null URL leaves its header out. Rows that repeat both the
    id and the payload of a response are responses too. A null id sorts before all others. Other
    columns are ignored; an empty table gives an empty archive.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(body_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")

    facts = F.struct(F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1"))
    index = stored(rows.select("page_id", "url", "digest", facts.alias("facts")), "archive-index")
    groups = index.groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.min("facts").alias("least"), F.max("facts").alias("most"))
    # Equal digests must agree in length and in a second digest.
    groups = groups.select("holder", F.when(F.col("least") == F.col("most"), F.col("digest")).otherwise(
        F.raise_error(F.lit("one digest stands for two payloads")).cast("binary")).alias("digest"))

    size = F.col("facts.bytes")
    revisit = (size >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("holder"))),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _escaped(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("facts.sha1")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.when(revisit, 0).otherwise(size) + len(HTTP_HEADER)).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit("")) for name, value in fields.items()]
    header = F.concat(F.lit(f"WARC/1.1{LINE}"), *lines, F.lit(LINE + HTTP_HEADER))
    index.join(groups, "digest").select("page_id", header.alias("header"), "digest").write.option(
        "compression", "zstd").parquet(f"{path}/records")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What an archive says about each record, with the facts of its stored payload.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full payload,
    ``record_type``, ``refers_to`` (the id of the response that a revisit stands for) and
    ``url``. Digests are computed anew from the stored bytes; a payload that does not match the
    digest it is stored under fails the job.
    """
    records = spark.read.parquet(f"{path}/records")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.when(intact, F.col("digest")).otherwise(
            F.raise_error(F.lit("a stored payload differs from its digest")).cast("binary")).alias("digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    target = _plain(F.regexp_extract(_field(F.col("header"), "WARC-Refers-To"), "^<urn:page:(.*)>$", 1))
    return records.join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", _field(F.col("header"), "WARC-Type").alias("record_type"),
        target.cast(records.schema["page_id"].dataType).alias("refers_to"),
        _plain(_field(F.col("header"), "WARC-Target-URI")).alias("url"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``page_id``, the exact bytes of the ``record`` and its full ``payload``.

    A revisit record holds no payload bytes of its own; ``payload`` has those it refers to.
    """
    records, payloads = spark.read.parquet(f"{path}/records"), spark.read.parquet(f"{path}/payloads")
    body = F.when(_field(F.col("header"), "WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), body, F.lit((LINE * 2).encode()))
    return records.join(payloads, "digest").select("page_id", record.alias("record"), "payload")


def export_warc(spark: SparkSession, path: str, target: str) -> None:
    """Write the archive at ``path`` as plain ``.warc`` text files for other tools, to folder ``target``."""
    record = F.substring(F.col("record").cast("string"), 1, F.length(F.col("record").cast("string")) - 2 * len(LINE))
    read_records(spark, path).select(record).write.option("lineSep", LINE * 2).text(target)
