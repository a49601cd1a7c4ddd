"""Web archives in which a payload is stored once and later copies revisit it.

Headers (page, address, payload digest and size) are grouped by digest.  Of
the pages with equal payloads the one with the largest id keeps its payload
in a ``response`` record.  The others become ``revisit`` records that name it.
Both kinds get fresh headers and are written as gzipped WARC 1.1 files.

Scaling: payloads with equal digests never meet in one task.  Equal headers
are counted before the shuffle, and payloads are joined by digest and page, so
a page copied a billion times is spread like any other.  Files are written by
Spark's own writer, whose commit survives lost executors and works on any
store.  The reader takes one file at a time into memory, so large payloads are
written by themselves, fewer to a file: ``FILE_LIMITS`` bounds a file to about
320 MB before compression, or to one record where that is larger.

Defined cases: a null payload is an empty one.  Rows that repeat a page id,
address and payload give one response and revisits of it.  A null page id
sorts below all others.  Further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.tables import read
from burstwatch.session import scratch_path

VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
MIN_REVISIT_BYTES = 0
# Payloads below so many bytes go into files of so many records; None stands for any size.
FILE_LIMITS = ((64 << 10, 5_000), (4 << 20, 80), (None, 1))
BASE32_DIGITS, BASE32_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, refers_to_id STRING, "
    "stored_digest STRING, stored_bytes BIGINT"
)


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a column, taken 40 bits (8 letters) at a time."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), BASE32_DIGITS, BASE32_LETTERS)


def _record(kind: str, record_id: Column, refers_to: Column | None, payload: Column) -> Column:
    """A record as text, without the blank lines that end it."""
    header = [
        F.lit(VERSION),
        F.lit(f"WARC-Type: {kind}"),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
    ]
    if refers_to is not None:
        header += [F.lit(f"WARC-Profile: {PROFILE}"), F.concat(F.lit("WARC-Refers-To: <"), refers_to, F.lit(">"))]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string"))
    return F.concat(F.concat_ws("\r\n", *header, length), F.lit(END), payload).alias("value")


def _record_id(page_id: Column, key: Column, copy: Column) -> Column:
    """``urn:page:<page id, may be empty>:<hash of page, address and payload>:<number among equal rows>``"""
    page = F.coalesce(page_id.cast("string"), F.lit(""))
    return F.concat(F.lit("urn:page:"), page, F.lit(":"), F.lower(F.hex(F.xxhash64(key, "digest"))), F.lit(":"), copy)


def _shared_headers(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Each distinct header whose payload may be stored once for several pages, with its number of rows."""
    shared = rows.filter(F.octet_length("payload") >= min_revisit_bytes)
    return shared.groupBy("digest", "key", "page_id", "url").agg(F.count("*").alias("copies"))


def _originals(headers: DataFrame) -> DataFrame:
    """The page that keeps the payload of each digest."""
    return headers.groupBy("digest").agg(F.max(F.struct("page_id", "key")).alias("o")).select("digest", "o.*")


def _responses(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Records with a payload: one for each digest, and one for each row with a small payload."""
    shared = F.octet_length("payload") >= min_revisit_bytes
    originals = _originals(_shared_headers(rows, min_revisit_bytes))
    stored = (
        rows.filter(shared)
        .join(originals.select("digest", "key"), ["digest", "key"])
        .dropDuplicates(["digest", "key"])
        .select(_record("response", _record_id(F.col("page_id"), F.col("key"), F.lit("0")), None, F.col("payload")))
    )
    small = rows.filter(~shared).withColumn("copy", F.monotonically_increasing_id().cast("string"))
    record_id = _record_id(F.col("page_id"), F.col("key"), F.col("copy"))
    return stored.unionByName(small.select(_record("response", record_id, None, F.col("payload"))))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Payloads shorter than ``min_revisit_bytes`` are always stored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
        F.to_json(F.struct("page_id", "url")).alias("key"),
    )
    size = F.octet_length("payload")
    headers = _shared_headers(rows, min_revisit_bytes)
    originals = _originals(headers)
    original = originals.select("digest", F.col("page_id").alias("original_page"), F.col("key").alias("original_key"))
    first = F.when(F.col("key") == F.col("original_key"), 1).otherwise(0)
    revisits = (
        headers.join(original, "digest")
        .filter(F.col("copies") > first)
        .withColumn("number", F.explode(F.sequence(first.cast("bigint"), F.col("copies") - 1)))
        .withColumn("copy", F.col("number").cast("string"))
        .select(
            _record(
                "revisit",
                _record_id(F.col("page_id"), F.col("key"), F.col("copy")),
                _record_id(F.col("original_page"), F.col("original_key"), F.lit("0")),
                F.lit(""),
            )
        )
    )
    least = 0
    for limit, records in FILE_LIMITS:
        # Equal payloads have equal sizes, so a range of sizes holds all copies of each.
        sized = rows.filter((size >= least) & (size < limit if limit else F.lit(True)))
        found = _responses(sized, min_revisit_bytes)
        writer = (found if least else found.unionByName(revisits)).write.mode("append" if least else "error")
        writer.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records).text(path)
        least = limit


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of a gzipped archive, by the stated lengths."""
    plain, at = zlib.decompress(content, wbits=31) if content else b"", 0
    end = END.encode()
    while at < len(plain):
        body = plain.index(end, at) + len(end)
        lines = plain[at : body - len(end)].decode("utf-8").split("\r\n")[1:]
        header = dict(line.split(": ", 1) for line in lines if ": " in line)
        at = body + int(header["Content-Length"])
        yield header, plain[body:at]
        at += len(end)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.int64() if field.endswith("BIGINT") else pa.string() for field in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for header, payload in parse_records(content.as_py()):
                record_id = header["WARC-Record-ID"].strip("<>")
                page = record_id.split(":")[2]
                refers_to = header.get("WARC-Refers-To", "").strip("<>") or None
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                page_id, url = int(page) if page else None, header.get("WARC-Target-URI")
                rows.append((record_id, header["WARC-Type"], page_id, url, refers_to, digest, len(payload)))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``, revisits resolved to the response they name.

    Digest and size are taken anew from the stored payload.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_read, RECORD_SCHEMA)
    found = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.filter("record_type = 'response'").select(
        "record_id",
        "page_id",
        "url",
        F.col("stored_bytes").alias("payload_bytes"),
        F.col("stored_digest").alias("payload_digest"),
        "record_type",
        F.lit(None).cast("bigint").alias("refers_to"),
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .select("page_id", "url", "record_type", "refers_to_id")
        .join(originals, "refers_to_id")
    )
    return responses.select(found).unionByName(revisits.select(found))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives, read them back and list the records."""
    path = scratch_path(spark, "archives")
    write_archives(read(spark, root, "pages"), path)
    return read_archives(spark, path)
