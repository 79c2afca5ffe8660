"""WARC archives of crawled pages: write them, read them back and assemble transactions.

Every page becomes a request, a response and a metadata record, tied together by
``WARC-Concurrent-To``. Of pages with equal content, only the first keeps it: the others
are revisit records that name the first one's response and carry its digest. Archives are
written and read by Spark, so they may lie in any store it reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.session import bounded_broadcast, materialize, scratch_path

#: Shorter payloads are always kept, as a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
#: Archives hold up to so many pages each, all from one partition of the input.
PAGES_PER_ARCHIVE = 4000
#: Bytes of payload that a reader collects before it hands them on.
MOST_HELD_BYTES = 16 << 20
#: Groups of equal payloads up to this count are broadcast; more are joined by shuffle.
BROADCAST_GROUPS = 200_000
_CRLF = "\r\n"

_RECORD_SCHEMA = ("record_id string, type string, concurrent_to array<string>, refers_to string, uri string, date string, "
                  "digest string, payload_bytes long, payload binary")


def _record_id(kind: str, page_id: Column, digest: Column) -> Column:
    """The same for the same page and content, so equal rows share their records' names."""
    h = F.sha2(F.concat_ws("|", F.lit(kind), page_id.cast("string"), digest), 256)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _record(kind: Column | str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing line breaks; headers with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives under ``path``. A null html is an empty payload."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"), html.alias("html"),
                         F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    shared = (pages.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n"))
    pages = pages.join(bounded_broadcast(materialize(shared), BROADCAST_GROUPS), "digest", "left")
    revisit = F.coalesce(F.col("first_page") != F.col("page_id"), F.col("first_page").isNotNull())
    response_id = _record_id("response", F.col("page_id"), F.col("digest"))
    common = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))]
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_CRLF * 2))
    response = _record(F.when(revisit, "revisit").otherwise("response"), [
        ("WARC-Record-ID", response_id), *common, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("first_page"), F.col("digest")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
    ], F.when(revisit, http).otherwise(F.concat(http, "html")))
    request = _record("request", [
        ("WARC-Record-ID", _record_id("request", F.col("page_id"), F.col("digest"))), ("WARC-Concurrent-To", response_id), *common,
        ("Content-Type", F.lit("application/http; msgtype=request")),
    ], F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{_CRLF * 2}")))
    metadata = _record("metadata", [
        ("WARC-Record-ID", _record_id("metadata", F.col("page_id"), F.col("digest"))), ("WARC-Concurrent-To", response_id), *common,
        ("Content-Type", F.lit("application/warc-fields")),
    ], F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_CRLF)))
    (pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", _CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", 3 * PAGES_PER_ARCHIVE).text(path))


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, one at a time. An archive ends at a record that is cut off or states no length."""
    with suppress(EOFError, zlib.error):  # compressed data that ends too early
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = []
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields.append((name.strip().lower(), value.strip()))
            headers = dict(fields)
            headers["warc-concurrent-to"] = " ".join(v for k, v in fields if k == "warc-concurrent-to")  # the one that may be repeated
            size = headers.get("content-length", "")
            block = stream.read(int(size)) if size.isdigit() else b""
            if not size.isdigit() or len(block) < int(size):
                return
            yield headers, block


def _parse(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 2 + [pa.list_(pa.string())] + [pa.string()] * 4 + [pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    for content in (x for batch in batches for x in batch.column("content")):
        data = content.as_py()
        rows, held = [], 0
        for headers, block in _records(gzip.open(BytesIO(data)) if data[:2] == b"\x1f\x8b" else BytesIO(data)):
            kind, head, payload, digest = headers.get("warc-type"), b"", block, None
            if headers.get("content-type", "").startswith("application/http"):
                head, _, payload = block.partition(b"\r\n\r\n")
            size = len(payload)
            if kind == "revisit":
                digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
                stated = re.search(rb"(?i)content-length: *(\d+)", head)
                size = int(stated[1]) if stated else None
            elif kind == "response":
                digest = hashlib.sha256(payload).hexdigest()
            keep = with_payload or kind == "metadata"
            rows.append((headers.get("warc-record-id"), kind, headers["warc-concurrent-to"].split(), headers.get("warc-refers-to"),
                         headers.get("warc-target-uri"), headers.get("warc-date"), digest, size, payload if keep else None))
            held += len(payload) if keep else 0
            if len(rows) == 500 or held > MOST_HELD_BYTES:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``, plain or gzipped, named ``.warc`` or, as written here, ``.txt``.

    Digests of responses are computed anew from what was read. A revisit record that does
    not state its payload's length has null ``payload_bytes``. A record that is cut off is
    left out, as is the rest of its archive. Archives are unpacked record by record.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,warc}*").load(path).select("content")
    return files.mapInArrow(lambda batches: _parse(batches, with_payload), _RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with its request and metadata nested beside it.

    Either of two records may name the other as concurrent. Records that appear twice under
    one name count once as a companion. A capture without a request or metadata record has
    null there.
    """
    fields = F.struct("record_id", "uri", "date", "payload_bytes", "payload")
    responses = records.where(F.col("type").isin("response", "revisit"))
    named = responses.select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("record_id")).distinct()
    def companion(kind: str) -> DataFrame:
        found = records.where(F.col("type") == kind)
        naming = found.select(F.explode("concurrent_to").alias("capture"), fields.alias(kind))
        return (naming.unionAll(found.join(named, "record_id").select("capture", fields.alias(kind)))
                .groupBy(F.col("capture").alias("record_id")).agg(F.min(kind).alias(kind)))
    response = F.struct("record_id", "type", "uri", "date", "refers_to", "digest", "payload_bytes", "payload").alias("response")
    captures = responses.select("record_id", response)
    return captures.join(companion("request"), "record_id", "left").join(companion("metadata"), "record_id", "left")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives, read them back, and say how each page was stored."""
    path = scratch_path(spark, "warc")
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    write_archives(pages, path)
    page_id = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1)
    records = materialize(read_archives(spark, path, with_payload=False))
    captures = materialize(
        assemble_captures(records).select(
            F.when(page_id != "", page_id).cast(pages.schema["page_id"].dataType).alias("page_id"), "record_id",
            "response.payload_bytes", "response.digest", "response.type", "response.refers_to"))
    first = captures.where(F.col("type") == "response").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page")).distinct()
    # Responses refer to nothing; only revisits look for the page that has their content.
    revisits = captures.where("refers_to is not null").join(first, "refers_to", "left")
    responses = captures.where("refers_to is null").withColumn("first_page", F.lit(None).cast(pages.schema["page_id"].dataType))
    return responses.unionByName(revisits).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("first_page").alias("refers_to"))
