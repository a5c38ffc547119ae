"""Deduplicated WARC archives: write, resolve revisits, read back.

Pages with equal payloads are stored once.  The headers (page id and payload
digest) are grouped by digest to find each repeated payload's original, and the
original is joined back to the pages: the original becomes a ``response``
record, every other copy a ``revisit`` record that names it.  Archives are
written by Spark's text sink, so commits, retries and any file system Spark can
write to work as for other tables.

Defined results: a NULL payload is an empty one; among equal payloads the page
with the largest id is the response (rows that repeat that id too); a NULL url
is written as the record's own id; an empty table gives an empty archive.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.session import materialize

# Digits of base 32 as Java writes them, and as RFC 4648 does.
_JAVA_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_END = "\r\n\r\n"

RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, target_uri string, payload binary")


def sha1_base32(payload: Column) -> Column:
    """Upper-case base-32 SHA-1: five hex digits (20 bits) become four base-32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), _JAVA_BASE32, _RFC_BASE32)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the original's page id for a revisit, NULL for a response.

    ``pages`` needs page_id, payload_bytes and payload_digest.  Payloads below
    ``min_bytes`` are never revisits.  The originals of repeated payloads are
    stored first, so the join starts from two plain tables and Spark can split
    a payload that a large share of all pages has.
    """
    originals = (pages.where(F.col("payload_bytes") >= min_bytes)
                 .groupBy("payload_digest")
                 .agg(F.max("page_id").alias("_original"), F.count("*").alias("_copies"))
                 .where("_copies > 1").drop("_copies"))
    originals = materialize(originals, "warc_originals")
    is_copy = (F.col("payload_bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("_original"))
    return (pages.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when(is_copy, F.col("_original")))
            .drop("_original"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Write (page_id, url, html) as gzipped WARC 1.1 files below ``path``."""
    html = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select("page_id", "url", html.alias("html"),
                           F.octet_length(html).cast("long").alias("payload_bytes"),
                           sha1_base32(html).alias("payload_digest"))
    records = resolve_revisits(records, min_bytes)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("none")))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), urn("page_id"),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), urn("page_id")),
        F.lit(f"\r\nWARC-Date: {now}\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <"), urn("refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        block_bytes.cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head, http, F.when(revisit, "").otherwise(F.col("html")))
    (records.select(record.alias("value")).write
     .option("lineSep", _RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _stream(content: bytes, piece: int = 1 << 20) -> Iterator[bytes]:
    unzip = zlib.decompressobj(31)
    for i in range(0, len(content), piece):
        yield unzip.decompress(content[i:i + piece])
    yield unzip.flush()


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The (headers, block) pairs of one gzipped archive, read by Content-Length."""
    buffer, pieces = bytearray(), _stream(content)

    def need(n: int) -> bool:
        while len(buffer) < n:
            more = next(pieces, None)
            if more is None:
                return False
            buffer.extend(more)
        return True

    while need(1):
        end = buffer.find(b"\r\n\r\n")
        while end < 0:
            if not need(len(buffer) + 1):
                raise ValueError("archive ends inside a record header")
            end = buffer.find(b"\r\n\r\n")
        lines = buffer[:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        if not need(end + 4 + length + 4):
            raise ValueError("archive ends inside a record")
        yield headers, bytes(buffer[end + 4:end + 4 + length])
        del buffer[:end + 8 + length]


def _page(urn: str | None) -> int | None:
    text = urn.strip("<>").rpartition(":")[2] if urn else "none"
    return None if text == "none" else int(text)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record.  A response's digest and size are computed from the
    stored payload; a revisit's come from its headers, as it has no payload."""

    def rows(content: bytes) -> Iterator[tuple]:
        for headers, block in parse_records(content):
            http, _, payload = block.partition(b"\r\n\r\n")
            if headers["WARC-Type"] == "response":
                size = len(payload)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            else:
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest, payload = headers["WARC-Payload-Digest"].removeprefix("sha1:"), None
            yield (_page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                   _page(headers.get("WARC-Refers-To")), headers["WARC-Target-URI"],
                   payload if payloads else None)

    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found = []
                for row in rows(content):
                    found.append(row)
                    if len(found) == 1000:
                        yield frame(found)
                        found = []
                if found:
                    yield frame(found)

    def frame(found: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(found, columns=columns)
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select("content"))
    return files.mapInPandas(parse, RECORD_SCHEMA)
