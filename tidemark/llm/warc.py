"""WARC archives in which repeated payloads are stored once.

Payload digests are grouped to find the first capture of each payload; later
captures become ``revisit`` records that point to it and carry no payload.
Archives are written by Spark's own writer, so a lost executor's files are
written again and never half read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END_OF_RECORD = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The digits of base 32 as ``conv`` prints them, and as digests are written.
CONV_DIGITS, DIGEST_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_FIELDS = "page_id long, record_id string, record_type string, payload_digest string, payload_bytes long, refers_to_record string"


def base32_sha1(value: Column) -> Column:
    """The SHA-1 of a string in upper-case base 32."""
    digest = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), CONV_DIGITS, DIGEST_DIGITS)


def _record_id(page_id: Column, url: Column) -> Column:
    """A name-based UUID; rows without an id are named by their address."""
    h = F.md5(F.concat_ws("|", F.lit("page"), F.coalesce(page_id.cast("string"), F.concat(F.lit("url:"), F.coalesce(url, F.lit(""))))))
    at = [F.substring(h, i, n) for i, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *at))


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and how each page is to be archived.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest ``page_id`` is a ``response`` and the others ``revisit`` it
    (``refers_to``). A NULL payload is empty. Rows repeating the first page's
    id are responses too; a page without an id can only revisit, unless no
    page with that payload has an id.
    """
    captured = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    )
    captured = captured.select("*", base32_sha1(F.col("html")).alias("payload_digest"))
    # Digests alone are grouped, with partial minima before the shuffle.
    first = captured.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"))
    revisits = (
        (F.octet_length("html") >= min_bytes)
        & F.col("first_id").isNotNull()
        & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    )
    return captured.join(first, "payload_digest").select(
        "page_id",
        "url",
        "html",
        "payload_digest",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first_id")).alias("refers_to"),
    )


def warc_record(written_at: str) -> Column:
    """One record, without the blank lines that end it, from the columns of ``resolve_revisits``."""
    crlf = F.lit("\r\n")
    is_revisit = F.col("record_type") == "revisit"
    length = F.octet_length("html").cast("string")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length, F.lit("\r\n\r\n")
    )
    block_length = F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.octet_length("html"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, crlf), F.lit(""))

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.concat(F.lit("<"), _record_id(F.col("page_id"), F.col("url")), F.lit(">"))),
        field("WARC-Date", F.lit(written_at)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("WARC-Refers-To", F.concat(F.lit("<"), F.when(is_revisit, _record_id(F.col("refers_to"), F.lit(None).cast("string"))), F.lit(">"))),
        field("WARC-Profile", F.when(is_revisit, F.lit(SAME_PAYLOAD))),
        field("Page-Id", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        block_length.cast("string"),
        F.lit("\r\n\r\n"),
        http,
        F.when(is_revisit, "").otherwise(F.col("html")),
    )


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write ``pages`` as gzipped WARC files into a new ``folder``."""
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    (
        resolve_revisits(pages, min_bytes)
        .select(warc_record(written_at))
        .write.option("lineSep", END_OF_RECORD)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, read one at a time."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != END_OF_RECORD.encode():
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content))):
                payload = block.partition(b"\r\n\r\n")[2]
                digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                page_id = fields.get("page-id")
                rows.append((
                    None if page_id is None else int(page_id),
                    fields["warc-record-id"],
                    fields["warc-type"],
                    digest,
                    None if revisit else len(payload),
                    fields.get("warc-refers-to"),
                ))
            frame = pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD_FIELDS.split(", ")])
            yield frame.astype({"page_id": "Int64", "payload_bytes": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives, with revisits resolved to their responses.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type``, and ``refers_to``: the response's ``page_id``.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInPandas(_records, RECORD_FIELDS)
    originals = (
        records.filter("record_type = 'response' and page_id is not null")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("original_bytes"))
    )
    return records.join(originals, "refers_to_record", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
