"""WARC archives: write pages, read records back, and rewrite repeated payloads as revisits.

Archives are gzip files under one folder, written by Spark's text writer: every
row is a whole record, and the line separator is the blank pair of lines that
ends a record.  Any folder that Spark can write to will do.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Pages in one archive file; it bounds what one task holds of a compressed file.
RECORDS_PER_FILE = 2000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_SCHEMA = (
    "file string, position long, record_id string, record_type string, target_uri string, "
    "payload_digest string, payload_bytes long, refers_to string"
)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(payload)
    digits = []
    for group in range(4):
        forty_bits = F.conv(F.substring(digest, group * 10 + 1, 10), 16, 10).cast("long")
        for shift in range(35, -1, -5):
            five_bits = F.shiftright(forty_bits, shift).bitwiseAND(F.lit(31)).cast("int")
            digits.append(F.substring(F.lit(BASE32), five_bits + 1, F.lit(1)))
    return F.concat(*digits)


def _header_value(value: Column) -> Column:
    """Text that is safe inside one header line."""
    return F.regexp_replace(value, r"[\r\n]+", " ")


def _write(records: DataFrame, path: str) -> None:
    (
        records.select("value")
        .write.option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("lineSep", "\r\n\r\n")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def write_responses(pages: DataFrame, path: str, page_id: str, url: str, html: str, date: str) -> None:
    """Write one ``response`` record per row of ``pages`` under the new folder ``path``.

    The payload is ``html`` in UTF-8, and a null one is empty.  The record is
    named after ``page_id`` (an empty name if null); a null ``url`` leaves an
    empty target.  ``date`` is the records' WARC-Date.
    """
    rows = pages.select(
        F.coalesce(F.col(page_id).cast("string"), F.lit("")).alias("id"),
        F.coalesce(_header_value(F.col(url)), F.lit("")).alias("uri"),
        F.coalesce(F.col(html), F.lit("")).alias("body"),
    )
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.col("id"),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("uri"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), sha1_base32(F.col("body")),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("body").cast("string"), F.lit("\r\n\r\n"),
    )
    _write(rows.select(F.concat(header, F.col("body")).alias("value")), path)


class _Unzipped(io.RawIOBase):
    """The inflated bytes of a gzip file that may hold many members."""

    def __init__(self, content: bytes):
        self.rest, self.inflate = content, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            out = self.inflate.decompress(self.rest, len(buffer))
            self.rest = self.inflate.unconsumed_tail
            if out:
                buffer[: len(out)] = out
                return len(out)
            if self.inflate.eof:
                self.rest = self.inflate.unused_data
                if not self.rest:
                    return 0
                self.inflate = zlib.decompressobj(31)
            elif not self.rest:
                return 0


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and payload of each record of one archive, plain or gzip.

    Records are delimited by their Content-Length, so a payload may hold anything.
    """
    raw = _Unzipped(content) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    stream = io.BufferedReader(raw, 1 << 18)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _archive_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: its place, identity and payload size, without the payload.

    A response's digest is computed from the payload that is read; a revisit
    keeps the digest and size that its header names.
    """

    def headers_of(batches):
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for position, (head, payload) in enumerate(parse_records(content.as_buffer().to_pybytes())):
                    revisit = head["warc-type"] == "revisit"
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((
                        file, position, head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"),
                        head["warc-payload-digest"].removeprefix("sha1:") if revisit else digest,
                        int(head["x-payload-length"]) if revisit else len(payload), head.get("warc-refers-to"),
                    ))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = [c.split()[0] for c in HEADER_SCHEMA.split(", ")]
    typed = _archive_files(spark, path).select("path", "content")
    return typed.mapInArrow(_with_types(headers_of), HEADER_SCHEMA)


def _with_types(rows_of):
    """Give all-null columns the declared types."""
    types = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in HEADER_SCHEMA.split(", ")])

    def typed(batches):
        for batch in rows_of(batches):
            yield pa.Table.from_batches([batch]).cast(types).combine_chunks().to_batches()[0]

    return typed


def page_number(record_id: Column) -> Column:
    """The numeric page id in a record's name, null if it has none."""
    return F.nullif(F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1), F.lit("")).cast("long")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``headers`` with ``record_type`` and ``refers_to`` (a record name) settled by payload digest.

    Of records with equal digests, the one with the smallest page number stays
    a response and the others revisit it; ties and unnumbered records go by
    name and place.  Payloads under ``min_bytes`` are all responses.  Only
    headers are shuffled, and the first record per digest is found before the
    shuffle, so a payload shared by a third of all records stays cheap.
    """
    order = F.struct(page_number(F.col("record_id")).isNull().alias("unnumbered"),
                     page_number(F.col("record_id")).alias("number"), "record_id", "file", "position")
    first = headers.groupBy("payload_digest").agg(F.min(order).alias("first"))
    original = (F.col("first.file") == F.col("file")) & (F.col("first.position") == F.col("position"))
    revisit = ~original & (F.col("payload_bytes") >= min_bytes)
    return headers.join(first, "payload_digest").select(
        "file", "position", "record_id", "target_uri", "payload_digest", "payload_bytes",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first.record_id")).alias("refers_to"),
    )


def write_deduplicated(spark: SparkSession, source: str, resolved: DataFrame, path: str, date: str) -> None:
    """Copy the archives under ``source`` to the new folder ``path``, revisits without their payload.

    Each file meets its own revisits only (at most one entry per record of the
    file), so payloads move once, still compressed.
    """
    revisits = resolved.where("record_type = 'revisit'").groupBy("file").agg(
        F.collect_list(F.struct("position", "refers_to", "payload_digest", "payload_bytes")).alias("revisits")
    )
    files = _archive_files(spark, source).select("path", "content")
    matched = files.join(revisits, files["path"] == revisits["file"], "left").select("content", "revisits")

    def fresh(batches):
        for batch in batches:
            for content, own in zip(batch.column("content"), batch.column("revisits").to_pylist()):
                drop = {r["position"]: r for r in own or ()}
                out, size = [], 0
                for position, (head, payload) in enumerate(parse_records(content.as_buffer().to_pybytes())):
                    lines = [
                        "WARC/1.1", f"WARC-Type: {'revisit' if position in drop else 'response'}",
                        f"WARC-Record-ID: {head['warc-record-id']}", f"WARC-Date: {date}",
                        f"WARC-Target-URI: {head.get('warc-target-uri', '')}",
                        f"WARC-Payload-Digest: {head['warc-payload-digest']}",
                    ]
                    if position in drop:
                        lines += [f"WARC-Refers-To: {drop[position]['refers_to']}", f"WARC-Profile: {PROFILE}",
                                  f"X-Payload-Length: {len(payload)}"]
                        payload = b""
                    lines += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
                    out.append("\r\n".join(lines) + "\r\n\r\n" + payload.decode("utf-8"))
                    size += len(out[-1])
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])

    _write(matched.mapInArrow(fresh, "value string"), path)
