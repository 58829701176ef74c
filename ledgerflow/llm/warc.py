"""WARC archives: writing captures, reading records, and assembling transactions.

A capture is written as a request, a response and a metadata record; the
request and the metadata name the response in ``WARC-Concurrent-To``.  A
payload that another capture holds already is written as a revisit, which keeps
the HTTP header and refers to that response.  Reading gives one row per record;
transactions are put together again by joining records through the identifiers
they are concurrent to.

Archives are written by Spark's text writer, records being text that ends in
two line breaks, and read as binary files, so both work on any file system.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 4_000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string,"
    " payload_digest string, http_header string, payload binary"
)


def _record(kind: str, record_id: Column, body: Column, *fields: tuple[str, Column]) -> Column:
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\n")]
    for name, value in fields:
        lines.append(F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise(""))
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(_END), body)


def write_archives(captures: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``captures`` (``capture_id`` long, ``uri``, ``date`` as ISO text, ``payload`` text) as gzipped WARC files.

    Of captures with equal payloads of at least ``revisit_bytes`` bytes, that
    with the largest id is the response and the others revisit it; rows that
    repeat that id are all responses.  A null payload is empty, a null uri or
    date is left out, and a null id is written as ``unknown``.
    """
    payload = F.coalesce("payload", F.lit(""))
    digested = captures.select("capture_id", F.regexp_replace("uri", r"\s", "%20").alias("uri"), "date", payload.alias("payload")).withColumn("digest", F.sha1(F.col("payload")))
    holders = (
        captures.select("capture_id", payload.alias("payload"))
        .where(F.octet_length("payload") >= revisit_bytes)
        .groupBy(F.sha1(F.col("payload")).alias("digest"))
        .agg(F.max("capture_id").alias("holder"), F.count("*").alias("holders"))
        .where("holders > 1")
        .drop("holders")
    )
    rows = digested.join(holders, "digest", "left")
    named = F.coalesce(F.col("capture_id").cast("string"), F.lit("unknown"))
    response_id = F.concat(F.lit("urn:capture:"), named)
    holder_id = F.concat(F.lit("urn:capture:"), F.col("holder").cast("string"))
    header = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(_END))
    common = [("WARC-Target-URI", F.col("uri")), ("WARC-Date", F.col("date"))]
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = ("Content-Type", F.lit("application/http; msgtype=response"))
    concurrent = ("WARC-Concurrent-To", F.concat(F.lit("<"), response_id, F.lit(">")))
    refers = [("WARC-Refers-To", F.concat(F.lit("<"), holder_id, F.lit(">"))), ("WARC-Profile", F.lit(_PROFILE))]
    revisits = F.col("holder").isNotNull() & ~F.col("capture_id").eqNullSafe(F.col("holder"))
    response = F.when(revisits, _record("revisit", response_id, header, *common, digest, *refers, http)).otherwise(
        _record("response", response_id, F.concat(header, F.col("payload")), *common, digest, http)
    )
    path = F.coalesce(F.nullif(F.regexp_extract("uri", r"^[^/]*//[^/]*(/.*)$", 1), F.lit("")), F.lit("/"))
    host = F.coalesce(F.regexp_extract("uri", r"^[^/]*//([^/]*)", 1), F.lit(""))
    asked = F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_END))
    request = _record("request", F.concat(response_id, F.lit(":request")), asked, *common, concurrent, ("Content-Type", F.lit("application/http; msgtype=request")))
    noted = F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string"), F.lit("\r\n"))
    metadata = _record("metadata", F.concat(response_id, F.lit(":metadata")), noted, *common, concurrent, ("Content-Type", F.lit("application/warc-fields")))
    records = rows.select(F.concat_ws(_END, request, response, metadata).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _unzipped(content: bytes) -> Iterator[bytes]:
    """The content in parts; gzip members may follow each other, and content that is not zipped comes as it is."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    while content:
        member = zlib.decompressobj(31)
        while not member.eof and content:
            yield member.decompress(content, 1 << 20)
            content = member.unconsumed_tail
        content = member.unused_data


class _Reader:
    def __init__(self, content: bytes):
        self.parts = _unzipped(content)
        self.held = bytearray()

    def until(self, mark: bytes) -> bytes | None:
        searched = 0
        while (at := self.held.find(mark, searched)) < 0:
            searched = max(0, len(self.held) - len(mark))
            if not self._more():
                return None
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.held) < size and self._more():
            pass
        taken = bytes(self.held[:size])
        del self.held[:size]
        return taken

    def _more(self) -> bool:
        part = next(self.parts, None)
        self.held += part or b""
        return part is not None


def _bare(value: str | None) -> str | None:
    return value.strip("<>") if value else None


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of one archive as rows of ``RECORD_SCHEMA``; the HTTP header is parted from the payload."""
    reader = _Reader(content)
    end = _END.encode()
    while (head := reader.until(end)) is not None:
        lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).strip().split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        body = reader.take(int(fields.get("content-length", 0)))
        reader.take(len(end))
        header = b""
        if fields.get("content-type", "").startswith("application/http"):
            header, _, body = body.partition(end)
        yield (
            fields.get("warc-type"), _bare(fields.get("warc-record-id")), _bare(fields.get("warc-concurrent-to")), _bare(fields.get("warc-refers-to")),
            fields.get("warc-target-uri"), fields.get("warc-date"), fields.get("warc-payload-digest"), header.decode("utf-8", "replace"), body,
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``, gzipped or not."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 8 + [pa.binary()]
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                size = 0
                for row in parse_records(content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 1 << 22 or len(rows) == 1024:
                        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture`` (a response or revisit), and its ``request`` and ``metadata``.

    ``records`` needs ``record_type``, ``record_id`` and ``concurrent_to`` and
    may have any other columns.  A capture without a request or metadata has a
    null there; of several, the one with the smallest record id is taken.
    Requests and metadata that no capture is concurrent to are left out, and
    repeated captures are returned each.
    """
    whole = F.struct(*[F.col(f"`{name}`") for name in records.columns])
    beside = (
        records.where(F.col("record_type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
        .groupBy(F.col("concurrent_to").alias("of"))
        .agg(*[F.min_by(F.when(F.col("record_type") == kind, whole), F.when(F.col("record_type") == kind, F.col("record_id"))).alias(kind) for kind in ("request", "metadata")])
    )
    captures = records.where(F.col("record_type").isin("response", "revisit")).select(whole.alias("capture"))
    return captures.join(beside, F.col("capture.record_id") == F.col("of"), "left").select("capture", "request", "metadata")
