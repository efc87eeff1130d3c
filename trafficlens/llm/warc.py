"""Web archives: read legacy ARC files, rewrite them as WARC, and read WARC files.

An ARC file starts with a block that states its version, and the version fixes which fields every
record's header line has. A record is that line, as many bytes as it declares, and a line break.
The converter gives each record what WARC asks for and ARC lacks: an identifier, a type, a timestamp
in ISO form and a digest of the payload. A payload that another record already holds is not stored
again; the record then only refers to the other one.

Files are read and written by Spark, wherever they lie, plain or compressed with gzip. Records are
read one after another, so a task holds one file as stored and a few of its records.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.shared import broadcast_if_small
from trafficlens.session import settings
from trafficlens.sources.store import materialize

# Header lines by version: addresses and types may hold spaces, the fields around them may not.
_START = rb"(?P<url>.+) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{4,17}) (?P<type>.*?)"
HEADERS = {b"1": re.compile(_START + rb" (?P<length>\d+)"),
           b"2": re.compile(_START + rb" (?P<status>\d{3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+) (?P<length>\d+)")}
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

ARC_SCHEMA = ("record_id string, type string, url string, ip string, date string, content_type string, head binary, "
              "payload binary, digest string, truncated boolean")
WARC_SCHEMA = ("record_id string, type string, url string, ip string, date string, content_type string, head binary, "
               "payload binary, digest string, refers_to string")


def timestamp(digits: str) -> str:
    """The ISO form of an archive date of 4 to 14 digits; missing parts take their first value."""
    d = digits[:14] + "00000101000000"[len(digits[:14]):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response, its closing empty line included, and the body."""
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def arc_records(stream: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The records of one ARC file. ``name`` and a record's number make its identifier.

    Lines where a header should be but that are none are skipped, so reading resumes after a record
    that declares a wrong length. A record that the file's end cuts short is marked as truncated.
    """
    first = stream.readline().rstrip(b"\r\n")
    length = first.rpartition(b" ")[2]
    version = stream.read(int(length)) if length.isdigit() else b""
    header = HEADERS.get(version[:1])
    if header is None:
        if first or version:
            raise ValueError(f"{name} does not start like an ARC file of version 1 or 2")
        return
    number = 0
    fields, block = header.fullmatch(first) or HEADERS[b"1"].fullmatch(first), version
    while True:
        if fields:
            declared, url = int(fields["length"]), fields["url"].decode("utf-8", "replace")
            kind = "warcinfo" if not number else "response" if block.startswith(b"HTTP/") else "resource"
            head, payload = http_parts(block) if kind == "response" else (b"", block)
            yield {"record_id": f"<{uuid5(NAMESPACE_URL, f'{name}#{number}').urn}>", "type": kind, "url": url,
                   "ip": fields["ip"].decode(), "date": timestamp(fields["date"].decode()),
                   "content_type": fields["type"].decode("utf-8", "replace"), "head": head, "payload": payload,
                   "digest": "sha1:" + b32encode(sha1(payload).digest()).decode(), "truncated": len(block) < declared}
        number += 1
        if not (line := stream.readline()):
            return
        if fields := header.fullmatch(line.rstrip(b"\r\n")):
            block = stream.read(int(fields["length"]))


def warc_records(stream: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The records of one WARC file; ``head`` and ``payload`` split the block of an HTTP response.

    ``digest`` is the stated SHA-1 of the payload in hexadecimal, null if none of that kind is stated.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.partition(b":")
            fields[key.strip().lower().decode("utf-8", "replace")] = value.strip().decode("utf-8", "replace")
        block = stream.read(int(fields["content-length"]))
        kind, is_http = fields["warc-type"], fields.get("content-type", "").startswith("application/http")
        head, payload = http_parts(block) if is_http else (b"", block)
        stated = fields.get("warc-payload-digest", "")
        yield {"record_id": fields["warc-record-id"], "type": kind, "url": fields.get("warc-target-uri"),
               "ip": fields.get("warc-ip-address"), "date": fields["warc-date"], "content_type": fields.get("content-type"),
               "head": head, "payload": None if kind == "revisit" else payload, "digest": b32decode(stated[5:]).hex() if re.fullmatch("sha1:[A-Z2-7]{32}", stated) else None,
               "refers_to": fields.get("warc-refers-to")}


class _Whole(io.RawIOBase):
    """A gzip stream that ends where the file breaks off, instead of failing there."""

    def __init__(self, content: bytes):
        self.inner = gzip.GzipFile(fileobj=io.BytesIO(content))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        try:
            part = self.inner.read1(len(buffer))
        except (EOFError, zlib.error, gzip.BadGzipFile):
            return 0
        buffer[:len(part)] = part
        return len(part)


def _records(batches: Iterator[pa.RecordBatch], parse: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for i in range(files.num_rows):
            content = files.column("content")[i].as_py()
            stream = io.BufferedReader(_Whole(content), 1 << 16) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
            held, size = [], 0
            for record in parse(stream, files.column("path")[i].as_py()):
                held.append(record)
                size += len(record["payload"] or b"") + 500
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)


def _read(spark: SparkSession, path: str, parse: Callable, schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(partial(_records, parse=parse, schema=to_arrow_schema(StructType.fromDDL(schema))), schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under ``path`` (each below 2 GB), with the columns of ``ARC_SCHEMA``."""
    return _read(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path`` (each below 2 GB), with the columns of ``WARC_SCHEMA``.

    The payload of a revisit is null; :func:`captures` finds the record that holds it.
    """
    return _read(spark, path, warc_records, WARC_SCHEMA)


def write_lines(records: DataFrame, path: str) -> None:
    """Write the column ``record``, raw bytes that end in a line break, as gzip files without anything between them."""
    record = F.col("record")
    # The text writer adds the last line break itself.
    records.select(F.substring(record, F.lit(1), F.length(record) - 1).cast("string")).write.text(path, compression="gzip")


def _warc_record(refers_to: Column) -> Column:
    """A record's bytes; one that refers to another keeps its HTTP header and leaves out the payload."""
    revisit, http = refers_to.isNotNull(), F.col("type") == "response"
    block = F.concat(F.col("head"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise(F.col("type")),
        "WARC-Record-ID": F.col("record_id"), "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(F.col("type") != "warcinfo", F.col("url")),
        "WARC-IP-Address": F.when((F.col("type") != "warcinfo") & (F.col("ip") != "-"), F.col("ip")),
        "WARC-Payload-Digest": F.when(F.col("type") != "warcinfo", F.col("digest")),
        "WARC-Refers-To": refers_to, "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Truncated": F.when(F.col("truncated"), "unspecified"),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.length(block).cast("string")}
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    return F.concat(head.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n"))


def convert(spark: SparkSession, arc: str, warc: str, rank: Column, least: int = 1000) -> None:
    """Rewrite the ARC files under ``arc`` as WARC files in the new folder ``warc``.

    Of HTTP responses with equal payloads of at least ``least`` bytes, that with the greatest ``rank``
    (over the columns of ``ARC_SCHEMA``, null the least, ties to the greater identifier) stays whole;
    the others refer to it. Smaller payloads are always stored. Files are read twice rather than
    keeping their contents in between. Without records, the folder holds no record either.
    """
    records = read_arc(spark, arc)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):  # one file at a time
        found = records.where((F.col("type") == "response") & (F.length("payload") >= least))
        kept = materialize(found.groupBy("digest").agg(F.max(F.struct(rank.alias("rank"), "record_id")).alias("best"), F.count("*").alias("n"))
                           .where("n > 1").select("digest", F.col("best.record_id").alias("kept")), "kept")
        shared = (F.col("type") == "response") & (F.length("payload") >= least) & (F.col("kept") != F.col("record_id"))
        write_lines(records.join(broadcast_if_small(kept), "digest", "left").select(
            _warc_record(F.when(shared, F.col("kept"))).alias("record")), warc)


def captures(records: DataFrame) -> DataFrame:
    """Responses and revisits of :func:`read_warc` with the size and digest of their full payload.

    Columns: ``record_id, type, url, date, head, payload_bytes, payload_digest`` (bare hexadecimal),
    ``refers_to`` and ``original_head``, the HTTP header of the record referred to. A revisit whose
    original is missing has no size.
    """
    rows = materialize(records.where("type IN ('response', 'revisit')").select(
        "record_id", "type", "url", "date", "head", "refers_to", F.length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest")), "captures")
    wanted = rows.where("refers_to IS NOT NULL").select("refers_to").distinct()
    originals = materialize(rows.join(wanted.withColumnRenamed("refers_to", "record_id"), "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("size"), F.col("head").alias("original_head")), "originals")
    revisits = rows.where("type = 'revisit'").join(broadcast_if_small(originals), "refers_to", "left").withColumn("payload_bytes", F.col("size"))
    responses = rows.where("type = 'response'").withColumn("original_head", F.lit(None).cast("binary"))
    columns = ["record_id", "type", "url", "date", "head", "payload_bytes", "payload_digest", "refers_to", "original_head"]
    return responses.select(columns).unionByName(revisits.select(columns))
