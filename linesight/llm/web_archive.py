"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file is a version block followed by records: one header line whose fields depend
on the version, then as many bytes as the line declares.  Each becomes a WARC record with
a synthesised identifier, timestamp, type and digest; records that repeat an earlier
payload become revisits that only refer to it.

Files are read whole by one task each (archives are written in pieces of limited size),
unpacked as a stream, and written by Spark, so any file system that Spark knows will do.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.session import cut_lineage

LEAST_REVISIT_BYTES = 1_000
BATCH_BYTES = 4 << 20
CRLF = "\r\n"
RECORDS_PER_FILE = 20_000
#: Fields after the URL, which itself may hold spaces, by archive version.
ARC_FIELDS = {
    b"1": ["ip", "date", "mime", "length"],
    b"2": ["ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"],
}
ARC_SCHEMA = (
    "record_id string, type string, url string, ip string, date string, mime string, http_header binary, payload binary, "
    "payload_sha1 string"
)
WARC_SCHEMA = "record_id string, type string, refers_to string, http_header binary, payload binary, payload_sha1 string"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header, with its closing empty line, and its body; all body if there is no header."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[: end + 4], block[end + 4 :])


def arc_records(stream: io.BufferedIOBase, name: str) -> Iterator[tuple]:
    """The records of one ARC file, in the order of ``ARC_SCHEMA``; ``name`` and position give the identifier.

    A header that lacks a field, names an unknown version or states no numeric length is an
    error: without the length, the next record cannot be found.
    """
    fields, position = ARC_FIELDS[b"1"], 0
    while line := stream.readline():
        if not line.strip():
            continue
        header = line.rstrip(b"\r\n")
        first = header.startswith(b"filedesc:")
        # The version block comes before its version is known, and always has the short header.
        names = ARC_FIELDS[b"1"] if first else fields
        url, *values = header.rsplit(b" ", len(names))
        found = dict(zip(names, (v.decode("latin-1") for v in values)))
        block = stream.read(int(found["length"]))
        if first:
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
        http, payload = split_http(block)
        kind = "warcinfo" if first else "response" if http else "resource"
        d = found["date"].ljust(14, "0")
        date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
        identifier = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{position}')}>"
        sha1 = hashlib.sha1(payload).hexdigest()
        yield identifier, kind, url.decode("utf-8", "replace"), found["ip"], date, found["mime"], http, payload, sha1
        position += 1


def warc_records(stream: io.BufferedIOBase, name: str) -> Iterator[tuple]:
    """The records of one WARC file, in the order of ``WARC_SCHEMA``.

    A revisit's digest is the one its header states; all others are computed from the payload.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.partition(b":")
            fields[key.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
        http, payload = split_http(stream.read(int(fields["content-length"])))
        sha1 = hashlib.sha1(payload).hexdigest()
        if fields["warc-type"] == "revisit":
            sha1 = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        yield fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), http, payload, sha1


class Unpacked(io.RawIOBase):
    """A gzip file of one or more members, or a plain one, unpacked as it is read."""

    def __init__(self, content: bytes):
        self.content, self.at, self.packed = content, 0, content[:2] == b"\x1f\x8b"
        self.member = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        out = b""
        while not out and (self.at < len(self.content) or self.member.unconsumed_tail):
            if not self.packed:
                out = self.content[self.at : self.at + len(buffer)]
                self.at += len(out)
                continue
            data = self.member.unconsumed_tail
            if not data:
                data = self.content[self.at : self.at + (1 << 16)]
                self.at += len(data)
            out = self.member.decompress(data, len(buffer))
            if self.member.eof:
                self.at -= len(self.member.unused_data)
                self.member = zlib.decompressobj(31)
        buffer[: len(out)] = out
        return len(out)


def _read(spark: SparkSession, path: str, parse: Callable, schema: str) -> DataFrame:
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.binary() if part.endswith("binary") else pa.string() for part in schema.split(", ")]
        names = [part.split()[0] for part in schema.split(", ")]
        as_batch = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for row in parse(io.BufferedReader(Unpacked(content.as_py()), 1 << 16), name):
                    rows.append(row)
                    held += sum(len(v) for v in row if isinstance(v, bytes))
                    if held > BATCH_BYTES:
                        yield as_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1), "content").mapInArrow(parsed, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in ``path``, version 1 or 2, packed or not."""
    return _read(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``."""
    return _read(spark, path, warc_records, WARC_SCHEMA)


def mark_revisits(spark: SparkSession, records: DataFrame, priority: Column) -> DataFrame:
    """``records`` with ``refers_to``: the identifier of the record that keeps an equal payload, else null.

    Of responses with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with the
    largest ``priority`` keeps its payload.  Only digests are grouped; whole records meet
    their revisits by identifier, so that copies of a common page spread over all tasks.
    """
    large = (F.col("type") == "response") & (F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    slim = cut_lineage(spark, records.where(large).select("payload_sha1", "record_id", priority.alias("priority")), "digests")
    groups = slim.groupBy("payload_sha1").agg(F.max(F.struct("priority", "record_id")).alias("kept"), F.count("*").alias("copies"))
    kept = groups.where("copies > 1").select("payload_sha1", F.col("kept.record_id").alias("refers_to"))
    revisits = slim.join(kept, "payload_sha1").where("record_id <> refers_to").select("record_id", "refers_to")
    # Stored, the revisits have a known size: while it is small, Spark need not move the payloads.
    return records.join(cut_lineage(spark, revisits, "revisits"), "record_id", "left")


def base32(hexadecimal: str) -> Column:
    """A column of 40 hexadecimal digits in base 32, as archives state digests: 10 digits give 8."""
    tens = [F.conv(F.substring(hexadecimal, start, 10), 16, 32) for start in (1, 11, 21, 31)]
    digits = F.concat(*[F.lpad(ten, 8, "0") for ten in tens])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records of ``mark_revisits`` as packed WARC files; ``path`` must not exist yet."""
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    content = F.when(F.octet_length("http_header") > 0, "application/http;msgtype=response").otherwise(F.col("mime"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise(F.col("type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(F.col("type") != "warcinfo", F.col("url")),
        "WARC-IP-Address": F.when(F.col("type") != "warcinfo", F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32("payload_sha1")),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": content,
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in fields.items()]
    header = F.concat(F.lit("WARC/1.1" + CRLF), *lines, F.lit(CRLF))
    rows = records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
    writer = rows.write.option("lineSep", 2 * CRLF).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def convert(spark: SparkSession, arc_path: str, warc_path: str, priority: Column) -> None:
    """Convert the ARC files in ``arc_path`` to WARC files in ``warc_path``.

    ``priority`` is an expression over the records (see ``ARC_SCHEMA``) that decides which
    of several equal payloads is kept; the record identifier breaks ties.
    """
    write_warc(mark_revisits(spark, read_arc(spark, arc_path), priority), warc_path)
