"""Conversion of legacy ARC archives to WARC, and reading the result.

An ARC file opens with a version block whose second line names the version: in
version 1 a record's header line has five fields, in version 2 ten. The last
field is the declared length of what follows. Address fields may hold blanks,
so lines are split from the right. From each record a WARC record is
synthesised: an identifier derived from the address, the date and the place in
the archive, an ISO timestamp, a type and digests.

Records whose payloads are equal and at least ``LEAST_SHARED`` bytes long share
it: one stays a response, the others become revisits that refer to it. Only
identifiers and digests are compared across files; contents stay in theirs.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import written

LEAST_SHARED = 1000
#: Fields of a header line by version, besides the address in front.
FIELDS = {"1": 4, "2": 9}
RECORD_SCHEMA = "path string, number int, record_id string, digest string, payload_bytes long, priority long"
WARC_SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
               "payload_bytes long, refers_to string, http_header string")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


class ArcRecord(NamedTuple):
    """One record: header fields, then the HTTP header (may be empty) and the payload."""

    url: str
    ip: str
    date: str
    mime: str
    header: bytes
    payload: bytes


def unpacked(content: bytes) -> bytes:
    """The content of all gzip members; bytes that aren't gzip stay as they are."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def parse_arc(content: bytes) -> Iterator[ArcRecord]:
    """Records of one archive, without its version block.

    Raises ``ValueError`` where a header line or a declared length doesn't hold.
    """
    content = unpacked(content)
    at, fields = 0, 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].rstrip(b"\r").decode("utf-8", "replace")
        if not line:
            at = (end if end >= 0 else len(content)) + 1
            continue
        parts = line.rsplit(" ", fields or 4)
        if len(parts) != (fields or 4) + 1 or not parts[-1].isascii() or not parts[-1].isdigit():
            raise ValueError(f"not an ARC header line at byte {at}: {line[:80]!r}")
        start, size = end + 1, int(parts[-1])
        body = content[start:start + size]
        if end < 0 or len(body) < size:
            raise ValueError(f"record at byte {at} is shorter than declared")
        at = start + size
        if not fields:
            version = body.split(b" ", 1)[0].decode("ascii", "replace")
            if not line.startswith("filedesc://") or version not in FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = FIELDS[version]
            continue
        cut = body.find(b"\r\n\r\n") + 4 if body.startswith(b"HTTP/") else 0
        cut = cut if cut != 3 else len(body)
        yield ArcRecord(*parts[:4], body[:cut], body[cut:])


def record_id(path: str, number: int, record: ArcRecord) -> str:
    name = path.rsplit("/", 1)[-1]
    return f"urn:uuid:{uuid.uuid5(NAMESPACE, f'{record.url} {record.date} {name} {number}')}"


def header_field(header: str, name: str) -> str | None:
    found = re.search(rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*\r?$", header)
    return found[1] if found else None


def gzip_member(content: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def warc_record(path: str, number: int, record: ArcRecord, refers_to: str | None) -> bytes:
    """One gzip member with the WARC record; a revisit keeps only the HTTP header."""
    block = record.header + (b"" if refers_to else record.payload)
    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    kind = "revisit" if refers_to else "response" if record.header else "resource"
    d = record.date.ljust(14, "0")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id(path, number, record)}>",
             f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
             f"WARC-Target-URI: {record.url}", f"WARC-IP-Address: {record.ip}",
             f"WARC-Block-Digest: {sha1(block)}", f"WARC-Payload-Digest: {sha1(record.payload)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    mime = "application/http; msgtype=response" if record.header else record.mime
    lines += [f"Content-Type: {mime}", f"Content-Length: {len(block)}"]
    return gzip_member("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content`` of the data files in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")


def write_archives(contents: DataFrame, folder: str) -> None:
    """Each row's binary ``content`` as a file of a new folder, with a line end after it."""
    contents.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def priority(value: str) -> int:
    """A header's number if it is a whole number of 64 bits, else the least of these."""
    number = int(value) if re.fullmatch(r"-?[0-9]{1,19}", value) else -(1 << 63)
    return number if -(1 << 63) <= number < 1 << 63 else -(1 << 63)


def convert_archives(arc: DataFrame, folder: str, priority_field: str) -> None:
    """Write a WARC archive to the new ``folder`` for each ARC archive in ``arc``.

    ``arc`` has ``path, content``. Of equal long payloads the record stays whose
    HTTP header ``priority_field`` holds the largest number, then the one with
    the largest identifier; a record without the field counts as the lowest.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows = []
                for number, record in enumerate(parse_arc(content.as_py())):
                    value = header_field(record.header.decode("latin-1"), priority_field) or ""
                    rows.append({"path": path, "number": number, "record_id": record_id(path, number, record),
                                 "digest": hashlib.sha1(record.payload).hexdigest(),
                                 "payload_bytes": len(record.payload),
                                 "priority": priority(value)})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("path", pa.string()), ("number", pa.int32()), ("record_id", pa.string()),
                    ("digest", pa.string()), ("payload_bytes", pa.int64()), ("priority", pa.int64())]))

    records = written(arc.mapInArrow(listed, RECORD_SCHEMA), "arc-records").where(F.col("payload_bytes") >= LEAST_SHARED)
    kept = records.groupBy("digest").agg(F.max(F.struct("priority", "record_id"))["record_id"].alias("kept"),
                                         F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = records.join(kept, "digest").where("record_id != kept").groupBy("path").agg(
        F.collect_list(F.struct("number", "kept")).alias("revisits"))  # at most a file's records

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, own in zip(*(batch[name] for name in ("path", "content", "revisits")), strict=True):
                refers = {row["number"]: row["kept"] for row in own.as_py() or ()}
                parts = [warc_record(path.as_py(), number, record, refers.get(number))
                         for number, record in enumerate(parse_arc(content.as_py()))]
                yield pa.record_batch({"content": pa.array([b"".join(parts)], pa.binary())})

    write_archives(arc.join(revisits, "path", "left").mapInArrow(converted, "content binary"), folder)


def parse_warc(content: bytes) -> Iterator[tuple[str, bytes]]:
    """Header and block of each record of one WARC archive."""
    content = unpacked(content)
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        header = content[at:end].decode("utf-8", "replace")
        size = int(header_field(header, "Content-Length") or 0)
        yield header, content[end + 4:end + 4 + size]
        at = end + 8 + size


def read_warc(warc: DataFrame) -> DataFrame:
    """One row per WARC record; see ``WARC_SCHEMA``.

    The payload digest is bare lower-case hex. A revisit's payload is absent, so
    its ``payload_bytes`` is null; it is that of the record it refers to.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in WARC_SCHEMA.split(", ")]
        schema = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in names])
        for batch in batches:
            for content in batch["content"]:
                out = []
                for header, block in parse_warc(content.as_py()):
                    kind = header_field(header, "WARC-Type")
                    cut = block.find(b"\r\n\r\n") + 4 if kind != "resource" else 0
                    digest = (header_field(header, "WARC-Payload-Digest") or "").removeprefix("sha1:")
                    refers = header_field(header, "WARC-Refers-To")
                    values = ((header_field(header, "WARC-Record-ID") or "").strip("<>"), kind,
                              header_field(header, "WARC-Target-URI"), header_field(header, "WARC-Date"),
                              base64.b32decode(digest).hex(), None if kind == "revisit" else len(block) - cut,
                              refers and refers.strip("<>"), block[:cut].decode("latin-1"))
                    out.append(dict(zip(names, values, strict=True)))
                yield pa.RecordBatch.from_pylist(out, schema)
    return warc.mapInArrow(rows, WARC_SCHEMA)
