"""Web archives: WARC records in ZIP packages, written and read by ranges.

A package holds two stored (uncompressed) members: the WARC records and an index
of their places. The reader finds the members through the central directory, or
its ZIP64 form, and then fetches only the byte ranges it needs; nothing is
extracted.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrispark.session import materialize

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc", "indexes/index.cdx"
#: Payload bytes after which a package is closed.
PACKAGE_BYTES = 8_000_000
#: Packages to store in one file; a reading task holds this many at once.
FILE_PACKAGES = 4
#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100

#: Layouts of the end record, a directory entry, a local header, and the ZIP64 end records.
_END = "<4s4H2LH"
_ENTRY = "<4s6H3L5H2L"
_LOCAL = "<4s5H3L2H"
_LOCATOR = "<4sLQL"
_END64 = "<4sQ2H2L4Q"
_LONGEST_COMMENT = 65_535


@dataclass(frozen=True)
class Member:
    """Where a stored member's header stands in a package, and how long its data is."""

    name: str
    header: int
    size: int
    stored: bool


class PackageReader:
    """Reads members and records of one package through ``read_at(offset, size)``."""

    def __init__(self, size: int, read_at: Callable[[int, int], bytes]):
        self._read = read_at
        self.members = {m.name: m for m in self._directory(size)}

    def _directory(self, size: int) -> Iterator[Member]:
        tail_at = max(0, size - struct.calcsize(_END) - _LONGEST_COMMENT)
        tail = self._read(tail_at, size - tail_at)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("not a ZIP package: it has no end record")
        _, _, _, _, count, length, start, _ = struct.unpack_from(_END, tail, at)
        if 0xFFFF == count or 0xFFFFFFFF in (length, start):
            _, _, end64, _ = struct.unpack(_LOCATOR, self._read(tail_at + at - struct.calcsize(_LOCATOR), struct.calcsize(_LOCATOR)))
            *_, count, length, start = struct.unpack(_END64, self._read(end64, struct.calcsize(_END64)))
        directory, at = self._read(start, length), 0
        for _ in range(count):
            fields = struct.unpack_from(_ENTRY, directory, at)
            method, packed, full, n_name, n_extra, n_comment, header = (
                fields[i] for i in (4, 8, 9, 10, 11, 12, 16))
            at += struct.calcsize(_ENTRY)
            name = directory[at:at + n_name].decode("utf-8", "replace")
            wide = _wide_values(directory[at + n_name:at + n_name + n_extra])
            full = next(wide) if full == 0xFFFFFFFF else full
            packed = next(wide) if packed == 0xFFFFFFFF else packed
            header = next(wide) if header == 0xFFFFFFFF else header
            at += n_name + n_extra + n_comment
            yield Member(name, header, packed, method == 0)

    def read(self, name: str, offset: int = 0, size: int | None = None) -> bytes:
        """A range of a stored member's bytes."""
        member = self.members[name]
        if not member.stored:
            raise ValueError(f"{name} is compressed, so its ranges can't be read")
        fields = struct.unpack(_LOCAL, self._read(member.header, struct.calcsize(_LOCAL)))
        data = member.header + struct.calcsize(_LOCAL) + fields[-2] + fields[-1]
        size = member.size - offset if size is None else min(size, member.size - offset)
        return self._read(data + offset, size)

    def records(self) -> Iterator[dict]:
        """All records that the index lists, each read by its own range."""
        for line in self.read(INDEX_MEMBER).splitlines():
            offset, size = map(int, line.split()[:2])
            yield parse_record(self.read(WARC_MEMBER, offset, size))


def _wide_values(extra: bytes) -> Iterator[int]:
    """The 64-bit numbers of a ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None) -> bytes:
    """A response record, or a revisit that names the response with the same payload.

    A revisit has no payload, but its HTTP header still tells the length.
    """
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(raw: bytes) -> dict:
    """page_id, url, record_type, refers_to, payload (null for a revisit), length and digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
        "payload": None if revisit else payload,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": (fields["warc-payload-digest"].partition(":")[2] if revisit
                           else hashlib.sha256(payload).hexdigest()),
    }


def _package(records: list[bytes]) -> bytes:
    out, places, at = io.BytesIO(), [], 0
    for record in records:
        places.append(f"{at} {len(record)}\n")
        at += len(record)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        with file.open(WARC_MEMBER, "w") as member:
            member.writelines(records)
        file.writestr(INDEX_MEMBER, "".join(places))
    return out.getvalue()


def write_packages(pages: DataFrame) -> DataFrame:
    """Packages (name, content) with one record for each page (page_id, url, html).

    The payload is the html in UTF-8; null counts as empty. Of equal payloads
    of MIN_REVISIT_BYTES or more, the page with the least id (each row that has
    it) is a response, and the others refer to it. Only repeated payloads are
    looked up by digest. An empty table gives no packages.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2("html", 256))
    # Written first, so that Spark can split a payload of many pages in the join.
    first = materialize(keyed.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-payloads")
    rows = keyed.join(first, "digest", "left").select(
        F.col("page_id").cast("long"), "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).cast("long").alias("refers_to"))

    def run(batches):
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f"pages-{part:05d}-{number:05d}.zip"]), pa.array([_package(held)], pa.binary())],
                names=["name", "content"])

        for batch in batches:
            for i in range(len(batch)):
                page_id, url, html, digest, refers_to = (column[i].as_py() for column in batch.columns)
                held.append(make_record(page_id, url, html.encode(), digest, refers_to))
                size += len(held[-1])
                if size >= PACKAGE_BYTES:
                    yield packed()
                    number, held, size = number + 1, [], 0
        if held:
            yield packed()

    return rows.mapInArrow(run, "name string, content binary")


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of packages (name, content), in any number of rows.

    Columns: page_id, url, record_type, refers_to, payload (null for revisits),
    payload_bytes and payload_digest (hex SHA-256), both of the full payload.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                raw = memoryview(content.as_buffer())
                package = PackageReader(len(raw), lambda at, size: bytes(raw[at:at + size]))
                yield pa.RecordBatch.from_pylist(list(package.records()), schema)

    return packages.select("content").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload binary, "
             "payload_bytes long, payload_digest string")
