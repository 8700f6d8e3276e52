"""Web archives in ZIP packages: written from pages, and read back record by record.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, WARC
records that are each compressed on their own, and ``indexes/index.cdxj``, a line
for each record with its place in that member. A stored member lies in the
package byte for byte, so a record is read by its range, without unpacking
anything else.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import stored
from ordersight.session import fresh_dir

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
#: Compressed bytes after which a package is closed and another begun.
PACKAGE_BYTES = 256 << 20
#: Bytes that are read at once when the records of a package are read in a row.
READ_BYTES = 4 << 20


def warc_record(url: str, page_id: int, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a resource's payload, or a revisit that names the page that has it."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record, as :func:`warc_record` lays it out."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


class Package:
    """A package being written. It gets its name only when it is whole."""

    def __init__(self, folder: str):
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        self.stream = system.open_output_stream(f"{base}/{self.path.rsplit('/', 1)[1]}")
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(WARC_MEMBER, "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, page_id: int, record: bytes) -> None:
        data = gzip.compress(record, 1, mtime=0)
        self.member.write(data)
        self.index.append(json.dumps({"page": page_id, "offset": self.size, "length": len(data)}))
        self.size += len(data)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(INDEX_MEMBER, "".join(line + "\n" for line in self.index))
        self.zip.close()
        self.stream.close()
        return self.path, len(self.index)


def _find_end(tail: bytes, file) -> tuple[int, int]:
    """Offset and size of the central directory, from the end records of a ZIP file."""
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut short")
    size, offset = struct.unpack_from("<II", tail, at + 12)
    count = struct.unpack_from("<H", tail, at + 10)[0]
    if 0xFFFFFFFF in (size, offset) or count == 0xFFFF:
        locator = at - 20
        if locator < 0 or tail[locator : locator + 4] != b"PK\x06\x07":
            return offset, size
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        end = file.read(56)
        if end[:4] != b"PK\x06\x06":
            raise ValueError("damaged ZIP64 end of central directory")
        size, offset = struct.unpack_from("<QQ", end, 40)
    return offset, size


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Where the bytes of each stored member of an open ZIP file begin, and how many there are.

    Reads the central directory, ZIP64 fields included, and the members' local
    headers. Compressed members are left out, as their parts can't be read alone.
    """
    length = file.size()
    start = max(0, length - 65_577)
    file.seek(start)
    offset, size = _find_end(file.read(length - start), file)
    file.seek(offset)
    directory, at, members = file.read(size), 0, {}
    while at < len(directory) and directory[at : at + 4] == b"PK\x01\x02":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, long = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{long // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + long :]
        if method == zipfile.ZIP_STORED:
            file.seek(local)
            header = file.read(30)
            members[name] = (local + 30 + sum(struct.unpack_from("<HH", header, 26)), plain)
        at += 46 + name_size + extra_size + note_size
    return members


def read_package(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and payload of each record of a package, by the ranges in its index."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        members = zip_members(file)
        begin, size = members[INDEX_MEMBER]
        file.seek(begin)
        entries = [json.loads(line) for line in file.read(size).splitlines()]
        begin, held, held_at = members[WARC_MEMBER][0], b"", 0
        for entry in sorted(entries, key=lambda e: e["offset"]):
            at, length = entry["offset"], entry["length"]
            if at + length > held_at + len(held):
                file.seek(begin + at)
                held, held_at = file.read(max(length, READ_BYTES)), at
            yield parse_record(gzip.decompress(held[at - held_at : at - held_at + length]))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record for each page into packages in ``folder``; returns their ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload. Of the pages with one payload of at least ``least_bytes``, that with
    the smallest id holds it and the others refer to it. ``folder`` must be
    reachable from every executor. A task that is run again writes new packages;
    only those of finished tasks are returned.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = (
        hashed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package = None
        for batch in batches:
            for page_id, url, payload, digest, first in zip(*(batch[c] for c in names), strict=True):
                package = package or Package(folder)
                refers_to = None if pd.isna(first) or first == page_id else int(first)
                package.add(int(page_id), warc_record(url or "", int(page_id), bytes(payload), digest, refers_to, date))
                if package.size >= package_bytes:
                    yield pd.DataFrame([package.close()], columns=["path", "records"])
                    package = None
        if package:
            yield pd.DataFrame([package.close()], columns=["path", "records"])

    names = ["page_id", "url", "payload", "digest", "first"]
    joined = hashed.where("page_id is not null").join(repeated, "digest", "left").select(*names)
    return stored(joined.mapInPandas(write, "path string, records bigint"), "archive_packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """A row for each record of the packages in column ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``
    (empty for a revisit) and ``payload_digest``, as hexadecimal SHA-256.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows, size = [], 0
            for fields, payload in read_package(path):
                rows.append(_row(fields, payload))
                size += len(payload)
                if size > READ_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_digest"]
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_digest string"
    count = max(1, packages.count())
    return packages.select("path").repartition(count).mapInPandas(read, schema)


def _row(fields: dict[str, str], payload: bytes) -> tuple:
    def page(field: str) -> int | None:
        return int(fields[field].strip("<>").rsplit(":", 1)[1]) if field in fields else None

    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].partition(":")[2]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, page("WARC-Refers-To"), payload, digest


def archive_round_trip(pages: DataFrame, folder: str | None = None, least_bytes: int = 100) -> DataFrame:
    """Archive ``pages`` and read every record back.

    Returns for each page ``page_id``, ``payload_bytes`` and ``payload_digest`` of
    its full payload (for a revisit, those of the record it refers to),
    ``record_type`` and ``refers_to``. Pages without an id are left out.
    """
    packages = write_archives(pages, folder or fresh_dir(pages.sparkSession, "archives"), least_bytes)
    records = read_archives(packages).withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    records = stored(records.drop("payload", "url"), "archive_records")
    full = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full_bytes")
    )
    return records.join(full.distinct(), ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
