"""Web archives: captured pages as WARC records in ZIP packages.

A package holds an archive of records and an index of them, both stored as they are. So
the ZIP directory at the end of the file tells where each begins, the index tells where
a record lies in the archive, and any record is read from the package with one request
for its bytes; nothing is unpacked first. Each record is compressed by itself.

Pages with equal content are archived once. The others become short "revisit" records
that name the page with the content and keep its length and checksum.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import struct
import urllib.parse
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.tables import materialize, new_output_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A task starts a new package when one has reached this size.
PACKAGE_BYTES = 1 << 30
#: Payloads below this many bytes are always stored.
LEAST_BYTES = 0
#: A payload that holds more than this share of all pages is looked up without a shuffle.
COMMON_SHARE = 0.001

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# -- ZIP packages ---------------------------------------------------------------
def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each uncompressed member of a ZIP package of ``size`` bytes."""
    tail_start = max(0, size - 65_557)  # the last record with the longest comment
    file.seek(tail_start)
    tail = file.read(size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":  # a ZIP64 locator stands before it
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, name_length, extra_length, note_length = struct.unpack_from("<LLHHH", directory, at + 20)
        header = struct.unpack_from("<L", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_length].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        packed, header = _wide_sizes(extra, plain, packed, header)
        if method == 0:
            file.seek(header + 26)
            members[name] = header + 30 + sum(struct.unpack("<HH", file.read(4))), packed
        at += 46 + name_length + extra_length + note_length
    return members


def _wide_sizes(extra: bytes, plain: int, packed: int, header: int) -> tuple[int, int]:
    """Length and place of a member; where 32 bits don't hold one, the ZIP64 field does."""
    full, at = 0xFFFFFFFF, 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            _, packed, header = (next(wide) if value == full else value for value in (plain, packed, header))
        at += 4 + length
    return packed, header


# -- WARC records ---------------------------------------------------------------
class Record(NamedTuple):
    """A record's headers, those of the HTTP answer, and its payload."""

    headers: dict[str, str]
    answer: dict[str, str]
    payload: bytes


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def make_record(page: object, url: str | None, payload: bytes, digest: str, n_bytes: int, original: object = None) -> bytes:
    """A compressed record. With ``original``, one that refers to that page's payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": urllib.parse.quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(answer) + len(payload),
    }
    if original is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": _REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + answer + payload + b"\r\n\r\n", 6, mtime=0)


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> Record:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = _headers(head)
    answer, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return Record(headers, _headers(answer), payload)


class ArchiveWriter:
    """Writes one package, record by record."""

    def __init__(self, path: str) -> None:
        self.path, self.size, self.entries = path, 0, []
        files, path = pa.fs.FileSystem.from_uri(path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(path)
        self.package = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.archive = self.package.open(ARCHIVE, "w", force_zip64=True)

    def add(self, url: str | None, record: bytes) -> None:
        self.archive.write(record)
        self.entries.append(json.dumps({"url": url, "offset": self.size, "length": len(record)}))
        self.size += len(record)

    def close(self) -> None:
        self.archive.close()
        self.package.writestr(INDEX, "\n".join(self.entries))
        self.package.close()
        self.out.close()


class Archive:
    """Random access to the records of a package."""

    def __init__(self, path: str) -> None:
        files, path = pa.fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(path)
        self.members = stored_members(self.file, self.file.size())

    def _read(self, member: str, offset: int, length: int) -> bytes:
        return self.file.read_at(length, self.members[member][0] + offset)

    def index(self) -> list[dict]:
        """url, offset and length of each record."""
        return [json.loads(line) for line in self._read(INDEX, 0, self.members[INDEX][1]).splitlines()]

    def record(self, offset: int, length: int) -> Record:
        return parse_record(self._read(ARCHIVE, offset, length))


# -- jobs -----------------------------------------------------------------------
def find_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """page_id, digest and ``original`` of each page whose payload a page with a larger
    page_id has too; original is the largest of them. ``pages``: page_id, digest, n_bytes."""
    keys = materialize(pages.where((F.col("n_bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest"), "digests")
    groups = keys.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    common = F.col("n") > F.lit(keys.count() * COMMON_SHARE)  # so there are at most 1 / COMMON_SHARE
    known = keys.join(F.broadcast(groups.where(common).drop("n")), "digest", "left")
    rest = known.where("original IS NULL").drop("original").join(groups.where(~common).drop("n"), "digest")
    return known.where("original IS NOT NULL").unionByName(rest).where("page_id < original").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) into packages in
    ``folder`` and return their list (path, n_records).

    Of the pages with equal payloads of ``least_bytes`` or more the one with the largest
    page_id is stored; the others refer to it. NULL html is an empty payload. Repeated rows
    give repeated records, and a page without page_id is always stored.

    Every task writes packages under new names, and only those of tasks that ended well get
    into the list, stored as ``packages.parquet``.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("n_bytes"))
    rows = known.join(find_revisits(known, least_bytes), ["page_id", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "n_bytes", "original")), strict=True):
                page, url, payload, digest, n_bytes, original = (v.as_py() for v in row)
                writer = writer or ArchiveWriter(f"{folder}/part-{uuid.uuid4().hex}.wacz")
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                writer.add(url, make_record(page, url, b"" if original is not None else payload, digest, n_bytes, original))
                if writer.size >= PACKAGE_BYTES:
                    writer.close()
                    writer = done.append(writer)
        if writer:
            writer.close()
            done.append(writer)
        yield pa.RecordBatch.from_arrays([pa.array([w.path for w in done], pa.string()), pa.array([len(w.entries) for w in done], pa.int64())], ["path", "n_records"])

    rows.mapInArrow(run, "path string, n_records long").write.parquet(f"{folder}/packages.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/packages.parquet")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record in ``packages`` (path): page_id, payload_bytes, payload_digest, record_type
    and refers_to. What a revisit says of its payload comes from its headers; for all others
    the payload itself is measured."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                archive, rows = Archive(path), []
                for entry in archive.index():
                    record = archive.record(entry["offset"], entry["length"])
                    page, original = (_page_of(record.headers.get(k)) for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    if original is not None:
                        size, digest = int(record.answer["Content-Length"]), record.headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    else:
                        size, digest = len(record.payload), base64.b32encode(hashlib.sha1(record.payload).digest()).decode()
                    rows.append((page, size, digest, record.headers["WARC-Type"], original))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    spread = packages.select("path").repartition(max(1, packages.count()))
    return spread.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in ``folder`` and return what the archives hold of each."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(write_archives(pages, new_output_folder(spark, "archives")))
