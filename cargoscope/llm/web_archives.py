"""Web pages as WARC records in ZIP archives, written and read without unpacking.

An archive is a ZIP file with two stored (uncompressed) members:
`archive/data.warc.gz` holds the records, each a gzip member of its own, and
`indexes/index.cdx` has a line for each record with its place. So a reader
needs the ZIP's central directory, the index, and then only the byte ranges of
the records it wants. ZIP64 fields are written and read, so archives may exceed
4 GB.

Archives lie in any file system that pyarrow can open from the session's work
folder. Each write attempt uses file names of its own, and the table of
finished archives lists those of successful tasks only.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import stored
from cargoscope.session import scratch_path

#: Payloads of this many bytes are stored once; their repeats become revisit records.
LEAST_REVISITED = 1000
#: Bytes of records after which a task begins a new archive; bytes read at once, at most (but for longer records).
ARCHIVE_BYTES, READ_BYTES = 1 << 30, 8 << 20
_RECORDS, _INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_MEMBER = "archive string, name string, method int, start long, size long"
_PLACE = "archive string, start long, size long"


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


# Reading ZIP archives.


def read_directory(file: pa.NativeFile) -> list[tuple[str, int, int, int]]:
    """Members of a ZIP archive from its central directory: name, method, start of the local header, stored size.

    Bytes in front of the archive are allowed, as are comments and ZIP64 records.
    """
    length = file.size()
    tail_start = max(0, length - 22 - 65_535 - 20)
    tail = file.read_at(length - tail_start, tail_start)
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and (at + 22 > len(tail) or at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail)):
        at = tail.rfind(b"PK\5\6", 0, at)  # such bytes may also occur in the comment
    if at < 0:
        raise ValueError("not a ZIP archive, or one that was cut off")
    entries, size, start = struct.unpack_from("<HII", tail, at + 10)
    end = tail_start + at
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\6\7":
        # the end record lies just before its locator, wherever the archive begins
        (declared,) = struct.unpack_from("<Q", tail, at - 12)
        found = next(p for p in (declared, end - 20 - 56) if file.read_at(4, p) == b"PK\6\6")
        entries, size, start = struct.unpack("<QQQ", file.read_at(24, found + 32))
        end = found
    shift = end - size - start
    directory, members, at = file.read_at(size, start + shift), [], 0
    for _ in range(entries):
        method, packed, full = struct.unpack_from("<10xH8xII", directory, at)
        name_length, extra_length, comment_length = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the fields that were too large for 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        members.append((name, method, header + shift, packed))
        at += 46 + name_length + extra_length + comment_length
    return members


def archive_members(archives: DataFrame) -> DataFrame:
    """Members of ZIP archives, from a column `path`: archive, name, method (0: stored), start of the data, size."""

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, inner = open_file_system(path)
                with system.open_input_file(inner) as file:
                    for name, method, header, size in read_directory(file):
                        lengths = struct.unpack("<HH", file.read_at(4, header + 26))
                        yield pd.DataFrame([(path, name, method, header + 30 + sum(lengths), size)], columns=["archive", "name", "method", "start", "size"])

    return archives.select("path").mapInPandas(members, _MEMBER)


def record_places(members: DataFrame) -> DataFrame:
    """Where the archives' WARC records are, from their indexes: archive, start, size (bytes in the archive file)."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, start, size, files in zip(batch["archive"], batch["start"], batch["size"], batch["files"], strict=True):
                system, inner = open_file_system(archive)
                data = {f["name"].removeprefix("archive/"): f["start"] for f in files}
                with system.open_input_file(inner) as file:
                    lines = io.BufferedReader(pa.BufferReader(file.read_at(size, start)))
                    found = [json.loads(line[line.index(b"{") :]) for line in lines]
                yield pd.DataFrame({"archive": archive, "start": [data[x["filename"]] + int(x["offset"]) for x in found], "size": [int(x["length"]) for x in found]})

    stored_members = members.where("method = 0")
    records = stored_members.where("name like 'archive/%'").groupBy("archive").agg(F.collect_list(F.struct("name", "start")).alias("files"))
    indexes = stored_members.where("name like 'indexes/%.cdx'").select("archive", "start", "size")
    return indexes.join(records, "archive").mapInPandas(places, _PLACE)


def parse_record(packed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A gzip member with a WARC record of an HTTP response: its fields, the response's fields, the payload."""
    head, _, block = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def read_records(places: DataFrame, payloads: bool = True) -> DataFrame:
    """The WARC records at the given places.

    Columns: page_id, url, record_type, refers_to (page_id of the record that
    has a revisit's payload), payload_bytes and payload_digest (SHA-1 in
    hexadecimal; both of the full payload), and with `payloads` the payload
    itself, null for revisits. Neighbouring records are read together.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"

    def row(packed: bytes) -> tuple:
        fields, http, payload = parse_record(packed)
        kind, declared = fields["warc-type"], base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if kind == "response" and hashlib.sha1(payload).hexdigest() != declared:
            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
        about = (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _page(fields.get("warc-refers-to", "")), int(http["content-length"]), declared)
        return (*about, payload if kind == "response" else None) if payloads else about

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            while rows:
                archive, first, _ = rows[0]
                n, end = 0, first
                while n < len(rows) and rows[n][:2] == (archive, end) and (n == 0 or end + rows[n][2] - first <= READ_BYTES):
                    end, n = end + rows[n][2], n + 1
                system, inner = open_file_system(archive)
                with system.open_input_file(inner) as file:
                    data = file.read_at(end - first, first)
                found = [row(data[start - first : start - first + size]) for _, start, size in rows[:n]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)
                rows = rows[n:]

    schema += ", payload binary" if payloads else ""
    names = [c.split(" ")[0] for c in schema.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split(" ")[1]] for c in schema.split(", ")]
    # parts of large archives are read by different tasks; a stated number of them isn't lowered for these small rows
    partitions = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = places.select("archive", "start", "size").repartition(partitions, "archive", F.expr(f"start div {8 * READ_BYTES}"))
    return spread.mapInArrow(read, schema)


def _page(urn: str) -> int | None:
    number = urn.strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


# Writing ZIP archives.


def pack_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A page as WARC record, compressed by itself; with `refers_to` a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives into a folder; returns path and records of each archive.

    Of pages with equal payloads of `LEAST_REVISITED` bytes or more, the one
    with the largest id is stored whole and the others refer to it. Payloads
    never meet in one task for this: only ids and digests of repeated ones do.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.where(F.octet_length("html") >= LEAST_REVISITED).groupBy(F.sha1(payload).alias("_digest"))
    repeated = digests.agg(F.max("page_id").alias("_newest"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows")
    repeated = stored(repeated, "repeated_payloads")  # its size tells Spark whether it may be broadcast
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    linked = rows.join(repeated, F.col("digest") == F.col("_digest"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("_newest")), F.col("_newest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (pack_record(*r, date) for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        record = next(records, None)
        while record is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            system, inner = open_file_system(path)
            system.create_dir(inner.rpartition("/")[0])
            index, at = [], 0
            with system.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(_RECORDS, "w", force_zip64=True) as data:
                    while record is not None and at < ARCHIVE_BYTES:
                        data.write(record)
                        index.append({"filename": "data.warc.gz", "offset": at, "length": len(record)})
                        at, record = at + len(record), next(records, None)
                archive.writestr(_INDEX, "".join(f"{i:012d} {json.dumps(place)}\n" for i, place in enumerate(index)))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)])], ["path", "records"])

    written = linked.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(write, "path string, records long")
    return stored(written, "archives")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages as archives, then read what the archives say of them.

    Returns page_id, payload_bytes, payload_digest, record_type (response or
    revisit) and refers_to, one row for each page. A null html is an empty
    payload. Pages without an id keep none; copies among them refer to a page
    with an id where there is one and are stored whole otherwise. Rows that
    share the largest id of their payload are stored whole. Other columns are
    ignored.
    """
    archives = write_archives(pages, scratch_path(pages.sparkSession, "archives"))
    records = read_records(record_places(archive_members(archives)), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
