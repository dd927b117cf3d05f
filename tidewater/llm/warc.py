"""Package web pages as WARC records in ZIP archives, and read such archives record by record.

An archive is a ZIP file whose members are stored, not compressed, so that any
part of one can be read in place: ``archive/data.warc.gz`` holds one gzip
member for each record, ``indexes/index.cdx`` tells where each record lies.
The reader finds the members through the ZIP file's central directory, also a
ZIP64 one, reads the index, and then fetches single records by byte range;
nothing is unpacked.

Archives are files in a shared folder, given as a path or URI that Arrow's file
systems know (``file:``, ``hdfs:``, ``s3:``, ``gs:``).  A payload that occurs
more than once is stored once; the other records revisit it.
"""

from __future__ import annotations

import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Bytes of payload after which a writer begins a new archive.
ARCHIVE_BYTES = 64 << 20
#: Smaller payloads are stored each time.
REVISIT_BYTES = 1000
#: Bytes that the reader fetches at a time; neighbouring records share a request.
RANGE_BYTES = 4 << 20


def _record(page: int | None, url: str | None, payload: bytes, digest: str, target: int | None) -> bytes:
    """One WARC record; a revisit has the headers of its payload but not the payload."""
    body = b"" if target is not None else payload
    url = (url or "").replace("\r", " ").replace("\n", " ")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if target is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        f"Content-Length: {len(body)}",
    ]
    if target is not None:
        head.append(f"WARC-Refers-To: <urn:page:{target}>")
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n"


class _Archive:
    """An archive that is being written, front to back."""

    def __init__(self, files: fs.FileSystem, path: str) -> None:
        self.path = path
        self.stream = files.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)
        self.index: list[str] = []
        self.offset = self.payload = 0

    def add(self, page: int | None, record: bytes) -> None:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.member.write(packed)
        self.index.append(json.dumps({"page": page, "offset": self.offset, "length": len(packed)}))
        self.offset += len(packed)
        self.payload += len(record)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.stream.close()
        return self.path, len(self.index)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page as a record; return the archives, (path, records), once they all exist.

    A null page is an empty payload.  Of equal payloads of :data:`REVISIT_BYTES`
    or more, the page with the largest key is stored and the others revisit it;
    pages without a key are always stored.  A task that runs again writes new
    files, and only those of the run that counted are returned.
    """
    ship_package(pages.sparkSession)
    body = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    digests = rows.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page").isNotNull()).select("page", F.sha1("payload").alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("page").alias("target"), F.count("*").alias("n")).where("n > 1").drop("n")
    # only ids and digests meet here, so a payload of very many copies costs a few bytes for each
    revisits = digests.join(stored, "digest").where("page < target").distinct()
    keyed = rows.join(revisits.withColumnRenamed("digest", "same"), "page", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        archive, done = None, []
        for batch in batches:
            for page, link, payload, same, target in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive is None:
                    files.create_dir(root, recursive=True)
                    archive = _Archive(files, f"{root}/{uuid.uuid4().hex}.wacz")
                digest = sha1(payload).hexdigest()
                archive.add(page, _record(page, link, payload, digest, target if digest == same else None))
                if archive.payload >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive is not None:
            done.append(archive.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=["path", "records"]
        )

    columns = keyed.select("page", "url", "payload", "same", "target")
    listing = f"{folder}/archives.parquet"
    columns.mapInArrow(run, "path string, records long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def central_directory(f: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes lie in a ZIP file: offset and length.

    Raises ValueError for what is no ZIP file or is damaged at its end.
    """
    size = f.size()
    tail_at = max(0, size - 65_557 - 20)  # the end record, the longest comment, and the locator before them
    tail = f.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0 or len(tail) < end + 22:
        raise ValueError("no end of central directory")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", f.read_at(56, at), 40)
    directory, at, found = f.read_at(length, start), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, full, names, extras, comments, local = struct.unpack_from("<10xH8xLLHHH8xL", directory, at)
        name = directory[at + 46 : at + 46 + names].decode("utf-8")
        wide = _zip64(directory[at + 46 + names : at + 46 + names + extras])
        # the wide values stand for those fields, in this order, that are too large for 32 bits
        full, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, local))
        if method == 0:
            name_size, extra_size = struct.unpack("<HH", f.read_at(4, local + 26))
            found[name] = (local + 30 + name_size + extra_size, packed)
        at += 46 + names + extras + comments
    return found


def _zip64(extra: bytes) -> Iterator[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
        at += 4 + size
    return iter(())


def read_records(f: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record that an archive's index lists."""
    members = central_directory(f)
    start, _ = members[RECORDS]
    index_at, index_size = members[INDEX]
    entries = [json.loads(line) for line in f.read_at(index_size, index_at).decode("utf-8").splitlines()]
    k = 0
    while k < len(entries):
        first, stop = entries[k]["offset"], k + 1
        while stop < len(entries) and entries[stop]["offset"] + entries[stop]["length"] - first <= RANGE_BYTES:
            stop += 1
        block = f.read_at(entries[stop - 1]["offset"] + entries[stop - 1]["length"] - first, start + first)
        for e in entries[k:stop]:
            record = zlib.decompress(block[e["offset"] - first : e["offset"] - first + e["length"]], 31)
            head, _, body = record.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
            yield headers, body[: int(headers["Content-Length"])]
        k = stop


RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _page(urn: str | None) -> int | None:
    number = urn[len("<urn:page:") : -1] if urn else "None"
    return None if number == "None" else int(number)


def read_archives(archives: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Read every record of the archives that ``archives`` lists; see :data:`RECORD`.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, of a
    revisit too, while ``payload`` is null for a revisit, or always if not asked for.
    A stored payload that doesn't match its digest raises an error.
    """
    ship_package(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with files.open_input_file(path) as f:
                    for h, body in read_records(f):
                        kind, digest = h["WARC-Type"], h["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and sha1(body).hexdigest() != digest:
                            raise ValueError(f"damaged record {h['WARC-Record-ID']} in {path}")
                        kept = body if payload and kind == "response" else None
                        rows.append((_page(h["WARC-Record-ID"]), h["WARC-Target-URI"], kind, int(h["WARC-Payload-Length"]), digest, _page(h.get("WARC-Refers-To")), kept))
                        size += len(kept or b"") + 100
                        if size >= RANGE_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(n).mapInArrow(run, RECORD)


_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=names)
