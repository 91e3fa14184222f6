"""Web archives (WARC): written in parallel, read by byte ranges.

Every record is a gzip member of its own, so an archive can be entered at any
member.  A reading task gets a range of bytes, looks for gzip's magic number
there, and takes a place for a record's start only if the member decodes to a
WARC header.  It owns the records that start in its range and reads the last
one to its end, so each record is read once however the archive is cut; bytes
that are no record are skipped.

Payloads that repeat are stored once: the page with the smallest id is the
``response``, the others are ``revisit`` records that name it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import work_folder, written_table

MAGIC = b"\x1f\x8b\x08"
#: Payloads of fewer bytes are stored each time.
LEAST_REVISIT = 100
_CHUNK = 1 << 16


def record_bytes(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit without."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%:/?#[]@!$&'()*+,;=~"))
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives; returns their list (``path``, ``bytes``, ``records``).

    ``folder`` must be one that all tasks reach; by default it is a new one in
    the session's checkpoint folder.  The list names the files of tasks that
    succeeded; a lost task's file stays behind unread.  Null html is an empty
    payload, and rows that repeat a page's id and payload are written each.
    Rows with a null id are left out.  Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = folder or work_folder(spark, "warc")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.where("page_id is not null").withColumn("digest", F.sha2("payload", 256))
    repeated = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1").select("digest", "first")
    typed = rows.join(written_table(repeated, "repeated-payloads"), "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        path = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(base, recursive=True)
        size = records = 0
        with store.open_output_stream(f"{base}/{path}", compression=None) as out:
            for batch in batches:
                for page, url, payload, digest, first in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "first")), strict=True):
                    member = record_bytes(page, url, payload, digest, None if first is None or first == page else first, date)
                    out.write(member)
                    size += len(member)
                    records += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}"]), pa.array([size]), pa.array([records])], ["path", "bytes", "records"])

    return written_table(typed.mapInArrow(write, "path string, bytes long, records long"), "warc-list")


class _Source:
    """A window over a file that moves forward."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        got = self.file.read(_CHUNK)
        self.data += got
        return bool(got)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _member(source: _Source) -> tuple[bytes, int] | None:
    """The record at the source's place and its compressed size; None if none starts there."""
    unpacker, out, used = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            if used == len(source.data) and not source.more():
                return None
            out.append(unpacker.decompress(source.data[used:]))
            used = len(source.data)
            if len(out) == 1 and not b"WARC/".startswith(out[0][:5]) and not out[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    record = b"".join(out)
    return (record, used - len(unpacker.unused_data)) if record.startswith(b"WARC/") else None


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, record) of the records that start in ``start`` to ``end``."""
    source = _Source(file, start)
    while source.at < end:
        place = source.data.find(MAGIC)
        if place < 0:
            source.skip(max(0, len(source.data) - 2))
            if not source.more():
                return
            continue
        source.skip(place)
        if source.at >= end:
            return
        found = _member(source)
        if found is None:
            source.skip(1)
        else:
            yield source.at, found[0]
            source.skip(found[1])


def parse_record(record: bytes) -> dict[str, object]:
    """Header fields and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"([^:\r\n]+): *([^\r\n]*)", head.decode("utf-8", "replace")))
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(size[1]) if revisit and size else len(payload),
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


_FIELDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("path", pa.string()), ("offset", pa.int64())])


def read_archives(archives: DataFrame, with_payload: bool = True, range_bytes: int = 32 << 20) -> DataFrame:
    """Records of the listed archives (``path``, ``bytes``), one row each.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, also for
    revisits), ``payload``, ``path`` and ``offset``.  A response's size and
    digest are taken from the bytes read.
    """
    names = [n for n in _FIELDS.names if with_payload or n != "payload"]
    kinds = {"int64": "long", "string": "string", "binary": "binary"}
    ranges = archives.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start"))
    spread = ranges.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([_FIELDS.field(n) for n in names])
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, place = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
                rows, size = [], 0
                with store.open_input_file(place) as file:
                    for offset, record in read_range(file, start, start + range_bytes):
                        rows.append(parse_record(record) | {"path": path, "offset": offset})
                        size += len(record)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread.mapInArrow(read, ", ".join(f"{n} {kinds[str(_FIELDS.field(n).type)]}" for n in names))
