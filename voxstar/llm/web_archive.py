"""WARC archives of web pages in seekable Zstandard bundles.

Records are grouped into frames that are compressed independently. A bundle ends with the
seek table of the Zstandard seekable format (a skippable frame with the sizes of all frames),
and an index maps each record to its bundle, frame and place in the frame, so one record can be
read without the rest. A page whose content an earlier page has already is stored as a
``revisit`` record that refers to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 256 * 1024 * 1024
#: Marks of the Zstandard seekable format: the skippable frame, and the end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, bundle string, frame long, start long, length long"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path in any store that Arrow knows, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, size: int, digest: str, refers_to: int | None, html: bytes) -> bytes:
    """One WARC record: a response with its payload, or a revisit if ``refers_to`` is given."""
    revisit = refers_to is not None
    head = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if revisit else b"response"),
            b"WARC-Record-ID: <urn:page:" + (b"" if page_id is None else b"%d" % page_id) + b">",
            b"WARC-Target-URI: " + " ".join((url or "").split()).encode("utf-8", "surrogatepass"),
            b"WARC-Payload-Digest: sha256:" + digest.encode(), b"X-Payload-Length: %d" % size]
    if revisit:
        head += [b"WARC-Refers-To: <urn:page:%d>" % refers_to,
                 b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else html)
    head += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, start: int = 0) -> tuple[tuple, int]:
    """The record at ``start`` as ``(page_id, payload_bytes, digest, type, refers_to, url, payload)``, and where the next begins."""
    body = data.index(b"\r\n\r\n", start) + 4
    head = dict(line.split(b": ", 1) for line in data[start: body - 4].split(b"\r\n")[1:])
    end = body + int(head[b"Content-Length"])
    payload = data[data.index(b"\r\n\r\n", body) + 4: end]
    number = lambda name: int(text) if (text := head.get(name, b"")[10:-1]) else None
    kind, digest = head[b"WARC-Type"].decode(), head[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {number(b'WARC-Record-ID')} differs from its digest")
    row = (number(b"WARC-Record-ID"), int(head[b"X-Payload-Length"]), digest, kind, number(b"WARC-Refers-To"),
           head[b"WARC-Target-URI"].decode("utf-8", "surrogatepass"), payload if kind == "response" else None)
    return row, end + 4


class _Bundle:
    """A bundle being written; frames are closed when full."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = _open(self.path)
        self.out, self.pack = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor()
        self.frames, self.waiting, self.filled, self.written = [], [], 0, 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        place = (self.path, len(self.frames), self.filled, len(data))
        self.waiting.append(data)
        self.filled += len(data)
        if self.filled >= FRAME_BYTES:
            self.flush()
        return place

    def flush(self) -> None:
        if self.waiting:
            frame = self.pack.compress(b"".join(self.waiting))
            self.out.write(frame)
            self.frames.append(struct.pack("<II", len(frame), self.filled))
            self.written += len(frame)
            self.waiting, self.filled = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(source) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame of an open bundle, read from its end."""
    size = source.size()
    source.seek(size - 9)
    count, _, mark = struct.unpack("<IBI", source.read(9))
    if mark != SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(size - 9 - 8 * count)
    frames, offset = [], 0
    for packed, _ in struct.iter_unpack("<II", source.read(8 * count)):
        frames.append((offset, packed))
        offset += packed
    return frames


def _rows(names: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(fields)], names=[n for n, _ in fields])


def payload_plan(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``digest``, ``size`` and ``refers_to`` (null: stored in full) for each page.

    Of pages with equal content of ``min_bytes`` or more, the one with the smallest ``page_id`` is
    stored. Pages with a null ``page_id`` are always stored in full.
    """
    digests = pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"),
                           F.octet_length(F.coalesce("html", F.lit(""))).cast("long").alias("size")).distinct()
    firsts = digests.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first != last")
    return (digests.join(firsts, "digest", "left")
            .select("page_id", "digest", "size", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 100) -> DataFrame:
    """Write a record for each row of ``pages`` to bundles in ``folder`` and return their index.

    The index has ``page_id``, ``bundle``, ``frame``, and ``start`` and ``length`` within the frame's
    content. It is stored beside the bundles' folder and lists only bundles that were finished, so
    what a lost executor left half written is never read. Null content is stored as empty.
    """
    plan = payload_plan(pages, min_bytes).select(F.col("page_id").alias("_id"), "digest", "size", "refers_to")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = (pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("_digest"))
            .join(plan, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("digest")))
            .select("page_id", "url", "size", "digest", "refers_to", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, places = None, []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, size, digest, refers_to, content = (value.as_py() for value in row)
                bundle = bundle or _Bundle(folder)
                places.append((page_id, *bundle.add(record(page_id, url, size, digest, refers_to, content or b""))))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    yield _rows(_INDEX, places)
                    bundle, places = None, []
        if bundle:
            bundle.close()
            yield _rows(_INDEX, places)

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    return stored(rows.mapInArrow(write, _INDEX), "archive-index")


def read_archive(index: DataFrame) -> DataFrame:
    """All records of the bundles that ``index`` lists, checked against their digests.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to``, ``url`` and ``payload`` (null for revisits).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = _open(path)
                with store.open_input_file(inner) as source:
                    for offset, size in seek_table(source):
                        source.seek(offset)
                        data, start, rows = unpack.decompress(source.read(size)), 0, []
                        while start < len(data):
                            row, start = parse(data, start)
                            rows.append(row)
                        yield _rows(_RECORDS, rows)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("bundle").distinct().repartition(parts, "bundle").mapInArrow(read, _RECORDS)


def read_records(places: DataFrame) -> DataFrame:
    """Only the records at the given rows of the index; each frame is unpacked once for those next to each other."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, path, source, frame, data = zstandard.ZstdDecompressor(), None, None, None, b""
        for batch in batches:
            rows = []
            for bundle, number, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != path:
                    store, inner = _open(bundle)
                    path, source, frame = bundle, store.open_input_file(inner), None
                    frames = seek_table(source)
                if number != frame:
                    source.seek(frames[number][0])
                    frame, data = number, unpack.decompress(source.read(frames[number][1]))
                rows.append(parse(data, start)[0])
            yield _rows(_RECORDS, rows)

    return places.select("bundle", "frame", "start").repartition("bundle").sortWithinPartitions("bundle", "frame", "start").mapInArrow(read, _RECORDS)
