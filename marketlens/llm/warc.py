"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames. A skippable frame at the end of the file
holds the seek table (the public seekable format: compressed and raw size of each frame), and an
index maps each record to its file, frame and offset inside the raw frame, so one record is read
by decompressing one frame. A page whose payload equals an earlier one is stored as a ``revisit``
record that refers to the page with the payload.

Every task attempt writes files with names of its own, and only the names that finished attempts
report enter the index, so lost executors and repeated attempts leave no broken archive in use.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.store import new_folder, open_folder, read_documents, record_batch, stored, whole_text

FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame_start", pa.int64()),
                   ("frame_bytes", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])
RECORDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_response(payload: bytes) -> bytes:
    """The payload as the HTTP response that readers of archives expect in a response record.

    The crawl keeps no status and no headers of a page, so the head only says what the payload is."""
    return (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            + payload)


def make_record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC/1.1 record of ``date`` (UTC, like 2024-05-01T12:00:00Z): the page, or a revisit without a block."""
    kind, block = ("response", http_response(payload)) if refers_to is None else ("revisit", b"")
    one_line = " ".join((url or "").split())
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", one_line), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("X-Payload-Length", len(payload))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Header fields and ``body``, the payload, of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields | {"body": rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]}


class BundleWriter:
    """Writes records to one bundle; ``close`` appends the seek table."""

    def __init__(self, sink):
        self.sink, self.at, self.frames = sink, 0, []
        self.records: list[bytes] = []
        self.size = 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> int:
        """The record's offset inside the frame that is being filled."""
        self.records.append(record)
        self.size += len(record)
        return self.size - len(record)

    def end_frame(self) -> tuple[int, int]:
        """Position and compressed size of the frame that ends here."""
        packed = self.packer.compress(b"".join(self.records))
        self.sink.write(packed)
        self.frames.append((len(packed), self.size))
        start, self.at = self.at, self.at + len(packed)
        self.records, self.size = [], 0
        return start, len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.sink.close()


def read_seek_table(source, size: int) -> list[tuple[int, int, int]]:
    """(position, compressed size, raw size) of each frame of a bundle of ``size`` bytes."""
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    source.seek(size - 9 - 8 * count)
    sizes = struct.iter_unpack("<II", source.read(8 * count))
    frames, at = [], 0
    for packed, raw in sizes:
        frames.append((at, packed, raw))
        at += packed
    return frames


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, payload binary) below ``folder``; returns the record index.

    Of equal payloads of at least ``min_revisit_bytes`` bytes the page with the smallest id holds
    the payload and the others revisit it; smaller payloads are always stored. A null payload is
    empty, a null URL an empty field. Repeated rows of the page that holds a payload, and rows without
    an id, are stored whole. All records carry the time at which the job began. The index is written
    once and read back, so archives are not written again when it is used repeatedly.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    hashed = pages.withColumn("digest", F.sha2("payload", 256))
    first = (hashed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    marked = hashed.join(first.hint("merge"), "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        bundle, name, waiting = None, None, []

        def flush():
            start, size = bundle.end_frame()
            rows = [(page, name, start, size, at, length) for page, at, length in waiting]
            waiting.clear()
            return record_batch(rows, INDEX)

        for batch in batches:
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle is None:
                    system.create_dir(path)
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(system.open_output_stream(f"{path}/{name}", compression=None))
                record = make_record(page, url, payload, refers_to, date)
                waiting.append((page, bundle.add(record), len(record)))
                if bundle.size >= FRAME_BYTES:
                    yield flush()
                    if bundle.at >= FILE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle is not None:
            if waiting:
                yield flush()
            bundle.close()

    return stored(marked.mapInArrow(write, from_arrow_schema(INDEX)), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names: page_id, payload_bytes, payload_digest, record_type,
    refers_to and payload (empty for revisits). Rows of one frame that follow each other share its
    decompression."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        unpack = zstandard.ZstdDecompressor()
        at, raw, source, opened = None, b"", None, None
        for batch in batches:
            rows, size = [], 0
            for page, file, start, packed, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, start) != at:
                    if file != opened:
                        if source is not None:
                            source.close()
                        source, opened = system.open_input_file(f"{path}/{file}"), file
                    source.seek(start)
                    at, raw = (file, start), unpack.decompress(source.read(packed))
                r = parse_record(raw[offset:offset + length])
                other = r.get("WARC-Refers-To")
                rows.append((page, int(r["X-Payload-Length"]), r["WARC-Payload-Digest"].removeprefix("sha1:"),
                             r["WARC-Type"], int(other[len("<urn:page:"):-1]) if other else None, r["body"]))
                size += length
                if size >= 16 * FRAME_BYTES:
                    yield record_batch(rows, RECORDS)
                    rows, size = [], 0
            if rows:
                yield record_batch(rows, RECORDS)
        if source is not None:
            source.close()

    return index.select(INDEX.names).mapInArrow(
        read, from_arrow_schema(RECORDS))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records read back from the archives."""
    target = new_folder(spark, "archives")
    pages = read_documents(spark, folder, "pages").select(
        "page_id", "url", whole_text("html").cast("binary").alias("payload"))
    return read_archives(write_archives(pages, target), target).drop("payload")
