"""Web archives (WARC 1.1) in seekable Zstandard bundles, with an index of all records.

A bundle is a `.warc.zst` file that any Zstandard reader unpacks to plain WARC records. Records
are grouped into frames that are compressed on their own. A table of the frames' sizes stands at
the end of the file, in a frame that readers skip. The index has each record's bundle, frame and
place in the unpacked frame, so one record is read by unpacking one frame.

Tasks write bundles under names of their own, and the index lists only what finished tasks wrote.
A bundle that a lost task left behind is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlens.sources.sinks import write_version

#: Unpacked bytes after which a frame ends, and packed bytes after which a bundle does.
FRAME, BUNDLE = 1 << 20, 1 << 30
#: Marks of the frame that readers skip and of the table of frames in it.
SKIPPED, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "record_id string, bundle string, frame int, at int, size int"
RECORD = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BundleWriter:
    """Writes records to one bundle; `add` returns a record's frame, place and size."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_content_size=True)
        self.held, self.frames, self.packed = bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        place = len(self.frames), len(self.held), len(record)
        self.held += record
        if len(self.held) >= FRAME:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        data = self.packer.compress(self.held)
        self.out.write(data)
        self.frames.append((len(data), len(self.held)))
        self.packed += len(data)
        self.held = bytearray()

    def close(self) -> None:
        if self.held:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPED, len(table)) + table)
        self.out.close()


class BundleReader:
    """Unpacks single frames of one bundle."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != SEEK_TABLE:
            raise ValueError(f"{name} has no table of frames")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.starts = [0]
        for packed, _ in struct.iter_unpack("<II", table):
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        at, end = self.starts[number : number + 2]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(end - at, at))


def record_bytes(record_id: str, date: str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None) -> bytes:
    """A page as a response record, or as a revisit without its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        # Line breaks would end the field.
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to,
        "WARC-Profile": refers_to and PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_fields(head: bytes) -> dict[str, str]:
    """The named fields under a first line."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple:
    """The values of RECORD. A payload that doesn't match its digest is an error."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = read_fields(head)
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
    size = int(read_fields(http)["Content-Length"]) if payload is None else len(payload)
    return fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To"), size, digest, payload


def page_records(pages: DataFrame, least: int) -> DataFrame:
    """(record_id, url, payload, size, digest, refers_to): a page whose payload an earlier one has refers to that."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    first = rows.where(F.col("size") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    first = first.where("copies > 1").drop("copies")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    later = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(first, "digest", "left")
    return rows.select(
        name("page_id").alias("record_id"), "url", F.when(~later, F.col("payload")).alias("payload"), "size", "digest",
        F.when(later, name("first")).alias("refers_to"),
    )


def write_archive(pages: DataFrame, folder: str, least: int = 100, date: datetime | None = None) -> DataFrame:
    """Write all `pages` (page_id, url, html) as WARC records into bundles in `folder`; returns the index.

    Of pages with equal html of at least `least` bytes, the one with the smallest page_id is stored
    whole and the others refer to it. `date` is the time of capture, by default now. The index is
    also stored in `folder`, a URI or an absolute path.

    A null html is an empty payload. Each row gives a record, also where rows or page ids repeat;
    rows that share the smallest page_id are all stored whole. A null page_id counts as the
    largest, and its record has no number. Other columns are ignored. An empty table writes no
    bundle.
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "size", "digest", "refers_to"))):
                record_id, *rest = (x.as_py() for x in row)
                bundle = bundle or BundleWriter(folder)
                places.append((record_id, bundle.name, *bundle.add(record_bytes(record_id, stamp, *rest))))
                if bundle.packed >= BUNDLE:
                    bundle.close()
                    bundle = None
            if places:
                yield pa.record_batch([pa.array(c) for c in zip(*places)], ["record_id", "bundle", "frame", "at", "size"]).cast(
                    pa.schema([("record_id", pa.string()), ("bundle", pa.string()), *[(c, pa.int32()) for c in ("frame", "at", "size")]])
                )
        if bundle:
            bundle.close()

    index = page_records(pages, least).mapInArrow(write, INDEX)
    return pages.sparkSession.read.schema(INDEX).parquet(write_version(index, f"{folder}/index"))


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that `index` lists, in the form of RECORD; revisits have no payload of their own.

    `payload_bytes` and `payload_digest` are those of the whole payload in either case. Each frame
    with a wanted record is unpacked once. Without `payloads` they are checked but not returned.
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = number = reader = data = None
        for batch in batches:
            found, held = [], 0
            for name, frame, at, size in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "at", "size"))):
                if name != bundle:
                    bundle, number, reader = name, None, BundleReader(folder, name)
                if frame != number:
                    number, data = frame, reader.frame(frame)
                record = parse_record(data[at : at + size])
                found.append(record if payloads else (*record[:-1], None))
                held += size * payloads
                if held > 16 * FRAME:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
                    found, held = [], 0
            if found:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    frames = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "at")
    return frames.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` to `folder` and read every record back: page_id, size, digest, type and the page referred to."""
    records = read_records(write_archive(pages, folder), folder, payloads=False)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>", 1)
    page = lambda c: F.when(number(c) != "", number(c).cast("long"))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
