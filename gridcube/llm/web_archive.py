"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames of about a megabyte, each
holding whole records, and a seek table at its end in the published seekable
format; any Zstandard tool can unpack it. The index says in which bundle and
frame a record lies and where it begins in the unpacked frame. A record is
read by its bundle's seek table and one frame, whatever the bundle's size.

Bundles get new names whenever a task runs, and only the index of the runs
that Spark accepted is kept. A task that is repeated, or runs twice, thus
never damages or doubles what is read.
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.llm.components import stored
from gridcube.session import configure, fresh_location
from gridcube.sources import tables
from gridcube.sources.files import open_folder

# Smaller payloads are written again rather than referred to.
LEAST_SHARED_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
LEVEL = 3
# Frames that one task reads.
FRAMES_PER_TASK = 64

# Marks of a seek table, as published for seekable Zstandard files.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"

INDEX = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64())])
RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A page's response, or a revisit of page ``first`` without the payload."""
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-Id": page_id,
    }
    if first is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(first, digest), "Refers-To-Page-Id": first}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record(fields, head + payload if first is None else head)


class Bundle:
    """Writes records to frames, and the seek table when it is closed."""

    def __init__(self, folder: str, date: str):
        filesystem, root = open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        # Arrow would compress the file once more, going by its name.
        self.file = filesystem.open_output_stream(f"{root}/{self.name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        self.frames: list[tuple[int, int]] = []
        self.held, self.size = bytearray(), 0
        self.add(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))

    def add(self, data: bytes) -> tuple[int, int]:
        """Takes a record; returns its frame and its place there."""
        if self.held and len(self.held) + len(data) > FRAME_BYTES:
            self.end_frame()
        place = len(self.frames), len(self.held)
        self.held += data
        return place

    def end_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.held))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.size += len(packed)
        self.held = bytearray()

    def close(self) -> None:
        if self.held:
            self.end_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.file.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Start, packed size and unpacked size of each frame of a bundle."""
    end = file.size()
    file.seek(end - 9)
    count, _, mark = struct.unpack("<IBI", file.read(9))
    if mark != SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    file.seek(end - 9 - 8 * count)
    sizes = struct.iter_unpack("<II", file.read(8 * count))
    frames, start = [], 0
    for packed, unpacked in sizes:
        frames.append((start, packed, unpacked))
        start += packed
    return frames


def with_first_page(pages: DataFrame) -> DataFrame:
    """Pages with payload, digest, and the page that they revisit, or null.

    Reads ``page_id``, ``url`` and ``html``.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = records.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Stored, so that the planner knows its size: payloads are shuffled only if many are shared.
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return records.join(stored(shared.drop("n"), "shared-payloads"), "digest", "left").select("page_id", "url", "payload", "digest", first.alias("first"))


def write_archive(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for each page to bundles in ``folder``; return their index.

    The index has the columns of ``INDEX``. Of equal payloads of at least 100
    bytes, that of the smallest page id is a response and the others revisit
    it; pages without an id come last. Null payloads are empty. Repeated rows
    have a record each, of one identifier and kind. Texts of any length stay
    whole; one longer than a frame has a frame of its own. ``date`` is the
    records' date, by default the present time. ``folder`` must be within
    reach of all machines.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, written = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                bundle = bundle or Bundle(folder, date)
                written.append((row[0], record_id(row[0], row[3]), bundle.name, *bundle.add(page_record(*row, date))))
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*written), INDEX)], schema=INDEX)
                    bundle, written = None, []
        if bundle:
            bundle.close()
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*written), INDEX)], schema=INDEX)

    return stored(with_first_page(pages).mapInArrow(write, "page_id long, record_id string, bundle string, frame int, offset long"), "web-archive-index")


def parsed(frame: bytes, offset: int) -> tuple[object, ...]:
    """The values of ``RECORDS`` of the record that begins at ``offset``."""

    def fields(start: int) -> tuple[dict[str, str], int]:
        end = frame.index(b"\r\n\r\n", start)
        return dict(line.split(": ", 1) for line in frame[start:end].decode().split("\r\n")[1:]), end + 4

    of_record, block = fields(offset)
    http, body = fields(block)
    number = lambda name: int(of_record[name]) if name in of_record else None
    payload = frame[body : block + int(of_record["Content-Length"])] if of_record["WARC-Type"] == "response" else None
    digest = of_record["WARC-Payload-Digest"].removeprefix("sha256:")
    return number("Page-Id"), of_record.get("WARC-Target-URI"), of_record["WARC-Type"], number("Refers-To-Page-Id"), int(http["Content-Length"]), digest, payload


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` rows name, with the columns of ``RECORDS``.

    Each needed frame is read once. ``payload`` is null for revisits, and for
    all records if ``payloads`` is false. Addresses come as written, with
    anything but plain characters percent-encoded.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(folder)
        name, file, frames = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, file = row["bundle"], filesystem.open_input_file(f"{root}/{row['bundle']}")
                    frames = seek_table(file)
                start, packed, unpacked = frames[row["frame"]]
                file.seek(start)
                frame = zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=unpacked)
                records = [parsed(frame, offset) for offset in row["offsets"]]
                if not payloads:
                    records = [(*r[:-1], None) for r in records]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), RECORDS)], schema=RECORDS)

    frames = stored(index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list("offset")).alias("offsets")), "web-archive-frames")
    # By number, as the frames are far larger than the rows that name them.
    dealt = frames.repartition(max(1, math.ceil(frames.count() / FRAMES_PER_TASK)), "bundle", "frame").sortWithinPartitions("bundle", "frame")
    return dealt.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive, and list its records as read back."""
    archive = fresh_location(configure(spark), "web-archive")
    index = write_archive(tables.read_table(spark, folder, "pages"), archive)
    return read_records(index, archive, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
