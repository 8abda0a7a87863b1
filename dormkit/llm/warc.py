"""Web archives as seekable Zstandard bundles, written and read by Spark tasks.

Pages become WARC/1.1 records. A bundle is a file of independent Zstandard frames, each holding
whole records, followed by a seek table in a skippable frame, so any Zstandard tool can read the
bundle from start to end while a reader that knows a record's frame fetches that frame alone. The
index maps each record to its bundle, frame and place inside the frame.

A task names each bundle it writes uniquely and returns the index rows for it. Only index rows of
tasks that finished are kept, so a bundle left by a lost or repeated task is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import join_split, staged, table
from dormkit.session import scratch_dir

# Equal payloads below this size are stored again; larger ones refer to the first record.
REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Format constants of the seekable Zstandard format: skippable frame, seek table footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
# Pages come without the header they were served with, so records get the least that describes them.
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, bundle string, frame_at long, frame_bytes long, record_at long, record_bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


class BundleWriter:
    """Packs records into frames of one bundle and closes it with its seek table."""

    def __init__(self, folder: str, frame_bytes: int = FRAME_BYTES):
        self.path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
        self.frame_bytes = frame_bytes
        fs, local = pyarrow.fs.FileSystem.from_uri(self.path)
        fs.create_dir(local.rpartition("/")[0], recursive=True)
        self.file = fs.open_output_stream(local, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written = 0
        self.open: list[bytes] = []
        self.open_bytes = 0
        self.ids: list[tuple[int | None, int, int]] = []

    def add(self, page_id: int | None, record: bytes) -> list[dict]:
        self.ids.append((page_id, self.open_bytes, len(record)))
        self.open.append(record)
        self.open_bytes += len(record)
        return self.flush() if self.open_bytes >= self.frame_bytes else []

    def flush(self) -> list[dict]:
        """End the frame; returns its index rows."""
        if not self.open:
            return []
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
        self.file.write(frame)
        rows = [{"page_id": i, "bundle": self.path, "frame_at": self.written, "frame_bytes": len(frame),
                 "record_at": at, "record_bytes": size} for i, at, size in self.ids]
        self.frames.append((len(frame), self.open_bytes))
        self.written += len(frame)
        self.open, self.open_bytes, self.ids = [], 0, []
        return rows

    def close(self) -> list[dict]:
        rows = self.flush()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = FOOTER.pack(len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.file.close()
        return rows


def seek_table(path: str) -> list[tuple[int, int]]:
    """``(offset, size)`` of every frame of a bundle, read from its footer alone."""
    fs, local = pyarrow.fs.FileSystem.from_uri(path)
    with fs.open_input_file(local) as file:
        end = file.size()
        count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        entries = file.read_at(8 * count, end - FOOTER.size - 8 * count)
    frames, at = [], 0
    for size, _ in struct.iter_unpack("<II", entries):
        frames.append((at, size))
        at += size
    return frames


def read_frame(path: str, frame_at: int, frame_bytes: int) -> bytes:
    """The records of one frame, without touching the rest of the bundle."""
    fs, local = pyarrow.fs.FileSystem.from_uri(path)
    with fs.open_input_file(local) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(frame_bytes, frame_at))


def make_record(page_id, url, digest: str, size: int, refers_to, payload: bytes, date: str) -> bytes:
    """One WARC record: an HTTP response with the page as its payload.

    A revisit carries the response's header and the length and digest of its payload, but not the payload.
    ``date`` is the time of archiving, in UTC.
    """
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Date: {date}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {size}", "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        # White space would end the header field, so it is percent-encoded, as URLs require.
        fields.insert(4, "WARC-Target-URI: " + "".join(f"%{ord(c):02X}" if c in "%\r\n" else c for c in url))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
        payload = b""
    block = f"{HTTP_HEADER}Content-Length: {size}\r\n\r\n".encode() + payload
    fields.append(f"Content-Length: {len(block)}")
    return "\r\n".join(fields).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a decompressed frame, in order."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8").split("\r\n")[1:])
        size = int(fields["Content-Length"])
        page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
        url = fields.get("WARC-Target-URI")
        for code, char in (("%0D", "\r"), ("%0A", "\n"), ("%25", "%")):
            url = url and url.replace(code, char)
        yield {"page_id": page("WARC-Record-ID"), "url": url, "payload_bytes": int(fields["WARC-Payload-Length"]),
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "record_type": fields["WARC-Type"],
               "refers_to": page("WARC-Refers-To"), "payload": data[data.index(b"\r\n\r\n", end + 4) + 4:end + 4 + size]}
        at = end + 4 + size + 4


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame_at", pa.int64()),
                         ("frame_bytes", pa.int64()), ("record_at", pa.int64()), ("record_bytes", pa.int64())])
RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                          ("payload", pa.binary())])


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES,
                  bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns the index (``INDEX``).

    Among equal payloads of at least ``REVISIT_BYTES`` the smallest ``page_id`` is stored and the
    others refer to it; rows that repeat that smallest id are stored each time. Null html is an empty
    payload, a null ``page_id`` is always stored, and an empty table writes no bundle.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
            .withColumn("size", F.octet_length("payload").cast("long")).withColumn("digest", F.sha2("payload", 256)))
    firsts = (rows.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    marked = join_split(rows, firsts, "digest").withColumn(
        "refers_to", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")))

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            done = []
            for page_id, url, digest, size, refers_to, body in zip(*[c.to_pylist() for c in batch.columns]):
                bundle = bundle or BundleWriter(folder, frame_bytes)
                done += bundle.add(page_id, make_record(page_id, url, digest, size, refers_to, body or b"", date))
                if bundle.written >= bundle_bytes:
                    done += bundle.close()
                    bundle = None
            yield _batch(done, INDEX_ARROW)
        if bundle:
            yield _batch(bundle.close(), INDEX_ARROW)

    slim = F.when(F.col("refers_to").isNull(), F.col("payload"))  # a revisit needs no payload
    return staged(marked.select("page_id", "url", "digest", "size", "refers_to", slim.alias("payload"))
                  .mapInArrow(write, INDEX), "warc-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record (``RECORD``) of the bundles that ``index`` names, read frame by frame in parallel."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                places = seek_table(path)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(places), pa.string()),
                                                  pa.array([p[0] for p in places], pa.int64()),
                                                  pa.array([p[1] for p in places], pa.int64())], ["bundle", "at", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at, size in zip(*[c.to_pylist() for c in batch.columns]):
                yield _batch(list(parse_records(read_frame(path, at, size))), RECORD_ARROW)

    bundles = index.select("bundle").distinct()
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (bundles.mapInArrow(frames, "bundle string, at long, size long").repartition(parts)
            .mapInArrow(records, RECORD))


def read_record(index: DataFrame, page_id: int) -> dict | None:
    """One page's record, fetched by its index entry: reads a single frame."""
    place = index.filter(F.col("page_id") == page_id).first()
    if place is None:
        return None
    frame = read_frame(place["bundle"], place["frame_at"], place["frame_bytes"])
    return next(parse_records(frame[place["record_at"]:place["record_at"] + place["record_bytes"]]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in new bundles, then report each record as read back from them."""
    index = write_bundles(table(spark, data_dir, "pages"), scratch_dir(spark, "warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
