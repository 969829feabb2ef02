"""Web pages as WARC archives in seekable Zstandard files.

Records are grouped into frames that can be decompressed by themselves. The file ends
with a seek table in a skippable frame, so plain Zstandard readers accept it. An index
table maps each record to its archive, frame and place in the frame: one record is
read by decompressing one frame.

Tasks write archives through ``pyarrow.fs`` under names of their own. Only archives
that the index names count, so those of failed or repeated tasks do no harm.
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
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.storage import saved

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
#: Bytes of records that a task reads back.
READ_BYTES = 64 << 20
#: Zstandard's seekable format: magic number of the skippable frame, and of the footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_RECORD_ID = "<urn:page:{}>"
_INDEX = "id long, archive string, frame int, place int, size int"


def warc_digest(sha1_hex: str) -> str:
    """A SHA-1 digest as WARC headers write it, without the algorithm's name."""
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None, at: str) -> bytes:
    """One WARC record: a response, or a revisit (payload None) of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    target = "".join((url or "urn:unknown").split())
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: {_RECORD_ID.format(page_id)}", f"WARC-Date: {at}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if first is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_RECORD_ID.format(first)}"]
    body = http + (payload or b"")
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


class _Archive:
    """One seekable file that is being written."""

    def __init__(self, folder: str):
        system, path = fs.FileSystem.from_uri(folder)
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.uri = f"{folder.rstrip('/')}/{self.name}"
        self.file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.pending = bytearray()
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its place there."""
        if self.pending and len(self.pending) + len(record) > FRAME_BYTES:
            self.end_frame()
        place = len(self.pending)
        self.pending += record
        return len(self.frames), place

    def end_frame(self) -> None:
        data = zstandard.ZstdCompressor(level=3).compress(bytes(self.pending))
        self.file.write(data)
        self.frames.append((len(data), len(self.pending)))
        self.written += len(data)
        self.pending = bytearray()

    def close(self) -> None:
        if self.pending:
            self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.file.close()


def write_archives(df: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_bytes: int = 0) -> DataFrame:
    """Write one WARC record for each row and return their index: id, archive, frame, place, size.

    ``folder`` is an existing folder (a path or URI) that all executors share. Of rows
    with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest
    id is a response and the others are revisits of it, without the payload. Null
    payloads are empty. Rows without an id can't be addressed and are left out. Rows
    that share an id and a payload are all written alike. Other columns are ignored.
    """
    pages = df.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                      F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload")).filter("id is not null")
    pages = pages.withColumn("digest", F.sha1("payload"))
    kept = saved(pages.filter(F.length("payload") >= revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "responses")
    rows = pages.join(kept, "digest", "left").select(
        "id", "url", F.when(F.col("first") > F.col("id"), F.lit(None)).otherwise(F.col("payload")).alias("payload"),
        F.length("payload").alias("size"), "digest", F.when(F.col("first") > F.col("id"), F.col("first")).alias("first"))
    at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive: _Archive | None = None
        for batch in batches:
            index: list[tuple[int, str, int, int, int]] = []
            for page_id, url, payload, size, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive is None or archive.written > ARCHIVE_BYTES:
                    if archive is not None:
                        archive.close()
                    archive = _Archive(folder)
                record = _record(page_id, url, payload, size, warc_digest(digest), first, at)
                index.append((page_id, archive.uri, *archive.add(record), len(record)))
            if index:
                yield pa.record_batch([pa.array(c) for c in zip(*index, strict=True)],
                                      names=["id", "archive", "frame", "place", "size"]).cast(
                    pa.schema([("id", pa.int64()), ("archive", pa.string()), ("frame", pa.int32()), ("place", pa.int32()),
                               ("size", pa.int32())]))
        if archive is not None:
            archive.close()

    return saved(rows.mapInArrow(write, _INDEX), "index")


def _open(uri: str) -> tuple[pa.NativeFile, list[tuple[int, int]]]:
    """An archive and the (offset, compressed size) of each frame, from its seek table."""
    system, path = fs.FileSystem.from_uri(uri)
    file = system.open_input_file(path)
    size = file.size()
    frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE or flags:
        raise ValueError(f"{uri} has no seek table")
    table = struct.unpack(f"<{frames * 2}I", file.read_at(frames * 8, size - 9 - frames * 8))
    out, at = [], 0
    for n in table[::2]:
        out.append((at, n))
        at += n
    return file, out


def _parse(record: bytes) -> tuple[int, int, str, str, int | None, bytes]:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(x.strip("<>").rpartition(":")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        size = int(http.decode().rpartition("Content-Length: ")[2])
        return number(fields["WARC-Record-ID"]), size, digest, "revisit", number(fields["WARC-Refers-To"]), b""
    if warc_digest(hashlib.sha1(payload).hexdigest()) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return number(fields["WARC-Record-ID"]), len(payload), digest, "response", None, payload


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` names, or any part of it, from their archives.

    Returns id, payload_bytes, payload_digest (base32 SHA-1), record_type (response or
    revisit), refers_to (the response's id, for revisits) and payload (null for
    revisits, or if not asked for). Size and digest are those of the full payload. Only
    frames that hold a wanted record are read; a payload that doesn't match its digest
    stops the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file, frames, frame, data = None, None, [], -1, b""
        for batch in batches:
            rows = []
            for archive, number, place, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != uri:
                    file, frames = _open(archive)
                    uri, frame = archive, -1
                if number != frame:
                    offset, length = frames[number]
                    data, frame = zstandard.ZstdDecompressor().decompress(file.read_at(length, offset)), number
                rows.append(_parse(data[place: place + size]))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            body = [x if payloads and kind == "response" else None for x, kind in zip(columns[5], columns[3], strict=True)]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip([*columns[:5], body], kinds, strict=True)],
                                  names=["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    wanted = index.select("archive", "frame", "place", "size")
    tasks = (wanted.agg(F.sum("size")).first()[0] or 0) // READ_BYTES + 1
    return wanted.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame", "place").mapInArrow(
        read, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
