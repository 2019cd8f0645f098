"""Web archives (WARC 1.1) compressed with Zstandard: one frame for each record and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary. Archives are written and read as
streams, one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.staging import stage
from wagebasket.session import run_dir

_DICTIONARY_FRAME = 0x184D2A5D
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
_RECORDS = "record_id string, type string, uri string, refers_to string, payload_digest string, payload_bytes long"


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """``value`` fit for a header line: control characters become percent codes."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)


def format_record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names an earlier one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{_line(record_id)}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {_line(uri)}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{_line(refers_to)}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    lines = head.split(b"\r\n")
    if not lines[0].startswith(first):
        raise ArchiveError(f"expected {first.decode()}, found {lines[0][:40]!r}")
    if bad := [x for x in lines[1:] if b":" not in x]:
        raise ArchiveError(f"a header line without a name: {bad[0][:40]!r}")
    return {k.decode().lower(): v.decode().strip() for k, _, v in (x.partition(b":") for x in lines[1:])}


def parse_record(record: bytes) -> dict:
    """Headers and payload of one record, whose lengths and digest must be right."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ArchiveError(f"a record without {sorted(missing)}")
    if not gap or not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"the length of {fields['warc-record-id']} is wrong")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(_fields(http, b"HTTP/").get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields["warc-type"] == "response" and (size != len(payload) or digest not in (None, payload_digest(payload))):
        raise ArchiveError(f"the payload of {fields['warc-record-id']} is damaged")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": bare("warc-record-id"), "type": fields["warc-type"], "uri": bare("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload if fields["warc-type"] == "response" else None}


class ArchiveWriter:
    """Writes records to ``sink``. The first ``sample_bytes`` of them train the dictionary, and are then written."""

    def __init__(self, sink, sample_bytes: int = 1 << 20, dictionary_bytes: int = 1 << 15):
        self.sink, self.sample_bytes, self.dictionary_bytes = sink, sample_bytes, dictionary_bytes
        self.waiting: list[bytes] = []
        self.held = 0
        self.compressor: zstandard.ZstdCompressor | None = None

    def add(self, record: bytes) -> None:
        if self.compressor:
            self.sink.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= self.sample_bytes:
            self._start()

    def _start(self) -> None:
        parts = [r[:8192] for r in self.waiting]  # what a dictionary can help with lies at the records' heads
        try:
            trained = zstandard.train_dictionary(self.dictionary_bytes, parts, k=200, d=8)
        except zstandard.ZstdError:  # too few or too small records to learn from
            trained = None
        if trained:
            raw = zstandard.ZstdCompressor().compress(trained.as_bytes())
            self.sink.write(struct.pack("<II", _DICTIONARY_FRAME, len(raw)) + raw)
        self.compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        for record in self.waiting:
            self.add(record)
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._start()


def read_frames(source, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decompressed frames of an archive, with the dictionary of its leading skippable frame if it has one."""
    data = source.read(chunk)
    trained = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == _DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        data += source.read(max(0, size + 8 - len(data)))
        if len(data) < size + 8:
            raise ArchiveError("the dictionary is cut short")
        raw, data = data[8:size + 8], data[size + 8:]
        if raw[:4] == _ZSTD_MAGIC:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        trained = zstandard.ZstdCompressionDict(raw)
    decompressor = zstandard.ZstdDecompressor(dict_data=trained)
    while data or (data := source.read(chunk)):
        frame, out = decompressor.decompressobj(), io.BytesIO()
        while True:
            try:
                out.write(frame.decompress(data))
            except zstandard.ZstdError as e:
                raise ArchiveError(f"a damaged frame: {e}") from e
            if frame.eof:
                data = frame.unused_data
                break
            data = source.read(chunk)
            if not data:
                raise ArchiveError("the last frame is cut short")
        yield out.getvalue()


def read_records(source) -> Iterator[dict]:
    """Every record of an archive, in order."""
    return map(parse_record, read_frames(source))


def write_archives(records: DataFrame, folder: str, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write ``records`` (record_id, uri, payload binary, refers_to) below ``folder``; return the archives' paths.

    A new archive is begun after ``archive_bytes`` of records. Every attempt of a task writes files of its
    own, and only those of the attempt that ended well are returned, so lost executors leave no halves.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        writer, name, size, names = None, "", 0, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "uri", "payload", "refers_to"))):
                record = format_record(*(x.as_py() for x in row), date)
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer, size = ArchiveWriter(fs.open_output_stream(f"{root}/{name}")), 0
                writer.add(record)
                size += len(record)
                if size >= archive_bytes:
                    writer.close()
                    writer.sink.close()
                    names, writer = [*names, name], None
        if writer:
            writer.close()
            writer.sink.close()
            names.append(name)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["path"])

    return stage(records.select("record_id", "uri", "payload", "refers_to").mapInArrow(run, "path string"), "archive-paths")


def read_archives(paths: DataFrame, payload: bool = True) -> DataFrame:
    """The records of all archives in ``paths`` (path), one task for each archive; payloads only on demand."""
    schema = _RECORDS + ", payload binary" * payload
    names = [c.split()[0] for c in schema.split(", ")]

    def table(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, name = FileSystem.from_uri(path)
                rows, held = [], 0
                with fs.open_input_stream(name) as source:
                    for record in read_records(source):
                        rows.append(record)
                        held += len(record["payload"] or b"") * payload + 200
                        if not payload:
                            record["payload"] = None
                        if held >= 1 << 22:
                            yield table(rows)
                            rows, held = [], 0
                yield table(rows)

    return paths.repartition(max(1, paths.count())).mapInArrow(run, schema)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every page (page_id, url, html), read the archives back and return their records.

    Of pages with the same html of at least ``min_revisit_bytes``, that with the smallest page_id is a
    response, and the others are revisits that refer to it without the payload. Rows that repeat this
    page_id are responses too. A null html is an empty payload. A null page_id is never the one referred to.
    A null url becomes the record's own name. Other columns are ignored, and an empty table gives an empty one.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    ids = pages.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = (ids.join(firsts, "digest").where("coalesce(page_id > earliest, earliest is not null)").distinct()
             .select(F.col("page_id").alias("p"), F.col("digest").alias("d"), "earliest"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = (pages.join(later, F.col("page_id").eqNullSafe(F.col("p")) & (F.col("digest") == F.col("d")), "left")
               .select(F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"),
                       F.coalesce("url", name("page_id"), F.lit("urn:page:")).alias("uri"), "payload",
                       name("earliest").alias("refers_to")))
    return read_archives(write_archives(records, run_dir(pages.sparkSession, "archives")), payload=False)
