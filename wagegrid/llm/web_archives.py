"""Web pages in WARC archives, compressed with Zstandard and a dictionary of their own.

An archive starts with a skippable frame that holds the dictionary. Each record is one frame, so
any record can be read by its offset. A page whose payload an earlier page has already becomes a
revisit record: it names that page and has no payload of its own.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.storage import join_repeated, small_enough, written
from wagegrid.llm.text import map_batches
from wagegrid.session import local_path

VERSION = b"WARC/1.1"
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50  # and the 15 numbers after it
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
# A new archive begins once one has this many compressed bytes.
ARCHIVE_BYTES = 64 << 20
# The first records of an archive, up to this many bytes, make its dictionary.
SAMPLE_BYTES = 256 << 10
DICTIONARY_BYTES = 16 << 10
CHUNK = 16 << 10


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _header(lines: list[tuple[str, object]]) -> bytes:
    """Header lines; line breaks and other control characters in values are percent-encoded."""
    def text(value: object) -> str:
        return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))

    return "".join(f"{name}: {text(value)}\r\n" for name, value in lines if value is not None).encode() + b"\r\n"


def make_record(page_id: int | None, url: str | None, payload: bytes, date: str,
                revisit: tuple[int, str, int] | None = None) -> bytes:
    """One record: a response with its payload or, given (page id, digest, size) of an earlier page's
    payload, a revisit without one."""
    first, digest, size = revisit or (None, payload_digest(payload), len(payload))
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)])
    return VERSION + b"\r\n" + _header([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id(page_id, digest)), ("WARC-Date", date), ("WARC-Target-URI", url or ""),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Profile", PROFILE if revisit else None),
        ("WARC-Refers-To", record_id(first, digest) if revisit else None),
        ("Page-Id", page_id), ("Refers-To-Page-Id", first),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(http) + len(payload)),
    ]) + http + payload + b"\r\n\r\n"


def split_header(data: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """First line, fields by lower-case name, and what follows the header."""
    head, end, rest = data.partition(b"\r\n\r\n")
    if not end:
        raise ValueError("header without an end")
    first, *lines = head.split(b"\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError("header line without a colon")
        fields[name.strip().lower()] = value.strip()
    return first, fields, rest


def parse_record(data: bytes) -> dict[str, object]:
    """What a record holds. Raises ValueError if its header, lengths or digest are wrong."""
    version, fields, rest = split_header(data)
    if not version.startswith(b"WARC/1."):
        raise ValueError("no WARC record")
    missing = [name for name in REQUIRED if name not in fields]
    if missing:
        raise ValueError(f"header lacks {missing[0]}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("content length is wrong")
    _, http, payload = split_header(rest[:length])
    size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    response = fields["warc-type"] == "response"
    if len(payload) != (size if response else 0):
        raise ValueError("payload length is wrong")
    if response and payload_digest(payload) != digest:
        raise ValueError("payload digest is wrong")
    page_id, first = fields.get("page-id"), fields.get("refers-to-page-id")
    return {"page_id": page_id and int(page_id), "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": first and int(first),
            "payload_bytes": size, "payload_digest": digest, "payload": payload if response else None}


def open_dictionary(data: bytes):
    """A reader for frames made with the dictionary, which may itself be compressed (none: b"")."""
    import zstandard

    if data[:4] == zstandard.FRAME_HEADER:
        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)


def read_frames(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each frame. Only one frame's content is held at a time."""
    held, place = b"", 0

    def take(n: int) -> bytes:
        nonlocal held
        while len(held) < n:
            more = file.read(max(CHUNK, n - len(held)))
            if not more:
                raise ValueError("file ends within a frame")
            held += more
        taken, held = held[:n], held[n:]
        return taken

    reader = open_dictionary(b"")
    while held or (held := file.read(CHUNK)):
        head = take(4)
        magic = int.from_bytes(head, "little")
        if magic & ~0xF == SKIPPABLE_MAGIC:
            size = int.from_bytes(take(4), "little")
            content = take(size)
            if magic == DICTIONARY_MAGIC and place == 0:
                reader = open_dictionary(content)
            place += 8 + size
            continue
        frame, parts, used = reader.decompressobj(), [], 0
        waiting = head
        while True:
            parts.append(frame.decompress(waiting))
            used += len(waiting)
            if frame.eof:
                used, held = used - len(frame.unused_data), frame.unused_data + held
                break
            # Small slices: what follows the frame is handed back and copied each time.
            waiting = take(min(len(held), CHUNK) or 1)
        yield place, b"".join(parts)
        place += used


class ArchiveWriter:
    """Writes records to one archive after another in a folder."""

    def __init__(self, folder: str) -> None:
        from pyarrow.fs import FileSystem

        self.files, self.folder = FileSystem.from_uri(local_path(folder))
        self.files.create_dir(self.folder, recursive=True)
        self.waiting: list[bytes] = []
        self.sampled = self.written = self.records = 0
        self.file = None

    def add(self, record: bytes) -> dict[str, list] | None:
        """Add a record; gives the archive's row once it is full."""
        self.records += 1
        if self.file:
            self._write(record)
            return self.close() if self.written >= ARCHIVE_BYTES else None
        self.waiting.append(record)
        self.sampled += len(record)
        if self.sampled >= SAMPLE_BYTES:
            self._open()
        return None

    def _write(self, record: bytes) -> None:
        frame = self.compressor.compress(record)
        self.file.write(frame)
        self.written += len(frame)

    def _open(self) -> None:
        import zstandard

        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:CHUNK] for r in self.waiting])
        except zstandard.ZstdError:
            # Too few or too similar records to learn from: their own beginning serves instead.
            dictionary = zstandard.ZstdCompressionDict(
                b"".join(self.waiting)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        data = dictionary.as_bytes()
        self.file.write(DICTIONARY_MAGIC.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data)
        for record in self.waiting:
            self._write(record)
        self.waiting = []

    def close(self) -> dict[str, list] | None:
        if self.waiting:
            self._open()
        if not self.file:
            return None
        self.file.close()
        row = {"archive": [self.name], "records": [self.records]}
        self.file, self.sampled, self.written, self.records = None, 0, 0, 0
        return row


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for each page into archives under ``path``; gives archive and records of each.

    ``pages`` needs page_id, url and html. Of pages with equal payloads of at least ``min_bytes``
    the one with the smallest page_id keeps it, and the others revisit that page. Rows that share
    both page_id and payload are treated alike; pages without an id come after all others, and among
    themselves nobody's payload is a copy. A null html is an empty payload, a null url an empty one.

    A task that is repeated writes new archives; only those listed in the result belong to it.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    key = F.concat("digest", F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    narrow = written(hashed.filter(F.octet_length("html") >= min_bytes).select(
        "page_id", "url", "digest", F.octet_length("html").alias("size")), "payloads")
    firsts = written(narrow.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter(
        "n > 1 AND first IS NOT NULL"), "payloads")
    revisits = written(join_repeated(narrow, firsts, "digest").filter("page_id IS NULL OR page_id > first"), "revisits")
    copies = small_enough(revisits.select(key.alias("_key")).distinct())
    responses = hashed.withColumn("_key", key).join(copies, "_key", "left_anti").select(
        "page_id", "url", "html", F.lit(None).cast("long").alias("first"), F.lit(None).cast("string").alias("digest"),
        F.lit(None).cast("int").alias("size"))

    def write(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        writer = ArchiveWriter(path)
        for batch in batches:
            for page_id, url, text, first, digest, size in zip(*(
                    batch[k] for k in ("page_id", "url", "html", "first", "digest", "size"))):
                revisit = digest and (first, base64.b32encode(bytes.fromhex(digest)).decode(), size)
                full = writer.add(make_record(page_id, url, (text or "").encode(), date, revisit))
                if full:
                    yield full
        last = writer.close()
        if last:
            yield last

    rows = responses.unionByName(revisits.select(
        "page_id", "url", F.lit(None).cast("string").alias("html"), "first", "digest", "size"))
    return written(map_batches(rows, write, "archive string, records long"), "archives")


def read_archives(spark: SparkSession, path: str, archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives: archive, offset, problem, page_id, url, record_type,
    refers_to, payload_bytes, payload_digest and payload (null for revisits, or without ``payloads``).

    Headers, lengths and digests are checked. A record that fails has ``problem`` and no other values;
    where a file breaks off or can't be decoded, its rest is one such row.
    """
    columns = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")

    def records(archive: str) -> Iterator[tuple]:
        import zstandard
        from pyarrow.fs import FileSystem

        files, folder = FileSystem.from_uri(local_path(path))
        offset = 0
        with files.open_input_stream(f"{folder}/{archive}", compression=None) as file:
            try:
                for offset, data in read_frames(file):
                    try:
                        record, problem = parse_record(data), None
                    except (ValueError, KeyError) as error:
                        record, problem = {}, str(error)
                    if not payloads:
                        record["payload"] = None
                    yield archive, offset, problem, *map(record.get, columns)
            except (ValueError, zstandard.ZstdError) as error:
                yield archive, offset, str(error), *[None] * len(columns)

    def read(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        names = ("archive", "offset", "problem", *columns)
        for batch in batches:
            for archive in batch["archive"]:
                rows, size = [], 0
                for row in records(archive):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size > 4 << 20:
                        yield dict(zip(names, map(list, zip(*rows))))
                        rows, size = [], 0
                if rows:
                    yield dict(zip(names, map(list, zip(*rows))))

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return map_batches(spread, read, "archive string, offset long, problem string, page_id long, url string, "
                                     "record_type string, refers_to long, payload_bytes long, payload_digest string, "
                                     "payload binary")
