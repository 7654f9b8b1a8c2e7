"""Web archives in the WARC format, compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary. Every record is
one frame of its own, so a reader can start at any of them. Pages with the same
payload are stored once: the first is a response, and the others are revisits that
name it and carry only the HTTP head.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.storage import open_filesystem, write_file

#: Magic number of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The dictionary is trained on at most so many pages.
DICTIONARY_PAGES = 500
_DICTIONARY_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Payload-Digest")


class InvalidArchive(ValueError):
    """An archive or a record that breaks the format."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'none' if page is None else page}>"


def build_record(page: int | None, url: str, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has the HTTP head of the whole payload but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if revisit else payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page)}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]+', '%20', url)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes, first: str) -> dict[str, str]:
    version, *rest = lines.decode("utf-8").split("\r\n")
    if not version.startswith(first):
        raise InvalidArchive(f"a record starts with {version[:40]!r}")
    pairs = [line.partition(":") for line in rest]
    if any(not colon for _, colon, _ in pairs):
        raise InvalidArchive("a header line has no colon")
    return {name: value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Check a record's headers, lengths and digest, and return page, url, payload, length, digest and links."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head, "WARC/1.")
    if missing := [name for name in _REQUIRED if name not in headers]:
        raise InvalidArchive(f"a record lacks {', '.join(missing)}")
    if len(rest) != int(headers["Content-Length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise InvalidArchive(f"{headers['WARC-Record-ID']}: the block isn't as long as its header says")
    http_head, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(_headers(http_head, "HTTP/")["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or payload_digest(payload) != digest):
        raise InvalidArchive(f"{headers['WARC-Record-ID']}: the payload doesn't match its length or digest")
    if revisit and "WARC-Refers-To" not in headers:
        raise InvalidArchive(f"{headers['WARC-Record-ID']}: a revisit names no response")

    def page(record_id: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
        return int(found[1]) if found else None

    return {
        "page_id": page(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"], "refers_to": page(headers.get("WARC-Refers-To")),
        "payload_bytes": length, "payload_digest": digest, "payload": None if revisit else payload,
    }


def write_archive(out: BinaryIO, records: Iterable[bytes], dictionary: bytes) -> None:
    """The dictionary frame, then a frame per record. Without a dictionary its frame is empty."""
    packed = zstandard.ZstdCompressor(level=9).compress(dictionary) if dictionary else b""
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    compressor = _coder(zstandard.ZstdCompressor, dictionary, level=3, write_checksum=True)
    for record in records:
        out.write(compressor.compress(record))


def _coder(kind, dictionary: bytes, **options):
    if dictionary:
        options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
    return kind(**options)


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """Load the dictionary from the leading frame and decode one frame per record."""
    head = source.read(8)
    if len(head) < 8 or struct.unpack("<II", head)[0] != DICTIONARY_FRAME:
        raise InvalidArchive("the archive doesn't start with a dictionary frame")
    size = struct.unpack("<II", head)[1]
    packed = source.read(size)
    if len(packed) != size:
        raise InvalidArchive("the dictionary frame is cut off")
    if packed[:4] == b"\x28\xb5\x2f\xfd":
        packed = zstandard.ZstdDecompressor().decompress(packed)
    decompressor = _coder(zstandard.ZstdDecompressor, packed)
    rest = b""
    while rest or (rest := source.read(1 << 20)):
        frame, record = decompressor.decompressobj(), []
        while not frame.eof:
            record.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else source.read(1 << 20)
            if not frame.eof and not rest:
                raise InvalidArchive("the last record is cut off")
        yield b"".join(record)


def _payload(html: str = "html") -> Column:
    return F.coalesce(F.encode(F.col(html).cast("string"), "UTF-8"), F.lit("").cast("binary"))


def train_dictionary(pages: DataFrame, rows: int = DICTIONARY_PAGES) -> bytes:
    """A dictionary from a bounded sample of pages; empty if there is too little to learn from."""
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    sample = pages.join(F.broadcast(chosen), "page_id", "left_semi").select(F.substring("html", 1, 1 << 15).alias("html"))
    samples = [r["html"].encode() for r in sample.where("html <> ''").limit(rows).collect()]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:  # samples that are too short or too alike
        return b""


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> list[str]:
    """Write a record per page to archives under ``folder`` and return their paths.

    ``pages`` has page_id, url and html. Of pages with equal payloads of at least
    ``revisit_bytes`` bytes, the one with the smallest page_id is the response. Null
    html is an empty payload and a null url an empty one. A page without an id can't
    be referred to, so it is a response unless a page with an id has its payload; rows
    that share the smallest page_id are all responses. Only archives of task attempts
    that succeeded are returned.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    dictionary = train_dictionary(pages)
    digest = F.sha1(_payload())
    firsts = (
        pages.where(F.length(_payload()) >= revisit_bytes)
        .select("page_id", digest.alias("digest"))
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
        .where("copies > 1 and first_page is not null")
        .drop("copies")
    )
    # Only ids meet the payload groups; the pages themselves are never shuffled by payload.
    links = pages.select("page_id", digest.alias("digest")).join(firsts, "digest")
    links = links.where("page_id is null or page_id > first_page").select("page_id", "digest", "first_page").distinct()
    links = links.select(F.col("page_id").alias("revisit"), F.col("digest").alias("same"), "first_page")
    keyed = pages.join(links, F.col("page_id").eqNullSafe(F.col("revisit")) & (digest == F.col("same")), "left")
    rows = keyed.select("page_id", F.coalesce("url", F.lit("")).cast("string").alias("url"), _payload().alias("payload"), "first_page")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
        files, local = open_filesystem(path)

        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, payload, first in zip(*(column.to_pylist() for column in batch.columns)):
                    yield build_record(page, url, payload, first, first is not None)

        with files.open_output_stream(local) as out:
            write_archive(out, records(), dictionary)
        yield pa.record_batch([[path]], names=["path"])

    write_file(f"{folder}/dictionary", dictionary)
    return [r["path"] for r in rows.mapInArrow(write, "path string").collect()]


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All records of the archives: page_id, url, type, link, and the payload with its length and digest.

    Revisits have the length and digest of the full payload but no payload of their
    own. A record that breaks the format ends the read with an error.
    """
    schema = (
        "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    kinds = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            files, local = open_filesystem(path)
            with files.open_input_stream(local) as source:
                rows, size = [], 0
                for record in read_archive(source):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    table = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)), "path")
    return table.mapInArrow(read, schema)
