"""Web archives whose records are compressed one by one with a shared dictionary.

An archive is a ``.warc.zst`` file: a leading skippable frame holds a Zstandard
dictionary, and every record is a frame of its own, so any record can be read
without the others. The dictionary is trained on the archived records, whose
headers and markup are much alike.

Archives are written by Spark's text writer, so they appear in any store that
Spark writes to, whole files at a time, and a lost task leaves nothing behind. It
ends every line with a separator; here that is an empty skippable frame, which
readers of Zstandard pass over.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from struct import pack, unpack_from

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: First bytes of the frame that holds the dictionary, of an empty one, and of compressed data.
DICTIONARY_FRAME, COMPRESSED = pack("<I", 0x184D2A5D), pack("<I", 0xFD2FB528)
EMPTY_FRAME = pack("<II", 0x184D2A50, 0)

#: The dictionary is trained on at most so many records, each cut to so many bytes.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 1_000, 16_384, 112_640
LEVEL = 6

_RECORD_ID = "<urn:x-record:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_ARCHIVED = (
    "record_id string, url string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base 32, as archives label it."""
    return b32encode(sha1(payload).digest()).decode()


def _record(
    record_id: object, url: str | None, payload: bytes, digest: str, first: object, date: str
) -> bytes:
    """One archived response, or a revisit that names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": None if record_id is None else _RECORD_ID.format(record_id),
        "WARC-Date": date,
        # A line break in an address would end its header.
        "WARC-Target-URI": url and _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if first is None else _RECORD_ID.format(first),
        "WARC-Profile": None if first is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _records(batch: pa.RecordBatch, date: str) -> Iterator[bytes]:
    for record_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        payload = (html or "").encode()
        yield _record(record_id, url, payload, payload_digest(payload), first, date)


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; their own bytes if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def mark_revisits(
    pages: DataFrame, page_id: str, html: str, least_bytes: int = 0
) -> DataFrame:
    """Add ``_first``: the smallest id with the same payload, NULL for a page that is archived whole.

    Only payloads of at least ``least_bytes`` bytes are compared. Rows that repeat
    the smallest id are archived whole too, and rows without an id refer to others
    but are never referred to. A payload that very many pages share is
    counted inside each task first, and Spark splits its rows in the join.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    # The longer digest decides what is equal: different texts with one SHA-1 can be made.
    compared = F.when(F.octet_length(payload) >= least_bytes, F.sha2(payload, 256))
    marked = pages.withColumn("_payload", compared)
    first = marked.where("_payload IS NOT NULL").groupBy("_payload").agg(
        F.min(page_id).alias("_first"), F.count("*").alias("_copies")
    ).where("_copies > 1").drop("_copies")
    joined = marked.join(first, "_payload", "left")
    return joined.withColumn("_first", F.when(~F.col(page_id).eqNullSafe(F.col("_first")), F.col("_first")))


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    least_revisit_bytes: int = 0, archived_at: datetime | None = None,
) -> None:
    """Write a record per page, as archives in the new folder ``folder``.

    The payload is the page's text in UTF-8, empty for NULL. Of pages with equal
    payloads the one with the smallest id is archived whole and the others as
    revisits (see :func:`mark_revisits`). Pages without a URL or an id get a record
    without that header. No pages give no archives. Every task writes one file.
    """
    spark = pages.sparkSession
    date = (archived_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    read = pages.select(*[F.col(f"`{c}`").alias(n) for c, n in ((page_id, "id"), (url, "url"), (html, "html"))])
    sample = read.select("id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html")).orderBy(
        F.xxhash64("id", "url"), "id", "url", "html"
    ).limit(SAMPLE_RECORDS).toArrow()
    likely = [
        r[:SAMPLE_BYTES]
        for batch in sample.append_column("first", pa.nulls(len(sample))).to_batches()
        for r in _records(batch, date)
    ]
    shared = spark.sparkContext.broadcast(train_dictionary(likely))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        writer = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(words))
        frames = [DICTIONARY_FRAME + pack("<I", len(words)) + words]
        for batch in batches:
            for begin in range(0, batch.num_rows, 64):
                frames += map(writer.compress, _records(batch.slice(begin, 64), date))
                yield pa.record_batch([pa.array(frames, pa.binary())], names=["value"])
                frames = []

    records = mark_revisits(read, "id", "html", least_revisit_bytes).select("id", "url", "html", "_first")
    (
        records.mapInArrow(compress, "value binary")
        .select(F.col("value").cast("string"))  # the bytes as they are
        .write.option("lineSep", EMPTY_FRAME.decode()).option("maxRecordsPerFile", 0).text(folder)
    )


def _frames(data: memoryview) -> Iterator[bytes]:
    """The uncompressed records of an archive, read with the dictionary it begins with."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:  # a frame to skip, unless it is the dictionary
            words = bytes(data[at + 8 : at + 8 + size])
            if data[at : at + 4] == DICTIONARY_FRAME:
                if words.startswith(COMPRESSED):
                    words = reader.decompressobj().decompress(words)
                reader = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(words))
            at += 8 + size
            continue
        frame = reader.decompressobj()
        parts, end = [], at
        while not frame.eof:
            if end >= len(data):
                raise ValueError("an archive ends within a record")
            parts.append(frame.decompress(data[end : end + 65_536]))
            end += 65_536
        at = min(end, len(data)) - len(frame.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    """The columns of an archived record; a payload that doesn't fit its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)^content-length: (\d+)", http, re.M)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")

    def id_in(field: str) -> str | None:
        return fields[field][len("<urn:x-record:") : -1] if field in fields else None

    return (
        id_in("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
        id_in("WARC-Refers-To"), digest, size, payload if whole else None,
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, each checked against its digest.

    ``payload_bytes`` and ``payload_digest`` are of the full payload for revisits
    too, whose ``payload`` is NULL. Without ``payloads`` that column is always NULL.
    """
    names = [column.split()[0] for column in _ARCHIVED.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
            for n in names
        ])
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                for record in _frames(memoryview(content.as_buffer())):
                    row = _parse(record)
                    rows.append(row if payloads else (*row[:-1], None))
                    if len(rows) == 256:
                        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
                        rows = []
                if rows:
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, _ARCHIVED)
