"""Web archives of Zstandard-compressed WARC records, written and read by Spark.

An archive is a sequence of Zstandard frames, one for each record.  A leading skippable
frame holds the dictionary that the records are compressed with.  Spark's text writer
commits the files, so a lost task leaves no half archive; the separator that it puts at
their end is itself an empty skippable frame, which every reader passes over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: First bytes of a skippable frame (the low half of the first byte is free) and of the one
#: that holds a dictionary.
SKIPPABLE, DICTIONARY = b"\x2a\x4d\x18", b"\x5d\x2a\x4d\x18"
SEPARATOR = "\x50\x2a\x4d\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes handed to the decompressor at once.
STEP = 1 << 14
BATCH_BYTES = 1 << 24
#: Characters of a page that the dictionary is learned from.  It only helps a record's first bytes.
SAMPLE_CHARS = 1 << 15
RECORDS = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string,"
    " payload_bytes long, payload_digest string, payload binary, problem string"
)


def _dictionary(pages: DataFrame, html_col: str, sample_pages: int) -> bytes:
    """A compression dictionary learned from the beginnings of at most ``sample_pages`` pages; empty if they are too few."""
    beginning = F.substring(html_col, 1, SAMPLE_CHARS).alias("html")
    sample = [r["html"].encode() for r in pages.select(beginning).dropna().limit(sample_pages).collect()]
    try:
        return zstandard.train_dictionary(1 << 15, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page: dict, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit that refers to an equal page."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if page["refers_to"] else payload)
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": f"<urn:page:{page['id'] or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"]:
        headers |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v != "")
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 100,
    sample_pages: int = 400,
    archive_bytes: int = 1 << 25,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a record per row of ``pages`` to archives in the new ``folder``.

    An archive is closed once it has ``archive_bytes`` bytes, so that a task can hold it whole.

    Of equal payloads of at least ``least_revisit_bytes`` bytes, the one with the smallest id
    is stored; the others refer to it.  A NULL page is an empty payload.  Rows that repeat an
    id are records of their own, and a row without an id has an empty one and is stored.  Other
    columns are left out; an empty table writes no archive.
    """
    dictionary = _dictionary(pages, html_col, sample_pages)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True).compress
        first = DICTIONARY + struct.pack("<I", len(dictionary)) + dictionary if dictionary else b""
        archive = bytearray()
        for batch in batches:
            for page in batch.to_pylist():
                archive += (b"" if archive else first) + compress(_record(page, date))
                if len(archive) >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], ["archive"])
                    archive = bytearray()
        if archive:
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], ["archive"])

    page = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(id_col).alias("order"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    stored = (
        page.where(F.octet_length("html") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("order").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    refers = F.when(F.col("stored") != F.col("order"), F.col("stored").cast("string")).alias("refers_to")
    marked = page.join(stored, "digest", "left").select("id", "url", "html", "digest", refers)
    written = marked.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
    written.write.options(lineSep=SEPARATOR, maxRecordsPerFile=1).text(folder)


def _frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed frames of an archive; raises ``ValueError`` or ``ZstdError`` where it is damaged."""
    dictionary, at = None, 0
    while at < len(archive):
        if archive[at + 1 : at + 4] == SKIPPABLE and archive[at] >> 4 == 5:
            size = int.from_bytes(archive[at + 4 : at + 8], "little")
            if at == 0 and archive[:4] == DICTIONARY:
                content = archive[8 : 8 + size]
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the last frame is cut off")
            step = archive[at : at + STEP]
            parts.append(frame.decompress(step))
            at += len(step) - len(frame.unused_data)
        yield b"".join(parts)


def _parsed(record: bytes) -> dict:
    """A record's fields; ``problem`` names the first header or length that is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    block, end = (rest[: int(length)], rest[int(length) :]) if length.isdecimal() else (b"", b"")
    http, _, payload = block.partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length: *(\d+)", http)
    size = int(told[1]) if told else len(payload)
    digest, kind = headers.get("warc-payload-digest", "").removeprefix("sha256:"), headers.get("warc-type")
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date") if not headers.get(k)]
    problem = None
    if not version.startswith("WARC/1."):
        problem = "no WARC version"
    elif missing:
        problem = f"no {missing[0]}"
    elif end != b"\r\n\r\n":
        problem = "content-length differs from the block"
    elif kind == "response" and len(payload) != size:
        problem = "the HTTP length differs from the payload"
    elif kind == "response" and digest and hashlib.sha256(payload).hexdigest() != digest:
        problem = "the payload's digest differs"
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": kind,
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest or None,
        "payload": payload if kind == "response" else None,
        "problem": problem,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the archives in ``folder``, each checked; a task reads whole archives.

    ``problem`` is NULL for a right record.  An archive that can't be decompressed further
    ends with a row that has only ``archive`` and ``problem``.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(",")]
        kinds = [*[pa.string()] * 5, pa.int64(), pa.string(), pa.binary(), pa.string()]
        schema = pa.schema(list(zip(names, kinds, strict=True)))
        for path, archive in ((p.as_py(), c.as_py()) for b in batches for p, c in zip(*b.columns, strict=True)):
            rows, size = [], 0
            try:
                for frame in _frames(archive):
                    rows.append({"archive": path} | _parsed(frame))
                    size += len(frame)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            except (ValueError, zstandard.ZstdError) as error:
                rows.append({"archive": path, "problem": str(error)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(records, RECORDS)
