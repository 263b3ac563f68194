"""Web archives: WARC records in zstandard files, one frame a record, with a shared dictionary.

The dictionary stands in a skippable frame at the start of each file. Of pages with the same
payload, one is stored as a response and the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import (
    DICTIONARY_FRAME, compressor, decompressor, frames_after, leading_dictionary, read_files,
    skippable, train_dictionary, write_frames,
)
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import run_dir

REVISIT_BYTES = 1_000  # smaller payloads are always stored in full
FILE_BYTES = 64 * 1024 * 1024  # of payload for each file
SAMPLES = 1_000  # pages at most, of SAMPLE_BYTES at most each, that train the dictionary
SAMPLE_BYTES = 16_384
BATCH_BYTES = 8 * 1024 * 1024  # of records that a reader hands on at a time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
ROWS = (
    "record_id string, url string, record_type string, refers_to string, payload_bytes long, "
    "payload_digest string, payload binary"
)


def revisits(pages: DataFrame) -> DataFrame:
    """The pages that revisit an equal payload: page_id, digest and refers_to, the page with the response.

    Of equal payloads of at least ``REVISIT_BYTES``, the page with the largest page_id is the response.
    """
    sizes = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    sizes = sizes.where(F.col("size") >= REVISIT_BYTES)
    kept = sizes.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return sizes.join(kept, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")


def record(page_id: int, url: str | None, digest: str, size: int, refers_to: int | None,
           payload: bytes, date: str) -> bytes:
    """One WARC record; a revisit leaves its payload out. Characters that a header can't hold are percent-encoded in the URL."""
    target = quote(url or f"urn:page:{page_id}", safe="!#$%&'()*+,/:;=?@[]~")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(lines: bytes, first: str) -> dict[str, str]:
    start, *rest = lines.decode().split("\r\n")
    if not start.startswith(first):
        raise ValueError(f"a record starts with {start[:40]!r} instead of {first}")
    pairs = [x.partition(":") for x in rest]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple:
    """The fields of a record, in the order of FIELDS, after checks of headers, lengths and digest.

    The payload is what follows the HTTP headers, or the whole block in a record without them. A revisit
    has no payload. Digests other than SHA-1 are not checked and count as absent; where a record names
    none, that of its payload is worked out.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    names = headers(head, "WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - names.keys()
    if not gap or missing:
        raise ValueError(f"a record lacks {sorted(missing) or 'the end of its headers'}")
    size, kind = int(names["content-length"]), names["warc-type"]
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its header")
    payload, http = rest[:size], {}
    if payload.startswith(b"HTTP/"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        http = headers(http, "HTTP/")
    stated = int(http["content-length"]) if "content-length" in http else None
    algorithm, _, text = names.get("warc-payload-digest", "").partition(":")
    digest = sha1_hex(text) if algorithm.lower() == "sha1" else None
    if kind == "revisit":
        payload, full = None, stated
    else:
        full, found = len(payload), hashlib.sha1(payload).hexdigest()
        whole = "warc-truncated" not in names and "transfer-encoding" not in http
        if kind == "response" and whole and (stated not in (None, full) or digest not in (None, found)):
            raise ValueError("a payload differs from its length or digest")
        digest = digest or found
    plain = lambda name: names[name].strip("<>") if name in names else None
    return (
        plain("warc-record-id"), plain("warc-target-uri"), kind, plain("warc-refers-to"), full, digest, payload
    )


def sha1_hex(text: str) -> str:
    """A SHA-1 digest in hexadecimal, which archives write in base 32 or base 16."""
    return text.lower() if len(text) == 40 else base64.b32decode(text.upper()).hex()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page to new archives in ``path``; ``date`` is the time of the crawl.

    Pages have page_id, url and html; other columns are left out. Null html is an empty payload, and a
    page without an address gets one made of its id. No pages give an archive without records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    total = pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    short = pages.where(F.octet_length("payload").between(1, SAMPLE_BYTES)).select("payload").limit(SAMPLES)
    dictionary = train_dictionary([bytes(x.payload) for x in short.collect()])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, head, known, last = compressor(dictionary), skippable(DICTIONARY_FRAME, dictionary), {}, None
        yield pa.record_batch([pa.array([head], pa.binary())], ["frame"])
        for batch in batches:
            out = []
            for page_id, refers_to, digest, url, payload in zip(*(x.to_pylist() for x in batch.columns)):
                if page_id != last:
                    known, last = {}, page_id
                if refers_to is not None:  # comes before the page itself
                    known[digest] = refers_to
                    continue
                digest = hashlib.sha1(payload).hexdigest()
                out.append(pack.compress(record(page_id, url, digest, len(payload), known.get(digest), payload, date)))
            yield pa.record_batch([pa.array(out, pa.binary())], ["frame"])

    # Payloads are shuffled once. What a page refers to travels apart and meets it in its partition.
    names = ["page_id", "refers_to", "digest", "url", "payload"]
    columns = pages.withColumns({"refers_to": F.lit(None).cast("long"), "digest": F.lit(None).cast("string")})
    found = revisits(pages).withColumns({"url": F.lit(None).cast("string"), "payload": F.lit(None).cast("binary")})
    records = columns.select(names).union(found.select(names)).repartition(
        max(1, -(-total // FILE_BYTES)), F.xxhash64("page_id")
    ).sortWithinPartitions("page_id", F.col("refers_to").isNull())
    write_frames(records.mapInArrow(frames, "frame binary"), path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all zstandard archives in ``path``, of any type and with or without a dictionary.

    Returns record_id and refers_to (without angle brackets), url, record_type, payload_bytes,
    payload_digest (SHA-1 in hexadecimal) and payload. What a record doesn't say is null. A damaged record
    stops the job with an error.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(1):
                content = memoryview(content.as_buffer())
                dictionary, at = leading_dictionary(content)
                rows, size = [], 0
                for data in frames_after(content, at, decompressor(dictionary)):
                    rows.append(parse_record(data))
                    size += len(data)
                    if size >= BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                yield as_batch(rows)

    return read_files(spark, path).mapInArrow(records, ROWS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(FIELDS)
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, FIELDS.types)], FIELDS.names)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back: size, digest, type and reference of each page."""
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
