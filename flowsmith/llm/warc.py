"""Web archives with a Zstandard dictionary: one compressed frame per WARC record.

Every archive starts with a skippable frame that holds a dictionary trained on
records of that archive; each record is then a frame of its own, so that a
reader can start at any record.  Payloads that occur again are stored once and
referred to by revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.tables import small_side, stored
from flowsmith.session import scratch_dir, ship_package

#: Magic number of the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records in one archive (bounds a task's memory), of a dictionary,
#: and of the evenly spread records that it is trained on.
ARCHIVE_BYTES, DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 20, 32 << 10, 2 << 20
#: Smaller payloads are always stored whole.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, n_records long"
RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, "
           "payload_bytes long, payload_digest string, payload binary")


def _header(value: str) -> str:
    """A header value on one line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(record: dict, date: str) -> bytes:
    """One WARC record of an HTTP response or a revisit to one."""
    payload = record["payload"] or b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if record["refers_to"] is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if record['refers_to'] is None else 'revisit'}",
             f"WARC-Record-ID: <{_header(record['record_id'])}>", f"WARC-Date: {date}"]
    if record["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_header(record['target_uri'])}")
    if record["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{_header(record['refers_to'])}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records spread over the archive; their raw bytes if too few to train on."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    sample = [r[:zstandard.BLOCKSIZE_MAX] for r in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES].ljust(8, b" "),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: list[bytes], path: str) -> None:
    dictionary = train_dictionary(records)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    store, name = fs.FileSystem.from_uri(path)
    with store.open_output_stream(name) as out:
        data = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        for record in records:
            out.write(compressor.compress(record))


def read_archive(path: str) -> Iterator[dict]:
    """The records of an archive; a payload that doesn't match its digest is an error."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} doesn't start with a dictionary")
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
        stream = io.BufferedReader(decompressor.stream_reader(source, read_across_frames=True), 1 << 18)
        while version := stream.readline():
            if version != b"WARC/1.1\r\n":
                raise ValueError(f"{path} holds {version[:40]!r} where a record should start")
            headers = {}
            while (line := stream.readline()) != b"\r\n":
                key, _, value = line.decode().rstrip("\r\n").partition(": ")
                headers[key] = value
            block = stream.read(int(headers["Content-Length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            revisit = headers["WARC-Type"] == "revisit"
            if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{path}: the payload of {headers['WARC-Record-ID']} is damaged")
            yield {"record_id": headers["WARC-Record-ID"][1:-1], "record_type": headers["WARC-Type"],
                   "refers_to": headers["WARC-Refers-To"][1:-1] if revisit else None,
                   "target_uri": headers.get("WARC-Target-URI"),
                   "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                   "payload_digest": digest, "payload": None if revisit else payload}


def write_archives(records: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (record_id, target_uri, payload, refers_to) and return the list of archives.

    Archives get new names, and only those of tasks that ended well are listed,
    so a task that runs again after a lost executor leaves nothing double.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archive() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_archive(held, path)
            return pa.RecordBatch.from_pylist([{"path": path, "n_records": len(held)}])

        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                held.append(record_bytes(batch.slice(i, 1).to_pylist()[0], date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    held, size = [], 0
        if held:
            yield archive()

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    ship_package(records.sparkSession)
    return stored(records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(write, MANIFEST))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the listed archives; ``payloads`` tells whether to return their bytes."""
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in (column.split() for column in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                for record in read_archive(path):
                    size += len(record["payload"] or b"") if payloads else 100
                    rows.append(record if payloads else record | {"payload": None})
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    ship_package(archives.sparkSession)
    return archives.select("path").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the list of archives.

    A null html is an empty payload, a null url no target.  Of pages with equal
    payloads of at least :data:`MIN_REVISIT_BYTES`, those with the largest id are
    responses and the others revisit it; rows that repeat that id are responses
    too.  Pages without an id get the record id ``urn:page:``.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    body = pages.select("page_id", "url", html.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "check": F.xxhash64("payload")})
    large = body.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    again = (large.groupBy(F.col("digest").alias("__digest"), F.col("check").alias("__check"))
             .agg(F.max("page_id").alias("head"), F.count("*").alias("n"))
             .filter((F.col("n") > 1) & F.col("head").isNotNull()).drop("n"))
    again = small_side(stored(again))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = body.join(again, (body["digest"] == again["__digest"]) & (body["check"] == again["__check"]), "left")
    return write_archives(records.select(
        urn("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload",
        F.when(F.col("head").isNotNull() & ~F.col("head").eqNullSafe(F.col("page_id")), urn("head"))
        .alias("refers_to")), folder or scratch_dir(pages.sparkSession, "web-archive"))


def page_of(urn: str):
    """The page id in a record id made by :func:`archive_pages`."""
    return F.expr(f"try_cast(nullif(substring({urn}, 10), '') AS long)")
