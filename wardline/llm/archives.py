"""Dictionary-compressed web archives.

Pages become WARC records, each compressed on its own so that any record can
be read alone. Short records compress badly alone, so all share a Zstandard
dictionary built from archived pages; every file carries it in a skippable
frame at its start and needs nothing else to be read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.columns import saved
from wardline.session import new_run_dir
from wardline.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D       # skippable frame that holds the dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 400                  # pages the dictionary is built from
SAMPLE_PAGE_BYTES = 32 << 10        # longer pages give their start
READ_BYTES = 16 << 10
PAGE_URN = "urn:page:"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages, those of least hash."""
    starts = pages.where(F.octet_length("html") > 0).select(
        F.xxhash64("html").alias("rank"), F.substring(F.encode("html", "UTF-8"), 1, SAMPLE_PAGE_BYTES).alias("start"))
    # Only the chosen pages leave their tasks.
    ranks = [r.rank for r in starts.select("rank").distinct().orderBy("rank").limit(SAMPLE_PAGES).collect()]
    chosen = starts.where(F.col("rank").isin(ranks)).groupBy("rank").agg(F.min("start").alias("start"))
    sample = [bytes(r.start) for r in chosen.orderBy("rank").collect()] if ranks else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes() if len(sample) > 7 else b""
    except zstandard.ZstdError:     # too few or too uniform pages to learn from
        return b""


def _record(page: dict, date: str) -> bytes:
    """A response record with the page, or a revisit of an equal page."""
    revisit = page["refers_to"] is not None
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    page_id = "" if page["page_id"] is None else page["page_id"]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{PAGE_URN}{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if page["url"] is not None:
        lines.append("WARC-Target-URI: " + quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~"))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{PAGE_URN}{page['refers_to']}>"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all ``pages`` (page_id, url, html) as archives under ``folder`` and
    return the list of files (path, records).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id is stored and the others refer to it. Null html is an
    empty payload. Rows that repeat the smallest page_id are stored in full.
    ``folder`` is any place that both Spark and pyarrow can open. A repeated
    task writes files of its own; only files of the list belong to the result.
    """
    dictionary = build_dictionary(pages)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", "html", F.sha1(F.encode(html, "UTF-8")).alias("mark"))
    firsts = (marked.where(F.octet_length(html) >= least_bytes).groupBy("mark")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    typed = marked.join(firsts, "mark", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first"))
        .when(F.col("page_id").isNull(), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        name, records = f"{uuid.uuid4().hex}.warc.zst", 0
        with store.open_output_stream(f"{base}/{name}") as file:
            file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for page in batch.to_pylist():
                    file.write(compressor.compress(_record(page, date)))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
    return saved(typed.mapInArrow(write, "path string, records long"), "archive_files")


def _records(file) -> Iterator[bytes]:
    """Decompress the records of an archive one by one."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with its dictionary")
    dictionary = file.read(size)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    data = file.read(READ_BYTES)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        data = data or file.read(READ_BYTES)


def _page(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(PAGE_URN)) else None
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
            number("WARC-Refers-To"), payload if fields["WARC-Type"] == "response" else None)


def read_archives(files: DataFrame) -> DataFrame:
    """Read all records of the listed archives: page_id, url, payload_bytes and
    payload_digest of the full payload, record_type, refers_to, and payload
    (null for revisits). Payloads are checked against their digests."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, payload binary")
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                found, held = [], 0
                with store.open_input_stream(name) as file:
                    for record in _records(file):
                        found.append(_page(record))
                        held += len(record)
                        if held > 8 << 20:
                            yield rows(found)
                            found, held = [], 0
                if found:
                    yield rows(found)
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, schema)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` under the session's shared folder, then read the
    archives back and report every record."""
    pages = read_table(spark, folder, "pages")
    return read_archives(write_archives(pages, new_run_dir(spark, "archives"))).drop("url", "payload")
