"""Web archives (WARC 1.1): written once per distinct payload, and read back in parallel blocks.

A record starts with a magic line, but pages may contain that line too.  Readers of single blocks
therefore note every candidate and the offset that would follow it.  Pointer jumping along these
offsets from the start of each file finds the true records where blocks are entered, and only
records reachable from there are returned.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import child, filesystem, reading_tasks, written

MAGIC = b"WARC/1.1\r\n"
_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILE_BYTES = 1 << 30
_HEADER_BYTES = 1 << 16
_FIELDS = re.compile(rb"WARC/1\.1\r\n([!-9;-~]+:[^\r\n]*\r\n)*[^\r\n]*\r?")
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)

FILES = "path string, bytes long, records long"
RECORDS = (
    "page_id long, record_type string, target_uri string, refers_to long, payload_digest string,"
    " payload_bytes long, payload binary"
)


class DamagedArchive(ValueError):
    """The records of a file don't lead to its end, or a payload doesn't match its digest."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with only the length and digest of it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    head = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_RECORD_ID}{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return MAGIC + "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id, url, html``) to files under ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest
    ``page_id`` is written in full, and the others as revisits of it.  Null pages are empty
    payloads; rows without a ``page_id`` are left out.  The result lists the files that count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for batch in batches:
            for page, url, html, first in zip(*(batch[k].to_pylist() for k in range(4))):
                if out is None:
                    path, size, count = child(folder, f"{uuid.uuid4().hex}.warc"), 0, 0
                    files, inner = filesystem(path)
                    out = files.open_output_stream(inner)
                payload = (html or "").encode()
                refers = first if first is not None and len(payload) >= least_bytes else None
                size += out.write(record(page, url, payload, payload_digest(payload), refers, date))
                count += 1
                if size >= _FILE_BYTES:
                    out.close()
                    out, done = None, [*done, (path, size, count)]
        if out is not None:
            out.close()
            done.append((path, size, count))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["path", "bytes", "records"])

    spark = pages.sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    )
    found = written(pages.select("page_id", "digest").distinct(), "digests")
    shared = found.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Only pages that repeat an earlier payload are listed, with its digest, as an id may come with other payloads too.
    # While the list is short, Spark sends it to the pages.
    revisits = written(found.join(shared, "digest").where("page_id != first").select("page_id", "digest", "first"), "revisits")
    listed = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "first")
    return written(listed.mapInArrow(write, FILES), "archives")


def _next_record(file, offset: int, header: bytes | None = None) -> tuple[int, int] | None:
    """Where the body of a candidate record starts and where its successor would; None if it is no record."""
    header = file.read_at(_HEADER_BYTES, offset) if header is None else header
    # A header longer than what was read, as one with a very long address, is read on while it looks like one.
    while (end := header.find(b"\r\n\r\n")) < 0 and _FIELDS.fullmatch(header) and (more := file.read_at(len(header), offset + len(header))):
        header += more
    length = _LENGTH.search(header, 0, end + 2) if end >= 0 and header.startswith(MAGIC) else None
    return (offset + end + 4, offset + end + 4 + int(length[1]) + 4) if length else None


def candidates(path: str, start: int, end: int) -> list[tuple[int, int]]:
    """Offsets in a block where a record may start, each with the first offset after the block that it leads to."""
    files, inner = filesystem(path)
    with files.open_input_file(inner) as file:
        block = file.read_at(end - start + _HEADER_BYTES, start)
        follows: dict[int, int] = {}
        at = block.find(MAGIC)
        while 0 <= at < end - start:
            if found := _next_record(file, start + at, block[at : at + _HEADER_BYTES]):
                follows[start + at] = found[1]
            at = block.find(MAGIC, at + 1)
    for offset in reversed(follows):  # successors lie further on, so theirs are known
        follows[offset] = follows.get(follows[offset], follows[offset])
    return [(offset, leads) for offset, leads in follows.items() if leads >= end]


def read_archives(files: DataFrame, block_bytes: int = 1 << 24) -> DataFrame:
    """Every record of the listed files (``path, bytes``), payloads checked against their digests.

    ``page_id, record_type, target_uri, refers_to, payload_digest, payload_bytes, payload``; a
    revisit has the length of the payload it refers to, and a null ``payload``.  Raises
    ``DamagedArchive`` if the records of a file do not lead exactly to its end.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(batch[k].to_pylist() for k in range(3))):
                if found := candidates(path, start, end):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(found)), *(pa.array(c, pa.int64()) for c in zip(*found))], names=["path", "at", "to"]
                    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at, size in zip(*(batch[k].to_pylist() for k in range(3))):
                yield from _records(path, at, min(size, (at // block_bytes + 1) * block_bytes))

    blocks = files.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(block_bytes).cast("long"))).alias("start"), "bytes"
    ).select("path", "start", F.least(F.col("start") + block_bytes, "bytes").alias("end"))
    tasks = reading_tasks(files.agg(F.sum("bytes")).first()[0] or 0, 4 * block_bytes)
    jumps = written(blocks.repartition(tasks, "path", "start").mapInArrow(scan, "path string, at long, to long"), "jumps")
    reached = written(files.where("bytes > 0").select("path", F.lit(0).cast("long").alias("at")), "entries")
    while jumps.limit(1).count():  # after k rounds, entries within 2^k blocks of the start are known
        ahead = jumps.select("path", F.col("at").alias("to"), F.col("to").alias("further"))
        reached = written(reached.union(reached.join(jumps.hint("merge"), ["path", "at"]).select("path", F.col("to").alias("at"))), "entries")
        jumps = written(jumps.join(ahead.hint("merge"), ["path", "to"]).select("path", "at", F.col("further").alias("to")), "jumps")
    ends = reached.groupBy("path").agg(F.max("at").alias("at")).join(files, "path").where("at != bytes")
    if broken := ends.select("path").limit(3).collect():
        raise DamagedArchive(f"records don't lead to the end of {', '.join(r.path for r in broken)}")
    entries = reached.join(files, "path").where("at < bytes").select("path", "at", "bytes")
    return entries.repartition(tasks, "path", "at").mapInArrow(fetch, RECORDS)


def _records(path: str, at: int, end: int) -> Iterator[pa.RecordBatch]:
    """The records from a true start up to the end of its block, some at a time."""
    files, inner = filesystem(path)
    rows, held = [], 0
    with files.open_input_file(inner) as file:
        while at < end:
            body, after = _next_record(file, at)
            head = dict(line.split(": ", 1) for line in file.read_at(body - at - 4, at).decode().split("\r\n")[1:])
            http, _, payload = file.read_at(after - 4 - body, body).partition(b"\r\n\r\n")
            digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
            if kind == "response" and payload_digest(payload) != digest:
                raise DamagedArchive(f"the payload at {at} in {path} doesn't match its digest")
            page, refers = (
                int(head[k].strip("<>").removeprefix(_RECORD_ID)) if k in head else None for k in ("WARC-Record-ID", "WARC-Refers-To")
            )
            rows.append((
                page, kind, head["WARC-Target-URI"], refers, digest, int(_LENGTH.search(http)[1]), payload if kind == "response" else None
            ))
            held, at = held + len(payload), after
            if held > 1 << 23 or at >= end:
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
                names = [f.split()[0] for f in RECORDS.split(",")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                rows, held = [], 0
