"""Web archives: writing pages as WARC records, and reading archives back, damaged ones included.

Every record is a gzip member of its own. The reader checks each record's length and digest. Where a check fails it
looks for the next member or version line that passes, goes on from there and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.joins import splittable
from tally.sources import read_table, work_dir

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_NEXT = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/1\.")
_CHUNK = 1 << 16
#: Runs of records that make up a full file.
_RUNS = 16

ARCHIVE_SCHEMA = ("path string, start long, end long, problem string, record_type string, record_id string, "
                  "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response with its page, or a revisit that only names the page it repeats."""
    payload = (html or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "", url or "") or None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(level=2, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, least: int = 0, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = 1 << 26) -> None:
    """Write ``(page_id, url, html)`` as WARC files under a new folder; null html is an empty page.

    Of pages with equal html of at least ``least`` bytes the one with the largest id is stored, and the others
    revisit it. Rows that repeat this id are all stored. Pages without an id get a random one, and none revisits them.
    A file has about ``file_bytes`` at most, more only if single records are large. Files are plain sequences of gzip members.
    """
    pages = pages.select("page_id", "url", "html").withColumn(
        "key", F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256)))
    again = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least).groupBy("key").agg(
        F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in batches:
            for r in rows.to_pylist():
                repeats = None if r["last"] in (None, r["page_id"]) else r["last"]
                held.append(record(r["page_id"], r["url"], r["html"], repeats, date))
                size += len(held[-1])
                if size >= file_bytes // _RUNS:
                    yield pa.RecordBatch.from_arrays([pa.array([_line(b"".join(held))], pa.binary())], names=["records"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([_line(b"".join(held))], pa.binary())], names=["records"])

    # The text writer puts the bytes down as they are and ends each run with the zero byte that ``_line`` took off.
    pages.join(splittable(again), "key", "left").drop("key").mapInArrow(run, "records binary").select(
        F.col("records").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", _RUNS).text(path)


def _line(members: bytes) -> bytes:
    """A run of gzip members less the zero byte at its end, the highest of the last one's length.

    If the content has 16 MB or more, that byte is another one, and an empty member follows.
    """
    return (members if members[-1] == 0 else members + zlib.compress(b"", wbits=31))[:-1]


def _member(content: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at a position, and where it ends."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while not unpacker.eof:
        chunk = content[at:at + _CHUNK]
        if not chunk:
            raise ValueError("cut off")
        parts.append(unpacker.decompress(chunk))
        at += len(chunk)
    return b"".join(parts), at - len(unpacker.unused_data)


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The checked record at a position, and where it ends."""
    if not data.startswith(_VERSION, at):
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        raise ValueError("no end of header")
    fields = {}
    for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        raise ValueError("no length")
    end = head + 4 + int(fields["content-length"])
    block = data[head + 4:end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    if fields.get("warc-block-digest", "sha1:").startswith("sha1:") and "warc-block-digest" in fields:
        if digest(block) != fields["warc-block-digest"][5:]:
            raise ValueError("wrong digest")
    return fields | {"block": block}, end + 4


def _described(fields: dict) -> dict:
    block = fields["block"]
    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    sent = re.search(rb"(?im)^content-length:\s*([0-9]+)", head)
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(sent[1]) if revisit and sent else len(payload), "payload": None if revisit else payload,
    }


def salvage(content: bytes) -> Iterator[dict]:
    """All records that pass their checks, and a row with its ``problem`` for each range of bytes that does not."""
    at, lost, problem = 0, None, None
    while True:
        while lost is None and at < len(content) and content[at] in b"\0\r\n":
            at += 1
        if at >= len(content):
            break
        try:
            if content.startswith(_MEMBER, at):
                data, end = _member(content, at)
                if not data and lost is None:
                    at = end
                    continue
                fields, size = _parse(data, 0)
                if data[size:].strip(b"\0\r\n"):
                    raise ValueError("more than a record")
            else:
                fields, end = _parse(content, at)
        except (ValueError, zlib.error) as error:
            lost, problem = (at, str(error)) if lost is None else (lost, problem)
            found = _NEXT.search(content, at + 1)
            at = found.start() if found else len(content)
            continue
        if lost is not None:
            yield {"start": lost, "end": at, "problem": problem}
            lost = None
        yield {"start": at, "end": end} | _described(fields)
        at = end
    if lost is not None:
        yield {"start": lost, "end": len(content), "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all WARC files under a path, packed or plain, with the columns of ``ARCHIVE_SCHEMA``.

    A row with a ``problem`` stands for bytes that hold no valid record; its other columns are null. A file is read
    by one task, so files should stay within its memory, as those of ``write_archives`` do.
    """
    names = [field.split()[0] for field in ARCHIVE_SCHEMA.split(", ")]
    kinds = dict(zip(names, [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(kinds.items())))

        for files in batches:
            for name, content in zip(files.column("path").to_pylist(), files.column("content")):
                rows = []
                for row in salvage(content.as_buffer().to_pybytes()):
                    rows.append(row | {"path": name} | ({} if payloads else {"payload": None}))
                    if len(rows) == 1000:
                        yield batch(rows)
                        rows = []
                yield batch(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, ARCHIVE_SCHEMA)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What archives of ``write_archives`` hold, one row per page; fails if any of their bytes hold no valid record."""
    page = lambda urn: F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    damage = F.concat_ws(" ", F.lit("damaged archive:"), "path", F.lit("from byte"), "start", F.lit("on,"), "problem")
    return read_archives(spark, path, payloads=False).where(
        F.when(F.col("problem").isNotNull(), F.raise_error(damage).cast("boolean")).otherwise(True)).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the archives back and list what they hold."""
    path = work_dir(spark, "page-archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return archived_pages(spark, path)
