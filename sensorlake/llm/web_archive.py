"""Web pages as WARC archives: a writer that stores equal payloads once, and a reader that salvages.

Every record is a gzip member of its own. The reader checks each record's length and digest. After a
failed check it searches for the next gzip member, or in a plain file the next version line, that
begins a sound record; it returns all later records, and the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import logging
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as filesystems
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.scratch import Scratch
from sensorlake.sources.tables import read_table

_CHUNK = 1 << 20
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."


def _record(headers: dict[str, str], block: bytes) -> bytes:
    headers |= {"Content-Length": str(len(block)), "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    lines = "".join(f"{name}: {re.sub(r'[\r\n]+', ' ', value)}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystems.FileSystem.from_uri(folder)
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}.warc.gz"
        attempt = f"{root}/_{name}-{context.taskAttemptId()}"
        with store.open_output_stream(attempt) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    payload = (page["html"] or "").encode()
                    headers = {
                        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
                        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
                        "WARC-Date": date,
                        "WARC-Target-URI": page["url"] or "",
                        "WARC-Payload-Digest": f"sha256:{page['digest']}",
                        "Content-Type": "application/http; msgtype=response",
                    }
                    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                    if page["refers_to"] is None:
                        block += payload
                    else:
                        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
                        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    out.write(_record(headers, block))
        store.move(attempt, f"{root}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["file"])

    return run


def write_archive(
    pages: DataFrame, folder: str, least_bytes: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> list[str]:
    """Write a record for each page into archives in a new ``folder`` that every executor can reach; returns their paths.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the least id is stored as
    the response and the others revisit it; so do repeated rows of one page, after their first id alone.
    A null page is empty. Pages without an id, and smaller ones, are responses. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    large = rows.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull())
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    store, root = filesystems.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = rows.join(first, "digest", "left").select("page_id", "url", "html", "digest", revisits.alias("refers_to"))
    return sorted(row["file"] for row in written.mapInArrow(_write(folder, date), "file string").collect())  # a row for each file


class _File:
    """A file read in chunks, of which the last few stay in memory."""

    def __init__(self, path: str):
        store, inner = filesystems.FileSystem.from_uri(path)
        self.file = store.open_input_file(inner)
        self.size = self.file.size()
        self.chunks: dict[int, bytes] = {}

    def chunk(self, number: int) -> bytes:
        if number not in self.chunks:
            if len(self.chunks) >= 4:
                self.chunks.pop(next(iter(self.chunks)))
            self.chunks[number] = self.file.read_at(_CHUNK, number * _CHUNK)
        return self.chunks[number]

    def parts(self, start: int) -> Iterator[bytes]:
        while start < self.size:
            part = self.chunk(start // _CHUNK)[start % _CHUNK :]
            yield part
            start += len(part)

    def find(self, pattern: bytes, start: int) -> int:
        """The next place of ``pattern`` from ``start``, or the file's end."""
        tail = b""
        for part in self.parts(start):
            at = (tail + part).find(pattern)
            if at >= 0:
                return start - len(tail) + at
            start += len(part)
            tail = (tail + part)[-len(pattern) + 1 :]
        return self.size


def _parse(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """The headers, block and length of the record that ``data`` begins with; ValueError if it isn't sound."""
    head, split, rest = data.partition(b"\r\n\r\n")
    if not data.startswith(_VERSION) or not split:
        raise ValueError("no record header")
    if re.search(rb"WARC/1\.\d\r\n", head[len(_VERSION) :]):
        raise ValueError("header cut short by another record")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    size = int(headers["content-length"])
    if len(rest) < size + 4 or rest[size : size + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = rest[:size]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(block).hexdigest() != digest.lower():
        raise ValueError("wrong digest")
    return headers, block, len(head) + 4 + size + 4


def _member(file: _File, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and its end."""
    unpacker, out = zlib.decompressobj(31), []
    try:
        for part in file.parts(start):
            out.append(unpacker.decompress(part))
            start += len(part) - len(unpacker.unused_data)
            if unpacker.eof:
                return b"".join(out), start
    except zlib.error as error:
        raise ValueError(f"damaged member: {error}") from error
    raise ValueError("cut short")


def _plain(file: _File, start: int) -> tuple[bytes, int]:
    """The bytes of the plain record at ``start`` by its stated length, and its end."""
    data, need = b"", None
    for part in file.parts(start):
        data += part
        if need is None and b"\r\n\r\n" in data:
            length = re.search(rb"\r\ncontent-length:\s*(\d+)\s*\r\n", data[: data.index(b"\r\n\r\n") + 2], re.I)
            if not data.startswith(_VERSION) or not length:
                raise ValueError("no record header")
            need = data.index(b"\r\n\r\n") + 4 + int(length[1]) + 4
        if need is None and len(data) > _CHUNK:
            raise ValueError("no record header")
        if need is not None and len(data) >= need:
            return data[:need], start + need
    raise ValueError("cut short")


def records(path: str) -> Iterator[dict]:
    """All sound records of an archive in order, and the gaps between them with the reason of the first failure."""
    file = _File(path)
    at, gap, why = 0, None, ""
    while at < file.size:
        packed = next(file.parts(at))[:1] == _MEMBER[:1]
        try:
            data, end = (_member if packed else _plain)(file, at)
            found, inner = [], 0
            while inner < len(data):
                headers, block, size = _parse(data[inner:])
                found.append({"start": at, "size": end - at, "headers": headers, "block": block, "gap": None})
                inner += size
        except ValueError as error:
            if gap is None:
                gap, why = at, str(error)
            at = min(file.find(_MEMBER, at + 1), file.find(_VERSION, at + 1))
            continue
        if gap is not None:
            yield {"start": gap, "size": at - gap, "headers": None, "block": None, "gap": why}
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield {"start": gap, "size": file.size - gap, "headers": None, "block": None, "gap": why}


_FIELDS = "file string, start long, size long, headers map<string,string>, block binary, gap string"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("file", pa.string()), ("start", pa.int64()), ("size", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary()), ("gap", pa.string())]
    )
    log = logging.getLogger(__name__)
    for batch in batches:
        for path in batch.column("file").to_pylist():
            rows, held = [], 0
            for row in records(path):
                if row["gap"] is not None:
                    log.warning("%s: skipped %d damaged bytes from byte %d: %s", path, row["size"], row["start"], row["gap"])
                rows.append(row | {"file": path, "headers": None if row["headers"] is None else list(row["headers"].items())})
                held += len(row["block"] or b"") + 1000
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archive(spark: SparkSession, files: list[str]) -> DataFrame:
    """``file, start, size, headers, block, gap``: the records of archives, plain or packed, and their damaged stretches.

    Header names are in lower case. A gap has the reason in ``gap`` and neither headers nor block; the
    executor that met it logs a warning.
    """
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(max(1, len(files)), "file")
    return listed.mapInArrow(_read, _FIELDS)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and return, from the archives, how each page is stored.

    These archives are new, so a damaged stretch means lost pages and fails the query.
    """
    files = write_archive(read_table(spark, data_dir, "pages"), f"{Scratch(spark, 'page-archive').root}/warc")
    named = lambda header: F.regexp_extract(F.col("headers")[header], r"urn:page:(-?\d+)", 1)
    damage = F.raise_error(F.concat_ws(" ", F.lit("damaged archive:"), "file", F.lit("from byte"), "start", "gap"))
    stored = read_archive(spark, files).where(F.when(F.col("gap").isNull(), F.lit(True)).otherwise(damage.cast("boolean")))
    length = F.regexp_extract(F.decode(F.substring("block", 1, 200), "ISO-8859-1"), r"Content-Length: (\d+)", 1)
    return stored.select(
        F.expr("try_cast(nullif(regexp_extract(headers['warc-record-id'], 'urn:page:(-?[0-9]+)', 1), '') as long)").alias("page_id"),
        length.cast("long").alias("payload_bytes"),
        F.substring(F.col("headers")["warc-payload-digest"], 8, 64).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        F.when(F.col("headers")["warc-type"] == "revisit", named("warc-refers-to").cast("long")).alias("refers_to"),
    )
