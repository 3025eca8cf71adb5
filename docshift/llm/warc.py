"""WARC archives as a Spark data source, and archiving of crawled pages with repeated payloads stored once.

``spark.read.format("warc").load(folder)`` plans one partition per archive file. Filters on the header columns are pushed
into the source: a record's headers are parsed first, and a record that they rule out is skipped without inflating its
payload. With the option ``payload`` set to ``false`` no payload is inflated at all. Every record is a gzip member of its own that states
its compressed length, so skipping is a jump in the file; members of other writers, which don't, are inflated to their end.

``df.write.format("warc")`` writes one file per task. Readers see a file only once the whole write is committed, so the file of a
task that was lost and repeated never counts.

Defined results: a null or missing payload is empty; a null header is left out and reads as null; line breaks in header
values become spaces.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from docshift.llm.common import keep_table, read_table
from docshift.session import new_work_folder

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, payload_digest string, refers_to string, "
    "payload_bytes long, payload binary"
)
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
ARROW = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
COMMITTED = "_committed-"
#: Bytes read at first for a record's headers; records per Arrow batch, and payload bytes after which a batch ends.
HEAD, BATCH_ROWS, BATCH_BYTES = 2048, 4096, 32_000_000


def gzip_member(content: bytes, level: int = 1) -> bytes:
    """``content`` as a gzip member whose extra field ``sl`` holds the member's and the content's length."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    lengths = struct.pack("<II", 24 + len(body) + 8, len(content) & 0xFFFFFFFF)
    extra = b"sl" + struct.pack("<H", 8) + lengths
    head = b"\x1f\x8b\x08\x04" + b"\x00" * 4 + b"\x00\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def record_bytes(row: dict) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, with the payload's length, but not the payload."""
    payload, revisit = row.get("payload") or b"", row["record_type"] == "revisit"
    length = row["payload_bytes"] if row.get("payload_bytes") is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [f"{HEADERS[c]}: {' '.join(str(row[c]).splitlines())}" for c in HEADERS if row.get(c) is not None]
    lines += [f"WARC-Profile: {REVISIT}"] * revisit
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block + END


def parse_headers(lines: bytes) -> dict[str, str]:
    """Header names, in lower case, and values."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class Record:
    """A record at ``at`` in an archive file: its headers at once, the rest only on demand."""

    def __init__(self, file: pa.NativeFile, at: int) -> None:
        self.file, self.at, self.read = file, at, 0
        self.inflate = zlib.decompressobj(31)
        self.content = b""
        first = file.read_at(HEAD, at)
        self.length = None
        if first[3] & 4 and first[12:14] == b"sl":
            self.length = struct.unpack("<I", first[16:20])[0]
        self._feed(first, HEAD * 2)
        self._until(lambda: END in self.content)
        warc, _, self.rest = self.content.partition(END)
        self.headers = parse_headers(warc)

    def _feed(self, data: bytes, most: int = 0) -> None:
        self.read += len(data)
        self.content += self.inflate.decompress(data, most)

    def _until(self, enough) -> None:
        while not enough() and not self.inflate.eof:
            data = self.inflate.unconsumed_tail
            if data:
                self.content += self.inflate.decompress(data, HEAD * 2)
            elif data := self.file.read_at(HEAD, self.at + self.read):
                self._feed(data, HEAD * 2)
            else:
                raise ValueError(f"the record at byte {self.at} is cut short")

    def http(self) -> tuple[dict[str, str], int]:
        """Headers of the HTTP response inside the record, and where its payload begins in the content."""
        begin = self.content.index(END) + len(END)
        self._until(lambda: self.content.find(END, begin) >= 0)
        end = self.content.index(END, begin)
        return parse_headers(self.content[begin:end]), end + len(END)

    def all(self) -> bytes:
        """The record's whole content."""
        if self.inflate.eof:
            return self.content
        parts = [self.content, self.inflate.decompress(self.inflate.unconsumed_tail)]
        while not self.inflate.eof:
            left = self.length - self.read if self.length else 1 << 20
            data = self.file.read_at(max(left, HEAD), self.at + self.read)
            if not data:
                raise ValueError(f"the record at byte {self.at} is cut short")
            self.read += len(data)
            parts.append(self.inflate.decompress(data))
        self.content = b"".join(parts)
        return self.content

    def next(self) -> int:
        """Where the next record begins."""
        if self.length:
            return self.at + self.length
        self.all()
        return self.at + self.read - len(self.inflate.unused_data)


def passes(row: dict, condition: Filter) -> bool:
    """Whether a record's header columns meet a pushed filter."""
    value = row[condition.attribute[0]]
    if value is None:
        return False
    if isinstance(condition, EqualTo):
        return value == condition.value
    if isinstance(condition, In):
        return value in condition.value
    return value.startswith(condition.value) if isinstance(condition, StringStartsWith) else True


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payload: bool) -> None:
        self.folder, self.payload, self.conditions = folder, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.conditions.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        files = {i.base_name: i.path for i in store.get_file_info(fs.FileSelector(folder)) if i.is_file}
        lists = [p for name, p in files.items() if name.startswith(COMMITTED)]
        names = [n for p in lists for n in json.loads(store.open_input_stream(p).read())] if lists else sorted(files)
        return [ArchiveFile(files[n]) for n in names if n.endswith(".warc.gz")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        rows, size = [], 0
        with store.open_input_file(partition.path) as file:
            at, end = 0, file.size()
            while at < end:
                record = Record(file, at)
                row = {c: record.headers.get(name.lower()) for c, name in HEADERS.items()}
                if all(passes(row, c) for c in self.conditions):
                    row |= {"payload_bytes": None, "payload": None}
                    if record.headers.get("content-type", "").startswith("application/http"):
                        http, begin = record.http()
                        row["payload_bytes"] = int(http.get("content-length", 0))
                        if self.payload and row["record_type"] != "revisit":
                            row["payload"] = record.all()[begin : -len(END)]
                    rows.append(row)
                    size += len(row["payload"] or b"")
                at = record.next()
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as file:
            info = {"record_type": "warcinfo", "record_id": f"<urn:uuid:{uuid.uuid4()}>"}
            lines = "\r\n".join(["WARC/1.1", *(f"{HEADERS[c]}: {v}" for c, v in info.items()), "Content-Length: 0"])
            file.write(gzip_member(lines.encode() + END + END))
            for batch in iterator:
                for low in range(0, batch.num_rows, 256):
                    for row in batch.slice(low, 256).to_pylist():
                        file.write(gzip_member(record_bytes(row)))
        return Written([name])

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        names = [name for m in messages if m for name in m.names]
        with store.open_output_stream(f"{folder}/{COMMITTED}{uuid.uuid4().hex}") as file:
            file.write(json.dumps(names).encode())


class WarcSource(DataSource):
    """The data source ``warc``. Its path is a folder that every executor reaches, as a URI or a plain path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let Spark push filters into Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32_digest(hexadecimal: str) -> str:
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """A record per page (page_id, url, html). Of equal payloads of ``min_bytes`` or more, all but the first revisit it."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (
        sized.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id")
    )
    urn = "urn:page:"
    revisits = F.col("first_id") < F.col("page_id")
    digest = F.udf(base32_digest, useArrow=True)
    return sized.join(keep_table(repeated, "repeated-payloads"), "digest", "left").select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit(f"<{urn}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.date_format(F.convert_timezone(None, F.lit("UTC"), F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha1:"), digest("digest")).alias("payload_digest"),
        F.when(revisits, F.concat(F.lit(f"<{urn}"), "first_id", F.lit(">"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(revisits, None).otherwise(F.col("payload")).alias("payload"),
    )


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold: one row per page, from the records' headers."""
    register(spark)
    folder = new_work_folder(spark, "warc")
    page_records(read_table(spark, sf_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").option("payload", "false").load(folder)
    number = r"urn:page:(-?\d+)>"

    def page(column: str):
        return F.regexp_extract(column, number, 1).try_cast("long")

    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
