"""Web archives: a Spark data source that writes and reads WARC files.

Each record is a gzip member of its own.  Its header has the extra field "sl"
with the member's compressed length, so that a reader can parse a record's
headers and go on to the next record without unpacking the payload.  Members
of other writers, which lack the field, are unpacked to find their end.
"""

from __future__ import annotations

import base64
import struct
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from registrar.llm.common import broadcast_if_small, register
from registrar.llm.storage import locate

COLUMNS = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")
#: Columns that come from headers alone, and so can be tested before the payload is read.
HEADER_COLUMNS = ("record_type", "record_id", "target_uri", "refers_to", "payload_digest")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SUFFIX = ".warc.gz"
#: Small files are read together up to this size.
PARTITION_BYTES = 64 << 20
_HEAD = struct.Struct("<4sLBBHccHLL")


def record_bytes(row: dict, date: str) -> bytes:
    """A WARC record.  Revisits carry the HTTP headers of their response, not the payload."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['payload_bytes'] or 0}\r\n\r\n".encode()
    digest = row["payload_digest"]
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"] and urllib.parse.quote(row["target_uri"], safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": digest and "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": REVISIT if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http + payload + b"\r\n\r\n"


def member(data: bytes, level: int = 5) -> bytes:
    """A gzip member that states its own length."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = _HEAD.size + len(body) + 8
    head = _HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"s", b"l", 8, size & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<LL", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Archives(WriterCommitMessage):
    """The archive that a task has written, under its temporary name."""

    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Archives:
        name = f"{uuid.uuid4().hex}{SUFFIX}"
        system, path = locate(f"{self.folder}/_{name}")
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(member(record_bytes({c: batch[c][i].as_py() for c in batch.schema.names}, self.date)))
        return Archives(name)

    def commit(self, messages: list[Archives | None]) -> None:
        """Give the files of finished tasks their names; readers skip all others."""
        system, folder = locate(self.folder)
        system.create_dir(folder, recursive=True)
        for done in filter(None, messages):
            system.move(f"{folder}/_{done.name}", f"{folder}/{done.name}")

    def abort(self, messages: list[Archives | None]) -> None:
        system, folder = locate(self.folder)
        for done in filter(None, messages):
            system.delete_file(f"{folder}/_{done.name}")


@dataclass
class Files(InputPartition):
    names: list[str] = field(default_factory=list)


class Member:
    """The gzip member at the current place of an open file, unpacked as far as asked."""

    def __init__(self, source: pa.NativeFile, size: int) -> None:
        self.source, self.start = source, source.tell()
        self.unpack, self.data = zlib.decompressobj(31), b""
        head = source.read(_HEAD.size)
        stated = len(head) == _HEAD.size and head[3] & 4 and head[12:14] == b"sl"
        # Lengths over 32 bits are not stated in full.
        self.end = self.start + _HEAD.unpack(head)[8] if stated else None
        if self.end is not None and self.end > size:
            raise ValueError("the archive is cut short")
        self.fed = head

    def more(self) -> bool:
        """Unpack another stretch; False at the member's end."""
        if self.unpack.eof:
            return False
        raw = self.fed or self.source.read(1 << 16)
        self.fed = b""
        if not raw:
            raise ValueError("the archive is cut short")
        self.data += self.unpack.decompress(raw)
        return True

    def upto(self, mark: bytes, start: int = 0) -> int:
        """The place after the next ``mark``."""
        while (at := self.data.find(mark, start)) < 0:
            if not self.more():
                raise ValueError("a record without an end of headers")
        return at + len(mark)

    def skip(self) -> None:
        """Go to the next member."""
        if self.end is None:
            while self.more():
                self.data = b""
            self.end = self.source.tell() - len(self.unpack.unused_data)
        self.source.seek(self.end)


def headers_of(data: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payload: bool) -> None:
        self.folder, self.payload = folder, payload
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith)) and test.attribute in [(c,) for c in HEADER_COLUMNS]:
                self.tests.append(test)
            else:
                yield test

    def wanted(self, row: dict) -> bool:
        for test in self.tests:
            value = row[test.attribute[0]]
            if value is None or isinstance(test, EqualTo) and value != test.value:
                return False
            if isinstance(test, In) and value not in test.value or isinstance(test, StringStartsWith) and not value.startswith(test.value):
                return False
        return True

    def partitions(self) -> Sequence[Files]:
        system, folder = locate(self.folder)
        found = system.get_file_info(fs.FileSelector(folder))
        groups, size = [Files()], 0
        for info in sorted((x for x in found if x.path.endswith(SUFFIX) and not x.base_name.startswith("_")), key=lambda x: x.path):
            if groups[-1].names and size + info.size > PARTITION_BYTES:
                groups.append(Files())
                size = 0
            groups[-1].names.append(info.base_name)
            size += info.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                            for name, kind in (column.split() for column in COLUMNS.split(", "))])
        system, folder = locate(self.folder)
        rows, size = [], 0
        for name in partition.names:
            with system.open_input_file(f"{folder}/{name}") as source:
                total = source.size()
                while source.tell() < total:
                    record = Member(source, total)
                    row = self.parse(record)
                    record.skip()
                    if row:
                        rows.append(row)
                        size += len(row["payload"] or b"")
                    if len(rows) >= 2000 or size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def parse(self, record: Member) -> dict | None:
        """A record's row, or None if a pushed filter rejects its headers."""
        block = record.upto(b"\r\n\r\n")
        head = headers_of(record.data[:block])
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        row = {
            "record_type": head.get("warc-type"), "record_id": head.get("warc-record-id", "").strip("<>"),
            "target_uri": head.get("warc-target-uri"), "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_digest": base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None,
            "payload_bytes": None, "payload": None,
        }
        if not self.wanted(row):
            return None
        end, start = block + int(head.get("content-length", 0)), block
        if head.get("content-type", "").startswith("application/http"):
            start = record.upto(b"\r\n\r\n", block)
            http = headers_of(record.data[block:start])
            row["payload_bytes"] = int(http["content-length"]) if "content-length" in http else None
        if row["payload_bytes"] is None:
            row["payload_bytes"] = end - start
        if self.payload and row["record_type"] != "revisit":
            parts = [record.data]
            have = len(record.data)
            while have < end:
                record.data = b""
                if not record.more():
                    raise ValueError("a record shorter than its headers say")
                parts.append(record.data)
                have += len(record.data)
            row["payload"] = b"".join(parts)[start:end]
        return row


class Warc(DataSource):
    """``format("warc")``: the records of the ``.warc.gz`` files in a folder.

    With the option ``payload=false`` payloads are neither unpacked nor returned.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark, folder: str, payload: bool = True) -> DataFrame:
    """The records of a folder; filters on record type and other headers run before payloads are unpacked.

    Turns on Spark's filter pushdown for Python data sources in the session.
    """
    register(spark, Warc)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("path", folder).option("payload", str(payload).lower()).load()


def write_warc(pages: DataFrame, folder: str, least_revisit: int = 1000,
               id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each page to a new folder.

    Of pages with the same payload of at least ``least_revisit`` bytes, the one
    with the largest id becomes the response and the others refer to it.  A
    null payload is empty.  Pages without an id are responses.
    """
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    first = rows.filter(F.col("payload_bytes") >= least_revisit).groupBy(F.col("payload_digest").alias("same")).agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    again = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    records = rows.join(broadcast_if_small(first), F.col("payload_digest") == F.col("same"), "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"), "target_uri",
        F.when(again, name("original")).alias("refers_to"), "payload_digest", "payload_bytes", F.when(~again, F.col("payload")).alias("payload"))
    register(pages.sparkSession, Warc)
    records.write.format("warc").mode("append").option("path", folder).save()
