"""Token files: the ids of all documents in a row, with compact document boundaries.

A file holds the ids as one array of 16- or 32-bit integers, then the document
ids and the boundaries between documents, both as Elias-Fano sequences, and at
its end a footer that says where these lie.  Files come in ascending order of
document id; a manifest lists them with the number of ids before each.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from registrar.llm.common import register, text_of
from registrar.llm.encoding import in_blocks, memo_of
from registrar.llm.storage import locate, read_bytes, write_bytes

MAGIC = b"TOKENS01"
MANIFEST = "manifest.json"
SAMPLE = 512


class EliasFano:
    """A non-decreasing sequence of integers in about 2 + log2(range / length) bits each.

    The low bits of all values lie side by side.  The rest is one bit vector
    with a one for each value, placed at its high part plus its index.  The
    number of ones before every 512th bit is kept in 32 bits, so that ``select``
    reads one short stretch only.
    """

    def __init__(self, length: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.length, self.least, self.low_bits, self.low, self.high = length, least, low_bits, low, high
        ones = np.add.reduceat(np.bitwise_count(high), np.arange(0, len(high), SAMPLE // 8)) if len(high) else []
        self.before = np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        least = int(values[0])
        rest = (values - least).astype(np.uint64)
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(n, least, low_bits, np.packbits(bits.astype(np.uint8).ravel()), np.packbits(high))

    def _lows(self, first: int, count: int) -> np.ndarray:
        start = first * self.low_bits
        stop = start + count * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-stop // 8)])[start % 8 : start % 8 + stop - start]
        weights = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return bits.reshape(count, self.low_bits).astype(np.int64) @ weights

    def select(self, i: int) -> int:
        """Value number ``i``, from 0."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * SAMPLE // 8 : (block + 1) * SAMPLE // 8])
        place = block * SAMPLE + int(np.flatnonzero(bits)[i - int(self.before[block])])
        return self.least + ((place - i) << self.low_bits) + int(self._lows(i, 1)[0])

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.length)
        return self.least + (high.astype(np.int64) << self.low_bits) + self._lows(0, self.length)

    def parts(self) -> tuple[dict[str, int], bytes]:
        """What ``load`` takes: the numbers, and the bytes of low and high bits."""
        head = {"length": self.length, "least": self.least, "low_bits": self.low_bits, "low": len(self.low), "high": len(self.high)}
        return head, self.low.tobytes() + self.high.tobytes()

    @classmethod
    def load(cls, head: dict[str, int], data: bytes) -> EliasFano:
        raw = np.frombuffer(data, np.uint8)
        return cls(head["length"], head["least"], head["low_bits"], raw[: head["low"]], raw[head["low"] : head["low"] + head["high"]])


@dataclass
class Written(WriterCommitMessage):
    """A file that a task has finished, the number of its ids, and its task's place in the order."""

    place: int
    file: str
    n_ids: int


@dataclass
class TokenFile(InputPartition):
    file: str
    start: int


class TokenFileWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, wide: bool) -> None:
        self.folder, self.wide = folder, wide

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        place = TaskContext.get().partitionId()
        # Each attempt has a file of its own; the manifest names those of the attempts that count.
        name = f"part-{place:06d}-{uuid.uuid4().hex}.tokens"
        system, path = locate(f"{self.folder}/{name}")
        system.create_dir(path.rpartition("/")[0], recursive=True)
        ids, sizes, nulls, written = [], [], 0, 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                doc_ids, tokens = batch.column(0), batch.column(1).cast(pa.large_binary())
                nulls += doc_ids.null_count
                ids.append(doc_ids.drop_null().to_numpy(zero_copy_only=False))
                at = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset : tokens.offset + len(tokens) + 1]
                data = np.frombuffer(tokens.buffers()[2] or b"", "<u4", (at[-1] - at[0]) // 4, at[0])
                out.write(data.astype("<u4" if self.wide else "<u2").tobytes())
                sizes.append(np.diff(at) // 4)
                written += len(data)
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([[0], *sizes])[1:])]).astype(np.int64)
            heads = {"nulls": nulls, "wide": self.wide, "n_ids": written}
            body = b""
            for part, values in (("doc_ids", np.concatenate([np.zeros(0, np.int64), *ids])), ("bounds", bounds)):
                heads[part], data = EliasFano.of(values).parts()
                body += data
            footer = json.dumps(heads).encode()
            out.write(body + footer + len(footer).to_bytes(8, "little") + MAGIC)
        return Written(place, name, written)

    def commit(self, messages: list[Written | None]) -> None:
        files, start = [], 0
        for done in sorted((m for m in messages if m), key=lambda m: m.place):
            files.append({"file": done.file, "start": start})
            start += done.n_ids
        write_bytes(f"{self.folder}/{MANIFEST}", json.dumps({"files": files, "n_ids": start}).encode())


class TokenFileReader(DataSourceReader):
    def __init__(self, folder: str) -> None:
        self.folder = folder

    def partitions(self) -> Sequence[TokenFile]:
        files = json.loads(read_bytes(f"{self.folder}/{MANIFEST}"))["files"]
        return [TokenFile(f["file"], f["start"]) for f in files]

    def read(self, partition: TokenFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no files
            return
        system, path = locate(f"{self.folder}/{partition.file}")
        with system.open_input_file(path) as source:
            heads, doc_ids, bounds = index_of(source)
            ids = [None] * heads["nulls"] + doc_ids.values().tolist()
            at = bounds.values()
            width = 4 if heads["wide"] else 2
            for first in range(0, len(ids), 1000):
                last = min(first + 1000, len(ids))
                source.seek(int(at[first]) * width)
                raw = source.read(int(at[last] - at[first]) * width)
                data = np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes()
                offsets = pa.py_buffer(((at[first : last + 1] - at[first]) * 4).astype(np.int64).tobytes())
                tokens = pa.Array.from_buffers(pa.large_binary(), last - first, [None, offsets, pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:last], pa.int64()), pa.array(at[first:last] + partition.start), tokens.cast(pa.binary())],
                    ["doc_id", "start", "ids"])


def index_of(source: pa.NativeFile) -> tuple[dict, EliasFano, EliasFano]:
    """The footer of an open token file, its document ids and its boundaries."""
    end = source.size() - 16
    source.seek(end)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or cut short")
    length = int.from_bytes(tail[:8], "little")
    source.seek(end - length)
    heads = json.loads(source.read(length))
    sizes = [heads[part]["low"] + heads[part]["high"] for part in ("doc_ids", "bounds")]
    source.seek(end - length - sum(sizes))
    found = [EliasFano.load(heads[part], source.read(size)) for part, size in zip(("doc_ids", "bounds"), sizes, strict=True)]
    return heads, found[0], found[1]


class TokenFiles(DataSource):
    """``format("token_files")``: ``doc_id, ids`` to write, with ``start`` when read.

    ``ids`` holds little-endian unsigned 32-bit integers.  Rows must come in
    ascending order over the partitions; ``write_token_files`` sees to that.
    """

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema: StructType) -> TokenFileReader:
        return TokenFileReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> TokenFileWriter:
        return TokenFileWriter(self.options["path"], self.options.get("wide", "false") == "true")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id``, and write the ids by ascending id to a new folder.

    A null text is empty and gives the end id alone.  Rows without an id come
    first; rows that repeat one stay side by side.
    """
    with open(tokenizer_file, "rb") as source:
        definition = source.read()
    largest = max(memo_of(tokenizer_file, definition).begins.size - 1, end_id)
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    ordered = ordered.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = memo_of(tokenizer_file, definition)
        for batch in in_blocks(batches, "text"):
            ids, counts = memo.ids(batch["text"])
            ends = np.cumsum(counts)
            data = np.insert(ids, ends, end_id).astype("<u4").tobytes()
            offsets = np.concatenate([[0], (ends + np.arange(1, len(ends) + 1)) * 4]).astype(np.int64)
            tokens = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], tokens.cast(pa.binary())], ["doc_id", "ids"])

    register(docs.sparkSession, TokenFiles)
    (ordered.mapInArrow(encode, "doc_id long, ids binary").write.format("token_files").mode("append")
     .option("path", folder).option("wide", str(largest > 0xFFFF).lower()).save())


def read_token_files(spark, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id, start, ids``."""
    register(spark, TokenFiles)
    return spark.read.format("token_files").option("path", folder).load()
