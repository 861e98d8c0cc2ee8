"""Packing documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for a packing, and there are
no more lengths than tokens in a sequence.  So the search runs on that small
histogram, whatever the size of the corpus, and gives fillings with the number
of times each is used.  Every piece then finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.common import text_of
from registrar.llm.encoding import in_blocks, memo_of
from registrar.sources.tables import new_output_folder, write_and_reload

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


@dataclass
class Choice:
    """A step of the search: the filling taken, how many times, and those not tried yet."""

    lengths: tuple[int, ...]
    times: int
    others: list[tuple[int, ...]]


class Stock:
    """The pieces still to be packed, by length."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = [0] * (capacity + 1)
        for length, count in counts.items():
            if not 0 < length <= capacity:
                raise ValueError(f"a piece of {length} tokens does not fit")
            self.left[length] = count
        self.sizes = sorted(length for length, count in counts.items() if count)

    def change(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.left[length] += times

    def at_most(self, size: int) -> int:
        """The largest length in stock up to ``size``, or 0."""
        while size > 0 and self.left[size] <= 0:
            size -= 1
        return max(size, 0)


def fillings(stock: Stock, room: int, tries: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, those with the least waste first.

    A filling is dominated if one of its pieces could give way to a longer one
    that still fits.  At most ``tries`` are looked at; the first one is what
    best fit would take.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    looked = 0

    def extend(taken: list[int], room: int, largest: int) -> bool:
        nonlocal looked
        size = stock.at_most(min(room, largest))
        if not size:
            looked += 1
            if not any(stock.at_most(min(a + room, len(stock.left) - 1)) > a for a in set(taken)) or not found:
                found.append((room, tuple(taken)))
            return room == 0 or looked >= tries
        while size:
            taken.append(size)
            stock.left[size] -= 1
            done = extend(taken, room - size, size)
            stock.left[size] += 1
            taken.pop()
            if done:
                return True
            size = stock.at_most(size - 1)
        return False

    extend([], room, room)
    return [lengths for _, lengths in sorted(found, key=lambda x: x[0])]


def complete_bins(counts: dict[int, int], capacity: int, steps: int = 2_000, tries: int = 30) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often each is used, for as few bins as the search finds.

    Bin completion: each step takes the longest piece left and fills the room
    beside it, with the least waste first and as often as the stock allows.
    The first descent gives a best-fit packing, the first incumbent.
    The search then goes back to other fillings, and leaves a branch once its
    waste rules out fewer bins than the incumbent has.  It ends when the number
    of bins equals the lower bound, or ``steps`` steps after the first incumbent.
    """
    stock = Stock(counts, capacity)
    total = sum(length * count for length, count in counts.items())
    bound = -(-total // capacity)
    best: list[tuple[tuple[int, ...], int]] | None = None
    best_bins = 0
    path: list[Choice] = []
    waste = bins = step = 0

    def take(options: list[tuple[int, ...]]) -> None:
        nonlocal waste, bins
        lengths, *others = options
        times = min(stock.left[size] // lengths.count(size) for size in set(lengths))
        stock.change(lengths, -times)
        path.append(Choice(lengths, times, others))
        waste += (capacity - sum(lengths)) * times
        bins += times

    while True:
        step += best is not None
        longest = stock.at_most(capacity)
        if not longest and (best is None or bins < best_bins):
            best, best_bins = [(c.lengths, c.times) for c in path], bins
        if best is not None and (best_bins == bound or step > steps):
            return best
        if longest and (best is None or waste <= (best_bins - 1) * capacity - total):
            stock.left[longest] -= 1
            options = [(longest, *rest) for rest in fillings(stock, capacity - longest, tries)]
            stock.left[longest] += 1
            take(options)
            continue
        while path:
            last = path.pop()
            stock.change(last.lengths, last.times)
            waste -= (capacity - sum(last.lengths)) * last.times
            bins -= last.times
            if last.others:
                take(last.others)
                break
        else:
            return best or []


def places_of(bins: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), in order of length and rank.

    Each row places as many pieces as its filling is used: the pieces of that
    length from the first rank on, one in each sequence from the first on.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in bins:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text and ``end_id``; a null text is
    empty.  Longer documents are cut into pieces of ``capacity`` tokens, of
    which the first may be shorter.  Result: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``, one row per piece, with the checksum of
    its ids as little-endian unsigned 32-bit integers.

    Rows that repeat a document, or have no id, are packed as often as they
    come.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as source:
        definition = source.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, part = memo_of(tokenizer_file, definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in in_blocks(batches, "text"):
            ids, counts = memo.ids(batch["text"])
            ends = np.cumsum(counts)
            data = memoryview(np.insert(ids, ends, end_id).astype("<u4").tobytes())
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            rest = counts - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, rest[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, rest[row], capacity)
            at = ((np.cumsum(counts) - counts)[row] + start) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
            place = np.zeros(len(row), np.int64)
            order = np.argsort(length, kind="stable")
            sizes, first, many = np.unique(length[order], return_index=True, return_counts=True)
            place[order] = np.arange(len(row)) - np.repeat(first, many) + np.repeat(seen[sizes], many)
            seen[sizes] += many
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64()), pa.array(np.full(len(row), part), pa.int32()), pa.array(place)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    # Written once: ranks by task hold only for the run that made them.
    pieces = write_and_reload(texts.mapInArrow(cut, PIECES), new_output_folder(spark, "pieces"))
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = places_of(complete_bins(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks stay below 2^48, so that length and rank make one sorted key.
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            rank = batch["place"].to_numpy() + batch["earlier"].to_numpy()
            row = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, "right") - 1
            sequence = places[row, 2] + rank - places[row, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(sequence), pa.array(places[row, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pieces.join(earlier, ["length", "part"]).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
