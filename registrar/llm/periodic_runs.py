"""Stretches of a text in which the same words come round and round.

Such runs come from broken crawls and looping generators.  A run of period q
repeats every word q places later, so a stretch of its words occurs again at
that distance.  Stretches are indexed by the words they have, and two
occurrences in a text give a seed: a place and a distance.  A seed is extended
both ways as far as words agree at its distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.encoding import blocks
from registrar.llm.hashing import buffer_of, hash_spans, mix, word_spans

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LONG = T.LongType()
RUNS = T.ArrayType(T.StructType([T.StructField(name, _LONG) for name in ("start", "length", "period")]))


def seed_length(period: int, least: int, powers: int) -> int:
    """Words that any run of this period or a longer one has twice, a period apart."""
    turn = max(period, least // powers)
    return min(max(least, powers * q) - q for q in (turn, turn + 1))


def _agreeing(words: np.ndarray, start: int, lag: int, bound: int, step: int) -> int:
    """How many places from ``start`` on agree with those ``lag`` later, ``bound`` at most; ``step`` is 1 or -1."""
    done, size = 0, 64
    while done < bound:
        size = min(2 * size, bound - done)
        first = start + step * done
        part = slice(first, first + size) if step > 0 else slice(first - size + 1, first + 1)
        differ = np.flatnonzero((words[part] != words[part.start + lag : part.stop + lag])[::step])
        if len(differ):
            return done + int(differ[0])
        done += size
    return bound


def find_runs(words: np.ndarray, at: np.ndarray, least: int = 6, powers: int = 4) -> np.ndarray:
    """All runs in texts whose hashed words lie one after the other, as rows of start, length, period.

    ``at`` has each text's first word, and the end last.  Rows are in order of
    start, then period.  Periods are treated in ranges from one power of two to
    the next.  The stretches of a range are as long as its runs are sure to
    repeat, and no shorter than its periods, so the next occurrence of a
    stretch inside a run is exactly a period away: each word has one seed at
    most, however often the stretch occurs.
    """
    if powers < 3:
        raise ValueError("a run needs at least three turns")
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    end = at[1:][text]
    places, names, size = np.arange(len(words)), words, 1
    found: list[tuple[int, int, int]] = []
    low = 1
    while True:
        length = seed_length(low, least, powers)
        places = places[places + length <= end[places]]
        if not len(places):
            break
        while 2 * size <= length:  # names of stretches of twice the size
            names = mix(names[:-size] * _FACTOR + names[size:])
            size *= 2
        grams = mix(names[places] * _FACTOR + names[places + length - size])
        order = np.argsort(grams, kind="stable")
        grams, where = grams[order], places[order]
        again = (grams[1:] == grams[:-1]) & (text[where[1:]] == text[where[:-1]])
        lags = np.diff(where)
        seeds = again & (lags >= low) & (lags < 2 * low)
        found += _extended(words, at, text, where[:-1][seeds], lags[seeds], least, powers)
        # A longer stretch occurs twice only where this one does.
        places = np.sort(where[np.append(again, False) | np.insert(again, 0, False)])
        low *= 2
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _extended(words: np.ndarray, at: np.ndarray, text: np.ndarray, places: np.ndarray, lags: np.ndarray,
              least: int, powers: int) -> Iterator[tuple[int, int, int]]:
    """The runs that seeds belong to, each once."""
    order = np.lexsort((places, lags))
    places, lags = places[order], lags[order]
    follows = np.zeros(len(places), bool)  # a seed right behind another on its lag
    follows[1:] = (np.diff(lags) == 0) & (np.diff(places) == 1)
    covered: dict[int, int] = {}  # per lag, the end of what has been extended
    for place, lag in zip(places[~follows].tolist(), lags[~follows].tolist(), strict=True):
        if place < covered.get(lag, 0):
            continue
        first, end = int(at[text[place]]), int(at[text[place] + 1])
        stop = place + _agreeing(words, place, lag, end - lag - place, 1)
        start = place - _agreeing(words, place - 1, lag, place - first, -1)
        covered[lag] = max(stop, place + 1)
        if stop + lag - start >= max(least, powers * lag):
            yield start, stop + lag - start, lag


def collapse(texts: pa.Array, least: int, powers: int) -> tuple[pa.Array, pa.Array]:
    """The texts with one turn of each run, words joined by one space, and the runs of each."""
    data, at = buffer_of(texts)
    starts, ends, counts = word_spans(data, at)
    first = np.append(0, np.cumsum(counts))
    runs = find_runs(hash_spans(data, starts, ends), first, least, powers)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0

    # Of every kept word its bytes stay, and the white space after it, but for each text's last.
    row = np.repeat(np.arange(len(counts)), counts)[kept]
    more = np.append(row[1:] == row[:-1], False)[: len(row)]
    inside = np.zeros(len(data) + 2, np.int32)
    inside[starts[kept]] += 1
    np.add.at(inside, ends[kept] + more, -1)
    inside = np.cumsum(inside[:-1]) > 0
    out = np.append(data, np.uint8(32))
    out[ends[kept][more]] = 32
    size = np.bincount(row, (ends - starts)[kept] + more, len(counts)).astype(np.int64)
    offsets = pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32))
    joined = pa.StringArray.from_buffers(len(counts), offsets, pa.py_buffer(out[inside].tobytes()))

    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    fields = [pa.array(v) for v in (runs[:, 0] - first[owner], runs[:, 1], runs[:, 2])]
    bounds = pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32())
    return joined, pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))


def collapse_runs(docs: DataFrame, least: int = 6, powers: int = 4, text_col: str = "text") -> DataFrame:
    """``docs`` with every run cut to its first turn, and the ``runs`` that were found.

    A run is a stretch of consecutive words with smallest period q, at least
    ``least`` words and ``powers`` periods long, that can't be extended.  Words
    are what white space separates, numbered from 0, and are compared exactly.
    ``runs`` lists ``start, length, period`` in order of start, then period.
    The words that stay are joined by one space.

    A null text stays null and has no runs; a text without words becomes empty.
    Rows are treated one by one, so repeated ones give equal results.  A column
    of ``docs`` named ``runs`` is replaced.  An empty table gives an empty result.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for block in blocks(batch[text_col]):
                rows = batch.slice(start, len(block))
                start += len(block)
                texts, runs = collapse(block, least, powers)
                texts = pc.if_else(block.is_valid(), texts, None)
                columns = {name: rows[name] for name in rows.schema.names} | {text_col: texts, "runs": runs}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    docs = docs.drop("runs").withColumn(text_col, F.col(text_col).cast("string"))
    return docs.mapInArrow(cut, T.StructType([*docs.schema.fields, T.StructField("runs", RUNS)]))


def strongest(runs: Column) -> Column:
    """The run with most turns; of equals the first, then that of the shortest period.  Null without runs."""
    return F.aggregate(runs, F.lit(None).cast(RUNS.elementType), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def report_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What repeats in every document: ``doc_id, n_runs``, the strongest run, and digests of the
    runs and of the text without them.

    The strongest run is ``start, length, period, exponent_milli``, the last
    being the thousandths of turns it has; all are null without runs.
    ``runs_sha256`` is taken of a line ``start,length,period`` for each run,
    ``collapsed_sha256`` of the remaining words; a null text counts as empty.
    """
    cut = collapse_runs(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return cut.withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
