"""Removing lines that repeat across a corpus, exactly or with small changes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.common import WORDS, broadcast_if_small, let, text_of, unused
from registrar.llm.encoding import blocks
from registrar.llm.hashing import mix
from registrar.llm.similarity import band_hashes, bands_for, signatures, similar_items
from registrar.sources.tables import new_output_folder, write_and_reload

#: Values in a band.  Unrelated lines share few shingles, so that four keep them apart.
ROWS = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def character_shingles(lines: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` characters of all lines, and how many each line has.

    A line shorter than ``n`` has one, of all its characters.
    """
    sizes = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    points = np.concatenate([points, np.zeros(n, np.uint64)]) + np.uint64(1)
    rolled = points[: len(points) - n + 1].copy()
    for i in range(1, n):
        rolled = rolled * _FACTOR + points[i : len(points) - n + 1 + i]
    first = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - n + 1, 1)
    place = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    shingles = mix(rolled[place])
    short = np.flatnonzero(sizes < n)
    if len(short):
        inside = np.arange(n) < sizes[short][:, None]
        own = np.where(inside, points[np.minimum(first[short][:, None] + np.arange(n), len(points) - 1)], np.uint64(0))
        shingles[(np.cumsum(counts) - counts)[short]] = mix(own @ (_FACTOR ** np.arange(n, dtype=np.uint64)))
    return shingles, counts


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, n: int = 6, recall: float = 0.99,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first of every group of similar lines, and ``n_lines, n_removed``.

    Lines are similar if the Jaccard similarity of their sets of runs of ``n``
    characters is at least ``similarity``; a group is what such pairs connect.
    The first line is the one in the document with the least id, and there the
    uppermost.  The number of bands follows from the ``recall`` for pairs just
    that similar; every candidate is checked on its full sets.

    Lines without a word stay, so that paragraphs remain apart.  A document
    may lose all its lines; its row stays, with an empty text.  Null texts stay
    null.  Documents with null ids come last.  Rows that repeat a whole
    document count as one and keep the same lines.  Columns of ``docs`` named
    ``n_lines`` or ``n_removed`` are replaced.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    count = bands_for(similarity, ROWS, recall)
    key = F.xxhash64(F.col(id_col), text_of(text_col))

    def lines_of(*more: Column) -> DataFrame:
        rows = docs.select(*more, F.posexplode(F.split(text_of(text_col), "\n")).alias("line_no", "line"))
        return rows.filter(F.regexp_like("line", F.lit(WORDS))).withColumn("item", F.xxhash64("line"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for block in blocks(batch["line"]):
                bands = band_hashes(signatures(*character_shingles(block, n), ROWS * count), ROWS)
                rows = batch.slice(start, len(block))
                start += len(block)
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("doc_id", "key", "line_no", "item")), pa.ListArray.from_arrays(
                        np.arange(len(block) + 1, dtype=np.int32) * count, pa.array(bands.ravel()))],
                    ["doc_id", "key", "line_no", "item", "bands"])

    signed = lines_of(F.col(id_col).cast("long").alias("doc_id"), key.alias("key")).select("doc_id", "key", "line_no", "item", "line")
    signed = write_and_reload(signed.mapInArrow(sign, "doc_id long, key long, line_no int, item long, bands array<long>"), new_output_folder(spark, "lines"))

    def texts_of(rows: DataFrame) -> DataFrame:
        # One place stands for all with the same line.
        some = signed.join(broadcast_if_small(rows.select("item").distinct()), "item", "left_semi")
        chosen = some.groupBy("item").agg(F.min(F.struct("key", "line_no")).alias("at")).select("item", "at.key", "at.line_no")
        placed = write_and_reload(rows.join(chosen, "item"), new_output_folder(spark, "chosen"))
        found = lines_of(key.alias("key")).select("key", "line_no", F.col("line").alias("text")).join(broadcast_if_small(placed), ["key", "line_no"])
        found = found.drop("key", "line_no")
        return found.dropDuplicates(rows.columns) if repeated else found

    repeated = not docs.select(key.alias("key")).groupBy("key").count().filter("count > 1").isEmpty()
    found = similar_items(signed.select("item", F.explode("bands").alias("band")), texts_of, partial(character_shingles, n=n), similarity)
    found = write_and_reload(found, new_output_folder(spark, "line_groups"))
    rooted = signed.join(broadcast_if_small(found), "item", "left").select(
        F.coalesce("root", "item").alias("root"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "line_no").alias("at"))
    groups = rooted.groupBy("root").agg(F.min("at").alias("first"), F.max("at").alias("last")).filter("first <> last").select("root", "first")
    extra = rooted.join(groups, "root").filter(F.col("at") != F.col("first")).select("at.key", "at.line_no")
    removed = extra.groupBy("key").agg(F.collect_set("line_no").alias("removed"))

    lines = F.split(F.col(text_col), "\n")
    own, gone = unused(docs, "key"), unused(docs, "removed")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    kept = let(lines, lambda own: F.array_join(F.transform(places, lambda i: F.get(own, i)), "\n"))
    marked = docs.withColumn(own, key).join(removed.select(F.col("key").alias(own), F.col("removed").alias(gone)), own, "left")
    return marked.withColumns({
        "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)), "n_removed": F.coalesce(F.size(gone), F.lit(0)),
        text_col: F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(kept),
    }).drop(own, gone)
