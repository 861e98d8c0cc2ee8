"""Documents that share most of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.common import broadcast_if_small, text_of, unused
from registrar.llm.encoding import blocks
from registrar.llm.hashing import buffer_of, hash_spans, mix, word_spans
from registrar.llm.similarity import band_hashes, bands_for, link_counts, signatures, similar_items
from registrar.sources.tables import new_output_folder, write_and_reload

#: Values in a band.  With six, texts that share a third of their n-grams meet once in a thousand bands.
ROWS = 6


def word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts one after the other, and how many each text has.

    A text with fewer than ``n`` words has one, of all its words, even of none.
    """
    data, at = buffer_of(texts)
    starts, ends, words = word_spans(data, at)
    hashes = hash_spans(data, starts, ends)
    counts = np.maximum(words - n + 1, 1)
    first = np.cumsum(words) - words
    place = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    size = np.repeat(np.minimum(words, n), counts)
    hashes = np.append(hashes, np.zeros(n, np.uint64))
    grams = size.astype(np.uint64)
    for i in range(n):
        grams = np.where(i < size, mix(grams * np.uint64(0x9E3779B97F4A7C15) + hashes[place + i * (i < size)]), grams)
    return grams, counts


def join_similar(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.9995,
                 id_col: str = "doc_id", text_col: str = "text", count_links: bool = True) -> DataFrame:
    """The class of every document among those that share n-grams: ``doc_id, key, root,
    class_id, n_links, class_size``.

    Two texts are linked if the Jaccard similarity of their sets of n-grams is
    at least ``similarity``; a class is what links connect, and its id is the
    least document id in it.  The number of bands follows from the ``recall``
    for pairs just that similar; every candidate is checked on its full sets.
    ``n_links`` counts all other documents that a document is linked to, those
    with the same words included.  It takes comparing every two texts of a
    class; without ``count_links`` the column is left out.

    Texts are the same if their words are.  Texts without words, null ones
    included, form one class.  Documents that repeat an id are told apart by
    ``key``, a hash of id and text.  Null ids take part, and name no class;
    ``root`` tells all classes apart.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    count = bands_for(similarity, ROWS, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for block in blocks(batch["text"]):
                grams, counts = word_ngrams(block, n)
                items = items_of(grams, counts)
                bands = band_hashes(signatures(grams, counts, ROWS * count), ROWS)
                rows = batch.slice(start, len(block))
                start += len(block)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["key"], pa.array(items), pa.ListArray.from_arrays(
                        np.arange(len(block) + 1, dtype=np.int32) * count, pa.array(bands.ravel()))],
                    ["doc_id", "key", "item", "bands"])

    signed = write_and_reload(texts.mapInArrow(sign, "doc_id long, key long, item long, bands array<long>"), new_output_folder(spark, "signatures"))
    bands = signed.select("item", F.explode("bands").alias("band"))

    repeated = not signed.groupBy("key").count().filter("count > 1").isEmpty()

    def texts_of(rows: DataFrame) -> DataFrame:
        # One document stands for all with the same words.
        chosen = signed.join(broadcast_if_small(rows.select("item").distinct()), "item", "left_semi").groupBy("item").agg(F.min("key").alias("key"))
        placed = write_and_reload(rows.join(chosen, "item"), new_output_folder(spark, "chosen"))
        found = texts.select("key", "text").join(broadcast_if_small(placed), "key").drop("key")
        return found.dropDuplicates(rows.columns) if repeated else found

    grams_of = partial(word_ngrams, n=n)
    found = similar_items(bands, texts_of, grams_of, similarity)
    same = signed.groupBy("item").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least"))
    items = same.join(found, "item", "left").select("item", "copies", "least", F.coalesce("root", "item").alias("root"))
    items = write_and_reload(items, new_output_folder(spark, "classes"))
    classes = items.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size"))
    counts = []
    if count_links:
        links = write_and_reload(link_counts(items, texts_of, grams_of, similarity), new_output_folder(spark, "link_counts"))
        items = items.join(broadcast_if_small(links), "item", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        counts = ["n_links"]
    return signed.select("doc_id", "key", "item").join(items.join(classes, "root"), "item").select(
        "doc_id", "key", "root", "class_id", *counts, "class_size")


def items_of(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A key for each text's sequence of n-grams."""
    ends = np.cumsum(counts)
    at = np.arange(len(grams)) - np.repeat(ends - counts, counts)
    mixed = mix(grams + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(mixed, ends - counts) + counts.astype(np.uint64)).view(np.int64)


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of every class, that with the least id."""
    named = join_similar(docs, count_links=False, **options).select("root", "key", "doc_id")
    named = write_and_reload(named, new_output_folder(docs.sparkSession, "classes"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"]
    own = unused(docs, "key")
    keys = write_and_reload(named.groupBy("root").agg(first.alias(own)).select(own), new_output_folder(docs.sparkSession, "kept"))
    keyed = docs.withColumn(own, F.xxhash64(F.col(options.get("id_col", "doc_id")).cast("long"), text_of(options.get("text_col", "text"))))
    kept = keyed.join(broadcast_if_small(keys), own, "left_semi")
    if not named.groupBy("key").count().filter("count > 1").isEmpty():
        kept = kept.dropDuplicates([own])  # rows that repeat a whole document
    return kept.drop(own)
