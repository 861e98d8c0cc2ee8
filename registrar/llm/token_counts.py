"""Token counts of documents through a cache of content digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.common import text_of
from registrar.llm.encoding import memo_of
from registrar.sources.tables import write_table

CACHE = "tokenizer string, content string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: ``id_col, n_bytes, n_tokens, over_limit``.

    ``cache`` is a folder of counts by tokenizer version and content digest.
    Texts are joined to it by digest; only different texts that it lacks are
    encoded, and their counts are appended for later runs.  The content is
    normalised only in that null is the empty text, because any other change
    could alter its count.

    One row per input row, repeated rows and null ids included.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as source:
        definition = source.read()
    version = hashlib.sha256(definition).hexdigest()
    write_table(spark.createDataFrame([], CACHE), cache, mode="append")

    def known() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select(text_of(text_col).alias("text")).withColumn("content", F.sha2("text", 256))
    missing = texts.dropDuplicates(["content"]).join(known(), "content", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = memo_of(tokenizer_file, definition)
        for batch in batches:
            counts = pa.array(memo.counts(batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(batch)), batch["content"].cast(pa.string()), counts],
                ["tokenizer", "content", "n_tokens"])

    write_table(missing.select("content", "text").mapInArrow(encode, CACHE), cache, mode="append")
    sizes = docs.select(F.col(id_col), text_of(text_col).alias("text")).select(
        id_col, F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("content"))
    return sizes.join(known(), "content").select(
        id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
