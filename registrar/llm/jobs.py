"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder of Parquet tables and covers every
row of its table.  Tokenizer files come from the folder in TOKENIZER_DIR unless
an argument names another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.fingerprints import fingerprint_edits
from registrar.llm.jaccard_join import join_similar
from registrar.llm.line_dedup import drop_repeated_lines
from registrar.llm.mixing import mix_sources
from registrar.llm.packing import pack
from registrar.llm.quality_rules import apply_quality_rules
from registrar.llm.token_counts import count_tokens
from registrar.llm.token_files import read_token_files, write_token_files
from registrar.llm.toxicity import held_out, learn_lexicon, score_toxicity, training_rows
from registrar.llm.url_filter import judge_urls
from registrar.llm.warc import read_warc, write_warc
from registrar.llm.whitening import whiten
from registrar.sources.tables import new_output_folder

#: Whole domains and parts of sites whose verdict is settled.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    cache = cache or new_output_folder(spark, "token_counts")
    return count_tokens(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), cache)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, and state what the files hold for each."""
    out = new_output_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), out, end_id=2)
    return read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in as few training sequences of 2,048 tokens as the search finds."""
    return pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of half again the corpus takes from each document, with sources weighed 3, 1, 2."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by rules that adapt to its language and source."""
    return apply_quality_rules(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a lexicon learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    lexicon = learn_lexicon(training_rows(docs, table(spark, folder, "labels")))
    return score_toxicity(docs.select("doc_id", "text"), lexicon).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document among those that share at least 80% of their five-word sequences."""
    return join_similar(table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "class_size")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it or others have had before, exactly or nearly."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, and state what the archives hold for each."""
    out = new_output_folder(spark, "warc")
    write_warc(table(spark, folder, "pages"), out)
    number = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_warc(spark, out).select(
        number("record_id").alias("page_id"), "payload_bytes", F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents, and compare each with an edited version and with the next document."""
    return fingerprint_edits(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(table(spark, folder, "pages"), PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(table(spark, folder, "embeddings"), components=16)
