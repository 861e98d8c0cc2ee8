"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written before
the next begins, so a lost executor or a stopped run costs one stage at most.
Apart from the last, every stage returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.jaccard_join import keep_one_of_each
from registrar.llm.jobs import table, tokenizer
from registrar.llm.line_dedup import drop_repeated_lines
from registrar.llm.mixing import take_mix
from registrar.llm.packing import pack
from registrar.llm.toxicity import learn_lexicon, score_toxicity, training_rows
from registrar.sources.tables import new_output_folder, write_and_reload


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, and all columns as one, so that a stage's own columns replace none."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels doesn't predict to be toxic."""
    lexicon = learn_lexicon(training_rows(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")))
    return score_toxicity(_apart(docs), lexicon).filter("predicted = 0").select("document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that came before, exactly or nearly."""
    kept = drop_repeated_lines(_apart(docs))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word sequences."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack(docs, tokenizer("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_copies", drop_near_copies),
    ("mixing", mix),
    ("packing", fill_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), new_output_folder(spark, f"pipeline_{name}"))
    return docs
