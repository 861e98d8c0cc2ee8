"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits English web pages rejects most German ones or most
forum posts.  Here each group of documents sets its own: a document is
rejected if a measure lies far outside what is usual in its language and
source.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.common import SPACES, WORDS, broadcast_if_small, let, text_of
from registrar.sources.tables import new_output_folder, write_and_reload

SYMBOLS = r"[#*$%&|<>]"
#: Words in a window that counts as repeated text.
WINDOW = 5
#: Quantiles are exact to this relative error.
ERROR = 0.01
#: Groups with fewer documents take the thresholds of their whole language.
LEAST_GROUP = 100

#: The measures, and by how many spreads (third quartile less first) one may lie outside the quartiles.
#: The least spread keeps measures that are the same for nearly all documents from rejecting the others.
MEASURES = {
    "symbol_rate": ("n_symbols", "n_words", 3.0, 0.02),
    "word_length": ("word_chars", "n_words", 3.0, 1.5),
    "duplicate_line_rate": ("n_dup_lines", "n_lines", 3.0, 0.25),
    "repeat_word_rate": ("n_repeat_words", "n_words", 3.0, 0.07),
}


def repeated_words(text: Column) -> Column:
    """Words that lie in a window of five that the text has twice or more.

    Windows become numbers, are sorted with their positions, and those equal to
    a neighbour are kept; the result is the length that they cover.
    """
    words = F.regexp_extract_all(text, F.lit(f"({WORDS})"), F.lit(1))

    def windows(words: Column) -> Column:
        last = F.size(words) - WINDOW
        at = F.sequence(F.lit(0), last)
        hashed = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))
        return F.when(last >= 1, hashed).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda rows: _length(F.array_sort(F.transform(F.filter(
            rows, lambda row, k: (F.get(rows, k - 1)["h"] == row["h"]).eqNullSafe(True)
            | (F.get(rows, k + 1)["h"] == row["h"]).eqNullSafe(True)), lambda row: row["i"]))))

    return let(words, lambda w: let(windows(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))).cast("long")


def _length(starts: Column) -> Column:
    """Words covered by windows at these sorted positions."""
    return let(starts, lambda s: F.aggregate(
        F.transform(s, lambda a, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - a, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n))


def measured(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """The counts that the rules use, for every whole text; a null text has none."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(WORDS)))
    rows = docs.select(*keep, text_of(text_col).alias("text"))
    return rows.select(
        *keep, F.regexp_count("text", F.lit(WORDS)).cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACES))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        repeated_words(F.col("text")).alias("n_repeat_words"),
    ).select(*keep, "n_words", "word_chars", "n_symbols", F.col("lines.dup").alias("n_dup_lines"), "n_repeat_words", F.col("lines.n").alias("n_lines"))


def quantile_sketch(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Counts of ``value`` in bins whose bounds grow by a constant factor: ``group, bin, n``.

    The bins give any quantile of values from 0 up to a relative error.
    Sketches merge by adding counts, so partial sums leave each task before the shuffle.
    """
    growth = math.log((1 + ERROR) / (1 - ERROR))
    place = F.when(F.col(value) <= 1e-6, F.lit(-1_000_000)).otherwise(F.ceil(F.log(F.col(value)) / growth)).cast("int")
    return values.groupBy(*group, place.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def quartiles(sketch: DataFrame, group: list[str]) -> DataFrame:
    """First and third quartile and number of values of each group, from its sketch."""
    growth = math.log((1 + ERROR) / (1 - ERROR))
    value = F.when(F.col("bin") == -1_000_000, 0.0).otherwise(F.exp(F.col("bin") * growth) * (1 - ERROR))
    all_rows = Window.partitionBy(*group)
    ranked = sketch.withColumn("upto", F.sum("n").over(all_rows.orderBy("bin"))).withColumn("all", F.sum("n").over(all_rows))
    at = lambda share: F.min(F.when(F.col("upto") >= F.col("all") * share, value))
    return ranked.groupBy(*group).agg(at(0.25).alias("low"), at(0.75).alias("high"), F.max("all").alias("n_docs"))


def apply_quality_rules(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                        lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts of every document, whether it fails the base rules, and whether it is kept.

    Base rules: at least 10 words, and at most a fifth of them in repeated
    windows.  The others compare a document with the documents of its language
    and source that pass these.  Null languages and sources form groups of
    their own; null texts have no words and fail.  Repeated rows count and are
    judged each.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.col(text_col).alias("text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = write_and_reload(measured(named).withColumn("base_failed", failed), new_output_folder(spark, "quality_counts"))
    rates = {name: F.col(a) / F.greatest(F.col(b), F.lit(1)) for name, (a, b, _, _) in MEASURES.items()}
    values = rows.filter(~F.col("base_failed")).select("lang", "source", F.explode(
        F.create_map(*[x for name, rate in rates.items() for x in (F.lit(name), rate)])).alias("measure", "value"))
    sketch = write_and_reload(quantile_sketch(values, ["lang", "source", "measure"], "value"), new_output_folder(spark, "quality_sketch"))
    whole = quartiles(sketch.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n")), ["lang", "measure"])
    own = quartiles(sketch, ["lang", "source", "measure"])
    either = own.join(whole.select("lang", "measure", F.col("low").alias("low_all"), F.col("high").alias("high_all")), ["lang", "measure"])
    limits: list[Column] = []
    few = F.col("n_docs") < LEAST_GROUP
    low, high = F.when(few, F.col("low_all")).otherwise(F.col("low")), F.when(few, F.col("high_all")).otherwise(F.col("high"))
    for name, (_, _, spreads, least) in MEASURES.items():
        room = spreads * F.greatest(high - low, F.lit(least))
        mine = F.col("measure") == name
        limits += [F.max(F.when(mine, low - room)).alias(f"{name}_from"), F.max(F.when(mine, high + room)).alias(f"{name}_to")]
    thresholds = either.groupBy("lang", "source").agg(*limits)
    usual = F.lit(True)
    for name, rate in rates.items():
        usual = usual & rate.between(F.col(f"{name}_from"), F.col(f"{name}_to"))
    return rows.join(broadcast_if_small(thresholds), ["lang", "source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))
