"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Entries are word beginnings, so that inflected forms match.  Texts and entries
are folded: look-alike letters of other scripts, digits and signs put in place
of letters, and invisible characters no longer hide a word.  An Aho-Corasick
automaton finds all entries in one pass over a text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.common import text_of
from registrar.llm.encoding import blocks
from registrar.sources.tables import new_output_folder, write_and_reload

#: Letters of other scripts that look like Latin ones, and digits and signs written in place of letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԝ": "w", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
INVISIBLE = "­​‌‍⁠﻿"
_FOLD = str.maketrans({
    **LOOKALIKES, **dict.fromkeys(INVISIBLE), **{chr(0xFF41 + i): chr(ord("a") + i) for i in range(26)},
})
WORD = re.compile(r"[^\W_]+")
#: Length of word beginnings that can be entries.
STEMS = range(4, 13)


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, phrases in which they are harmless, and the scale of the score.

    A phrase is a word with the one before it.  ``scale`` has the constant and
    the factors of the two measures that ``Scorer.measure`` gives.
    """

    weights: dict[str, float]
    exceptions: frozenset[str]
    scale: tuple[float, float, float] = (0.0, 0.0, 0.0)


class Scorer:
    """Finds a lexicon's entries in texts."""

    def __init__(self, lexicon: Lexicon) -> None:
        import ahocorasick

        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        if lexicon.weights:
            self.automaton.make_automaton()

    def hits(self, folded: str) -> Iterator[tuple[str, float]]:
        """Each word that begins with an entry, after the word before it, with the largest weight."""
        best: dict[int, float] = {}
        for end, (length, weight) in self.automaton.iter(folded) if self.lexicon.weights else ():
            start = end - length + 1
            if start == 0 or not folded[start - 1].isalnum():
                best[start] = max(weight, best.get(start, weight))
        for start, weight in best.items():
            end = start
            while end and not folded[end - 1].isalnum():
                end -= 1
            first = end
            while first and folded[first - 1].isalnum():
                first -= 1
            word = WORD.match(folded, start)
            yield f"{folded[first:end]} {word[0] if word else ''}", weight

    def measure(self, text: str) -> tuple[float, float]:
        """The weight of all hits outside exceptions, and that weight for each hundred words, both as logarithms."""
        folded = fold(text)
        total = sum(weight for phrase, weight in self.hits(folded) if phrase not in self.lexicon.exceptions)
        words = folded.count(" ") + folded.count("\n") + 1
        return math.log1p(total), math.log1p(100 * total / words)

    def score(self, text: str) -> float:
        """From 0 to 1; the higher, the likelier the text is toxic."""
        a, b, c = self.lexicon.scale
        x, y = self.measure(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x + c * y))))


def _beginnings(text: str) -> set[tuple[str, str]]:
    """The different word beginnings of a text, each with the different words before it."""
    words = WORD.findall(fold(text))
    return {(word[:size], before) for before, word in set(zip([""] + words[:-1], words)) for size in STEMS if size <= len(word)}


def hash_of(word: str) -> int:
    """A number for a word or text that is the same in every process."""
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


def _columns(rows: list[tuple[str, int, int]], *names: str) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def learn_lexicon(labelled: DataFrame, least_evidence: float = 20.0) -> Lexicon:
    """Learn a lexicon from ``text, toxic`` (1 or 0), a sample of bounded size as ``training_rows`` gives.

    An entry must stand out: the log-likelihood ratio of its share in toxic and
    other texts has to reach ``least_evidence``.  Evidence counts texts, but no
    more than different words before it, so that near copies of one toxic text
    don't turn its harmless words into entries.  Without toxic rows the lexicon is empty.
    """
    spark = labelled.sparkSession
    rows = labelled.select(text_of("text").alias("text"), F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1))
    sample = write_and_reload(rows.dropDuplicates(["text"]).repartition(16), new_output_folder(spark, "toxic_sample"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return Lexicon({}, frozenset(), (-5.0, 0.0, 0.0))

    def by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                counts.update((stem, label) for stem in {stem for stem, _ in _beginnings(text)})
        yield _columns([(stem, label, n) for (stem, label), n in counts.items()], "stem", "toxic", "n")

    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    expected = (F.col("bad") + F.col("good")) * (toxic / (toxic + clean))
    evidence = 2 * (F.col("bad") * F.log(F.col("bad") / expected) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / (F.col("bad") + F.col("good") - expected))).otherwise(0.0))
    weight = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5) * (clean / toxic))
    stands_out = (F.col("bad") >= 4) & (weight > 3) & (evidence >= least_evidence)
    texts = sample.mapInArrow(by_text, "stem string, toxic long, n long").groupBy("stem").agg(of(1).alias("bad"), of(0).alias("good"))
    texts = {r["stem"]: (r["bad"], r["good"]) for r in texts.filter(stands_out).collect()}

    def by_word_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(stem, label, hash_of(before)) for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True)
                     for stem, before in _beginnings(text) if stem in texts}
            yield _columns(list(found), "stem", "toxic", "before")

    before = sample.mapInArrow(by_word_before, "stem string, toxic long, before long").distinct().withColumn("n", F.lit(1))
    most = spark.createDataFrame([(stem, *n) for stem, n in texts.items()], "stem string, most_bad long, most_good long")
    each = before.groupBy("stem").agg(of(1).alias("bad"), of(0).alias("good")).join(most, "stem").select(
        "stem", F.least("bad", "most_bad").alias("bad"), F.least("good", "most_good").alias("good"))
    found = each.filter(stands_out).select("stem", "bad", weight.alias("weight")).collect()
    counts = {r["stem"]: r["bad"] for r in found}
    weights = {r["stem"]: r["weight"] for r in found}
    # Of beginnings of one word, the longest that still covers nearly all its uses says the most.
    longer = {stem[:-1] for stem, n in counts.items() if n >= 0.9 * counts.get(stem[:-1], math.inf)}
    kept = {stem: w for stem, w in weights.items() if stem not in longer
            and not any(stem[:k] in weights and stem[:k] not in longer for k in range(min(STEMS), len(stem)))}
    return _calibrated(sample, Lexicon(kept, frozenset()))


def _calibrated(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Add the phrases that only harmless texts have, and fit the scale by logistic regression."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            seen = [(phrase, toxic) for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True)
                    for phrase in {p for p, _ in scorer.hits(fold(text))}]
            yield pa.RecordBatch.from_pylist([{"phrase": p, "toxic": t} for p, t in seen], pa.schema([("phrase", pa.string()), ("toxic", pa.int32())]))

    harmless = sample.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).filter((F.col("bad") == 0) & (F.col("n") >= 3))
    exact = Lexicon(lexicon.weights, frozenset(r["phrase"] for r in harmless.collect()))

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(exact)
        for batch in batches:
            got = np.array([scorer.measure(text) for text in batch["text"].to_pylist()], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(got[:, 0]), pa.array(got[:, 1])], ["toxic", "x", "y"])

    rows = sample.mapInArrow(measures, "toxic int, x double, y double").toPandas().to_numpy(float)
    return Lexicon(exact.weights, exact.exceptions, fit_logistic(rows[:, 1:], rows[:, 0]))


def fit_logistic(measures: np.ndarray, labels: np.ndarray, ridge: float = 0.1, rounds: int = 50) -> tuple[float, float, float]:
    """Constant and factors of a logistic regression, by Newton's method; both labels weigh the same."""
    x = np.column_stack([np.ones(len(labels)), measures])
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(beta)), x.T @ (weight * (labels - p)) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def held_out(id_col: str = "doc_id") -> Column:
    """Rows whose labels are never learned from, a third of all by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` for every whole text; a null text scores as an empty one.

    Columns of ``docs`` with these names are replaced.
    """
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(lexicon)
        for batch in texts:
            yield pa.array([scorer.score(text) for block in blocks(batch) for text in block.to_pylist()], pa.float64())

    scored = F.arrow_udf(score, "double")
    return docs.withColumn("score", scored(text_of(text_col))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int = 6_000) -> DataFrame:
    """Labelled documents to learn from, about ``most_rows`` of either label: ``text, toxic``.

    They are drawn by a hash of the document id before any text is read.
    """
    known = labels.filter(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    rate = F.lit(0.0)
    for r in known.groupBy("toxic").count().collect():
        rate = F.when(F.col("toxic") == r["toxic"], most_rows / r["count"]).otherwise(rate)
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
