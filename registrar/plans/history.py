"""Change history of keyed rows, from the stored snapshot and the uploaded lines.

The entries of a key are its stored row (older than everything) followed by
its valid uploaded lines ordered by received_at, file_name and line_no.
Repeated copies of a line count once.  Every computation is partitioned by the
key, whose entries are few, so windows here never gather a large group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.operators.keyed import dealt_out, tasks_for
from registrar.operators.ranking import collapse_repeats
from registrar.schema import TABLES
from registrar.sources import uploads as U

_ORDER = ["_source", *U.LINE_ORDER]


def key_entries(stored: DataFrame, uploads: DataFrame, table: str) -> DataFrame:
    """Stored rows (``_source`` 0) and distinct valid lines (``_source`` 1) of ``table``."""
    spec = TABLES[table]
    lines = U.valid_table_lines(U.distinct_lines(uploads), table)
    old = stored.select(
        *spec.columns,
        F.lit(0).alias("_source"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )
    new = lines.select(*spec.columns, F.lit(1).alias("_source"), *U.LINE_ORDER)
    return old.unionByName(new)


def _same(cols: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in cols])


def superseded_grade_lines(uploads: DataFrame) -> DataFrame:
    """Valid grade lines that lost to a newer line of the same key, with the winner.

    The winner of each key is a partial aggregation joined back on the key, so
    a key repeated very many times is combined map-side, not sorted in one task.
    """
    lines = U.valid_table_lines(U.distinct_lines(uploads), "grades")
    key = list(TABLES["grades"].key)
    winners = lines.groupBy(*key).agg(
        F.max(F.struct(*[F.col(c) for c in U.LINE_ORDER], "term", "grade")).alias("_w")
    )
    marked = lines.join(winners, key)
    losers = marked.filter(
        ~((F.col("file_name") == F.col("_w.file_name")) & (F.col("line_no") == F.col("_w.line_no")))
    )
    return losers.select(
        "file_name", "line_no", "received_at", "idstudent", "idsubject", "term", "grade",
        F.col("_w.file_name").alias("winner_file_name"),
        F.col("_w.line_no").alias("winner_line_no"),
        F.col("_w.term").alias("winner_term"),
        F.col("_w.grade").alias("winner_grade"),
        (F.col("term").eqNullSafe(F.col("_w.term")) & F.col("grade").eqNullSafe(F.col("_w.grade")))
        .alias("same_value"),
    )


def conflicting_upload_rows(uploads: DataFrame) -> DataFrame:
    """Keys entered twice or more with different (term, grade) inside one grade file."""
    lines = U.valid_table_lines(U.distinct_lines(uploads), "grades")
    return (
        lines.groupBy("file_name", "idstudent", "idsubject")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct(F.struct("term", "grade")).alias("distinct_values"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(F.col("distinct_values") >= 2)
    )


def versions(stored: DataFrame, uploads: DataFrame, table: str) -> DataFrame:
    """SCD type-2 history: one row per change of a key's non-key values.

    Consecutive entries with equal values (NULL equal to NULL) merge into the
    earlier one.  A key with a very long history is spread over many tasks.
    """
    spec = TABLES[table]
    key, values = list(spec.key), spec.value_columns
    entries = key_entries(stored, uploads, table)
    tasks = tasks_for(stored.sparkSession, stored.count() + uploads.count())
    history = collapse_repeats(entries, key, _ORDER, values, "received_at", tasks)
    return history.select(
        *key, "version", *values,
        F.col("received_at").alias("valid_from"), "valid_to", "is_current",
    )


def attempts(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """The different terms in which each key was graded, each with the grade of its newest entry."""
    entries = key_entries(stored, uploads, "grades").filter(F.col("term").isNotNull())
    entries = dealt_out(entries, stored.count() + uploads.count(), "idstudent")
    order = F.struct(*[F.col(c) for c in _ORDER])
    return entries.groupBy("idstudent", "idsubject", "term").agg(F.max_by("grade", order).alias("grade"))


def retake_history(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Keys attempted in two or more distinct terms: first and last attempt and the change."""
    per_key = attempts(stored, uploads).groupBy("idstudent", "idsubject").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("term").alias("first_term"),
        F.min_by("grade", "term").alias("first_grade"),
        F.max("term").alias("last_term"),
        F.max_by("grade", "term").alias("last_grade"),
    )
    return per_key.filter(F.col("attempts") >= 2).select(
        "idstudent", "idsubject", "attempts", "first_term", "first_grade", "last_term", "last_grade",
        (F.col("last_grade").cast("double") - F.col("first_grade").cast("double")).alias("improvement"),
    )
