"""Loading uploaded CSV files into the stored tables, and reports on the uploads.

An import parses a table's data lines by position, rejects lines whose key is
missing, keeps the newest line per key (received_at, then file_name, then
line_no) and lets it replace the stored row.  Lines are split once and reduced
to one per key before they meet the stored rows.  Rerunning an import on its own output changes
nothing, because the same lines win again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions import fields as FX
from registrar.operators.keyed import upsert
from registrar.schema import TABLES
from registrar.sources import uploads as U
from registrar.sources.tables import AcademicTables, new_output_folder, write_and_reload

# The numeric columns of each table and how they are typed.
NUMERIC_COLUMNS = {"grades": {"term": "int", "grade": "float"}, "subjects": {"credit": "int"}}


def merge_lines(stored: DataFrame, parsed: DataFrame, table: str, keep_order: bool = False) -> DataFrame:
    """The stored table after every valid one of the parsed lines of ``table`` is applied."""
    spec = TABLES[table]
    return upsert(stored.select(*spec.columns), U.valid_lines(parsed), spec.key, U.LINE_ORDER, keep_order)


def merge_uploads(stored: DataFrame, uploads: DataFrame, table: str) -> DataFrame:
    """The stored table after every valid uploaded line of ``table`` is applied."""
    return merge_lines(stored, U.parse_table_lines(uploads, table), table)


def parsed_once(uploads: DataFrame, table: str) -> DataFrame:
    """Parsed lines of ``table``, written for jobs that use both the valid and the rejected ones."""
    return write_and_reload(U.parse_table_lines(uploads, table), new_output_folder(uploads.sparkSession, "parsed_lines"))


def import_files(db: AcademicTables, uploads: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(merged table, rejected upload rows) for one target table."""
    parsed = parsed_once(uploads, table)
    return merge_lines(db.table(table), parsed, table), U.rejected_lines(parsed)


def upload_quarantine(uploads: DataFrame) -> DataFrame:
    """Every problem found in the data lines, one row per (file_name, line_no, problem)."""
    lines = U.distinct_lines(uploads).filter(U.is_data_line(F.col("line_no"), F.col("line")))
    target = U.target_of(F.col("file_name"))
    fields = FX.quoted_fields(F.col("line"))
    lines = lines.select("file_name", "line_no", target.alias("_target"), fields.alias("_fields"))
    n = F.size("_fields")
    branches = []
    for table, spec in TABLES.items():
        is_table = F.col("_target") == F.lit(table)
        key_missing = reduce(
            lambda a, b: a | b,
            [FX.field_at(F.col("_fields"), spec.columns.index(k)).isNull() for k in spec.key],
        )
        bad_number = F.lit(False)
        for col, kind in NUMERIC_COLUMNS.get(table, {}).items():
            raw = FX.field_at(F.col("_fields"), spec.columns.index(col))
            bad_number = bad_number | U.numeric_problem(raw, kind)
        width = len(spec.columns)
        branches += [
            F.when(is_table & key_missing, F.lit("null_key")),
            F.when(is_table & (n < F.lit(width)), F.lit("short_row")),
            F.when(is_table & (n > F.lit(width)), F.lit("extra_fields")),
            F.when(is_table & bad_number, F.lit("bad_number")),
        ]
    branches.append(F.when(F.col("_target").isNull(), F.lit("unknown_file")))
    problems = F.filter(F.array(*branches), lambda p: p.isNotNull())
    return lines.select("file_name", "line_no", F.explode(F.array_distinct(problems)).alias("problem"))


def upload_file_summary(uploads: DataFrame) -> DataFrame:
    """One row per uploaded file: target, arrival, line counts, rejects and repeats."""
    per_line = uploads.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("received_at").alias("received_at"),
        F.max("line").alias("line"),
    )
    target = U.target_of(F.col("file_name"))
    data = U.is_data_line(F.col("line_no"), F.col("line"))
    fields = FX.quoted_fields(F.col("line"))
    missing_key = F.lit(False)
    for table, spec in TABLES.items():
        absent = reduce(
            lambda a, b: a | b,
            [FX.field_at(fields, spec.columns.index(k)).isNull() for k in spec.key],
        )
        missing_key = F.when(target == F.lit(table), absent).otherwise(missing_key)
    return per_line.groupBy("file_name").agg(
        F.first(target).alias("target_table"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & target.isNotNull() & missing_key).alias("rejected_lines"),
        F.sum(F.col("_copies") - F.lit(1)).cast("long").alias("repeated_rows"),
    )


def strict_grade_validation(uploads: DataFrame) -> DataFrame:
    """Form-style typing of grade lines: any missing or bad value rejects the line."""
    parsed = U.parse_table_lines(U.distinct_lines(uploads), "grades", keep_raw=True)
    ok = (
        (F.col("n_fields") >= F.lit(4))
        & F.col("idstudent").isNotNull() & F.col("idsubject").isNotNull()
        & F.coalesce(FX.valid_integer(F.col("raw_term")), F.lit(False))
        & F.coalesce(FX.valid_decimal(F.col("raw_grade")), F.lit(False))
    )
    # A valid pattern can still overflow an INT; such a line is not accepted.
    ok = ok & F.col("term").isNotNull() & F.col("grade").isNotNull()

    def keep(c: str):
        return F.when(ok, F.col(c)).alias(c)

    return parsed.select(
        "file_name", "line_no",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        keep("idstudent"), keep("idsubject"), keep("term"), keep("grade"),
    )


def parse_grade_lines_unquoted(uploads: DataFrame) -> DataFrame:
    """The older plain split of grade lines at every comma; one row per line, no rejects."""
    lines = U.distinct_lines(uploads).filter(
        F.col("file_name").startswith("grades_") & (F.col("line_no") != F.lit(1))
    )
    fields = FX.plain_fields(F.col("line"))

    def at(i: int):
        return FX.field_at(fields, i)

    return lines.select(
        "file_name", "line_no",
        at(0).alias("idstudent"), at(1).alias("idsubject"),
        FX.to_int(at(2)).alias("term"), FX.to_float(at(3)).alias("grade"),
    )
