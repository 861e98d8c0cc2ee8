"""Applying delete requests and replaying uploads and deletes in time order.

A delete request names a table and the value of its first key column; for
grades an optional second key narrows it to one subject.  Only requests whose
target is spelled exactly like the table apply.  Nothing cascades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.fields import field_at, quoted_fields
from registrar.operators.keyed import delete_keys
from registrar.plans.imports import merge_lines
from registrar.schema import TABLES
from registrar.sources import uploads as U
from registrar.sources.tables import AcademicTables


def requests_for(deletions: DataFrame, table: str) -> DataFrame:
    """Requests aimed at ``table`` (exact spelling) that name a key."""
    return deletions.filter(
        (F.col("target_table") == F.lit(table)) & F.col("first_key").isNotNull()
    )


def apply_grade_deletions(db: AcademicTables, deletions: DataFrame) -> DataFrame:
    """Stored grades that no request removes; times are ignored."""
    reqs = requests_for(deletions, "grades")
    whole = reqs.filter(F.col("second_key").isNull()).select(F.col("first_key").alias("idstudent"))
    single = reqs.filter(F.col("second_key").isNotNull()).select(
        F.col("first_key").alias("idstudent"), F.col("second_key").alias("idsubject")
    )
    kept = delete_keys(db.grades, whole, ["idstudent"])
    return delete_keys(kept, single, ["idstudent", "idsubject"])


def apply_student_deletions(db: AcademicTables, deletions: DataFrame) -> DataFrame:
    """Stored students that no request removes; their grades are untouched."""
    reqs = requests_for(deletions, "students").select(F.col("first_key").alias("idstudent"))
    return delete_keys(db.students, reqs, ["idstudent"])


def _survivors(merged: DataFrame, deletes: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Keys whose newest event is a write; a delete at the same instant wins."""
    out = merged
    names = []
    for i, (times, on) in enumerate(deletes):
        name = f"_deleted_at_{i}"
        names.append(name)
        out = out.join(times.withColumnRenamed("deleted_at", name), on, "left")
    last_delete = F.greatest(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    alive = last_delete.isNull() | (
        F.col("received_at").isNotNull() & (F.col("received_at") > last_delete)
    )
    return out.filter(alive)


def apply_grade_changes(db: AcademicTables, parsed: DataFrame, deletions: DataFrame) -> DataFrame:
    """Stored grades after replaying parsed grade lines and grade deletes in time order."""
    spec = TABLES["grades"]
    merged = merge_lines(db.grades, parsed, "grades", keep_order=True)
    reqs = requests_for(deletions, "grades")
    whole = (
        reqs.filter(F.col("second_key").isNull())
        .groupBy(F.col("first_key").alias("idstudent"))
        .agg(F.max("requested_at").alias("deleted_at"))
    )
    single = (
        reqs.filter(F.col("second_key").isNotNull())
        .groupBy(F.col("first_key").alias("idstudent"), F.col("second_key").alias("idsubject"))
        .agg(F.max("requested_at").alias("deleted_at"))
    )
    alive = _survivors(merged, [(whole, ["idstudent"]), (single, ["idstudent", "idsubject"])])
    return alive.select(*spec.columns)


def apply_student_changes(db: AcademicTables, parsed: DataFrame, deletions: DataFrame) -> DataFrame:
    """Stored students after replaying parsed student lines and student deletes in time order."""
    spec = TABLES["students"]
    merged = merge_lines(db.students, parsed, "students", keep_order=True)
    times = (
        requests_for(deletions, "students")
        .groupBy(F.col("first_key").alias("idstudent"))
        .agg(F.max("requested_at").alias("deleted_at"))
    )
    return _survivors(merged, [(times, ["idstudent"])]).select(*spec.columns)


def erased_students(deletions: DataFrame, left: DataFrame) -> DataFrame:
    """The different ids that requests delete from the students and that ``left``, the resulting table, doesn't hold."""
    asked = requests_for(deletions, "students").select(F.col("first_key").alias("idstudent")).distinct()
    return asked.join(left.select("idstudent"), "idstudent", "left_anti")


def line_student(uploads: DataFrame) -> DataFrame:
    """Landing rows with the ``idstudent`` that a data line of a student or grade file is about, else null."""
    about = F.col("file_name").rlike("^(students|grades)_") & U.is_data_line(F.col("line_no"), F.col("line"))
    return uploads.withColumn("idstudent", F.when(about, field_at(quoted_fields(F.col("line")), 0)))
