"""Browsing the stored tables: lookups, search, previews, rosters and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions import grading as G
from registrar.functions.text import contains_text
from registrar.schema import TABLES
from registrar.sources.tables import AcademicTables


def _first_student_id(db: AcademicTables) -> DataFrame:
    """One row: the smallest idstudent, computed by Spark (no driver round trip)."""
    return db.students.agg(F.min("idstudent").alias("idstudent"))


def lookup_student_grades(db: AcademicTables, student_id: str | None = None) -> DataFrame:
    """All stored grades of one student, by exact match on idstudent.

    Without ``student_id`` the smallest stored idstudent is used.  A literal
    id is a filter Parquet can push down to the scan.
    """
    if student_id is not None:
        return db.grades.filter(F.col("idstudent") == F.lit(student_id))
    return db.grades.join(_first_student_id(db), "idstudent", "left_semi")


def lookup_student(db: AcademicTables, student_id: str | None = None) -> DataFrame:
    """One student's record with its class and department names (left joins)."""
    if student_id is not None:
        one = db.students.filter(F.col("idstudent") == F.lit(student_id))
    else:
        one = db.students.join(_first_student_id(db), "idstudent", "left_semi")
    return (
        one.join(db.classes, "idclass", "left")
        .join(db.departments, "iddepartment", "left")
        .select("idstudent", "namestudent", "phonenumber", "address", "idclass",
                "nameclass", "iddepartment", "namedepartment")
    )


def search_table(db: AcademicTables, table: str, text: str) -> DataFrame:
    """Rows of ``table`` where any cell, rendered as text, contains ``text``."""
    df = db.table(table)
    cols = [F.col(c) for c in TABLES[table].columns]
    return df.filter(contains_text(cols, text))


def preview_students(db: AcademicTables, n: int = 20) -> DataFrame:
    """The first ``n`` students by idstudent in code-point order."""
    return db.students.orderBy(F.col("idstudent").asc()).limit(n)


def report_parameter_values(db: AcademicTables) -> DataFrame:
    """Distinct (kind, value, parent) choices for the reports' parameters."""
    null = F.lit(None).cast("string")
    departments = db.departments.filter(F.col("namedepartment").isNotNull()).select(
        F.lit("department").alias("kind"), F.col("namedepartment").alias("value"), null.alias("parent")
    )
    classes = (
        db.classes.filter(F.col("nameclass").isNotNull())
        .join(db.departments, "iddepartment")
        .select(F.lit("class").alias("kind"), F.col("nameclass").alias("value"),
                F.col("namedepartment").alias("parent"))
    )
    subjects = db.subjects.filter(F.col("namesubject").isNotNull()).select(
        F.lit("subject").alias("kind"), F.col("namesubject").alias("value"), null.alias("parent")
    )
    terms = db.grades.filter(F.col("term").isNotNull()).select(
        F.lit("term").alias("kind"), F.col("term").cast("string").alias("value"), null.alias("parent")
    ).distinct()
    return departments.unionByName(classes).unionByName(subjects).unionByName(terms).distinct()


def subject_roster(db: AcademicTables, subject: str | None = G.DEFAULT_SUBJECT) -> DataFrame:
    """Students graded in a subject named ``subject``, or every student without one."""
    students = db.students.select("idstudent", "namestudent", "idclass")
    if subject is None:
        return students
    ids = db.subjects.filter(F.col("namesubject") == F.lit(subject)).select("idsubject")
    graded = db.grades.join(ids, "idsubject", "left_semi").select("idstudent")
    return students.join(graded, "idstudent", "left_semi")


def _keep_max(counts: DataFrame, col: str) -> DataFrame:
    top = counts.agg(F.max(col).alias(col))
    return counts.join(top, col, "left_semi")


def largest_enrolment_subject(db: AcademicTables) -> DataFrame:
    """The known subject(s) graded for the most distinct students, ties kept."""
    counts = (
        db.grades.select("idsubject", "idstudent")
        .groupBy("idsubject")
        .agg(F.count_distinct("idstudent").alias("student_count"))
        .join(db.subjects.select("idsubject", "namesubject"), "idsubject")
    )
    return _keep_max(counts, "student_count").select("idsubject", "namesubject", "student_count")


def _students_per_class(db: AcademicTables) -> DataFrame:
    return db.students.groupBy("idclass").agg(F.count(F.lit(1)).alias("student_count"))


def largest_enrolment_class(db: AcademicTables) -> DataFrame:
    """The class(es) with the most students, ties kept."""
    counts = _students_per_class(db).join(db.classes.select("idclass", "nameclass"), "idclass")
    return _keep_max(counts, "student_count").select("idclass", "nameclass", "student_count")


def headcount_by_class(db: AcademicTables) -> DataFrame:
    """Students per class row, 0 for classes without students."""
    return db.classes.join(_students_per_class(db), "idclass", "left").select(
        "idclass", "nameclass", "iddepartment",
        F.coalesce(F.col("student_count"), F.lit(0)).cast("long").alias("student_count"),
    )


def headcount_by_department(db: AcademicTables) -> DataFrame:
    """Students per department row through their class, 0 when none."""
    per_dept = (
        _students_per_class(db)
        .join(db.classes.select("idclass", "iddepartment"), "idclass")
        .groupBy("iddepartment")
        .agg(F.sum("student_count").alias("student_count"))
    )
    return db.departments.join(per_dept, "iddepartment", "left").select(
        "iddepartment", "namedepartment",
        F.coalesce(F.col("student_count"), F.lit(0)).cast("long").alias("student_count"),
    )
