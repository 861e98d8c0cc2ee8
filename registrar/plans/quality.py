"""Data-quality reports: dangling references, look-alike names, bad grade values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import accent_folded, folded_name
from registrar.sources.tables import AcademicTables


def _reference_check(child: DataFrame, table: str, column: str, parent: DataFrame, key: str) -> DataFrame:
    # Count the child's references first; only distinct values meet the parent.
    refs = child.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    matched = refs.join(
        parent.select(F.col(key).alias("_key"), F.lit(True).alias("_found")),
        refs[column] == F.col("_key"), "left",
    )
    orphan = F.col(column).isNotNull() & F.col("_found").isNull()
    return matched.agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    )


def referential_integrity_report(db: AcademicTables) -> DataFrame:
    """NULL and dangling references for each of the four foreign-key columns."""
    checks = [
        _reference_check(db.grades, "grades", "idstudent", db.students, "idstudent"),
        _reference_check(db.grades, "grades", "idsubject", db.subjects, "idsubject"),
        _reference_check(db.students, "students", "idclass", db.classes, "idclass"),
        _reference_check(db.classes, "classes", "iddepartment", db.departments, "iddepartment"),
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_name_report(db: AcademicTables) -> DataFrame:
    """Names held by two or more ids once case, spacing and Unicode form are folded."""
    sources = [
        ("departments", db.departments, "iddepartment", "namedepartment"),
        ("classes", db.classes, "idclass", "nameclass"),
        ("subjects", db.subjects, "idsubject", "namesubject"),
    ]
    parts = []
    for table, df, id_col, name_col in sources:
        named = df.filter(F.col(name_col).isNotNull()).select(
            F.lit(table).alias("table_name"),
            F.col(id_col).alias("_id"),
            F.col(name_col).alias("_name"),
            folded_name(F.col(name_col)).alias("folded_name"),
        )
        parts.append(named)
    names = reduce(DataFrame.unionByName, parts)
    return (
        names.groupBy("table_name", "folded_name")
        .agg(F.count_distinct("_id").alias("id_count"), F.count_distinct("_name").alias("exact_variants"))
        .filter(F.col("id_count") >= 2)
    )


def grade_value_anomalies(db: AcademicTables) -> DataFrame:
    """One row per stored grade and problem: null_grade, out_of_range, null_term, bad_term."""
    g, t = F.col("grade"), F.col("term")
    problems = F.array(
        F.when(g.isNull(), F.lit("null_grade")),
        F.when((g < F.lit(0.0)) | (g > F.lit(10.0)), F.lit("out_of_range")),
        F.when(t.isNull(), F.lit("null_term")),
        F.when((t < F.lit(1)) | (t > F.lit(10)), F.lit("bad_term")),
    )
    found = F.filter(problems, lambda p: p.isNotNull())
    return db.grades.select("idstudent", "idsubject", "term", "grade", F.explode(found).alias("problem"))


def legacy_name_conflicts(db: AcademicTables, legacy: DataFrame) -> DataFrame:
    """Legacy student and subject names that differ from the current ones for the same id."""
    students = legacy.select("idstudent", "idsubject", F.col("namestudent").alias("legacy_value")).join(
        db.students.select("idstudent", F.col("namestudent").alias("current_value")), "idstudent"
    ).withColumn("field", F.lit("namestudent"))
    subjects = legacy.select("idstudent", "idsubject", F.col("namesubject").alias("legacy_value")).join(
        db.subjects.select("idsubject", F.col("namesubject").alias("current_value")), "idsubject"
    ).withColumn("field", F.lit("namesubject"))
    both = students.unionByName(subjects).filter(
        F.col("legacy_value").isNotNull() & F.col("current_value").isNotNull()
        & (F.col("legacy_value") != F.col("current_value"))
    )
    same = accent_folded(F.col("legacy_value")) == accent_folded(F.col("current_value"))
    return both.select(
        "idstudent", "idsubject", "field", "legacy_value", "current_value",
        same.alias("same_when_folded"),
    )
