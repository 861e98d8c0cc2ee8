"""Hand-made rows with NULLs, orphans and boundary grades, and their expected results.

All rows are made up for the test.  Class C9, student S9 and subject M9 are
deliberately missing from their tables.
"""

from __future__ import annotations

import pytest

from registrar.plans import browse as B
from registrar.plans import changes as C
from registrar.plans import gpa as P
from registrar.plans import reports as R
from registrar.sources.tables import AcademicTables

DEPARTMENTS = [("D1", "Computing"), ("D2", "Economics"), ("D3", "Mechanics")]
CLASSES = [("C1", "A1", "D1"), ("C2", "A2", "D1"), ("C3", "B1", "D2")]
STUDENTS = [
    ("S1", "An", "0901", "North St", "C1"), ("S2", "Binh", "0902", "north St", "C1"),
    ("S3", "Chi", None, "North Rd", "C2"), ("S4", "Dao", "0904", None, "C3"),
    ("S5", "Em", "0905", "East St", "C1"), ("S6", "Giang", "0906", "West St", "C9"),
]
SUBJECTS = [
    ("M1", "Algebra", 4), ("M2", "Databases", 4), ("M3", "Networks", 4), ("M4", "Logic", 3),
    ("M5", "Logic", 2), ("M6", "Ethics", 1), ("M7", "Seminar", 0),
]
GRADES = [
    ("S1", "M1", 1, 8.5), ("S1", "M2", 1, 9.0), ("S1", "M3", 1, 8.5), ("S1", "M4", 2, 7.0),
    ("S1", "M5", 3, 5.5), ("S1", "M6", 4, 9.0), ("S2", "M1", 1, 4.0), ("S2", "M2", 1, 9.0),
    ("S2", "M3", 1, 7.0), ("S2", "M4", 2, 9.0), ("S2", "M5", 3, 7.0), ("S2", "M6", 4, 3.9),
    ("S3", "M1", 1, 3.0), ("S3", "M2", 1, None), ("S3", "M4", 2, 5.0), ("S3", "M7", 3, 6.0),
    ("S4", "M1", 1, 8.5), ("S4", "M2", 1, 6.0), ("S4", "M3", 1, 5.0), ("S4", "M6", 1, 2.0),
    ("S4", "M9", 2, 3.0), ("S6", "M1", 1, 6.0), ("S9", "M1", 1, 10.0),
]


@pytest.fixture(scope="module")
def db(spark):
    return AcademicTables(
        departments=spark.createDataFrame(DEPARTMENTS, "iddepartment string, namedepartment string"),
        classes=spark.createDataFrame(CLASSES, "idclass string, nameclass string, iddepartment string"),
        students=spark.createDataFrame(
            STUDENTS, "idstudent string, namestudent string, phonenumber string, address string, idclass string"),
        subjects=spark.createDataFrame(SUBJECTS, "idsubject string, namesubject string, credit int"),
        grades=spark.createDataFrame(GRADES, "idstudent string, idsubject string, term int, grade float"),
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(values, digits=4):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in row) for row in values]


def test_scholarship(db):
    assert rows(R.scholarship(db, "Computing", 1), "idstudent", "total_credit") == [("S1", 12)]
    assert rows(R.scholarship(db, "Economics", 1), "idstudent", "total_credit") == [("S4", 12)]
    assert R.scholarship(db, "Nowhere", 1).count() == 0
    with pytest.raises(ValueError):
        R.scholarship(db, "Computing", "x")


def test_classify_and_top(db):
    got = rows(R.classify_students(db, "Algebra"), "idstudent", "average_grade", "classification")
    assert approx(got) == [("S1", 6.0, "Giỏi"), ("S2", 6.0, "Kém"), ("S3", 6.0, "Kém"),
                           ("S4", 6.0, "Giỏi"), ("S6", 6.0, "Giỏi")]
    got = rows(R.classify_students(db, "Databases"), "idstudent", "classification")
    assert got == [("S1", "Giỏi"), ("S2", "Giỏi"), ("S3", "Kém"), ("S4", "Kém")]
    top = [r.idstudent for r in R.top_students_all_subjects(db).filter("idsubject = 'M1'").orderBy("rank").collect()]
    assert top == ["S1", "S4", "S6", "S2", "S3"]
    assert rows(R.top_students(db, "Algebra", 1), "idstudent") == [("S1",)]
    logic = rows(R.top_students(db, "Logic"), "idsubject", "idstudent")
    assert logic == [("M4", "S1"), ("M4", "S2"), ("M4", "S3"), ("M5", "S1"), ("M5", "S2")]


def test_counts_and_means(db):
    assert rows(R.passed_subject_counts(db, 1), "idstudent", "total_passed_subjects") == [
        ("S1", 3), ("S2", 2), ("S4", 3), ("S6", 1)]
    got = approx(rows(R.credit_impact(db), "term", "gpa", "avg_credits", "rate"))
    assert got == [(1, 6.4091, 3.75, 1.7091), (2, 7.0, 3.0, 2.3333), (3, 6.1667, 1.3333, 4.625),
                   (4, 6.45, 1.0, 6.45)]
    assert approx(rows(R.class_gpa(db, "A1"), "idstudent", "gpa")) == [("S1", 7.9167), ("S2", 6.65)]
    got = approx(rows(R.subject_averages(db), "idsubject", "average_grade"))
    assert got == [("M1", 6.6667), ("M2", 6.0), ("M3", 6.8333), ("M4", 7.0), ("M5", 6.25),
                   ("M6", 4.9667), ("M7", 6.0)]


def test_failures(db):
    assert rows(R.failed_students(db, "Computing"), "idstudent", "namesubject") == [
        ("S2", "Ethics"), ("S3", "Algebra")]
    assert rows(R.failed_students(db, "Computing", "A1"), "idstudent") == [("S2",)]
    assert rows(R.failed_students(db, "Economics"), "idstudent", "namesubject") == [("S4", "Ethics")]
    assert approx(rows(R.failure_rate_by_department(db, "Computing"), "term", "failure_rate")) == [
        (1, 12.5), (4, 50.0)]
    assert approx(rows(R.failure_rate_by_department(db, "Economics"), "term", "failure_rate")) == [
        (1, 25.0), (2, 100.0)]
    assert approx(rows(R.failure_rate_by_class(db, "A1"), "term", "failure_rate")) == [(4, 50.0)]
    assert rows(R.failing_grades(db), "idstudent", "idsubject") == [
        ("S2", "M6"), ("S3", "M1"), ("S4", "M6"), ("S4", "M9")]


def test_academic_warning(db):
    first = R.academic_warning(db, "Computing")
    assert approx(rows(first, "idstudent", "term", "gpa_per_term", "decreasing_terms")) == [
        ("S1", 1, 4.0, 2), ("S1", 2, 3.0, 2), ("S1", 3, 2.0, 2), ("S1", 4, 4.0, 2)]
    latest = R.academic_warning(db, "Computing", "latest")
    assert approx(rows(latest, "idstudent", "term", "gpa_per_term")) == [
        ("S2", 1, 2.6667), ("S2", 2, 4.0), ("S2", 3, 3.0), ("S2", 4, 0.0)]


def test_scorers(db):
    top = rows(R.subject_top_scorers(db), "subject_id", "student_id")
    assert top == [("M2", "S1"), ("M2", "S2"), ("M3", "S1"), ("M4", "S2"), ("M5", "S2"),
                   ("M6", "S1"), ("M7", "S3"), ("M9", "S4")]
    bottom = rows(R.subject_bottom_scorers(db), "subject_id", "student_id")
    assert bottom == [("M1", "S3"), ("M2", "S4"), ("M3", "S4"), ("M4", "S3"), ("M5", "S1"),
                      ("M6", "S4"), ("M7", "S3"), ("M9", "S4")]


def test_lookup_search_and_deletes(spark, db):
    assert rows(B.lookup_student_grades(db, "S3"), "idsubject") == [("M1",), ("M2",), ("M4",), ("M7",)]
    assert rows(B.search_table(db, "students", "North"), "idstudent") == [("S1",), ("S3",)]
    assert rows(B.search_table(db, "grades", "3.9"), "idstudent", "idsubject") == [("S2", "M6")]
    assert B.search_table(db, "students", "").count() == 6
    deletions = spark.createDataFrame(
        [(1, None, "grades", "S3", None), (2, None, "Grades", "S1", None), (3, None, "grades", "S4", "M1")],
        "request_id long, requested_at timestamp, target_table string, first_key string, second_key string")
    kept = C.apply_grade_deletions(db, deletions)
    assert kept.count() == 18
    assert kept.filter("idstudent = 'S3' or (idstudent = 'S4' and idsubject = 'M1')").count() == 0


def test_weighted_gpa(db):
    got = approx(rows(P.student_gpa(db), "idstudent", "credits", "gpa"))
    assert got[0] == ("S1", 18, 3.6111)  # (16 + 16 + 16 + 9 + 4 + 4) / 18
    ranks = rows(P.class_rank_by_gpa(db), "idclass", "idstudent", "class_rank", "class_size")
    assert ranks[:2] == [("C1", "S1", 1, 2), ("C1", "S2", 2, 2)]
