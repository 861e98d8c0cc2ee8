"""Large tables: shuffles are dealt out by the number of rows, and rows are shuffled no more often than needed."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from registrar.functions.fields import shortest_decimal
from registrar.operators import keyed
from registrar.operators.ranking import collapse_repeats
from registrar.plans.gpa import department_term_summary
from registrar.plans.history import versions
from registrar.plans.models import student_clusters
from registrar.plans.prerequisites import subject_failure_carryover
from registrar.plans.reports import academic_warning_all_departments, classify_students_all_subjects, scholarship_all_departments, term_sums
from registrar.plans.term_end import STANDING_REPORTS, moved_entries
from registrar.sources.tables import AcademicTables, write_and_reload
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture
def db(spark, small_dir, monkeypatch):
    """The smallest tables, with so few rows to a task that they count as large."""
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    return AcademicTables.load(spark, small_dir)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def dealt(db) -> str:
    return f", {db.grades.count() // 100 + 1}), REPARTITION_BY_NUM"


def test_grades_are_dealt_out_by_their_number(db):
    for report in (department_term_summary, classify_students_all_subjects, academic_warning_all_departments, scholarship_all_departments):
        assert dealt(db) in plan(report(db)), report.__name__


def test_clusters_have_every_graded_student_once(db):
    rows = student_clusters(db, 3).select("idstudent").collect()
    expected = db.grades.filter("grade BETWEEN 0 AND 10").select("idstudent").distinct().count()
    assert len(rows) == len(set(rows)) == expected


def test_subject_names_are_not_shuffled_with_grades(db):
    exchanged = plan(classify_students_all_subjects(db)).split("REPARTITION_BY_NUM")[1].split("FileScan")[0]
    assert "namesubject" not in exchanged


def test_both_lists_shuffle_the_same_grades(spark, db):
    both = scholarship_all_departments(db).select("idstudent").union(academic_warning_all_departments(db).select("idstudent"))
    both.collect()
    text = plan(both)
    assert "ReusedExchange" in text[:text.index("Initial Plan")]


def test_comparing_lists_shuffles_the_grades_of_each_state_once(spark, db):
    """Made-up states: one without the grades of the first term, one in which students have no id or come twice."""
    first = replace(db, grades=db.grades.filter("term > 1"))
    odd = replace(db, students=db.students.unionByName(db.students.limit(50)), grades=db.grades.unionByName(spark.createDataFrame([(None, None, 1, 9.0), (None, "X", None, None)], db.grades.schema)))
    for before, after in ((db, first), (first, odd)):
        moved = moved_entries(before, after)
        rows = {tuple(r) for r in moved.collect()}
        shuffled = re.findall(r"^[ :+-]*Exchange .*REPARTITION_BY_NUM", plan(moved).split("Initial Plan")[0], re.M)
        assert len(shuffled) == 2
        lists = [{("scholarship", r.idstudent, r.term) for r in scholarship_all_departments(s).collect()} | {("academic_warning", r.idstudent, None) for r in academic_warning_all_departments(s).collect()} for s in (before, after)]
        assert rows == {(*e, "left" if e in lists[0] else "entered") for e in lists[0] ^ lists[1]} and rows


def test_reports_from_written_sums_do_not_read_grades(spark, db, tmp_path):
    """Made-up oddities: subjects that come twice or lack a credit, and grades without a term, value or id."""
    twice = db.subjects.limit(200).unionByName(spark.createDataFrame([("S0", "Toán", None)], db.subjects.schema))
    student = db.students.first().idstudent
    more = [(student, "S0", None, 2.0), (student, "S0", 1, None), (student, None, 1, 1.0), (None, "S0", 1, 1.0), (None, None, None, None)]
    odd = replace(db, subjects=db.subjects.unionByName(twice), grades=db.grades.unionByName(spark.createDataFrame(more, db.grades.schema)))
    sums = write_and_reload(term_sums(odd), str(tmp_path / "sums"))
    for report in STANDING_REPORTS.values():
        from_sums = report(odd, sums=sums)
        assert "grades.parquet" not in plan(from_sums)
        rows = spark_rows(from_sums)
        assert rows
        assert_same_rows(rows, spark_rows(report(odd)), report.__name__)


def test_sorting_the_warning_list_does_not_judge_students_again(db):
    sorted_rows = plan(academic_warning_all_departments(db)).split("rangepartitioning")[1]
    assert "REPARTITION_BY_COL" in sorted_rows[:sorted_rows.index("Window")]


def test_a_list_to_work_on_is_not_dealt_out_again(db):
    ordered, loose = (academic_warning_all_departments(db, ordered=o) for o in (True, False))
    assert "rangepartitioning" not in plan(loose) and "REPARTITION_BY_COL" not in plan(loose)
    assert sorted(map(str, loose.collect())) == sorted(map(str, ordered.collect()))


def test_history_shuffles_entries_once(db):
    windows = plan(versions(db.grades, db.landing("upload_lines"), "grades"))
    assert windows.count("REPARTITION_BY_NUM") == 1 and "_part" not in windows


def test_long_histories_equal_short_ones(spark):
    rows = [("long", i, float(i), i // 3 % 2) for i in range(900)] + [(f"k{j}", i, float(i), i % 2) for j in range(20) for i in range(4)]
    df = spark.createDataFrame([*rows, (None, 1, 1.0, 1)], "k string, o int, t double, v int")
    collapsed = partial(collapse_repeats, df, ["k"], ["o"], ["v"], "t", 8)
    short, spread = (sorted(map(tuple, collapsed(most=most).collect())) for most in (1_000_000, 100))
    assert short == spread and len(short) == 300 + 80


def test_pairs_of_subjects_need_no_functions_per_row(db):
    assert "filter(firsts" not in plan(subject_failure_carryover(db.grades, db.landing("upload_lines")))


def test_one_decimal_place_reads_back(spark):
    values = [7.3, 0.1, -0.5, 10.0, 0.0, -0.0, 99999.9, 100000.1, 0.05, 8.25, 16777216.0, 1e-7]
    df = spark.createDataFrame([(v,) for v in values], "v float").select(shortest_decimal(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == ["7.3", "0.1", "-0.5", "10.0", "0.0", "-0.0", "99999.9", "100000.1", "0.05", "8.25", "16777216.0", "0.0000001"]
