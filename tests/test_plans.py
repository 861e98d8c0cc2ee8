"""Physical plans: pushdown, pruning, top-k limits and no slow operators."""

from __future__ import annotations

import contextlib
import io

import pytest

from registrar import jobs
from registrar.plans import reference_sql_names


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scholarship_pushes_filters_and_prunes(spark, sf_dir):
    text = plan(jobs.scholarship(spark, sf_dir))
    assert "EqualTo(term,1)" in text and "GreaterThan(grade" in text
    assert "EqualTo(namedepartment" in text
    assert "address" not in text and "phonenumber" not in text


def test_top_k_limits_before_the_shuffle(spark, sf_dir):
    text = plan(jobs.top_students_all_subjects(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_subject_means_are_aggregated_not_windowed(spark, sf_dir):
    text = plan(jobs.classify_students_all_subjects(spark, sf_dir))
    assert "Window [" not in text
    assert "partial_avg" in text


def test_lookup_by_id_is_pushed_to_the_scan(spark, sf_dir):
    from registrar.plans.browse import lookup_student_grades
    from registrar.sources.tables import AcademicTables

    text = plan(lookup_student_grades(AcademicTables.load(spark, sf_dir), "2000000001"))
    assert "EqualTo(idstudent,2000000001)" in text


@pytest.mark.parametrize("name", reference_sql_names())
def test_no_cartesian_or_python_in_sql_queries(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    if name not in ("duplicate_name_report", "legacy_name_conflicts"):
        assert "EvalPython" not in text


def test_subject_means_join_never_shuffles_rows_by_subject(spark, sf_dir):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.classify_students_all_subjects(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert "SortMergeJoin" not in text
