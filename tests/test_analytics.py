"""Sketches, sampling and models: bounds, exact solves and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from registrar import jobs
from registrar.plans.calibration import fit_grade_effects
from registrar.plans.models import holdout_grade_error, warning_examples
from registrar.sources.tables import AcademicTables
from tests import upload_reference as ref
from tests.conftest import duck


def test_approx_distinct_within_bounds(spark, sf_dir):
    exact: dict[str, set] = {}
    for p in ref.valid_lines(ref.read_table(sf_dir, "upload_lines"), "grades"):
        exact.setdefault(p["idsubject"], set()).add(p["idstudent"])
    got = {r.idsubject: r.approx_students for r in jobs.approx_distinct_students_per_subject(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    close = 0
    for subject, students in exact.items():
        err = abs(got[subject] - len(students))
        assert err <= 0.15 * len(students) + 1
        close += err <= 0.05 * len(students)
    assert close >= 0.95 * len(exact)


def test_quantiles_rank_error(spark, sf_dir):
    grades: dict[str, list[float]] = {}
    for r in ref.read_table(sf_dir, "grades"):
        if r["grade"] is not None:
            grades.setdefault(r["idsubject"], []).append(ref.f32(r["grade"]))
    rows = jobs.approx_grade_quantiles_by_subject(spark, sf_dir).collect()
    assert {r.idsubject for r in rows} == set(grades)
    for r in rows:
        values = np.array(grades[r.idsubject])
        n = len(values)
        assert r.graded == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


def test_stratified_sample_bounds_and_reproducible(spark, sf_dir):
    first = jobs.stratified_grade_sample(spark, sf_dir)
    again = jobs.stratified_grade_sample(spark, sf_dir)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in again.collect())
    con = duck(sf_dir)
    strata = dict(con.execute(
        "SELECT c.iddepartment, count(*) FROM grades g LEFT JOIN students s ON g.idstudent = s.idstudent "
        "LEFT JOIN classes c ON s.idclass = c.idclass GROUP BY 1").fetchall())
    got: dict = {}
    for row in a:
        got[row[4]] = got.get(row[4], 0) + 1
    f = 0.01
    for stratum, n in strata.items():
        k = got.get(stratum, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, (stratum, n, k)


def test_difficulty_matches_dense_solve(spark, small_dir):
    got = {r.idsubject: r for r in jobs.subject_difficulty_calibration(spark, small_dir).collect()}
    rows = [r for r in ref.read_table(small_dir, "grades")
            if r["grade"] is not None and 0 <= r["grade"] <= 10]
    students = sorted({r["idstudent"] for r in rows})
    subjects = sorted({r["idsubject"] for r in rows})
    si = {s: i for i, s in enumerate(students)}
    ji = {j: len(students) + i for i, j in enumerate(subjects)}
    m = float(np.mean([r["grade"] for r in rows]))
    a = np.eye(len(students) + len(subjects))
    y = np.zeros(len(students) + len(subjects))
    for r in rows:
        s, j, g = si[r["idstudent"]], ji[r["idsubject"]], r["grade"] - m
        a[s, s] += 1
        a[j, j] += 1
        a[s, j] += 1
        a[j, s] += 1
        y[s] += g
        y[j] += g
    x = np.linalg.solve(a, y)
    assert set(got) == set(subjects)
    for j in subjects:
        assert abs(got[j].difficulty + x[ji[j]]) < 1e-3
        assert got[j].graded == sum(1 for r in rows if r["idsubject"] == j)


def _auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l]
    neg = [s for s, l in zip(scores, labels) if not l]
    order = sorted(pos + neg)
    rank = {}
    for i, s in enumerate(order):
        rank.setdefault(s, []).append(i + 1)
    mean_rank = {s: sum(v) / len(v) for s, v in rank.items()}
    return (sum(mean_rank[s] for s in pos) - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_warning_prediction_auc(spark, sf_dir):
    probs = {r.idstudent: r.probability for r in jobs.predict_academic_warning(spark, sf_dir).collect()}
    labels = {r.idstudent: r.label for r in warning_examples(AcademicTables.load(spark, sf_dir)).collect()}
    assert set(probs) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in probs.values())
    ids = sorted(probs)
    assert _auc([probs[i] for i in ids], [labels[i] == 1.0 for i in ids]) >= 0.65


def test_grade_prediction_beats_the_mean(spark, sf_dir):
    rows = jobs.predict_subject_grades(spark, sf_dir).collect()
    assert rows and all(0 <= r.predicted_grade <= 10 for r in rows)
    stored = {(r["idstudent"], r["idsubject"]) for r in ref.read_table(sf_dir, "grades")}
    assert not any((r.idstudent, r.idsubject) in stored for r in rows)
    score = holdout_grade_error(AcademicTables.load(spark, sf_dir)).first()
    assert score.rows > 0 and score.model_rmse < score.mean_rmse


def test_clusters_cover_graded_students(spark, small_dir):
    rows = jobs.student_clusters(spark, small_dir, 4).collect()
    graded = {r["idstudent"] for r in ref.read_table(small_dir, "grades") if r["grade"] is not None and 0 <= r["grade"] <= 10}
    assert {r.idstudent for r in rows} == graded
    assert {r.cluster for r in rows} <= set(range(4))


def test_clusters_are_not_made_of_outliers(spark, sf_dir):
    sizes = jobs.student_clusters(spark, sf_dir).groupBy("cluster").count().collect()
    assert len(sizes) == 6 and min(r["count"] for r in sizes) >= 20


def test_unfinished_calibration_is_an_error(spark, small_dir):
    with pytest.raises(ArithmeticError):
        fit_grade_effects(AcademicTables.load(spark, small_dir).grades, max_iter=1)
