"""Prerequisites and carried-over failures, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import pytest

from registrar import jobs
from registrar.plans.prerequisites import all_needed, failures_blocking_progress, subject_prerequisite_violations
from registrar.schema import GRADES, PREREQUISITES, UPLOAD_LINES
from tests import upload_reference as ref
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def attempts(folder: str) -> dict[str, dict[tuple, float | None]]:
    """Of each student the grade of every subject and term, as the newest entry has it."""
    entries = [((0,), r) for r in ref.read_table(folder, "grades")]
    entries += [((1, *ref.order(p)), p) for p in ref.valid_lines(ref.read_table(folder, "upload_lines"), "grades")]
    found = defaultdict(dict)
    for _, r in sorted(entries, key=lambda e: e[0]):
        if r["term"] is not None:
            found[r["idstudent"]][r["idsubject"], r["term"]] = r["grade"]
    return found


def test_violations(spark, folder):
    needed = defaultdict(set)
    for r in ref.read_table(folder, "prerequisites"):
        if r["idsubject"] != r["idprerequisite"]:
            needed[r["idsubject"]].add(r["idprerequisite"])
    expected = []
    for student, own in attempts(folder).items():
        first = {}
        for (subject, term), grade in own.items():
            if grade is not None and grade > 4:
                first[subject] = min(term, first.get(subject, term))
        for subject, term in own:
            expected += [(student, subject, term, p, first.get(p)) for p in needed[subject] if p not in first or first[p] >= term]
    assert_same_rows(spark_rows(jobs.subject_prerequisite_violations(spark, folder)), expected, "violations")


def test_carryover(spark, folder):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for own in attempts(folder).values():
        first = {}
        for subject, term in sorted(own, key=lambda k: k[1]):
            first.setdefault(subject, (term, own[subject, term]))
        graded = {s: (t, g < 4) for s, (t, g) in first.items() if g is not None}
        for a, b in permutations(graded, 2):
            if graded[a][0] < graded[b][0]:
                x, y = graded[a][1], graded[b][1]
                counts[a, b] = [n + more for n, more in zip(counts[a, b], (1, x, y, x and y), strict=True)]
    expected = [(*pair, n, x, y, both, both / x * 100 if x else None, (y - both) / (n - x) * 100 if n > x else None)
                for pair, (n, x, y, both) in counts.items()]
    assert_same_rows(spark_rows(jobs.subject_failure_carryover(spark, folder)), expected, "carryover")


def test_circles_and_chains(spark):
    """Made-up subjects: A and B need each other, C needs B, E needs A both directly and through D."""
    links = spark.createDataFrame([("A", "B"), ("B", "A"), ("C", "B"), ("D", "A"), ("E", "D"), ("E", "A"), ("F", "F")], PREREQUISITES)
    needed = {(r.idsubject, r.idprerequisite, r.direct) for r in all_needed(links).collect()}
    assert needed == {("A", "B", True), ("B", "A", True), ("C", "B", True), ("C", "A", False), ("D", "A", True), ("D", "B", False),
                      ("E", "D", True), ("E", "A", True), ("E", "B", False)}
    grades = spark.createDataFrame([("1", "A", 1, 3.0), ("1", "D", 2, 8.0), ("1", "F", 2, 1.0), ("2", "A", 1, 4.0), ("2", "B", 1, None)], GRADES.schema)
    blocked = failures_blocking_progress(grades, links).collect()
    assert [tuple(r) for r in blocked] == [("1", "A", 1, 3.0, 3, 2)]  # B, C and E


def test_passing_in_the_same_term_is_too_late(spark):
    links = spark.createDataFrame([("B", "A"), ("B", "C")], PREREQUISITES)
    grades = spark.createDataFrame([("1", "A", 2, 9.0), ("1", "B", 2, 9.0), ("1", "C", 1, 9.0)], GRADES.schema)
    none = spark.createDataFrame([], UPLOAD_LINES)
    assert spark_rows(subject_prerequisite_violations(grades, none, links)) == [("1", "B", 2, "A", 2)]
