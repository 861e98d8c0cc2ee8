"""Imports, quarantine and upload reports against the plain-Python restatement."""

from __future__ import annotations

import pytest

from registrar import jobs
from tests import upload_reference as ref
from tests.compare import assert_same_rows, spark_rows

TABLE_JOBS = {
    "grades": jobs.import_grade_files,
    "students": jobs.import_student_files,
    "classes": jobs.import_class_files,
    "subjects": jobs.import_subject_files,
    "departments": jobs.import_department_files,
}


@pytest.mark.parametrize("table", sorted(TABLE_JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_import_matches_reference(spark, table, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    df = TABLE_JOBS[table](spark, folder)
    assert df.columns == ref.COLUMNS[table]
    assert_same_rows(spark_rows(df), ref.imported(folder, table), f"import {table} {scale}")


def test_import_is_idempotent(spark, odd_dir, tmp_path):
    from registrar.plans.imports import merge_uploads
    from registrar.sources.tables import AcademicTables

    db = AcademicTables.load(spark, odd_dir)
    uploads = db.uploads()
    first = merge_uploads(db.grades, uploads, "grades")
    path = str(tmp_path / "grades")
    first.write.parquet(path)
    stored = spark.read.parquet(path)
    second = merge_uploads(stored, uploads, "grades")
    assert_same_rows(spark_rows(second), spark_rows(stored), "rerun")


def test_quarantine_and_summary(spark, odd_dir):
    uploads = ref.read_table(odd_dir, "upload_lines")
    expected_problems = []
    for r in ref.distinct_lines(uploads):
        if not ref.data_line(r):
            continue
        t = ref.target(r["file_name"])
        if t is None:
            expected_problems.append((r["file_name"], r["line_no"], "unknown_file"))
            continue
        p = ref.parse(r, t)
        cols = ref.COLUMNS[t]
        probs = set()
        if any(p["raw_" + c] is None for c in cols[: ref.KEYS[t]]):
            probs.add("null_key")
        if p["n_fields"] < len(cols):
            probs.add("short_row")
        if p["n_fields"] > len(cols):
            probs.add("extra_fields")
        for c in cols:
            raw = p["raw_" + c]
            if raw is not None and ((c in ref.INTS and not ref.INT_RE.match(raw))
                                    or (c in ref.FLOATS and not ref.DEC_RE.match(raw))):
                probs.add("bad_number")
        expected_problems += [(r["file_name"], r["line_no"], pr) for pr in probs]
    got = jobs.upload_quarantine(spark, odd_dir)
    assert_same_rows(spark_rows(got), expected_problems, "quarantine")

    summary = {}
    for r in uploads:
        s = summary.setdefault(r["file_name"], {"rows": 0, "lines": {}})
        s["rows"] += 1
        s["lines"][r["line_no"]] = r
    expected = []
    for name, s in summary.items():
        t = ref.target(name)
        lines = list(s["lines"].values())
        data = [r for r in lines if ref.data_line(r)]
        rejected = 0
        if t is not None:
            rejected = sum(
                1 for r in data
                if any(ref.parse(r, t)["raw_" + c] is None for c in ref.COLUMNS[t][: ref.KEYS[t]])
            )
        expected.append((name, t, ref.to_utc(lines[0]["received_at"]), len(lines), len(data),
                         rejected, s["rows"] - len(lines)))
    got = jobs.upload_file_summary(spark, odd_dir)
    assert_same_rows(spark_rows(got), expected, "file summary")


def test_strict_and_unquoted_parsing(spark, odd_dir):
    uploads = ref.distinct_lines(ref.read_table(odd_dir, "upload_lines"))
    strict, plain = [], []
    for r in uploads:
        if not r["file_name"].startswith("grades_") or r["line_no"] == 1:
            continue
        fields = r["line"].split(",")
        vals = [(fields[i] if i < len(fields) and fields[i] != "" else None) for i in range(4)]
        plain.append((r["file_name"], r["line_no"], vals[0], vals[1],
                      ref.typed("term", vals[2]), ref.typed("grade", vals[3])))
        if r["line"].strip(" ") == "":
            continue
        p = ref.parse(r, "grades")
        ok = (p["n_fields"] >= 4 and p["idstudent"] is not None and p["idsubject"] is not None
              and p["term"] is not None and p["grade"] is not None)
        strict.append((r["file_name"], r["line_no"], "accepted" if ok else "rejected",
                       *(p[c] if ok else None for c in ref.COLUMNS["grades"])))
    assert_same_rows(spark_rows(jobs.strict_grade_validation(spark, odd_dir)), strict, "strict")
    assert_same_rows(spark_rows(jobs.parse_grade_lines_unquoted(spark, odd_dir)), plain, "unquoted")
