"""Replays, deletes and change history against the plain-Python restatement."""

from __future__ import annotations

from collections import Counter

from registrar import jobs
from tests import upload_reference as ref
from tests.compare import assert_same_rows, spark_rows


def _deletion_times(folder, table):
    out = []
    for d in ref.read_table(folder, "deletions"):
        if d["target_table"] == table and d["first_key"] is not None:
            out.append((d["first_key"], d["second_key"], ref.to_utc(d["requested_at"])))
    return out


def _replay(folder, table):
    cols = ref.COLUMNS[table]
    k = ref.KEYS[table]
    events = {}
    for r in ref.read_table(folder, table):
        key = tuple(r[c] for c in cols[:k])
        events.setdefault(key, []).append(((0, None), "write", tuple(r[c] for c in cols)))
    for p in ref.valid_lines(ref.read_table(folder, "upload_lines"), table):
        key = tuple(p[c] for c in cols[:k])
        events.setdefault(key, []).append(((1, ref.order(p) + (0,)), "write", tuple(p[c] for c in cols)))
    dels = _deletion_times(folder, table)
    out = []
    for key, evs in events.items():
        for first, second, at in dels:
            if first == key[0] and (k == 1 or second is None or second == key[1]):
                # At equal times a deletion comes after a line.
                evs.append(((1, (at, "￿", 2**31, 1)), "delete", None))
        evs.sort(key=lambda e: e[0])
        last_write = [e for e in evs if e[1] == "write"][-1]
        if evs[-1][1] == "write":
            out.append(last_write[2])
    return out


def test_apply_changes(spark, odd_dir):
    got = jobs.apply_grade_changes(spark, odd_dir)
    assert_same_rows(spark_rows(got), _replay(odd_dir, "grades"), "grade changes")
    got = jobs.apply_student_changes(spark, odd_dir)
    assert_same_rows(spark_rows(got), _replay(odd_dir, "students"), "student changes")


def test_apply_deletions(spark, odd_dir):
    dels = _deletion_times(odd_dir, "grades")
    expected = [
        tuple(r[c] for c in ref.COLUMNS["grades"])
        for r in ref.read_table(odd_dir, "grades")
        if not any(f == r["idstudent"] and (s is None or s == r["idsubject"]) for f, s, _ in dels)
    ]
    assert_same_rows(spark_rows(jobs.apply_grade_deletions(spark, odd_dir)), expected, "grade deletes")


def _entries(folder, table):
    cols = ref.COLUMNS[table]
    k = ref.KEYS[table]
    entries = {}
    for r in ref.read_table(folder, table):
        entries.setdefault(tuple(r[c] for c in cols[:k]), []).append(((0,), None, tuple(r[c] for c in cols[k:])))
    for p in ref.valid_lines(ref.read_table(folder, "upload_lines"), table):
        entries.setdefault(tuple(p[c] for c in cols[:k]), []).append(
            ((1,) + ref.order(p), p["received_at"], tuple(p[c] for c in cols[k:])))
    for v in entries.values():
        v.sort(key=lambda e: e[0])
    return entries


def test_history(spark, odd_dir):
    for table, job in (("grades", jobs.grade_history_scd2), ("students", jobs.student_history_scd2)):
        expected = []
        for key, evs in _entries(odd_dir, table).items():
            kept = []
            for e in evs:
                if not kept or kept[-1][2] != e[2]:
                    kept.append(e)
            for i, e in enumerate(kept):
                valid_to = kept[i + 1][1] if i + 1 < len(kept) else None
                if table == "grades":
                    expected.append((*key, i + 1, *e[2], e[1], valid_to, i + 1 == len(kept)))
                else:
                    expected.append((*key, i + 1, *e[2], e[1], valid_to, i + 1 == len(kept)))
        assert_same_rows(spark_rows(job(spark, odd_dir)), expected, f"{table} history")


def test_retakes_superseded_conflicts(spark, odd_dir):
    retakes = []
    for key, evs in _entries(odd_dir, "grades").items():
        by_term = {}
        for e in evs:
            term, grade = e[2]
            if term is not None:
                by_term[term] = grade
        if len(by_term) >= 2:
            lo, hi = min(by_term), max(by_term)
            imp = None if by_term[lo] is None or by_term[hi] is None else by_term[hi] - by_term[lo]
            retakes.append((*key, len(by_term), lo, by_term[lo], hi, by_term[hi], imp))
    assert_same_rows(spark_rows(jobs.retake_history(spark, odd_dir)), retakes, "retakes")

    lines = ref.valid_lines(ref.read_table(odd_dir, "upload_lines"), "grades")
    per_key = {}
    for p in lines:
        per_key.setdefault((p["idstudent"], p["idsubject"]), []).append(p)
    superseded = []
    for key, ps in per_key.items():
        w = max(ps, key=ref.order)
        for p in ps:
            if p is w:
                continue
            superseded.append((p["file_name"], p["line_no"], p["received_at"], *key, p["term"], p["grade"],
                               w["file_name"], w["line_no"], w["term"], w["grade"],
                               p["term"] == w["term"] and p["grade"] == w["grade"]))
    assert_same_rows(spark_rows(jobs.superseded_grade_lines(spark, odd_dir)), superseded, "superseded")

    groups = {}
    for p in lines:
        groups.setdefault((p["file_name"], p["idstudent"], p["idsubject"]), []).append(p)
    conflicts = [
        (*g, len(ps), len({(p["term"], p["grade"]) for p in ps}),
         min(p["line_no"] for p in ps), max(p["line_no"] for p in ps))
        for g, ps in groups.items() if len({(p["term"], p["grade"]) for p in ps}) >= 2
    ]
    assert_same_rows(spark_rows(jobs.conflicting_upload_rows(spark, odd_dir)), conflicts, "conflicts")


def test_deleted_students_are_erased(spark, odd_dir, tmp_path):
    left = {r[0] for r in _replay(odd_dir, "students")}
    erased = {first for first, _, _ in _deletion_times(odd_dir, "students")} - left
    tables = {name: ref.read_table(odd_dir, name) for name in ("students", "grades", "legacy_grades", "upload_lines")}

    def student(name, row):
        if name != "upload_lines":
            return row["idstudent"]
        about = row["file_name"].startswith(("students_", "grades_")) and ref.data_line(row)
        return ref.parse(row, "students")["idstudent"] if about else None

    removed = {name: Counter(student(name, r) for r in rows) for name, rows in tables.items()}
    expected = [(i, *(removed[name][i] for name in tables)) for i in erased]
    out = str(tmp_path / "out")
    assert_same_rows(spark_rows(jobs.erase_deleted_students(spark, odd_dir, out)), expected, "erased")
    for name, rows in tables.items():
        got = spark.read.parquet(f"{out}/{name}.parquet")
        kept = [tuple(ref.to_utc(v) for v in r.values()) for r in rows if student(name, r) not in erased]
        assert_same_rows(spark_rows(got.select(*rows[0])), kept, name)

    # A second run finds nothing left to erase.
    for name in ("departments", "classes", "subjects", "deletions"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    assert_same_rows(spark_rows(jobs.erase_deleted_students(spark, out)), [(i, 0, 0, 0, 0) for i in erased], "second run")
