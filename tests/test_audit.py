"""The history of single grades, against a replay of all events in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from registrar import jobs
from tests import upload_reference as ref
from tests.compare import assert_same_rows, spark_rows


def events_by_key(folder: str) -> dict[tuple, list]:
    """Of every key its events in order: (time, kind, ...), values or None, and the row they come from."""
    events = defaultdict(list)
    for r in ref.read_table(folder, "grades"):
        events[r["idstudent"], r["idsubject"]].append(((0,), (r["term"], r["grade"]), None))
    for p in ref.valid_lines(ref.read_table(folder, "upload_lines"), "grades"):
        place = (1, p["received_at"], 0, p["file_name"], p["line_no"])
        events[p["idstudent"], p["idsubject"]].append((place, (p["term"], p["grade"]), p))
    by_student = defaultdict(list)
    for key in events:
        by_student[key[0]].append(key)
    for d in ref.read_table(folder, "deletions"):
        if d["target_table"] == "grades" and d["first_key"] is not None:
            for key in by_student[d["first_key"]]:
                if d["second_key"] in (None, key[1]):
                    events[key].append(((1, ref.to_utc(d["requested_at"]), 1, "", d["request_id"]), None, d))
    for own in events.values():
        own.sort(key=lambda e: e[0])
    return events


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def test_audit_lists_every_change(spark, folder):
    files = {r["file_name"]: r for r in ref.read_table(folder, "upload_files")}
    users = {r["request_id"]: r["username"] for r in ref.read_table(folder, "deletion_users")}
    expected, last = [], {}
    for key, events in events_by_key(folder).items():
        state, n = None, 0
        for _, now, origin in events:
            if origin is not None and now != state:
                n += 1
                action = "insert" if state is None else "delete" if now is None else "update"
                line = "file_name" in origin
                sender = files.get(origin.get("file_name"), {})
                expected.append((*key, n, ref.to_utc(origin["received_at" if line else "requested_at"]), action,
                                 *(state or (None, None)), *(now or (None, None)),
                                 sender.get("username") if line else users.get(origin["request_id"]), sender.get("source_system"),
                                 origin.get("file_name"), origin.get("line_no"), origin.get("request_id")))
            state = now
        last[key] = state
    got = jobs.grade_change_audit_by_user(spark, folder)
    assert_same_rows(spark_rows(got), expected, "audit")
    assert any(r[4] == "delete" for r in expected)
    final = [(*key, *state) for key, state in last.items() if state is not None]
    assert_same_rows(spark_rows(jobs.apply_grade_changes(spark, folder)), final, "last state")


def test_month_ends(spark, folder):
    classes = {r["idclass"]: r["iddepartment"] for r in ref.read_table(folder, "classes")}
    known = {r["iddepartment"] for r in ref.read_table(folder, "departments")}
    department = {r["idstudent"]: classes.get(r["idclass"]) for r in ref.read_table(folder, "students")}
    times = [p["received_at"] for p in ref.valid_lines(ref.read_table(folder, "upload_lines"), "grades")]
    month, last, months = min(times).replace(day=1).date(), max(times).date(), []
    while month <= last:
        months.append(month)
        month = (month + dt.timedelta(days=32)).replace(day=1)
    counts = defaultdict(lambda: [0, 0])
    for key, events in events_by_key(folder).items():
        place = department.get(key[0])
        if place not in known:
            continue
        for month in months:
            end = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time())
            before = [e for e in events if e[0] == (0,) or e[0][1] < end]
            if before and before[-1][1] is not None:
                counts[month, place][0] += 1
                grade = before[-1][1][1]
                counts[month, place][1] += grade is not None and grade < 4
    expected = [(*group, n, bad, bad / n * 100) for group, (n, bad) in counts.items()]
    assert_same_rows(spark_rows(jobs.grades_as_of_month_end(spark, folder)), expected, "month ends")
