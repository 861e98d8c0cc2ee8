"""Streaming jobs: same final state as the batch import, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from registrar import jobs
from registrar.schema import TABLES, UPLOAD_LINES
from registrar.streaming import uploads as S
from tests import upload_reference as ref
from tests.compare import assert_same_rows, spark_rows


def _landing(folder: str, dest: str, parts: int) -> list[str]:
    """Split the landing table into ``parts`` files, newest files first (late arrivals)."""
    table = pq.read_table(os.path.join(folder, "upload_lines.parquet"))
    names = sorted(set(table.column("file_name").to_pylist()), reverse=True)
    paths = []
    for i in range(parts):
        chosen = names[i::parts]
        part = table.filter(pc.is_in(table.column("file_name"), value_set=pa.array(chosen)))
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(part, path + ".tmp")
        paths.append(path)
    return paths


def _publish(paths):
    for p in paths:
        os.rename(p + ".tmp", p)


def _forget_last_commit(out: str) -> None:
    """Make the next start replay the last committed batch."""
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_stream_grades_restart_and_replay(spark, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = _landing(odd_dir, str(landing), 4)
    out = str(tmp_path / "out")
    source = (str(landing / "*.parquet"), str(landing))
    _publish(paths[:2])
    S.stream_keyed_uploads(spark, odd_dir, "grades", out, source, max_files_per_trigger=1)
    _publish(paths[2:])
    _forget_last_commit(out)
    final = S.stream_keyed_uploads(spark, odd_dir, "grades", out, source, max_files_per_trigger=1)
    assert_same_rows(spark_rows(final), ref.imported(odd_dir, "grades"), "streamed grades")

    # Failure counts equal counting the final merged table.
    counts = S.stream_failure_counts(spark, odd_dir, str(tmp_path / "counts"), source, 2)
    expected = {}
    for row in ref.imported(odd_dir, "grades"):
        term, grade = row[2], row[3]
        n, f = expected.get(term, (0, 0))
        expected[term] = (n + 1, f + (1 if grade is not None and grade < 4 else 0))
    rows = [(t, n, f, f / n * 100) for t, (n, f) in expected.items()]
    assert_same_rows(spark_rows(counts), rows, "failure counts")


def test_stream_students_and_volume(spark, odd_dir):
    final = jobs.stream_student_uploads(spark, odd_dir)
    assert_same_rows(spark_rows(final), ref.imported(odd_dir, "students"), "streamed students")
    volume = jobs.stream_upload_volume_hourly(spark, odd_dir)
    groups = {}
    for r in ref.distinct_lines(ref.read_table(odd_dir, "upload_lines")):
        if not ref.data_line(r):
            continue
        at = ref.to_utc(r["received_at"]).replace(minute=0, second=0, microsecond=0)
        key = (ref.target(r["file_name"]) or "other", at)
        n, files = groups.get(key, (0, set()))
        files.add(r["file_name"])
        groups[key] = (n + 1, files)
    expected = [(t, h, n, len(f)) for (t, h), (n, f) in groups.items()]
    assert_same_rows(spark_rows(volume), expected, "volume")


def test_stream_volume_survives_restart_and_replay(spark, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = _landing(odd_dir, str(landing), 3)
    out = str(tmp_path / "volume")
    source = (str(landing / "*.parquet"), str(landing))
    _publish(paths[:1])
    S.stream_upload_volume_hourly(spark, odd_dir, out, source, max_files_per_trigger=1)
    _publish(paths[1:])
    _forget_last_commit(out)
    final = S.stream_upload_volume_hourly(spark, odd_dir, out, source, max_files_per_trigger=1)
    batch = jobs.stream_upload_volume_hourly(spark, odd_dir)
    assert_same_rows(spark_rows(final), spark_rows(batch), "volume after restart")


def test_students_enter_and_leave_the_warning_list(spark, tmp_path):
    """Made-up grades: three falling terms, then a correction, then a worse one."""
    folder, landing = tmp_path / "tables", tmp_path / "landing"
    folder.mkdir()
    landing.mkdir()
    rows = {
        "departments": [("D", "Toán")], "classes": [("C", "C1", "D")], "subjects": [(s, s, 3) for s in "XYZ"],
        "students": [(s, s, None, None, "C") for s in ("21", "22")],
        "grades": [(s, x, t, g) for s in ("21", "22") for x, t, g in (("X", 1, 9.0), ("Y", 2, 7.5), ("Z", 3, 5.0))],
    }
    for table, values in rows.items():
        spark.createDataFrame(values, TABLES[table].schema).coalesce(1).write.parquet(str(folder / f"{table}.parquet"))

    def land(day: int, line: str) -> list[tuple]:
        lines = [(f"grades_{day}.csv", n, dt.datetime(2024, 1, day), text) for n, text in ((1, "header"), (2, line))]
        spark.createDataFrame(lines, UPLOAD_LINES).coalesce(1).write.parquet(str(landing / f"day{day}"))
        listed = S.stream_academic_warnings(spark, str(folder), str(tmp_path / "out"), (str(landing / "*"), str(landing)))
        return sorted((r.idstudent, r.term, r.gpa_per_term) for r in listed.collect())

    of = lambda student, last: [(student, 1, 4.0), (student, 2, 3.0), (student, 3, last)]
    assert land(3, "21,Z,3,8.8") == of("22", 1.0)
    assert land(5, "21,Z,3,5.9") == of("21", 2.0) + of("22", 1.0)
    assert land(4, "21,Z,3,9.0") == of("21", 2.0) + of("22", 1.0)  # older than the line before
    entries = spark.read.parquet(str(tmp_path / "out" / "warnings"))
    assert {r.idstudent for r in entries.filter("batch >= 0").collect()} == {"21"}


def test_current_warnings_shuffle_entries_once(spark):
    """Made-up entries: 21 left the list, 22 came back, 23 was replayed and has no names, 24 was never touched."""
    rows = [("21", "An", 1, -1), ("21", None, None, 0), ("22", "Hà", 1, -1), ("22", None, None, 0), ("22", "Hà", 2, 1), ("22", None, None, 1),
            ("23", None, 3, 0), ("23", None, 3, 0), ("23", None, None, 0), ("24", "", 1, -1), ("24", "", 2, -1)]
    current = S.current_warnings(spark.createDataFrame(rows, "idstudent string, namestudent string, term int, batch long"))
    assert sorted(map(tuple, current.collect())) == [("22", "Hà", 2), ("23", None, 3), ("24", "", 1), ("24", "", 2)]
    assert current._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_touched_students_are_found_once(spark, tmp_path):
    """Made-up lines: the students of a batch are read back, not worked out for each table that they meet."""
    landed = S.LandedLines(spark.createDataFrame([], TABLES["grades"].schema), "grades", str(tmp_path))
    lines = [("grades_1.csv", n, dt.datetime(2024, 1, 1), text) for n, text in enumerate(("header", "21,X,1,5", "21,Y,1,5", "22,X,1,5", ",X,1,5"), 1)]
    landed.add(spark.createDataFrame(lines, UPLOAD_LINES), 0)
    students = landed.touched(0, ["idstudent"])
    assert sorted(r.idstudent for r in students.collect()) == ["21", "22"]
    assert "Exchange" not in students._jdf.queryExecution().executedPlan().toString()
