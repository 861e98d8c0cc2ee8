"""Repaired ids and text, and the demand forecast."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from registrar import jobs
from registrar.plans.planning import forecast_subject_demand
from registrar.schema import TABLES
from registrar.sources.tables import AcademicTables
from tests import upload_reference as ref
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

UPPER = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_repaired_ids(spark, scale, tmp_path):
    folder = data_dir(scale)
    known = {key: {r[0] for r in ref.imported(folder, table)} for table, key in (("students", "idstudent"), ("subjects", "idsubject"))}
    alike = {key: defaultdict(set) for key in known}
    for key, ids in known.items():
        for i in ids:
            alike[key][i.strip(" ").translate(UPPER)].add(i)

    def fixed(key, value):
        same = alike[key][value.strip(" ").translate(UPPER)]
        return value if value in known[key] else next(iter(same)) if len(same) == 1 else None

    expected, mended = [], {}
    for p in ref.valid_lines(ref.read_table(folder, "upload_lines"), "grades"):
        if p["idstudent"] in known["idstudent"] and p["idsubject"] in known["idsubject"]:
            continue
        ids = fixed("idstudent", p["idstudent"]), fixed("idsubject", p["idsubject"])
        expected.append((p["file_name"], p["line_no"], p["idstudent"], p["idsubject"], *ids, None not in ids))
        if None not in ids:
            mended[p["file_name"], p["line_no"]] = (*ids, p["term"], p["grade"])
    out = str(tmp_path / "out")
    assert_same_rows(spark_rows(jobs.repair_upload_ids(spark, folder, out)), expected, "repairs")
    assert mended

    # The grade import reads the written lines.
    from registrar.sources.uploads import parse_table_lines

    lines = parse_table_lines(spark.read.parquet(f"{out}/upload_lines.parquet"), "grades")
    got = lines.filter("key_ok").select("file_name", "line_no", *TABLES["grades"].columns)
    assert_same_rows(spark_rows(got), [(*place, *row) for place, row in mended.items()], "mended lines")


def test_text_is_normal_after_one_run(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    assert jobs.normalize_stored_text(spark, odd_dir, out).count() > 0
    stored = AcademicTables.load(spark, odd_dir)
    for table in ("departments", "classes", "subjects", "students"):
        assert spark.read.parquet(f"{out}/{table}.parquet").count() == stored.table(table).count()
    stored.grades.write.parquet(f"{out}/grades.parquet")
    assert jobs.normalize_stored_text(spark, out).count() == 0


@pytest.mark.parametrize(("scale", "semester"), [("sf0.1", 52), ("sf0.1", 51), ("sf0.01", 52), ("sf0.01", 49)])
def test_forecast_beats_the_semester_before(spark, scale, semester):
    grades = spark.read.parquet(f"{data_dir(scale)}/grades.parquet")
    when = F.substring("idstudent", 1, 2).try_cast("int") * 2 + F.col("term")
    before = {r.idsubject: r["count"] for r in grades.filter(when == semester - 1).groupBy("idsubject").count().collect()}
    rows = forecast_subject_demand(grades, semester).collect()
    assert sum(r.actual for r in rows) >= 500
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.9 * sum(abs(before.get(r.idsubject, 0) - r.actual) for r in rows)

    # What happens from the semester on changes no forecast.
    earlier = forecast_subject_demand(grades.filter(when < semester), semester).collect()
    assert {r.idsubject: r.forecast for r in earlier} == {r.idsubject: r.forecast for r in rows}
    assert all(r.actual == 0 for r in earlier)
