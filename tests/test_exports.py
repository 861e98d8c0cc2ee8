"""CSV files of the stored tables."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from registrar import jobs
from registrar.plans.exports import csv_lines, export_tables
from registrar.plans.imports import merge_uploads
from registrar.schema import TABLES
from registrar.sources.tables import AcademicTables
from registrar.sources.uploads import read_exported_files
from tests.conftest import data_dir


def written(value) -> str:
    if value is None or isinstance(value, float) and not np.isfinite(value):
        return ""
    if isinstance(value, float):
        return np.format_float_positional(np.float32(value), unique=True, trim="0")
    text = re.sub("\r\n|\r|\n", " ", str(value))
    return '"' + text.replace('"', '""') + '"' if re.search('[,"]', text) else text


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_each_stored_row_becomes_a_line(spark, scale, tmp_path):
    db = AcademicTables.load(spark, data_dir(scale))
    expected = Counter()
    for table, spec in TABLES.items():
        for row in db.table(table).select(*spec.columns).collect():
            expected[table, row[0], row[1] if len(spec.key) > 1 else None, ",".join(map(written, row))] += 1
    got = jobs.export_database_csv(spark, data_dir(scale), str(tmp_path / "out"))
    assert Counter(map(tuple, got.collect())) == expected


def test_grades_of_any_size_read_back(spark):
    grades = [0.1, 8.0, -0.0, 7.25, 1e-3, 1.4e-45, 3.4028235e38, 16777216.0, 1.17549435e-38, 123456.79, 2e-3, float("nan"), float("inf"), None]
    grades += np.random.default_rng(1).integers(0, 2**31 - 2**24, 2000).astype(np.int32).view(np.float32).astype(float).tolist()
    rows = [(str(i), "s", None, g) for i, g in enumerate(grades)]
    lines = {r.first_key: r.line for r in csv_lines(spark.createDataFrame(rows, TABLES["grades"].schema), "grades").collect()}
    for i, _, _, grade in rows:
        got = lines[i].removeprefix(f"{i},s,,")
        # Two decimals may be equally short and equally near.
        assert len(got) == len(written(grade)) and "e" not in got.lower()
        assert got == written(grade) or np.float32(got) == np.float32(grade)


def test_importing_the_files_restores_the_tables(spark, tmp_path):
    made = {  # Made-up rows with everything that needs quotes.
        "departments": [("d1", 'The "best", they say'), (" d2 ", " spaces "), ("d3", None), ('"', ",")],
        "grades": [("a", "x", 1, 8.1), ("a", "y", None, None), ("b", "x", -3, 1e-5)],
        "subjects": [],
    }
    tables = {table: spark.createDataFrame(rows, TABLES[table].schema) for table, rows in made.items()}
    export_tables(tables, str(tmp_path / "out"))
    for table, stored in tables.items():
        uploads = read_exported_files(spark, str(tmp_path / "out" / table))
        assert [r.line for r in uploads.filter("line_no = 1").collect()] == [",".join(TABLES[table].columns)]
        again = merge_uploads(stored.limit(0), uploads, table)
        assert Counter(map(tuple, again.collect())) == Counter(map(tuple, stored.collect()))
