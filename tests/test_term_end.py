"""Closing a term: imports, reports and summary over a catalog database."""

from __future__ import annotations

import uuid
from collections import defaultdict

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from registrar import jobs
from registrar.plans import reference_sql
from registrar.plans.reports import scholarship_all_departments
from registrar.schema import TABLES
from registrar.sources.database import save_table
from registrar.sources.tables import AcademicTables
from tests import upload_reference as ref
from tests.compare import assert_same_rows, spark_rows
from tests.imported import imported_database


@pytest.fixture
def database(spark):
    name = f"test_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def plain_summary(folder: str) -> list[tuple]:
    """The summary from tables imported in plain Python and reports stated in SQL."""
    con = imported_database(folder)

    def rows(name):
        return con.execute(f"SELECT * FROM ({reference_sql(name).rstrip().rstrip(';')})").df().astype(object).where(lambda f: f.notna(), None).to_dict("records")

    groups = defaultdict(lambda: [0, 0, 0.0, 0])
    for r in rows("scholarship_all_departments"):
        groups[r["namedepartment"], r["term"]][0] += 1
    for r in rows("failure_rates_all_departments"):
        groups[r["namedepartment"], r["term"]][1:3] = r["failed_rows"], r["failure_rate"]
    for r in rows("academic_warning_all_departments"):
        groups[r["namedepartment"], r["term"]][3] += 1
    return [(*group, *values) for group, values in groups.items()]


def test_reports_see_an_imported_grade(spark, database):
    """Made-up rows: a pass that arrives as an upload earns the scholarship."""
    create = spark.createDataFrame
    jobs._database(spark, database)
    save_table(create([("D", "Toán")], TABLES["departments"].schema), database, "departments")
    save_table(create([("C", "C1", "D")], TABLES["classes"].schema), database, "classes")
    save_table(create([("21", "An", None, None, "C")], TABLES["students"].schema), database, "students")
    save_table(create([("S", "Đại số", 12)], TABLES["subjects"].schema), database, "subjects")
    grades = save_table(create([("21", "S", 1, 3.0)], TABLES["grades"].schema), database, "grades")
    assert scholarship_all_departments(AcademicTables.in_database(spark, database)).count() == 0
    save_table(grades.withColumn("grade", grades.grade + 5), database, "grades")
    assert scholarship_all_departments(AcademicTables.in_database(spark, database)).count() == 1


class NamedTables(DataSource):
    """A connector for the test that finds tables by name."""

    @classmethod
    def name(cls):
        return "named_tables"

    def schema(self):
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reversed(TABLES[self.options["table"]].schema.fields))

    def reader(self, schema):
        key = self.options["keyspace"]

        class Rows(DataSourceReader):
            def read(self, partition):
                yield tuple(key if f.dataType.simpleString() == "string" else 1 for f in schema.fields)

        return Rows()


def test_tables_of_a_connector(spark):
    spark.dataSource.register(NamedTables)
    db = AcademicTables.connect(spark, "named_tables", {"keyspace": "school"})
    assert spark_rows(db.classes) == [("school", "school", "school")]
    assert db.subjects.columns == TABLES["subjects"].columns


def test_saved_reports_are_replaced(spark, sf_dir, database):
    first = jobs.materialize_failed_students(spark, sf_dir, database=database).count()
    assert first > 0
    assert jobs.materialize_failed_students(spark, sf_dir, database=database).count() == first
    assert jobs.materialize_failed_students(spark, sf_dir, department="none", database=database).count() == 0
    assert spark.table(f"{database}.failed_students").count() == 0
    one = spark_rows(jobs.save_student_gpa(spark, sf_dir, database=database))
    assert_same_rows(spark_rows(jobs.save_student_gpa(spark, sf_dir, database=database)), one, "gpa")


def test_rebuilt_database_holds_the_imports(spark, odd_dir, database):
    counts = {r.table_name: r.row_count for r in jobs.rebuild_database(spark, odd_dir, database).collect()}
    for table in TABLES:
        expected = ref.imported(odd_dir, table)
        assert counts[table] == len(expected)
        assert_same_rows(spark_rows(spark.table(f"{database}.{table}")), expected, table)
