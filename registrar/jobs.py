"""Runnable jobs: each takes a SparkSession and the folder of stored tables.

A job loads the tables it needs from ``folder`` (``<folder>/<table>.parquet``),
runs one query and returns its DataFrame.  Jobs that persist a table write it
under the session's shared checkpoint folder and return it read back.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions import grading as G
from registrar.plans import admin as A
from registrar.plans import analytics, audit, calibration, charts, exports, models, planning, prerequisites, repairs
from registrar.plans import browse as B
from registrar.plans import changes as C
from registrar.plans import gpa as P
from registrar.plans import history as H
from registrar.plans import imports as I
from registrar.plans import quality as Q
from registrar.plans import reports as R
from registrar.operators.keyed import keys_to_meet, upsert
from registrar.schema import TABLES
from registrar.plans.completeness import missing_grade_entries as missing_entries
from registrar.plans.term_end import STANDING_REPORTS, changed_entries, summarize_term_end
from registrar.sources import database as D
from registrar.sources import uploads as U
from registrar.streaming import uploads as S
from registrar.sources.tables import AcademicTables, new_output_folder, write_and_reload, write_table


def _db(spark: SparkSession, folder: str) -> AcademicTables:
    return AcademicTables.load(spark, folder)


def _database(spark: SparkSession, database: str | None) -> str:
    """The named catalog database, created if need be; without a name a new one."""
    database = database or f"academic_{uuid.uuid4().hex}"
    D.create_database(spark, database)
    return database


# Menu reports ---------------------------------------------------------------

def scholarship(spark: SparkSession, folder: str, department: str = G.DEFAULT_DEPARTMENT,
                term: int = 1) -> DataFrame:
    return R.scholarship(_db(spark, folder), department, term)


def classify_students(spark: SparkSession, folder: str,
                      subject: str = G.DEFAULT_SUBJECT) -> DataFrame:
    return R.classify_students(_db(spark, folder), subject)


def top_students(spark: SparkSession, folder: str, subject: str = G.DEFAULT_SUBJECT,
                 k: int = 10) -> DataFrame:
    return R.top_students(_db(spark, folder), subject, k)


def passed_subject_counts(spark: SparkSession, folder: str, term: int = 1) -> DataFrame:
    return R.passed_subject_counts(_db(spark, folder), term)


def credit_impact(spark: SparkSession, folder: str) -> DataFrame:
    return R.credit_impact(_db(spark, folder))


def class_gpa(spark: SparkSession, folder: str, class_name: str = G.DEFAULT_CLASS) -> DataFrame:
    return R.class_gpa(_db(spark, folder), class_name)


def failed_students(spark: SparkSession, folder: str, department: str = G.DEFAULT_DEPARTMENT,
                    class_name: str | None = None) -> DataFrame:
    return R.failed_students(_db(spark, folder), department, class_name)


def failure_rate_by_department(spark: SparkSession, folder: str,
                               department: str = G.DEFAULT_DEPARTMENT) -> DataFrame:
    return R.failure_rate_by_department(_db(spark, folder), department)


def failure_rate_by_class(spark: SparkSession, folder: str,
                          class_name: str = G.DEFAULT_CLASS) -> DataFrame:
    return R.failure_rate_by_class(_db(spark, folder), class_name)


def academic_warning(spark: SparkSession, folder: str, department: str = G.DEFAULT_DEPARTMENT,
                     terms: str = "first") -> DataFrame:
    return R.academic_warning(_db(spark, folder), department, terms)


def failing_grades(spark: SparkSession, folder: str) -> DataFrame:
    return R.failing_grades(_db(spark, folder))


def subject_averages(spark: SparkSession, folder: str) -> DataFrame:
    return R.subject_averages(_db(spark, folder))


def subject_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return R.subject_top_scorers(_db(spark, folder))


def subject_bottom_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return R.subject_bottom_scorers(_db(spark, folder))


def failure_rate_pivot(spark: SparkSession, folder: str,
                       department: str = G.DEFAULT_DEPARTMENT) -> DataFrame:
    return R.failure_rate_pivot(_db(spark, folder), department)


# All-groups variants ---------------------------------------------------------

def scholarship_all_departments(spark: SparkSession, folder: str) -> DataFrame:
    return R.scholarship_all_departments(_db(spark, folder))


def classify_students_all_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return R.classify_students_all_subjects(_db(spark, folder))


def top_students_all_subjects(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_students_all_subjects(_db(spark, folder), k)


def class_gpa_all_classes(spark: SparkSession, folder: str) -> DataFrame:
    return R.class_gpa_all_classes(_db(spark, folder))


def failure_rates_all_departments(spark: SparkSession, folder: str) -> DataFrame:
    return R.failure_rates_all_departments(_db(spark, folder))


def failure_rates_all_classes(spark: SparkSession, folder: str) -> DataFrame:
    return R.failure_rates_all_classes(_db(spark, folder))


def academic_warning_all_departments(spark: SparkSession, folder: str) -> DataFrame:
    return R.academic_warning_all_departments(_db(spark, folder))


# GPA and statistics ------------------------------------------------------------

def term_gpa(spark: SparkSession, folder: str) -> DataFrame:
    return P.term_gpa(_db(spark, folder))


def cumulative_gpa_by_term(spark: SparkSession, folder: str) -> DataFrame:
    return P.cumulative_gpa_by_term(_db(spark, folder))


def class_rank_by_gpa(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_rank_by_gpa(_db(spark, folder))


def student_gpa(spark: SparkSession, folder: str) -> DataFrame:
    return P.student_gpa(_db(spark, folder))


def top_n_students(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return P.top_n_students(_db(spark, folder), n)


def student_transcript(spark: SparkSession, folder: str) -> DataFrame:
    return P.student_transcript(_db(spark, folder))


def credit_progress(spark: SparkSession, folder: str) -> DataFrame:
    return P.credit_progress(_db(spark, folder))


def department_term_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.department_term_summary(_db(spark, folder))


def pass_rate_by_subject_term(spark: SparkSession, folder: str) -> DataFrame:
    return P.pass_rate_by_subject_term(_db(spark, folder))


def subject_grade_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.subject_grade_histogram(_db(spark, folder))


# Browsing -----------------------------------------------------------------------

def lookup_student_grades(spark: SparkSession, folder: str, student_id: str | None = None) -> DataFrame:
    return B.lookup_student_grades(_db(spark, folder), student_id)


def lookup_student(spark: SparkSession, folder: str, student_id: str | None = None) -> DataFrame:
    return B.lookup_student(_db(spark, folder), student_id)


def search_students(spark: SparkSession, folder: str, text: str = "Hà") -> DataFrame:
    return B.search_table(_db(spark, folder), "students", text)


def search_grades(spark: SparkSession, folder: str, text: str = "3.9") -> DataFrame:
    return B.search_table(_db(spark, folder), "grades", text)


def search_subjects(spark: SparkSession, folder: str, text: str = "thống kê") -> DataFrame:
    return B.search_table(_db(spark, folder), "subjects", text)


def search_departments(spark: SparkSession, folder: str, text: str = "Kinh") -> DataFrame:
    return B.search_table(_db(spark, folder), "departments", text)


def search_classes(spark: SparkSession, folder: str, text: str = "KTH21") -> DataFrame:
    return B.search_table(_db(spark, folder), "classes", text)


def preview_students(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return B.preview_students(_db(spark, folder), n)


def report_parameter_values(spark: SparkSession, folder: str) -> DataFrame:
    return B.report_parameter_values(_db(spark, folder))


def subject_roster(spark: SparkSession, folder: str,
                   subject: str | None = G.DEFAULT_SUBJECT) -> DataFrame:
    return B.subject_roster(_db(spark, folder), subject)


def largest_enrolment_subject(spark: SparkSession, folder: str) -> DataFrame:
    return B.largest_enrolment_subject(_db(spark, folder))


def largest_enrolment_class(spark: SparkSession, folder: str) -> DataFrame:
    return B.largest_enrolment_class(_db(spark, folder))


def headcount_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return B.headcount_by_department(_db(spark, folder))


def headcount_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return B.headcount_by_class(_db(spark, folder))


# Data quality -------------------------------------------------------------------

def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.referential_integrity_report(_db(spark, folder))


def duplicate_name_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_name_report(_db(spark, folder))


def grade_value_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return Q.grade_value_anomalies(_db(spark, folder))


def legacy_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return Q.legacy_name_conflicts(db, db.legacy_grades())


# Uploads and imports --------------------------------------------------------------

def _import(spark: SparkSession, folder: str, table: str, out: str | None = None) -> DataFrame:
    """Merge uploads into ``table``, write it and its quarantine, return it read back."""
    db = _db(spark, folder)
    merged, rejected = I.import_files(db, db.uploads(), table)
    out = out or new_output_folder(spark, f"import_{table}")
    write_table(rejected, f"{out}/quarantine")
    return write_and_reload(merged, f"{out}/{table}")


def import_grade_files(spark: SparkSession, folder: str) -> DataFrame:
    return _import(spark, folder, "grades")


def import_student_files(spark: SparkSession, folder: str) -> DataFrame:
    return _import(spark, folder, "students")


def import_class_files(spark: SparkSession, folder: str) -> DataFrame:
    return _import(spark, folder, "classes")


def import_subject_files(spark: SparkSession, folder: str) -> DataFrame:
    return _import(spark, folder, "subjects")


def import_department_files(spark: SparkSession, folder: str) -> DataFrame:
    return _import(spark, folder, "departments")


def upload_quarantine(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Report every problem of the uploaded lines, as a table beside the imported ones of ``database``."""
    report = I.upload_quarantine(_db(spark, folder).uploads())
    return D.save_table(report, _database(spark, database), "upload_quarantine")


def report_changes_after_import(spark: SparkSession, folder: str) -> DataFrame:
    """Who enters or leaves the scholarship and warning lists because of the uploads."""
    db = _db(spark, folder)
    out = new_output_folder(spark, "report_changes_after_import")
    uploads = db.uploads()
    imported = {t: write_and_reload(I.merge_uploads(db.table(t), uploads, t), f"{out}/{t}") for t in TABLES}
    return changed_entries(db, AcademicTables(**imported))


def end_of_term_run(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Import all uploads into a database, run and store the standing reports there, and sum them up.

    The database gets the five tables, ``rejected_lines`` with the lines that
    the imports refused, and a table for each report.  Where it exists, the run
    starts from its tables instead of those in ``folder``; the same uploads then
    change nothing.
    """
    uploads = _db(spark, folder).uploads()
    again = database is not None and D.has_table(spark, database, "grades")
    stored = AcademicTables.in_database(spark, database) if again else _db(spark, folder)
    database = _database(spark, database)
    rejected = []
    for table in TABLES:
        merged, refused = I.import_files(stored, uploads, table)
        D.save_table(merged, database, table)
        rejected.append(refused.select(F.lit(table).alias("target_table"), "*"))
    D.save_table(reduce(DataFrame.unionByName, rejected), database, "rejected_lines")
    imported = AcademicTables.in_database(spark, database)
    sums = write_and_reload(R.term_sums(imported), new_output_folder(spark, "term_sums"))
    reports = {name: D.save_table(report(imported, sums=sums), database, name) for name, report in STANDING_REPORTS.items()}
    return summarize_term_end(reports)


def upload_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return I.upload_file_summary(_db(spark, folder).uploads())


def strict_grade_validation(spark: SparkSession, folder: str) -> DataFrame:
    return I.strict_grade_validation(_db(spark, folder).uploads())


def parse_grade_lines_unquoted(spark: SparkSession, folder: str) -> DataFrame:
    return I.parse_grade_lines_unquoted(_db(spark, folder).uploads())


# Deletes and replays -----------------------------------------------------------------

def _written(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    return write_and_reload(df, f"{new_output_folder(spark, job)}/{table}")


def apply_grade_deletions(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return _written(spark, C.apply_grade_deletions(db, db.deletions()), "apply_grade_deletions", "grades")


def apply_student_deletions(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return _written(spark, C.apply_student_deletions(db, db.deletions()), "apply_student_deletions", "students")


def apply_grade_changes(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    out = new_output_folder(spark, "apply_grade_changes")
    parsed = I.parsed_once(db.uploads(), "grades")
    write_table(U.rejected_lines(parsed), f"{out}/quarantine")
    return write_and_reload(C.apply_grade_changes(db, parsed, db.deletions()), f"{out}/grades")


def apply_student_changes(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    out = new_output_folder(spark, "apply_student_changes")
    parsed = I.parsed_once(db.uploads(), "students")
    write_table(U.rejected_lines(parsed), f"{out}/quarantine")
    return write_and_reload(C.apply_student_changes(db, parsed, db.deletions()), f"{out}/students")


def erase_deleted_students(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the tables that hold student data to ``<out>/<table>.parquet`` without that of deleted students.

    Returns the rows removed from each table per erased student.
    """
    db = _db(spark, folder)
    out = out or new_output_folder(spark, "erase_deleted_students")
    left = C.apply_student_changes(db, U.parse_table_lines(db.uploads(), "students"), db.deletions())
    erased = write_and_reload(C.erased_students(db.deletions(), left), f"{out}/erased")
    ids = keys_to_meet(erased)
    tables = {"students": db.students, "grades": db.grades, "legacy_grades": db.legacy_grades(), "upload_lines": C.line_student(db.uploads())}
    report = erased
    for (name, rows), count in zip(tables.items(), ("student_rows", "grade_rows", "legacy_rows", "upload_rows"), strict=True):
        kept = rows.join(ids, "idstudent", "left_anti")
        write_table(kept.drop("idstudent") if name == "upload_lines" else kept.select(*rows.columns), f"{out}/{name}.parquet")
        removed = rows.join(ids, "idstudent", "left_semi").groupBy("idstudent").agg(F.count(F.lit(1)).alias(count))
        report = report.join(removed, "idstudent", "left").fillna(0, [count])
    return report


# History ---------------------------------------------------------------------------

def superseded_grade_lines(spark: SparkSession, folder: str) -> DataFrame:
    return H.superseded_grade_lines(_db(spark, folder).uploads())


def conflicting_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    return H.conflicting_upload_rows(_db(spark, folder).uploads())


def grade_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return _written(spark, H.versions(db.grades, db.uploads(), "grades"), "grade_history", "grade_history")


def student_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return _written(spark, H.versions(db.students, db.uploads(), "students"), "student_history", "student_history")


def retake_history(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return H.retake_history(db.grades, db.uploads())


def grade_change_audit_by_user(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return audit.grade_change_audit(db, U.parse_table_lines(db.uploads(), "grades"))


def grades_as_of_month_end(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return audit.grades_as_of_month_end(db, I.parsed_once(db.uploads(), "grades"))


def missing_grade_entries(spark: SparkSession, folder: str, share: float = 0.8) -> DataFrame:
    db = _db(spark, folder)
    return missing_entries(db.students, db.grades, share)


# Prerequisites and planning ----------------------------------------------------------------

def failures_blocking_progress(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return prerequisites.failures_blocking_progress(db.grades, db.landing("prerequisites"))


def subject_prerequisite_violations(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return prerequisites.subject_prerequisite_violations(db.grades, db.uploads(), db.landing("prerequisites"))


def subject_failure_carryover(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return prerequisites.subject_failure_carryover(db.grades, db.uploads())


def forecast_subject_demand(spark: SparkSession, folder: str, semester: int = 52) -> DataFrame:
    return planning.forecast_subject_demand(_db(spark, folder).grades, semester)


# Repairs ------------------------------------------------------------------------------------

def repair_upload_ids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Report grade lines with unknown ids; write those that can be mended to ``<out>/upload_lines.parquet``."""
    db = _db(spark, folder)
    out = out or new_output_folder(spark, "repair_upload_ids")
    report = write_and_reload(repairs.repair_upload_ids(db, db.uploads()), f"{out}/report")
    write_table(repairs.repaired_lines(report), f"{out}/upload_lines.parquet")
    return report.drop("received_at", "raw_term", "raw_grade")


def normalize_stored_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the tables that hold text to ``<out>/<table>.parquet`` in one form; return what changed."""
    db = _db(spark, folder)
    out = out or new_output_folder(spark, "normalize_stored_text")
    rewritten = {}
    for table in repairs.TEXT_COLUMNS:
        both = write_and_reload(repairs.normalized_text(db.table(table), table), f"{out}/compared/{table}")
        write_table(both.select(*TABLES[table].columns), f"{out}/{table}.parquet")
        rewritten[table] = both
    return repairs.changed_cells(rewritten)


def export_database_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save all five tables as CSV files that the import reads back; return each stored row's line.

    A database rebuilt from older uploads lacks every later change; one rebuilt from these files doesn't.
    """
    db = _db(spark, folder)
    return exports.export_tables({table: db.table(table) for table in TABLES}, out or new_output_folder(spark, "export_database_csv"))


# Catalog and maintenance ---------------------------------------------------------------

def create_academic_schema(spark: SparkSession, folder: str,
                           namespace: str = A.DEFAULT_NAMESPACE) -> DataFrame:
    """Create the namespace and five empty keyed tables; return their columns."""
    _db(spark, folder)  # the snapshot folder must hold readable tables
    A.create_namespace(spark, namespace, new_output_folder(spark, "catalog"))
    return A.catalog_columns(spark, namespace)


def rebuild_database(spark: SparkSession, folder: str,
                     namespace: str = A.DEFAULT_NAMESPACE) -> DataFrame:
    """Drop and recreate the namespace, then load every table as its import does."""
    db = _db(spark, folder)
    uploads = db.uploads()
    out = new_output_folder(spark, "rebuild_database")
    A.drop_namespace(spark, namespace)
    A.create_namespace(spark, namespace, f"{out}/catalog")
    for table in TABLES:
        merged, rejected = I.import_files(db, uploads, table)
        write_table(rejected, f"{out}/quarantine/{table}")
        A.load_table(spark, namespace, table, merged)
    return A.row_counts(spark, namespace)


def drop_phone_column(spark: SparkSession, folder: str, table: str = "students",
                      column: str = "phonenumber") -> DataFrame:
    changed = A.drop_column(_db(spark, folder), table, column)
    return _written(spark, changed, f"drop_column_{column}", table)


def add_email_column(spark: SparkSession, folder: str, table: str = "students",
                     column: str = "email", data_type: str = "string", default=None) -> DataFrame:
    changed = A.add_column(_db(spark, folder), table, column, data_type, default)
    return _written(spark, changed, f"add_column_{column}", table)


def denormalize_classes(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, A.denormalize_classes(_db(spark, folder)), "wide_layout", "classes")


def denormalize_students(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, A.denormalize_students(_db(spark, folder)), "wide_layout", "students")


def denormalize_grades(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, A.denormalize_grades(_db(spark, folder)), "wide_layout", "grades")


def migrate_legacy_grades(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    legacy = db.legacy_grades()
    out = new_output_folder(spark, "migrate_legacy_grades")
    write_table(Q.legacy_name_conflicts(db, legacy), f"{out}/legacy_name_conflicts")
    return write_and_reload(A.migrate_legacy_grades(db, legacy), f"{out}/grades")


def materialize_failed_students(spark: SparkSession, folder: str,
                                department: str = G.DEFAULT_DEPARTMENT,
                                class_name: str | None = None,
                                database: str | None = None) -> DataFrame:
    """Save the failing-students report as a table of ``database``, replacing an earlier one, and read it back."""
    report = R.failed_students(_db(spark, folder), department, class_name)
    return D.save_table(report, _database(spark, database), "failed_students")


def save_student_gpa(spark: SparkSession, folder: str, class_name: str = G.DEFAULT_CLASS,
                     database: str | None = None) -> DataFrame:
    """Upsert the class GPA report into the student_gpa table of ``database``, keyed by idstudent."""
    report = R.class_gpa(_db(spark, folder), class_name)
    database = _database(spark, database)
    if D.has_table(spark, database, "student_gpa"):
        report = upsert(spark.table(f"`{database}`.student_gpa"), report, ["idstudent"])
    return D.save_table(report, database, "student_gpa")


# Charts and display ---------------------------------------------------------------------

def failure_rate_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return charts.failure_rate_chart_series(_db(spark, folder))


def credit_impact_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return charts.credit_impact_chart_series(_db(spark, folder))


def credit_impact_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return charts.credit_impact_rounded(_db(spark, folder))


# Sketches, sampling and models ------------------------------------------------------------

def approx_distinct_students_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_students_per_subject(_db(spark, folder).uploads())


def approx_grade_quantiles_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_grade_quantiles_by_subject(_db(spark, folder))


def stratified_grade_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return analytics.stratified_grade_sample(_db(spark, folder), fraction, seed)


def subject_difficulty_calibration(spark: SparkSession, folder: str) -> DataFrame:
    effects = calibration.fit_grade_effects(_db(spark, folder).grades)
    return calibration.subject_difficulty(effects)


def student_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    return models.student_clusters(_db(spark, folder), k)


def predict_academic_warning(spark: SparkSession, folder: str) -> DataFrame:
    return models.predict_academic_warning(_db(spark, folder))


def predict_subject_grades(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    return models.predict_subject_grades(db, db.uploads())


# Streams ------------------------------------------------------------------------------------

def stream_grade_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return S.stream_keyed_uploads(spark, folder, "grades")


def stream_student_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return S.stream_keyed_uploads(spark, folder, "students")


def stream_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.stream_failure_counts(spark, folder)


def stream_academic_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return S.stream_academic_warnings(spark, folder)


def stream_upload_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return S.stream_upload_volume_hourly(spark, folder)


# Further reports -------------------------------------------------------------------------------

def cohort_term_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.cohort_term_summary(_db(spark, folder))


def probation_list(spark: SparkSession, folder: str, threshold: float = 2.0) -> DataFrame:
    return P.probation_list(_db(spark, folder), threshold)
