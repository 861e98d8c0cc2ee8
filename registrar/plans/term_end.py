"""The reports that close a term, over imported tables, and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.keyed import keys_to_meet
from registrar.plans import reports as R
from registrar.sources.tables import AcademicTables, new_output_folder, write_and_reload

#: The standing reports, by the name of the table that keeps each.
STANDING_REPORTS = {
    "scholarships": R.scholarship_all_departments,
    "failure_rates": R.failure_rates_all_departments,
    "academic_warnings": R.academic_warning_all_departments,
}


def summarize_term_end(reports: dict[str, DataFrame]) -> DataFrame:
    """Scholarships, failures and warnings per department name and term.

    Departments that share a name merge, and NULL names and terms are groups of
    their own.  A group has 0 where a report has no row for it.
    """
    group = ["namedepartment", "term"]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    scholarships = reports["scholarships"].select(*group, one.alias("scholarships"), none.alias("warned_students"), none.alias("failed_rows"), F.lit(0.0).alias("failure_rate"))
    warned = reports["academic_warnings"].select(*group, none.alias("scholarships"), one.alias("warned_students"), none.alias("failed_rows"), F.lit(0.0).alias("failure_rate"))
    failed = reports["failure_rates"].select(*group, none.alias("scholarships"), none.alias("warned_students"), "failed_rows", "failure_rate")
    return scholarships.unionByName(warned).unionByName(failed).groupBy(*group).agg(
        F.sum("scholarships").alias("scholarships"), F.sum("failed_rows").alias("failed_rows"),
        F.sum("failure_rate").alias("failure_rate"), F.sum("warned_students").alias("warned_students"))


def moved_entries(before: AcademicTables, after: AcademicTables) -> DataFrame:
    """The entries of the scholarship and warning lists that only one of two states of the tables has."""
    def entries(db: AcademicTables, state: str) -> DataFrame:
        size = db.grades.count()
        # A union keeps the columns of its first part; named anew, they don't hide that both lists shuffle the same grades.
        student, term = (F.col(c).alias(c) for c in ("idstudent", "term"))
        scholarships = R.scholarship_all_departments(db, size=size).select(F.lit("scholarship").alias("report"), student, term)
        warned = R.academic_warning_all_departments(db, size).select(F.lit("academic_warning").alias("report"), "idstudent", F.lit(None).cast("int").alias("term"))
        return scholarships.unionByName(warned.distinct()).withColumn("state", F.lit(state))

    both = entries(before, "left").unionByName(entries(after, "entered"))
    return both.groupBy("report", "idstudent", "term").agg(F.min("state").alias("change"), F.max("state").alias("other")).filter("change = other").drop("other")


def changed_entries(before: AcademicTables, after: AcademicTables) -> DataFrame:
    """Who enters or leaves the scholarship and warning lists between two states of the tables.

    ``changed_grades`` counts the student's subjects whose term or grade
    differs; 0 means that something else, such as a subject's credit, moved them.
    """
    moved = write_and_reload(moved_entries(before, after), new_output_folder(before.grades.sparkSession, "changed_entries"))
    students = keys_to_meet(moved.select("idstudent").distinct())
    grades = before.grades.unionByName(after.grades).join(students, "idstudent", "left_semi")
    value = F.struct("term", "grade")
    differing = grades.groupBy("idstudent", "idsubject").agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("a"), F.max(value).alias("b"))
    counts = differing.filter((F.col("n") == 1) | (F.col("a") != F.col("b"))).groupBy("idstudent").agg(F.count(F.lit(1)).alias("changed_grades"))
    return moved.join(counts, "idstudent", "left").select(
        "report", "idstudent", "term", "change", F.coalesce("changed_grades", F.lit(0).cast("long")).alias("changed_grades"))
