"""What happened to every grade, from the stored rows, uploaded lines and delete requests.

The events of a key are its stored row, older than everything, then its valid
lines at the time they were received and the requests that delete it, in order
of time; at equal times a deletion comes last.  After each event the key holds
that event's values or is gone, so a change shows as a difference between two
events in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.grading import failed, rate_percent
from registrar.operators.keyed import keys_to_meet
from registrar.plans.changes import requests_for
from registrar.schema import TABLES
from registrar.sources import uploads as U
from registrar.sources.tables import AcademicTables, new_output_folder, write_and_reload

_KEY = list(TABLES["grades"].key)
_ORDER = ["at", "kind", "file_name", "line_no", "request_id"]
_STORED, _LINE, _DELETION = 0, 1, 2


def grade_events(grades: DataFrame, parsed: DataFrame, deletions: DataFrame) -> DataFrame:
    """The events of all keys that a line or a deletion touches, each as ``kind``, ``at``, its values and its origin.

    A request for a whole record becomes an event of each key that the student
    has ever had.  Stored rows of other students are not read past the scan.
    """
    lines = write_and_reload(U.valid_lines(parsed), new_output_folder(grades.sparkSession, "valid_lines"))
    requests = requests_for(deletions, "grades").select(
        F.col("first_key").alias("idstudent"), F.col("second_key").alias("idsubject"),
        F.col("requested_at").alias("at"), "request_id", F.lit(_DELETION).alias("kind"))
    students = lines.select("idstudent").union(requests.select("idstudent")).distinct()
    old = grades.join(keys_to_meet(students), "idstudent", "left_semi").withColumn("kind", F.lit(_STORED))
    writes = old.unionByName(lines.withColumnsRenamed({"received_at": "at"}).withColumn("kind", F.lit(_LINE)), allowMissingColumns=True)
    single = requests.filter("idsubject IS NOT NULL")
    whole = requests.filter("idsubject IS NULL").drop("idsubject").join(writes.select(*_KEY).distinct(), "idstudent")
    return writes.unionByName(single.unionByName(whole), allowMissingColumns=True)


def grade_changes(grades: DataFrame, parsed: DataFrame, deletions: DataFrame) -> DataFrame:
    """The lines and deletions that changed a grade, with the values ``before`` and ``after``, null while it is absent."""
    in_order = Window.partitionBy(*_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in _ORDER])
    after = F.when(F.col("kind") != _DELETION, F.struct("term", "grade"))
    events = grade_events(grades, parsed, deletions).withColumn("after", after)
    compared = events.withColumn("before", F.lag("after").over(in_order))
    changed = (F.col("kind") != _STORED) & ~F.col("after").eqNullSafe(F.col("before"))
    return compared.filter(changed).withColumn("change_no", F.row_number().over(in_order))


def grade_change_audit(db: AcademicTables, parsed: DataFrame) -> DataFrame:
    """Every insert, update and deletion of a grade, numbered per key, and the account behind it."""
    changes = grade_changes(db.grades, parsed, db.deletions())
    files = db.landing("upload_files").withColumnRenamed("username", "_sender")
    users = db.landing("deletion_users").withColumnRenamed("username", "_asker")
    action = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return changes.join(files, "file_name", "left").join(users, "request_id", "left").select(
        *_KEY, "change_no", F.col("at").alias("changed_at"), action.alias("action"),
        F.col("before.term").alias("old_term"), F.col("before.grade").alias("old_grade"),
        F.col("after.term").alias("new_term"), F.col("after.grade").alias("new_grade"),
        F.coalesce("_sender", "_asker").alias("username"), "source_system", "file_name", "line_no", "request_id")


def grades_as_of_month_end(db: AcademicTables, parsed: DataFrame) -> DataFrame:
    """Grades, failures and failure rate per department at the end of every month with uploads, and those between.

    The stored grades are counted once.  Each change then adds what it made of
    a key and takes away what it replaced, and running sums over the months
    give the state at each month's end.  Only grades of students with a known
    class and department count.
    """
    spark = parsed.sparkSession
    span = U.valid_lines(parsed).agg(F.trunc(F.min("received_at"), "month").alias("first"), F.trunc(F.max("received_at"), "month").alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")

    def count(state: str) -> list:
        there = F.col(state).isNotNull().cast("long")
        return [there, F.coalesce(failed(f"{state}.grade"), F.lit(False)).cast("long")]

    changes = grade_changes(db.grades, parsed, db.deletions())
    (rows, bad), (old_rows, old_bad) = count("after"), count("before")
    moved = changes.select("idstudent", F.greatest(F.trunc("at", "month"), first).alias("month"), (rows - old_rows).alias("grade_rows"), (bad - old_bad).alias("failed_rows"))
    start = db.grades.select("idstudent", first.alias("month"), F.lit(1).cast("long").alias("grade_rows"), F.coalesce(failed("grade"), F.lit(False)).cast("long").alias("failed_rows"))
    sums = [F.sum("grade_rows").alias("grade_rows"), F.sum("failed_rows").alias("failed_rows")]
    per_student = moved.unionByName(start).filter(F.col("month") <= last).groupBy("idstudent", "month").agg(*sums)
    places = db.students.select("idstudent", "idclass").join(db.classes.select("idclass", "iddepartment"), "idclass").join(db.departments.select("iddepartment"), "iddepartment")
    steps = per_student.join(places.select("idstudent", "iddepartment"), "idstudent").groupBy("iddepartment", "month").agg(*sums)

    # One row per department and month from here on.
    steps = write_and_reload(steps, new_output_folder(spark, "month_steps"))
    months = steps.select("iddepartment").distinct().withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    so_far = Window.partitionBy("iddepartment").orderBy("month")
    states = months.join(steps, ["iddepartment", "month"], "left").select(
        "month", "iddepartment", F.sum("grade_rows").over(so_far).alias("grade_rows"), F.sum("failed_rows").over(so_far).alias("failed_rows"))
    return states.filter("grade_rows > 0").withColumn("failure_rate", rate_percent(F.col("failed_rows"), F.col("grade_rows")))
