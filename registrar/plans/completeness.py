"""Grades that are missing: students whose class has nearly all been graded in a subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_grade_entries(students: DataFrame, grades: DataFrame, share: float = 0.8) -> DataFrame:
    """Students without a grade in a subject in which at least ``share`` of their class has one.

    A class is all students with the same ``idclass``.  Only subjects that pass
    the share are held against the class list, so the students looked at are
    hardly more than those with grades.  ``usual_term`` is the commonest term of
    the class's grades, the smallest on a tie.
    """
    members = students.filter("idclass IS NOT NULL").select("idstudent", "idclass")
    sizes = members.groupBy("idclass").agg(F.count(F.lit(1)).alias("class_size"))
    per_term = grades.select("idstudent", "idsubject", "term").join(members, "idstudent").groupBy("idclass", "idsubject", "term").agg(F.count(F.lit(1)).alias("n"))
    common = F.max_by("term", F.when(F.col("term").isNotNull(), F.struct("n", -F.col("term"))))
    graded = per_term.groupBy("idclass", "idsubject").agg(F.sum("n").alias("graded_students"), common.alias("usual_term"))
    nearly_all = graded.join(sizes, "idclass").filter((F.col("graded_students") / F.col("class_size") >= share) & (F.col("graded_students") < F.col("class_size")))
    expected = nearly_all.join(members, "idclass")
    return expected.join(grades.select("idstudent", "idsubject"), ["idstudent", "idsubject"], "left_anti").select(
        "idclass", "idstudent", "idsubject", "class_size", "graded_students", "usual_term")
