"""Looking ahead: how many students each subject will have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Earlier semesters of the same season that a forecast averages.
YEARS = 2


def forecast_subject_demand(grades: DataFrame, semester: int = 52) -> DataFrame:
    """Expected and actual number of students of each subject in a semester.

    Semester 2 * c + t is the t-th term of cohort c, the year that student ids
    start with.  Subjects are offered by season, so the forecast takes the
    subject's rows in the same season of the last years, each scaled to the size
    of the latest, and averages them.  Without any such semester it takes the one just
    before.  Only subjects with earlier rows are listed, and only earlier rows
    are learned from.
    """
    cohort = F.regexp_extract("idstudent", "^([0-9]{2})", 1).try_cast("int")
    counts = grades.select("idsubject", (cohort * 2 + F.col("term")).alias("semester")).filter("semester IS NOT NULL")
    counts = counts.filter(F.col("semester") <= semester).groupBy("idsubject", "semester").agg(F.count(F.lit(1)).alias("n"))
    season = [semester - 2 * y for y in range(1, YEARS + 1)]
    # One row per semester.
    sizes = {r.semester: r.n for r in counts.filter(F.col("semester").isin(*season, semester - 1)).groupBy("semester").agg(F.sum("n").alias("n")).collect()}
    known = [s for s in season if s in sizes] or [semester - 1]
    share = F.lit(0.0)
    for s in known:
        share = share + F.when(F.col("semester") == s, F.col("n") * (sizes.get(known[0], 0) / sizes.get(s, 1) / len(known))).otherwise(0.0)
    return counts.groupBy("idsubject").agg(
        F.sum(share).alias("forecast"), F.sum(F.when(F.col("semester") == semester, F.col("n")).otherwise(0)).alias("actual"),
        F.min("semester").alias("since")).filter(F.col("since") < semester).drop("since")
