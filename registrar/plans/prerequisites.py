"""Subjects that build on others: who is held back, who went ahead, and which links are missing.

A student has one grade per subject, so all grades of a student are bounded by
the catalogue and are looked at together, after one exchange by student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.grading import failed, passed, rate_percent
from registrar.operators.keyed import keys_to_meet
from registrar.plans.history import attempts
from registrar.sources.tables import new_output_folder, write_and_reload


def all_needed(prerequisites: DataFrame) -> DataFrame:
    """Every subject and the subjects it needs over any number of steps: ``idsubject, idprerequisite, direct``.

    Each round joins the chains found so far to themselves, which doubles
    their length, until no pair is new; circles therefore end like other
    chains.  A subject that leads back to itself doesn't need itself.
    """
    spark = prerequisites.sparkSession
    direct = prerequisites.select("idsubject", "idprerequisite").distinct()
    pairs, known = write_and_reload(direct, new_output_folder(spark, "prerequisites")), 0
    while (n := pairs.count()) > known:
        known = n
        onward = pairs.select(F.col("idsubject").alias("idprerequisite"), F.col("idprerequisite").alias("further"))
        longer = pairs.join(onward, "idprerequisite").select("idsubject", F.col("further").alias("idprerequisite"))
        pairs = write_and_reload(pairs.union(longer).distinct(), new_output_folder(spark, "prerequisites"))
    marked = pairs.join(direct.withColumn("direct", F.lit(True)), ["idsubject", "idprerequisite"], "left")
    return marked.filter("idsubject <> idprerequisite").withColumn("direct", F.coalesce("direct", F.lit(False)))


def failures_blocking_progress(grades: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """Failed subjects that others need which the student hasn't passed, and how many those are."""
    needed = write_and_reload(all_needed(prerequisites), new_output_folder(grades.sparkSession, "prerequisites"))
    later = needed.groupBy(F.col("idprerequisite").alias("idsubject")).agg(
        F.collect_list("idsubject").alias("later"), F.collect_list(F.when(F.col("direct"), F.col("idsubject"))).alias("next"))
    records = grades.groupBy("idstudent").agg(
        F.collect_list(F.when(failed("grade"), F.struct("idsubject", "term", "grade"))).alias("failures"),
        F.collect_list(F.when(passed("grade"), F.col("idsubject"))).alias("passed"))
    failures = records.select("idstudent", "passed", F.inline("failures"))
    left = lambda subjects: (F.size(subjects) - F.size(F.array_intersect(subjects, "passed"))).cast("long")
    counted = failures.join(keys_to_meet(later), "idsubject").select(
        "idstudent", "idsubject", "term", "grade", left("later").alias("blocked_subjects"), left("next").alias("directly_blocked"))
    return counted.filter("blocked_subjects > 0")


def _records(grades: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per student with all ``attempts``, each ``idsubject, term, grade``."""
    return attempts(grades, uploads).groupBy("idstudent").agg(F.collect_list(F.struct("idsubject", "term", "grade")).alias("attempts"))


def subject_prerequisite_violations(grades: DataFrame, uploads: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """Attempts at a subject before the term after a prerequisite was passed, with the term it was passed in, if ever."""
    needed = prerequisites.filter("idsubject <> idprerequisite").groupBy("idsubject").agg(F.collect_set("idprerequisite").alias("needed"))
    records = _records(grades, uploads)
    passes = F.filter("attempts", lambda a: passed(a["grade"]))
    taken = records.select("idstudent", passes.alias("passes"), F.inline("attempts")).join(keys_to_meet(needed), "idsubject")
    each = taken.select("idstudent", "idsubject", "term", "passes", F.explode("needed").alias("idprerequisite"))
    first = F.array_min(F.transform(F.filter("passes", lambda a: a["idsubject"] == F.col("idprerequisite")), lambda a: a["term"]))
    return each.select("idstudent", "idsubject", "term", "idprerequisite", first.alias("passed_term")).filter("passed_term IS NULL OR passed_term >= term")


def subject_failure_carryover(grades: DataFrame, uploads: DataFrame) -> DataFrame:
    """For every two subjects taken one after the other, how failing the first goes with failing the second.

    Only first attempts count, and only with a grade.  Pairs are made within
    each student's record and counted before they are shuffled.
    """
    first = attempts(grades, uploads).groupBy("idstudent", "idsubject").agg(F.min("term").alias("term"), F.min_by("grade", "term").alias("grade"))
    records = first.filter("grade IS NOT NULL").groupBy("idstudent").agg(F.collect_list(F.struct("idsubject", "term", failed("grade").alias("failed"))).alias("firsts"))
    one = records.select("firsts", F.inline("firsts").alias("first_subject", "first_term", "x"))
    pairs = one.select("first_subject", "first_term", "x", F.inline("firsts").alias("second_subject", "second_term", "y"))
    bad = pairs.filter("first_term < second_term")
    counts = bad.groupBy("first_subject", "second_subject").agg(
        F.count(F.lit(1)).alias("students"), F.count_if("x").alias("failed_first"), F.count_if("y").alias("failed_second"),
        F.count_if(F.col("x") & F.col("y")).alias("failed_both"))
    return counts.withColumns({
        "rate_after_failure": rate_percent(F.col("failed_both"), F.col("failed_first")),
        "rate_otherwise": rate_percent(F.col("failed_second") - F.col("failed_both"), F.col("students") - F.col("failed_first")),
    })
