"""Grade-point averages, transcripts and per-subject grade statistics.

The 4-point GPA is credit-weighted: sum(points * credit) / sum(credit), where
unknown subjects and NULL credits add to neither sum and a zero or missing
credit sum gives NULL.  Per-student and per-term sums are partial
aggregations keyed by student, so they never gather a hot subject in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions import grading as G
from registrar.operators.keyed import dealt_out
from registrar.operators.ranking import rank_within_groups
from registrar.plans.reports import term_gpa_rows
from registrar.sources.tables import AcademicTables


def _with_credit(db: AcademicTables, grades: DataFrame | None = None) -> DataFrame:
    # Every report here looks at a student's grades together.
    grades = dealt_out(db.grades if grades is None else grades, db.grades.count(), "idstudent")
    return grades.join(db.subjects.select("idsubject", "credit"), "idsubject", "left")


def term_gpa(db: AcademicTables) -> DataFrame:
    """Weighted GPA of every student in every term (unknown students included)."""
    return term_gpa_rows(db.grades, db.subjects).select(
        "idstudent", "term", "subjects", "credits", "gpa"
    )


def cumulative_gpa_by_term(db: AcademicTables) -> DataFrame:
    """Each student's running weighted GPA after each of its (non-NULL) terms."""
    per_term = (
        _with_credit(db, db.grades.filter(F.col("term").isNotNull()))
        .groupBy("idstudent", "term")
        .agg(
            F.coalesce(F.sum("credit"), F.lit(0)).alias("_credits"),
            F.coalesce(F.sum(G.weighted_points("grade", "credit")), F.lit(0.0)).alias("_points"),
        )
    )
    w = Window.partitionBy("idstudent").orderBy("term").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_credits = F.sum("_credits").over(w)
    running_points = F.sum("_points").over(w)
    return per_term.select(
        "idstudent", "term",
        running_credits.cast("long").alias("cumulative_credits"),
        G.weighted_gpa(running_points, running_credits).alias("cumulative_gpa"),
    )


def student_gpa_rows(db: AcademicTables) -> DataFrame:
    """idstudent, credits and overall weighted gpa of every graded known student."""
    sums = _with_credit(db).groupBy("idstudent").agg(
        F.sum("credit").alias("credits"),
        G.weighted_gpa(F.sum(G.weighted_points("grade", "credit")), F.sum("credit")).alias("gpa"),
    )
    return sums.join(db.students.select("idstudent", "namestudent", "idclass"), "idstudent")


def student_gpa(db: AcademicTables) -> DataFrame:
    """Overall credit-weighted 4-point GPA of every known student with grades."""
    return student_gpa_rows(db).select("idstudent", "namestudent", "credits", "gpa")


def class_rank_by_gpa(db: AcademicTables) -> DataFrame:
    """Rank within the student's idclass by overall GPA; ties share a rank.

    The rank is computed skew-safely, so a class id shared by a very large
    number of students (an orphan value, say) does not land in one task.
    """
    ranked = student_gpa_rows(db).filter(F.col("idclass").isNotNull() & F.col("gpa").isNotNull())
    rows = ranked.select("idclass", "idstudent", "gpa")
    return rank_within_groups(rows, "idclass", "gpa", "class_rank", "class_size")


def top_n_students(db: AcademicTables, n: int = 10) -> DataFrame:
    """The ``n`` best overall GPAs, ties broken by student id, ranked 1..n.

    The limit is a per-partition top-n merged once (TakeOrderedAndProject);
    only ``n`` rows ever meet in one place.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = [F.col("gpa").desc(), F.col("idstudent").asc()]
    best = student_gpa(db).filter(F.col("gpa").isNotNull()).orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("rank"),
        "idstudent", "namestudent", "gpa",
    )


def student_transcript(db: AcademicTables) -> DataFrame:
    """Every grade of every known student with credit, points and that term's GPA."""
    rows = (
        db.grades.join(db.students.select("idstudent", "namestudent"), "idstudent")
        .join(db.subjects, "idsubject", "left")
        .withColumn("points", G.grade_points("grade"))
    )
    # Term groups are bounded by the subject catalogue, so a window is cheap.
    w = Window.partitionBy("idstudent", "term")
    term = G.weighted_gpa(
        F.sum(F.col("points") * F.col("credit")).over(w), F.sum("credit").over(w)
    )
    return rows.select(
        "idstudent", "namestudent", "term", "idsubject", "namesubject", "credit", "grade",
        "points", term.alias("term_gpa"),
    )


def credit_progress(db: AcademicTables) -> DataFrame:
    """Credits attempted and passed, subjects passed and last term, per known student."""
    sums = _with_credit(db).groupBy("idstudent").agg(
        F.coalesce(F.sum("credit"), F.lit(0)).alias("attempted_credits"),
        F.coalesce(F.sum(F.when(G.passed("grade"), F.col("credit"))), F.lit(0)).alias("passed_credits"),
        F.count_if(G.passed("grade")).alias("subjects_passed"),
        F.max("term").alias("last_term"),
    )
    return sums.join(db.students.select("idstudent", "namestudent"), "idstudent").select(
        "idstudent", "namestudent",
        F.col("attempted_credits").cast("long").alias("attempted_credits"),
        F.col("passed_credits").cast("long").alias("passed_credits"),
        "subjects_passed", "last_term",
    )


def department_term_summary(db: AcademicTables) -> DataFrame:
    """Per department and term: students, grade rows, mean grade, failure rate, weighted GPA.

    Two-level aggregation: first per (department, term, student), then per
    (department, term), so the distinct student count needs no extra expand.
    """
    people = db.students.select("idstudent", "idclass").join(
        db.classes.select("idclass", "iddepartment"), "idclass"
    ).join(db.departments, "iddepartment")
    rows = _with_credit(db).join(people, "idstudent")
    per_student = rows.groupBy("iddepartment", "namedepartment", "term", "idstudent").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("grade").cast("double")).alias("_grade_sum"),
        F.count("grade").alias("_graded"),
        F.count_if(G.failed("grade")).alias("_failed"),
        F.sum(G.weighted_points("grade", "credit")).alias("_points"),
        F.sum("credit").alias("_credits"),
    )
    summary = per_student.groupBy("iddepartment", "namedepartment", "term").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("_rows").alias("grade_rows"),
        F.try_divide(F.sum("_grade_sum"), F.sum("_graded")).alias("mean_grade"),
        G.rate_percent(F.sum("_failed"), F.sum("_rows")).alias("failure_rate"),
        G.weighted_gpa(F.sum("_points"), F.sum("_credits")).alias("weighted_gpa"),
    )
    return summary.select(
        "iddepartment", "namedepartment", "term", "students", "grade_rows", "mean_grade",
        "failure_rate", "weighted_gpa",
    )


def pass_rate_by_subject_term(db: AcademicTables) -> DataFrame:
    """Share of passing grades among graded rows, per subject and term."""
    return (
        db.grades.groupBy("idsubject", "term")
        .agg(F.count("grade").alias("graded"), F.count_if(G.passed("grade")).alias("passed"))
        .withColumn("pass_rate", G.rate_percent(F.col("passed"), F.col("graded")))
    )


def subject_grade_histogram(db: AcademicTables) -> DataFrame:
    """Grades per subject in one-point bins 0..9, with 10 in bin 9."""
    g = F.col("grade")
    in_range = (g >= F.lit(0.0)) & (g <= F.lit(10.0))
    bin_ = F.least(F.floor(g), F.lit(9)).cast("int")
    return (
        db.grades.filter(in_range)
        .groupBy("idsubject", bin_.alias("bin"))
        .agg(F.count(F.lit(1)).alias("grade_count"))
    )


def cohort_term_summary(db: AcademicTables) -> DataFrame:
    """Per cohort (first two digits of idstudent) and term: students, grade rows,
    failure rate and credit-weighted GPA, over grades of known students.

    Two-level aggregation as in :func:`department_term_summary`.
    """
    cohort = F.substring("idstudent", 1, 2)
    rows = _with_credit(db).join(db.students.select("idstudent"), "idstudent", "left_semi")
    per_student = rows.groupBy(cohort.alias("cohort"), "term", "idstudent").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(G.failed("grade")).alias("_failed"),
        F.sum(G.weighted_points("grade", "credit")).alias("_points"),
        F.sum("credit").alias("_credits"),
    )
    return per_student.groupBy("cohort", "term").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("_rows").alias("grade_rows"),
        G.rate_percent(F.sum("_failed"), F.sum("_rows")).alias("failure_rate"),
        G.weighted_gpa(F.sum("_points"), F.sum("_credits")).alias("weighted_gpa"),
    )


def probation_list(db: AcademicTables, threshold: float = 2.0) -> DataFrame:
    """Known students whose cumulative weighted GPA after their latest term is below ``threshold``.

    Output: idstudent, namestudent, idclass, last_term, cumulative_credits, cumulative_gpa.
    """
    running = cumulative_gpa_by_term(db)
    latest = running.groupBy("idstudent").agg(
        F.max_by(F.struct("term", "cumulative_credits", "cumulative_gpa"), "term").alias("_last")
    )
    return (
        latest.filter(F.col("_last.cumulative_gpa") < F.lit(float(threshold)))
        .join(db.students.select("idstudent", "namestudent", "idclass"), "idstudent")
        .select(
            "idstudent", "namestudent", "idclass",
            F.col("_last.term").alias("last_term"),
            F.col("_last.cumulative_credits").alias("cumulative_credits"),
            F.col("_last.cumulative_gpa").alias("cumulative_gpa"),
        )
    )
