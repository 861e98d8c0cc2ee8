"""The menu reports and their all-groups variants.

Each report takes an :class:`AcademicTables` and its parameters and returns a
lazy DataFrame.  ``⋈`` in the docstrings is an inner equi-join on the shared
id, matched exactly; which tables a report joins is part of its meaning,
because orphan ids drop out of inner joins.

Plans are shaped for large grade tables: grades are filtered and aggregated
before they meet the student table, departments and subjects are small enough
for Spark to broadcast by size, and per-group statistics are partial
aggregations joined back rather than windows over a possibly hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions import grading as G
from registrar.operators.keyed import dealt_out
from registrar.operators.ranking import extreme_rows, group_mean, top_k_per_group
from registrar.sources.tables import AcademicTables


def _department_students(db: AcademicTables, department: str | None) -> DataFrame:
    """students ⋈ classes ⋈ departments, optionally for one department name."""
    depts = db.departments
    if department is not None:
        depts = depts.filter(F.col("namedepartment") == F.lit(department))
    classes = db.classes.join(depts, "iddepartment")
    return db.students.join(classes, "idclass")


def scholarship(
    db: AcademicTables, department: str = G.DEFAULT_DEPARTMENT, term: int = 1,
    min_credits: int = G.SCHOLARSHIP_CREDITS,
) -> DataFrame:
    """Students of ``department`` who passed at least ``min_credits`` credits in ``term``.

    A failed subject does not disqualify; exactly 4 is not a pass.
    """
    term = _check_term(term)
    credits = (
        db.grades.filter((F.col("term") == F.lit(term)) & G.passed("grade"))
        .join(db.subjects.select("idsubject", "credit"), "idsubject")
        .groupBy("idstudent")
        .agg(F.sum("credit").alias("total_credit"))
        .filter(F.col("total_credit") >= F.lit(min_credits))
    )
    people = _department_students(db, department)
    return credits.join(people, "idstudent").select(
        "idstudent", "namestudent", "nameclass", "namedepartment",
        F.lit(term).cast("int").alias("term"), "total_credit",
    )


def scholarship_all_departments(
    db: AcademicTables, min_credits: int = G.SCHOLARSHIP_CREDITS, size: int | None = None, sums: DataFrame | None = None
) -> DataFrame:
    """The scholarship list of every department and every (non-NULL) term at once.

    ``size`` is as in :func:`term_gpa_rows`; ``sums`` are those of :func:`term_sums`, if a job has them.
    """
    if sums is None:
        # The warning list shuffles the same rows, so a job that makes both lists shuffles them once.
        rows = _credited(db.grades.filter(F.col("term").isNotNull()), db.subjects, db.grades.count() if size is None else size)
        sums = rows.groupBy("idstudent", "term").agg(_passed_credits())
    credits = sums.filter(F.col("term").isNotNull() & (F.col("total_credit") >= F.lit(min_credits))).select("idstudent", "term", "total_credit")
    return credits.join(_department_students(db, None), "idstudent").select(
        "idstudent", "namestudent", "nameclass", "iddepartment", "namedepartment",
        "term", "total_credit",
    )


def _passed_credits() -> Column:
    return F.sum(F.when(G.passed("grade"), F.col("credit"))).alias("total_credit")


def _subject_rows(db: AcademicTables, subject: str | None) -> DataFrame:
    """grades ⋈ students ⋈ subjects, optionally for one subject name."""
    subjects = db.subjects.select("idsubject", "namesubject")
    students = db.students.select("idstudent", "namestudent")
    grades = db.grades.select("idstudent", "idsubject", "grade")
    if subject is not None:
        return grades.join(subjects.filter(F.col("namesubject") == F.lit(subject)), "idsubject").join(students, "idstudent")
    # Subject names join last, so that they aren't shuffled with every grade.
    known = grades.filter("idstudent IS NOT NULL AND idsubject IS NOT NULL")
    return dealt_out(known, db.grades.count(), "idstudent").join(students, "idstudent").join(subjects, "idsubject")


def _classified(rows: DataFrame, subjects: DataFrame) -> DataFrame:
    # The rows are inner-joined to subjects, so there is at most one mean per subject row.
    labelled = group_mean(rows, ["idsubject"], "grade", "average_grade", groups_bound=subjects)
    label = F.when(F.col("grade") >= F.col("average_grade"), F.lit(G.GOOD_LABEL)).otherwise(
        F.lit(G.POOR_LABEL)
    )
    return labelled.select(
        "idsubject", "namesubject", "idstudent", "namestudent", "grade",
        "average_grade", label.alias("classification"),
    )


def classify_students(db: AcademicTables, subject: str = G.DEFAULT_SUBJECT) -> DataFrame:
    """Label each grade of subject name ``subject`` good or poor against its id's mean.

    The mean is over joined rows of the same subject id, all terms; a NULL
    grade is labelled poor.
    """
    return _classified(_subject_rows(db, subject), db.subjects)


def classify_students_all_subjects(db: AcademicTables) -> DataFrame:
    """The good/poor label of every joined grade, for all subjects at once."""
    return _classified(_subject_rows(db, None), db.subjects)


def _best_first():
    return [F.col("grade").desc_nulls_last(), F.col("idstudent").asc()]


def top_students(db: AcademicTables, subject: str = G.DEFAULT_SUBJECT, k: int = 10) -> DataFrame:
    """The ``k`` best grades of each subject id named ``subject``; ties by student id."""
    rows = _subject_rows(db, subject)
    return top_k_per_group(rows, ["idsubject"], _best_first(), k).select(
        "idstudent", "namestudent", "idsubject", "namesubject", "grade"
    )


def top_students_all_subjects(db: AcademicTables, k: int = 10) -> DataFrame:
    """The ``k`` best grades of every subject id, with their 1-based rank."""
    rows = _subject_rows(db, None)
    return top_k_per_group(rows, ["idsubject"], _best_first(), k, rank_col="rank").select(
        "idstudent", "namestudent", "idsubject", "namesubject", "grade", "rank"
    )


def passed_subject_counts(db: AcademicTables, term: int = 1) -> DataFrame:
    """Subjects each student passed in ``term``; unknown subjects count."""
    term = _check_term(term)
    counts = (
        db.grades.filter((F.col("term") == F.lit(term)) & G.passed("grade"))
        .groupBy("idstudent")
        .agg(F.count(F.lit(1)).alias("total_passed_subjects"))
    )
    return counts.join(db.students.select("idstudent", "namestudent"), "idstudent").select(
        "idstudent", "namestudent", F.lit(term).cast("int").alias("term"), "total_passed_subjects"
    )


def credit_impact(db: AcademicTables) -> DataFrame:
    """Per term: mean grade, mean subject credit and their ratio.

    Over classes ⋈ students ⋈ grades ⋈ subjects; a NULL grade's credit still
    counts in the credit mean.  Ordered by term.
    """
    enrolled = db.students.select("idstudent", "idclass").join(
        db.classes.select("idclass"), "idclass"
    )
    rows = db.grades.join(enrolled, "idstudent", "left_semi").join(
        db.subjects.select("idsubject", "credit"), "idsubject"
    )
    return (
        rows.groupBy("term")
        .agg(F.avg("grade").alias("gpa"), F.avg("credit").alias("avg_credits"))
        .select("term", "gpa", "avg_credits", F.try_divide("gpa", "avg_credits").alias("rate"))
        .orderBy(F.col("term").asc_nulls_last())
    )


def _class_members(db: AcademicTables, class_name: str | None) -> DataFrame:
    classes = db.classes.select("idclass", "nameclass")
    if class_name is not None:
        classes = classes.filter(F.col("nameclass") == F.lit(class_name))
    return db.students.select("idstudent", "namestudent", "idclass").join(classes, "idclass")


def _mean_grades(db: AcademicTables) -> DataFrame:
    return db.grades.groupBy("idstudent").agg(F.avg("grade").alias("gpa"))


def class_gpa(db: AcademicTables, class_name: str = G.DEFAULT_CLASS) -> DataFrame:
    """Unweighted 10-point mean grade of each graded student in classes named ``class_name``."""
    members = _class_members(db, class_name)
    graded = db.grades.join(members.select("idstudent"), "idstudent", "left_semi")
    return (
        graded.groupBy("idstudent").agg(F.avg("grade").alias("gpa"))
        .join(members, "idstudent")
        .select("idstudent", "namestudent", "idclass", "gpa")
    )


def class_gpa_all_classes(db: AcademicTables) -> DataFrame:
    """Unweighted mean grade of every graded student with a known class."""
    return _mean_grades(db).join(_class_members(db, None), "idstudent").select(
        "idclass", "nameclass", "idstudent", "namestudent", "gpa"
    )


def failed_students(
    db: AcademicTables, department: str = G.DEFAULT_DEPARTMENT, class_name: str | None = None
) -> DataFrame:
    """Failing grades in a department, optionally only its classes named ``class_name``.

    All five tables are inner-joined, so unknown ids drop out; one row per
    failing grade row (rows repeat when subjects share a name).
    """
    people = _department_students(db, department)
    if class_name:
        people = people.filter(F.col("nameclass") == F.lit(class_name))
    people = people.select("idstudent", "namestudent", "nameclass", "namedepartment")
    return (
        db.grades.filter(G.failed("grade"))
        .join(people, "idstudent")
        .join(db.subjects.select("idsubject", "namesubject"), "idsubject")
        .select("namedepartment", "namesubject", "nameclass", "term", "idstudent",
                "namestudent", "grade")
    )


def _failure_rates(rows: DataFrame, group: list[str]) -> DataFrame:
    """Failure rates of grade rows, or of sums of them."""
    if "grade" in rows.columns:
        failed_rows, total_rows = F.count_if(G.failed("grade")), F.count(F.lit(1))
    else:
        failed_rows, total_rows = F.sum("failed_rows"), F.sum("subjects")
    return (
        rows.groupBy(*group)
        .agg(failed_rows.alias("failed_rows"), total_rows.alias("total_rows"))
        .filter(F.col("failed_rows") > 0)
        .withColumn("failure_rate", G.rate_percent(F.col("failed_rows"), F.col("total_rows")))
    )


def _graded_people(db: AcademicTables, department: str | None, sums: DataFrame | None = None) -> DataFrame:
    people = _department_students(db, department).select(
        "idstudent", "nameclass", "namedepartment"
    )
    grades = db.grades.select("idstudent", "term", "grade") if sums is None else sums.select("idstudent", "term", "failed_rows", "subjects")
    return grades.join(people, "idstudent")


def failure_rates_all_departments(db: AcademicTables, sums: DataFrame | None = None) -> DataFrame:
    """Failure rate per department name and term; groups without a failure are left out.

    ``sums`` are those of :func:`term_sums`, if a job has them.
    """
    return _failure_rates(_graded_people(db, None, sums), ["namedepartment", "term"]).select(
        "namedepartment", "term", "failed_rows", "total_rows", "failure_rate"
    )


def failure_rates_all_classes(db: AcademicTables) -> DataFrame:
    """Failure rate per department name, class name and term."""
    return _failure_rates(
        _graded_people(db, None), ["namedepartment", "nameclass", "term"]
    ).select("namedepartment", "nameclass", "term", "failed_rows", "total_rows", "failure_rate")


def failure_rate_by_department(
    db: AcademicTables, department: str = G.DEFAULT_DEPARTMENT
) -> DataFrame:
    """Percentage of failing grade rows per term in one department, ordered by term."""
    rows = _graded_people(db, department)
    return (
        _failure_rates(rows, ["namedepartment", "term"])
        .select("namedepartment", "term", "failure_rate")
        .orderBy(F.col("term").asc_nulls_last())
    )


def failure_rate_by_class(db: AcademicTables, class_name: str = G.DEFAULT_CLASS) -> DataFrame:
    """Failure rate per term for classes named ``class_name`` (no department filter)."""
    rows = _graded_people(db, None).filter(F.col("nameclass") == F.lit(class_name))
    return (
        _failure_rates(rows, ["namedepartment", "nameclass", "term"])
        .select("namedepartment", "nameclass", "term", "failure_rate")
        .orderBy(F.col("term").asc_nulls_last())
    )


def failure_rate_pivot(
    db: AcademicTables, department: str = G.DEFAULT_DEPARTMENT,
    terms: tuple[int, ...] = tuple(range(1, 11)),
) -> DataFrame:
    """Class-by-term matrix of failure rates in one department.

    One conditional aggregate per term in a single pass: 0 when a term has
    rows but no failure, NULL when it has no rows.
    """
    rows = _graded_people(db, department)
    cells = []
    for t in terms:
        in_term = F.col("term") == F.lit(int(t))
        cells.append(
            G.rate_percent(F.count_if(in_term & G.failed("grade")), F.count_if(in_term))
            .alias(f"term_{int(t)}")
        )
    return rows.groupBy("nameclass").agg(*cells)


def _credited(grades: DataFrame, subjects: DataFrame, size: int) -> DataFrame:
    """Grades with their subject's credit, NULL if unknown, dealt out by student."""
    rows = grades.join(subjects.select("idsubject", "credit"), "idsubject", "left")
    return dealt_out(rows.select("idstudent", "term", "grade", "credit"), size, "idstudent")


def term_gpa_rows(grades: DataFrame, subjects: DataFrame, size: int | None = None, *more: Column) -> DataFrame:
    """Credit-weighted 4-point GPA per (idstudent, term), grades left-joined to subjects.

    ``size`` is about the number of grades, where counting them takes long;
    ``more`` are further sums over a student's grades and credits in a term.
    """
    rows = _credited(grades, subjects, grades.count() if size is None else size)
    return rows.groupBy("idstudent", "term").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum("credit").alias("credits"),
        G.weighted_gpa(F.sum(G.weighted_points("grade", "credit")), F.sum("credit")).alias("gpa"),
        *more,
    )


def term_sums(db: AcademicTables) -> DataFrame:
    """All that the reports over all departments need of a student's grades in a term.

    A job that makes several of them writes these sums once, so that the grades are read and shuffled once.
    """
    # One credit per subject id: a repeated id must not repeat grades, which the failure rates count.
    subjects = db.subjects.groupBy("idsubject").agg(F.sum("credit").alias("credit"))
    known = db.grades.filter(F.col("idstudent").isNotNull())
    sums = term_gpa_rows(known, subjects, db.grades.count(), _passed_credits(), F.count_if(G.failed("grade")).alias("failed_rows"))
    return sums.drop("credits")


def _flag_falls(term_gpas: DataFrame, terms: str) -> DataFrame:
    """Term rows of students whose three chosen terms' GPAs fall twice, ending below 2.5.

    One pass over the per-term rows: windows by student (a student has at
    most a handful of terms) pick the three terms and spread g1..g3 to every
    row, so no second aggregation or self-join is needed.
    """
    if terms not in ("first", "latest"):
        raise ValueError("terms must be 'first' or 'latest'")
    order = F.col("term").asc() if terms == "first" else F.col("term").desc()
    picked = term_gpas.withColumn("_pick", F.row_number().over(Window.partitionBy("idstudent").orderBy(order)))
    # Position 1..3 in ascending term order; with fewer than three terms g1
    # (or g3) stays NULL and the student cannot be flagged.
    pos = F.col("_pick") if terms == "first" else F.lit(4) - F.col("_pick")
    whole = Window.partitionBy("idstudent")
    g = {
        i: F.max(F.when((F.col("_pick") <= 3) & (pos == F.lit(i)), F.col("gpa"))).over(whole)
        for i in (1, 2, 3)
    }
    spread = picked.select("*", *[g[i].alias(f"_g{i}") for i in (1, 2, 3)])
    g1, g2, g3 = F.col("_g1"), F.col("_g2"), F.col("_g3")
    flagged = F.coalesce((g1 > g2) & (g2 > g3) & (g3 < F.lit(G.WARNING_GPA)), F.lit(False))
    falls = (g1 > g2).cast("long") + (g2 > g3).cast("long")
    return spread.filter(flagged).select("idstudent", "term", "gpa", falls.alias("decreasing_terms"))


def _academic_warning(
    db: AcademicTables, department: str | None, terms: str, size: int | None = None, ordered: bool = True,
    sums: DataFrame | None = None,
) -> DataFrame:
    people = _department_students(db, department).select(
        "idstudent", "namestudent", "nameclass", "namedepartment"
    )
    grades = db.grades.filter(F.col("term").isNotNull())
    if department is not None:
        grades = grades.join(people.select("idstudent"), "idstudent", "left_semi")
    if sums is None:
        per_term = term_gpa_rows(grades, db.subjects, size).select("idstudent", "term", "gpa")
    else:
        per_term = dealt_out(sums.filter(F.col("term").isNotNull()).select("idstudent", "term", "gpa"), size, "idstudent")
    history = _flag_falls(per_term, terms).join(people, "idstudent").select(
        "idstudent", "namestudent", "nameclass", "namedepartment", "term",
        F.col("gpa").alias("gpa_per_term"), "decreasing_terms",
    )
    # Sorting reads its input twice; dealt out again, that is the few flagged rows and not every grade.
    return history.repartition("idstudent", "term").orderBy("idstudent", "term") if ordered else history


def academic_warning(
    db: AcademicTables, department: str = G.DEFAULT_DEPARTMENT, terms: str = "first"
) -> DataFrame:
    """Term history of a department's students whose weighted GPA fell twice to below 2.5.

    ``terms='first'`` judges each student's three earliest terms,
    ``'latest'`` the three most recent; every term of a flagged student is
    returned, ordered by student and term.
    """
    return _academic_warning(db, department, terms)


def academic_warning_all_departments(
    db: AcademicTables, size: int | None = None, ordered: bool = True, sums: DataFrame | None = None
) -> DataFrame:
    """The academic warning list over every student with a known department; ``size`` as in :func:`term_gpa_rows`.

    Jobs that work on with the list take it as it comes, not ``ordered``: that saves two shuffles of it.
    ``sums`` are those of :func:`term_sums`, if a job has them.
    """
    if size is None:
        size = (db.grades if sums is None else sums).count()
    return _academic_warning(db, None, "first", size, ordered, sums)


def failing_grades(db: AcademicTables) -> DataFrame:
    """Every grade below 4 as stored, with names attached where the ids are known."""
    return (
        db.grades.filter(G.failed("grade"))
        .join(db.students.select("idstudent", "namestudent"), "idstudent", "left")
        .join(db.subjects.select("idsubject", "namesubject"), "idsubject", "left")
        .select("idstudent", "namestudent", "idsubject", "namesubject", "grade")
    )


def subject_averages(db: AcademicTables) -> DataFrame:
    """Total, row count and mean grade per known subject; NULL grades lower the mean."""
    totals = db.grades.groupBy("idsubject").agg(
        F.sum(F.col("grade").cast("double")).alias("total_grade"),
        F.count(F.lit(1)).alias("student_count"),
    )
    return totals.join(db.subjects, "idsubject").select(
        "idsubject", "namesubject", "credit", "total_grade", "student_count",
        F.try_divide("total_grade", "student_count").alias("average_grade"),
    )


def _scorers(db: AcademicTables, side: str) -> DataFrame:
    best = extreme_rows(db.grades.select("idstudent", "idsubject", "grade"), ["idsubject"], "grade", side)
    return best.join(db.students.select("idstudent", "namestudent"), "idstudent").select(
        F.col("idstudent").alias("student_id"), F.col("namestudent").alias("student_name"),
        F.col("idsubject").alias("subject_id"), "grade",
    )


def subject_top_scorers(db: AcademicTables) -> DataFrame:
    """Per subject id, every known student tied on its highest grade."""
    return _scorers(db, "max")


def subject_bottom_scorers(db: AcademicTables) -> DataFrame:
    """Per subject id, every known student tied on its lowest grade."""
    return _scorers(db, "min")


def _check_term(term) -> int:
    if isinstance(term, bool) or not isinstance(term, int):
        try:
            text = str(term).strip()
            if not text.lstrip("+-").isdigit():
                raise ValueError
            return int(text)
        except ValueError:
            raise ValueError(f"term must be an integer, got {term!r}") from None
    return term
