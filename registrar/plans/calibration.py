"""Subject difficulty and student ability from all grades (ridge two-way effects).

Model: grade - m ≈ a_s + b_j for student s and subject j, fitted by
minimising  Σ (grade - m - a_s - b_j)² + Σ a_s² + Σ b_j²,  where m is the mean
grade.  The minimiser is unique.  Setting the gradient to zero and
eliminating the student effects leaves a symmetric positive-definite system in
subject space only:

    (n_j + 1) b_j - Σ_{s∋j} w_s Σ_{k∈s} b_k  =  R_j - Σ_{s∋j} w_s R_s,
    w_s = 1 / (n_s + 1),  a_s = w_s (R_s - Σ_{k∈s} b_k),

with n and R the row count and residual sum of a student or subject.  It is
solved by Jacobi-preconditioned conjugate gradients.  The grade rows are
hash-partitioned and sorted by student once and checkpointed, so each
matrix-vector product is a per-student window plus a partial aggregation by
subject, without pairs of a student's subjects.  An iteration still moves the
grade rows by student.  The subject-space vectors are small
DataFrames, broadcast to the rows while their size stays under a checked
bound and joined by shuffle beyond it.  The system matrix has all eigenvalues
at least 1, so a residual norm below ``tol`` bounds the error of every b_j by
``tol``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.sources.tables import workspace

# Subject-space vectors are broadcast while they have at most this many rows.
BROADCAST_SUBJECTS = 2_000_000


@dataclass
class GradeEffects:
    mean: float
    subjects: DataFrame  # idsubject, graded, mean_grade, effect
    students: DataFrame  # idstudent, graded, effect
    iterations: int


def _rows(grades: DataFrame) -> DataFrame:
    g = F.col("grade")
    return grades.filter(g.isNotNull() & (g >= F.lit(0.0)) & (g <= F.lit(10.0))).select(
        "idstudent", "idsubject", g.cast("double").alias("grade")
    )


def fit_grade_effects(grades: DataFrame, tol: float = 1e-9, max_iter: int = 500) -> GradeEffects:
    spark = grades.sparkSession
    workspace(spark)  # checkpoints need the shared folder
    rows = _rows(grades)
    mean_row = rows.agg(F.avg("grade")).first()
    m = float(mean_row[0]) if mean_row and mean_row[0] is not None else 0.0
    by_student = Window.partitionBy("idstudent")
    design = (
        rows.withColumn("r", F.col("grade") - F.lit(m))
        .repartition("idstudent")
        .sortWithinPartitions("idstudent")
        .withColumn("n_s", F.count(F.lit(1)).over(by_student))
        .withColumn("w", F.lit(1.0) / (F.col("n_s") + F.lit(1.0)))
        .withColumn("wR", F.sum("r").over(by_student) * F.col("w"))
        .select("idstudent", "idsubject", "grade", "r", "w", "wR")
        .checkpoint()
    )
    subjects = (
        design.groupBy("idsubject")
        .agg(
            F.count(F.lit(1)).alias("graded"),
            F.avg("grade").alias("mean_grade"),
            F.sum("r").alias("_R"),
            F.sum("wR").alias("_wR"),
            F.sum("w").alias("_w"),
        )
        .select(
            "idsubject", "graded", "mean_grade",
            (F.col("graded") + F.lit(1.0)).alias("diag_n"),
            (F.col("graded") + F.lit(1.0) - F.col("_w")).alias("d"),
            (F.col("_R") - F.col("_wR")).alias("c"),
        )
        .checkpoint()
    )
    small = subjects.count() <= BROADCAST_SUBJECTS

    def spread(vec: DataFrame) -> DataFrame:
        return F.broadcast(vec) if small else vec

    def matvec(p: DataFrame) -> DataFrame:
        joined = design.select("idstudent", "idsubject", "w").join(spread(p), "idsubject")
        q = F.sum("p").over(by_student) * F.col("w")
        part = joined.withColumn("q", q).groupBy("idsubject").agg(F.sum("q").alias("_q"))
        return part

    # CG state per subject: d (preconditioner), x (solution), r (residual), p (direction).
    state = subjects.select(
        "idsubject", "diag_n", "d", F.lit(0.0).alias("x"), F.col("c").alias("r"),
        (F.col("c") / F.col("d")).alias("p"),
    ).checkpoint()
    sums = state.agg(
        F.sum(F.col("r") * F.col("r") / F.col("d")).alias("rz"),
        F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("rnorm"),
    ).first()
    rz, rnorm = sums["rz"] or 0.0, sums["rnorm"] or 0.0
    iterations, limit = 0, tol * rnorm
    while rnorm > limit:
        if iterations == max_iter:
            raise ArithmeticError(f"no solution within {max_iter} steps")
        iterations += 1
        sp = matvec(state.select("idsubject", "p"))
        with_sp = state.join(sp, "idsubject", "left").withColumn(
            "sp", F.col("diag_n") * F.col("p") - F.coalesce(F.col("_q"), F.lit(0.0))
        ).drop("_q").checkpoint()
        psp = with_sp.agg(F.sum(F.col("p") * F.col("sp"))).first()[0]
        if not psp:
            break
        alpha = rz / psp
        moved = with_sp.select(
            "idsubject", "diag_n", "d", "p",
            (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
            (F.col("r") - F.lit(alpha) * F.col("sp")).alias("r"),
        )
        sums = moved.agg(
            F.sum(F.col("r") * F.col("r") / F.col("d")).alias("rz"),
            F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("rnorm"),
        ).first()
        rz_new, rnorm = sums["rz"] or 0.0, sums["rnorm"] or 0.0
        beta = rz_new / rz if rz else 0.0
        state = moved.select(
            "idsubject", "diag_n", "d", "x", "r",
            (F.col("r") / F.col("d") + F.lit(beta) * F.col("p")).alias("p"),
        ).checkpoint()
        rz = rz_new
    b = state.select("idsubject", F.col("x").alias("effect"))
    subject_effects = subjects.join(b, "idsubject").select("idsubject", "graded", "mean_grade", "effect")
    students = (
        design.join(spread(b), "idsubject")
        .groupBy("idstudent")
        .agg(
            F.count(F.lit(1)).alias("graded"),
            ((F.sum("r") - F.sum("effect")) * F.first("w")).alias("effect"),
        )
    )
    return GradeEffects(m, subject_effects, students, iterations)


def subject_difficulty(effects: GradeEffects) -> DataFrame:
    """idsubject, graded, mean_grade and difficulty (= -b_j, positive is harder)."""
    return effects.subjects.select(
        "idsubject", "graded", "mean_grade", (-F.col("effect")).alias("difficulty")
    )


def predict_grades(effects: GradeEffects, pairs: DataFrame) -> DataFrame:
    """m + a_s + b_j for (idstudent, idsubject) pairs; unseen ids contribute 0."""
    a = effects.students.select("idstudent", F.col("effect").alias("_a"))
    b = effects.subjects.select("idsubject", F.col("effect").alias("_b"))
    out = pairs.join(a, "idstudent", "left").join(b, "idsubject", "left")
    pred = F.lit(effects.mean) + F.coalesce(F.col("_a"), F.lit(0.0)) + F.coalesce(F.col("_b"), F.lit(0.0))
    clipped = F.least(F.greatest(pred, F.lit(0.0)), F.lit(10.0))
    return out.withColumn("predicted_grade", clipped).drop("_a", "_b")
