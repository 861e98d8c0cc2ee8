"""Sketches, sampling and models over the grades.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which combine partially before any
shuffle, so a hot subject costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.sources import uploads as U
from registrar.sources.tables import AcademicTables

QUANTILES = (0.1, 0.5, 0.9)


def approx_distinct_students_per_subject(uploads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students per subject over all valid uploaded grade lines."""
    lines = U.valid_table_lines(uploads, "grades")
    return lines.groupBy("idsubject").agg(
        F.approx_count_distinct("idstudent", rsd).cast("long").alias("approx_students")
    )


def approx_grade_quantiles_by_subject(db: AcademicTables, accuracy: int = 10000) -> DataFrame:
    """p10, p50 and p90 of each subject's non-NULL grades; rank error about 1/accuracy."""
    qs = F.percentile_approx("grade", list(QUANTILES), accuracy)
    graded = db.grades.filter(F.col("grade").isNotNull())
    return graded.groupBy("idsubject").agg(F.count(F.lit(1)).alias("graded"), qs.alias("_q")).select(
        "idsubject", "graded",
        *[F.col("_q")[i].cast("float").alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)],
    )


def uniform_draw(seed: int, *cols: str):
    """A reproducible value in [0, 1) per row, from a hash of the row's key and the seed.

    Unlike ``rand``, it does not depend on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stratified_grade_sample(db: AcademicTables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each grade kept independently with probability ``fraction``, tagged with its department."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    stratum = db.students.select("idstudent", "idclass").join(
        db.classes.select("idclass", F.col("iddepartment").alias("stratum")), "idclass"
    ).select("idstudent", "stratum")
    kept = db.grades.filter(uniform_draw(seed, "idstudent", "idsubject") < F.lit(float(fraction)))
    return kept.join(stratum, "idstudent", "left").select(
        "idstudent", "idsubject", "term", "grade", "stratum"
    )
