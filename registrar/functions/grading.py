"""The grading rules shared by the reports.

Grades are 32-bit floats on a 10-point scale.  A grade strictly above 4 is a
pass and strictly below 4 a fail; exactly 4 is neither, and a NULL grade is
neither.  Grade points on the 4-point scale follow the thresholds below, with a
NULL grade earning 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS_MARK = 4.0
# Credits a student must pass in one term to qualify for a scholarship.
SCHOLARSHIP_CREDITS = 12
# A term GPA below this, after two falls, raises an academic warning.
WARNING_GPA = 2.5
# (lowest grade, points) from the top band down; below the last band earns 0.
POINT_BANDS = ((8.5, 4.0), (7.0, 3.0), (5.5, 2.0), (4.0, 1.0))

DEFAULT_DEPARTMENT = "Khoa Kinh tế"
DEFAULT_CLASS = "KTH21-00001"
DEFAULT_SUBJECT = "Kỹ năng học tập"
GOOD_LABEL = "Giỏi"
POOR_LABEL = "Kém"


def _grade_literal(value: float) -> Column:
    # Thresholds are compared in the grade's own FLOAT type.
    return F.lit(value).cast("float")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def passed(grade: Column | str = "grade", mark: float = PASS_MARK) -> Column:
    """grade > mark; NULL for a NULL grade, which filters treat as false."""
    return _col(grade) > _grade_literal(mark)


def failed(grade: Column | str = "grade", mark: float = PASS_MARK) -> Column:
    """grade < mark; NULL for a NULL grade, which filters treat as false."""
    return _col(grade) < _grade_literal(mark)


def grade_points(grade: Column | str = "grade") -> Column:
    """4-point grade points of a 10-point grade; NULL and low grades earn 0."""
    g = _col(grade)
    expr = None
    for low, points in POINT_BANDS:
        cond = g >= _grade_literal(low)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(0.0))


def weighted_points(grade: Column | str = "grade", credit: Column | str = "credit") -> Column:
    """points * credit, NULL when the credit is unknown (so it adds nothing)."""
    return grade_points(grade) * _col(credit)


def weighted_gpa(points_sum: Column, credit_sum: Column) -> Column:
    """sum(points * credit) / sum(credit); NULL when the credit sum is 0 or NULL."""
    return F.try_divide(points_sum, credit_sum.cast("double"))


def rate_percent(part: Column, whole: Column) -> Column:
    """(part / whole) * 100 in that order; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
