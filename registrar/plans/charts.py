"""Chart-ready and display-ready forms of the per-term reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.rounding import round_fractional_columns
from registrar.plans import reports as R
from registrar.sources.tables import AcademicTables


def chart_series(df: DataFrame, x: str, measures: list[str], series: str | None = None) -> DataFrame:
    """Long (x, series, value) rows.

    With ``series``, that column names the series and the single measure is
    the value; otherwise each measure becomes its own series.  NULL values
    stay as rows.
    """
    if series is not None:
        if len(measures) != 1:
            raise ValueError("a series column takes exactly one measure")
        return df.select(
            F.col(x).alias("x"), F.col(series).alias("series"),
            F.col(measures[0]).cast("double").alias("value"),
        )
    wide = df.select(F.col(x).alias("x"), *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot("x", measures, "series", "value")


def failure_rate_chart_series(db: AcademicTables) -> DataFrame:
    """Failure rate by term, one series per department name."""
    rates = R.failure_rates_all_departments(db)
    return chart_series(rates, "term", ["failure_rate"], series="namedepartment")


def credit_impact_chart_series(db: AcademicTables) -> DataFrame:
    """The credit impact report as (term, measure, value) rows."""
    return chart_series(R.credit_impact(db), "term", ["gpa", "avg_credits", "rate"])


def credit_impact_rounded(db: AcademicTables, scale: int = 2) -> DataFrame:
    """The credit impact report with fractional results rounded half-even for display."""
    return round_fractional_columns(R.credit_impact(db), scale).orderBy(F.col("term").asc_nulls_last())
