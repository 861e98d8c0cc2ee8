"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

#: White space that separates words: space and the characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]"
WORDS = r"[^\x20\x09-\x0D]+"

#: Rows of two numbers that are broadcast at most: about 100 MB once hashed.
BROADCAST_ROWS = 1_000_000


def text_of(column: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most`` rows, else as it is.

    Meant for rows of a few numbers whose plan is cheap to run twice or that
    were written before.  Larger tables meet the other side in a shuffle.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def register(spark, source: type[DataSource]) -> None:
    """Make a data source known to the session by its name."""
    spark.dataSource.register(source)
