"""Rounding for display, exact on the binary value of a DOUBLE.

``round_half_even(x, 2)`` gives the DOUBLE nearest to the exact binary value
of ``x`` rounded to the nearest hundredth, with exact ties going to the even
hundredth.  So 2.675, stored just below 2.675, becomes 2.67.  Spark's
``round``/``bround`` work on the shortest decimal text of a double and would
give 2.68.

Method: p = x * 10^s is rounded once by the multiplication; Dekker's exact
product recovers its error e (x is split into two 26-bit halves, and 10^s has
few enough significant bits that each partial product is exact), so
x * 10^s = p + e exactly.  With f = floor(p), the distance of the exact value
above the midpoint f + 0.5 has the sign of (p - f - 0.5) + e, which is decided
by comparing two exactly representable doubles.  All of it is plain column
arithmetic and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def round_half_even(x: Column, scale: int = 2) -> Column:
    if not 0 <= scale <= 6:
        raise ValueError("scale must be between 0 and 6")
    m = F.lit(float(10 ** scale))
    x = x.cast("double")
    c = F.lit(_SPLITTER) * x
    hi = c - (c - x)
    lo = x - hi
    p = x * m
    err = (hi * m - p) + lo * m
    f = F.floor(p).cast("double")
    above = (p - f) - F.lit(0.5)  # exact: p - f lies in [0, 1)
    neg_err = -err
    up = above > neg_err
    tie = above == neg_err
    even_floor = F.pmod(f, F.lit(2.0)) == F.lit(0.0)
    rounded = F.when(up, f + F.lit(1.0)).when(tie & ~even_floor, f + F.lit(1.0)).otherwise(f)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(rounded / m)


def round_fractional_columns(df, scale: int = 2):
    """Round every FLOAT/DOUBLE column of ``df`` as the last, display-only step."""
    cols = []
    for field in df.schema.fields:
        name = field.dataType.typeName()
        if name in ("double", "float"):
            cols.append(round_half_even(F.col(field.name), scale).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
