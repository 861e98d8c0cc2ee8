"""Splitting and typing raw CSV lines as JVM-side column expressions.

A line is split at commas outside double quotes.  A field wrapped in quotes
loses them, and a doubled quote inside it stands for one quote.  Fields bind to
table columns by position; a missing or empty field is NULL and text is kept
exactly otherwise.  Numbers are typed strictly: an integer is an optional sign
and digits, a decimal may add a '.' fraction, both with optional surrounding
spaces; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: runs of plain text and quoted sections
# (a quote left open runs to the end of the line).  Matching ',' + line yields
# every field in order, in one linear pass; possessive quantifiers keep the
# matcher from backtracking on long quoted addresses.
_FIELD_AFTER_COMMA = ',((?:[^,"]++|"[^"]*+"|"[^"]*+$)*+)'
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_BLANK_PATTERN = r"^ *$"


def split_quoted(line: Column) -> Column:
    """Array of raw fields, quotes still on, split at commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)


def quoted_fields(line: Column) -> Column:
    """Array of field values: split outside quotes, unquoted, empty ones NULL.

    Each field is cleaned once inside a single ``transform``, so later
    references to single fields are cheap array lookups.  Lines without a
    quote, which are most, need no matching of quotes.
    """
    matched = F.transform(split_quoted(line), lambda f: F.nullif(unquote(f), F.lit("")))
    return F.when(line.contains('"'), matched).otherwise(plain_fields(line))


def plain_fields(line: Column) -> Column:
    """Array of field values split at every comma, empty ones NULL."""
    return F.transform(split_plain(line), lambda f: F.nullif(f, F.lit("")))


def split_plain(line: Column) -> Column:
    """Array of fields split at every comma; quotes are ordinary characters."""
    return F.split(line, ",", -1)


def unquote(field: Column) -> Column:
    """Strip one pair of surrounding quotes and undouble inner quotes.

    A field whose opening quote is never closed (it runs to the end of the
    line) loses just that opening quote.
    """
    quoted = field.rlike('(?s)^".*"$') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    unclosed = field.startswith('"') & (F.length(F.regexp_replace(field, '[^"]', "")) % 2 == 1)
    rest = F.substring(field, F.lit(2), F.length(field))
    return (
        F.when(quoted & ~unclosed, F.regexp_replace(body, '""', '"'))
        .when(unclosed, F.regexp_replace(rest, '""', '"'))
        .otherwise(field)
    )


def field_at(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a cleaned field array; NULL when missing."""
    return F.try_element_at(fields, F.lit(position + 1))


def fields_present(fields: Column, count: int) -> Column:
    """True when the first ``count`` fields exist and are not empty."""
    head = F.slice(fields, 1, count)
    return (F.size(head) == F.lit(count)) & F.forall(head, lambda f: f.isNotNull())


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of spaces."""
    return line.rlike(_BLANK_PATTERN)


def valid_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def valid_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def _typed(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(pattern), F.trim(text).try_cast(type_name))


def to_int(text: Column) -> Column:
    """INT for sign-and-digits text with optional surrounding spaces, else NULL."""
    return _typed(text, INTEGER_PATTERN, "int")


def to_float(text: Column) -> Column:
    """FLOAT for a decimal with optional '.' fraction, else NULL."""
    return _typed(text, DECIMAL_PATTERN, "float")


def shortest_decimal(value: Column) -> Column:
    """The shortest decimal that reads back as the same FLOAT, without exponent and with a decimal place.

    NULL for NULL, NaN and infinities.
    """
    wide = value.cast("double")
    # Nine significant digits tell any two FLOATs apart.
    tries = [F.format_string(f"%.{digits}e", wide) for digits in range(9)]
    shortest = F.coalesce(*[F.when(text.cast("float") == value, text) for text in tries])
    # A transform computes the text once, however often the body uses it.
    plain = F.get(F.transform(F.array(shortest), _without_exponent), F.lit(0))
    # Different decimals of up to six digits are different FLOATs, so one decimal place that reads back is the shortest.
    tenths = F.round(F.abs(wide) * 10).try_cast("long")
    short = F.concat(F.when(wide < 0, "-").otherwise(""), F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"))
    has_short = tenths.between(1, 999_999) & ((tenths / 10).cast("float") == F.abs(value))
    return F.when(has_short, short).when(F.abs(wide) < float("inf"), plain)


def _without_exponent(number: Column) -> Column:
    """``-1.5e+03`` as ``-1500.0``."""
    sign = F.when(number.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.substring_index(number, "e", 1), "[-.]", "")
    point = F.substring_index(number, "e", -1).cast("int") + 1
    # Zeros on either side give the point a digit before and after it.
    whole = F.greatest(point, F.lit(1))
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits, F.repeat(F.lit("0"), F.greatest(whole + 1 - F.length(digits), F.lit(0))))
    fraction = F.regexp_replace(F.substring(padded, whole + 1, F.length(padded)), "(?<=.)0+$", "")
    return F.concat(sign, F.left(padded, whole), F.lit("."), fraction)
