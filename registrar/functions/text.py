"""Text helpers: rendering cells for search, and folding names for comparison.

Unicode normalization has no Spark SQL function, so the two folds run as
vectorized pandas UDFs (Arrow batches) on the name columns only.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


# Ship these helpers to executors by value, so Python workers need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _collapse(text: str) -> str:
    return re.sub(" +", " ", text).strip(" ")


def fold_case_nfc(text: str | None) -> str | None:
    """NFC, lower case, trimmed, inner runs of spaces collapsed to one."""
    if text is None:
        return None
    return _collapse(unicodedata.normalize("NFC", text).lower())


def fold_accents(text: str | None) -> str | None:
    """Like :func:`fold_case_nfc`, but also drops diacritics and maps đ/Đ to d/D."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    bare = bare.replace("đ", "d").replace("Đ", "D")
    return _collapse(bare.lower())


@pandas_udf(T.StringType())
def _one_form_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: _collapse(unicodedata.normalize("NFC", text)), na_action="ignore")


@pandas_udf(T.StringType())
def _fold_case_nfc_udf(texts: pd.Series) -> pd.Series:
    return texts.map(fold_case_nfc, na_action="ignore")


@pandas_udf(T.StringType())
def _fold_accents_udf(texts: pd.Series) -> pd.Series:
    return texts.map(fold_accents, na_action="ignore")


def one_form(col: Column) -> Column:
    """Text in Unicode form NFC, without outer spaces and with single ones inside."""
    return _one_form_udf(col)


def folded_name(col: Column) -> Column:
    return _fold_case_nfc_udf(col)


def accent_folded(col: Column) -> Column:
    return _fold_accents_udf(col)


def as_text(col: Column) -> Column:
    """A cell rendered as text: integers as digits, floats as their shortest decimal."""
    return col.cast("string")


def contains_text(cols: list[Column], text: str) -> Column:
    """True when any cell, as text, contains ``text`` literally (case-sensitive)."""
    if text == "":
        return F.lit(True)
    needle = F.lit(text)
    cond = None
    for c in cols:
        hit = F.coalesce(as_text(c).contains(needle), F.lit(False))
        cond = hit if cond is None else cond | hit
    return cond if cond is not None else F.lit(False)
