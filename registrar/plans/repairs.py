"""Mending what was typed wrong: ids in uploaded lines, and the spelling of stored text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import one_form
from registrar.operators.keyed import keys_to_meet
from registrar.schema import TABLES
from registrar.sources import uploads as U
from registrar.sources.tables import AcademicTables, new_output_folder, write_and_reload

#: Columns of names, phone numbers and addresses.
TEXT_COLUMNS = {
    "departments": ["namedepartment"],
    "classes": ["nameclass"],
    "subjects": ["namesubject"],
    "students": ["namestudent", "phonenumber", "address"],
}


def folded_id(value: Column) -> Column:
    """An id without outer spaces and with a-z in upper case."""
    return F.translate(F.trim(value), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def meant_ids(used: DataFrame, known: DataFrame) -> DataFrame:
    """The known id that each different ``id`` of ``used`` means: ``id, is_known, fixed``.

    A known id means itself.  Another one means the only known id that equals
    it but for outer spaces and the case of a-z; with several, or none, it
    stays open.  Known ids are filtered where they lie, so a large table isn't
    shuffled for a few ids.
    """
    used = used.distinct().withColumn("folded", folded_id(F.col("id")))
    alike = known.select(F.col("id").alias("known"), folded_id(F.col("id")).alias("folded")).join(
        keys_to_meet(used.select("folded").distinct()), "folded", "left_semi").distinct()
    found = used.join(alike, "folded", "left").groupBy("id").agg(
        F.coalesce(F.max(F.col("known") == F.col("id")), F.lit(False)).alias("is_known"), F.count("known").alias("n"), F.min("known").alias("one"))
    return found.select("id", "is_known", F.when(F.col("is_known"), F.col("id")).when(F.col("n") == 1, F.col("one")).alias("fixed"))


def repair_upload_ids(db: AcademicTables, uploads: DataFrame) -> DataFrame:
    """Grade lines with an unknown student or subject, and the known ids they mean.

    Known are the ids that the imports of students and subjects lead to.  The
    raw ``raw_term`` and ``raw_grade`` come along for :func:`repaired_lines`.
    """
    spark = uploads.sparkSession
    lines = U.parse_table_lines(uploads, "grades", keep_raw=True).filter("key_ok").select(*U.LINE_ORDER, "idstudent", "idsubject", "raw_term", "raw_grade")
    lines = write_and_reload(lines.dropDuplicates(["file_name", "line_no"]), new_output_folder(spark, "grade_lines"))
    marked = lines
    for table, key in (("students", "idstudent"), ("subjects", "idsubject")):
        known = db.table(table).select(F.col(key).alias("id")).union(U.valid_table_lines(uploads, table).select(key))
        found = write_and_reload(meant_ids(lines.select(F.col(key).alias("id")), known), new_output_folder(spark, "meant_ids"))
        marked = marked.join(keys_to_meet(found.select(F.col("id").alias(key), F.col("is_known").alias(f"known_{key}"), F.col("fixed").alias(f"fixed_{key}"))), key)
    return marked.filter("NOT (known_idstudent AND known_idsubject)").select(
        *U.LINE_ORDER, "idstudent", "idsubject", "fixed_idstudent", "fixed_idsubject",
        (F.col("fixed_idstudent").isNotNull() & F.col("fixed_idsubject").isNotNull()).alias("repaired"), "raw_term", "raw_grade")


def repaired_lines(report: DataFrame) -> DataFrame:
    """Landing rows with the ids put right, each in the place of the line it mends."""
    quoted = lambda c: F.coalesce(F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
    line = F.concat_ws(",", *[quoted(c) for c in ("fixed_idstudent", "fixed_idsubject", "raw_term", "raw_grade")])
    return report.filter("repaired").select("file_name", "line_no", "received_at", line.alias("line"))


def normalized_text(df: DataFrame, table: str) -> DataFrame:
    """``table`` with its text in one form, and the stored text as ``old_<column>``."""
    columns = TEXT_COLUMNS[table]
    return df.select("*", *[F.col(c).alias(f"old_{c}") for c in columns]).withColumns({c: one_form(F.col(c)) for c in columns})


def changed_cells(rewritten: dict[str, DataFrame]) -> DataFrame:
    """One row per cell that :func:`normalized_text` changed, over all tables."""
    parts = []
    for table, df in rewritten.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("old_value"), F.col(c).alias("new_value")) for c in TEXT_COLUMNS[table]])
        changed = F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
        parts.append(df.select(F.lit(table).alias("table_name"), F.col(TABLES[table].key[0]).alias("id"), F.inline(changed)))
    return reduce(DataFrame.unionByName, parts)
