"""The upload landing table: one row per line of every uploaded CSV file.

The target table of a file is the part of its name before the first '_'.
Line 1 of a data file is a header and blank lines carry nothing.  A file that
lands twice keeps both copies; rows equal in (file_name, line_no) are copies.
Parsing is pure column expressions, so it needs no Python workers and works
the same on a batch DataFrame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.functions import fields as FX
from registrar.schema import TABLES, UPLOAD_LINES

# Columns that order the lines of one key: the newest line wins.
LINE_ORDER = ("received_at", "file_name", "line_no")


def read_exported_files(spark: SparkSession, path: str) -> DataFrame:
    """Exported CSV files at ``path`` as rows of the landing table, received when they were written."""
    files = spark.read.text(path).select("file_name", "value", F.col("_metadata.file_modification_time").alias("received_at"),
                                         F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    # A file has a bounded number of lines.
    number = F.row_number().over(Window.partitionBy("file_name").orderBy("block", "id"))
    return files.select("file_name", number.alias("line_no"), "received_at", F.col("value").alias("line"))


def target_of(file_name: Column) -> Column:
    """The stored table a file feeds, or NULL for files that carry no data."""
    prefix = F.substring_index(file_name, "_", 1)
    return F.when(prefix.isin(*TABLES), prefix)


def is_data_line(line_no: Column, line: Column) -> Column:
    return (line_no != F.lit(1)) & ~FX.is_blank(line)


def typed_field(raw: Column, data_type: str) -> Column:
    if data_type == "int":
        return FX.to_int(raw)
    if data_type == "float":
        return FX.to_float(raw)
    return raw


def numeric_problem(raw: Column, data_type: str) -> Column:
    """True when a numeric field has text that is not a valid number."""
    if data_type == "int":
        return raw.isNotNull() & ~FX.valid_integer(raw)
    if data_type == "float":
        return raw.isNotNull() & ~FX.valid_decimal(raw)
    return F.lit(False)


def table_lines(uploads: DataFrame, table: str) -> DataFrame:
    """Data lines of the files that feed ``table``."""
    return uploads.filter(
        F.col("file_name").startswith(f"{table}_") & is_data_line(F.col("line_no"), F.col("line"))
    )


def key_present(fields: Column, table: str) -> Column:
    """True when every key field of ``table`` is present and non-empty."""
    spec = TABLES[table]
    positions = [spec.columns.index(k) for k in spec.key]
    if positions != list(range(len(positions))):
        raise ValueError(f"key columns of {table} must lead the column order")
    return FX.fields_present(fields, len(positions))


def parse_table_lines(uploads: DataFrame, table: str, keep_raw: bool = False) -> DataFrame:
    """Data lines of ``table`` files, split and typed by the table's schema.

    Output: file_name, line_no, received_at, n_fields, key_ok and the table's
    columns.  ``key_ok`` is false when a key field is missing or empty; imports
    reject such lines, whose text is kept as ``line``.  With ``keep_raw`` the
    untyped text of numeric fields is kept as ``raw_<column>``.
    """
    spec = TABLES[table]
    # Spark computes what a generator yields once, however many columns and filters use it.
    split = F.explode(F.array(FX.quoted_fields(F.col("line")))).alias("_fields")
    lines = table_lines(uploads, table).select(*LINE_ORDER, "line", split)
    fields = F.col("_fields")
    cols: list[Column] = [F.col(c) for c in LINE_ORDER]
    cols.append(F.size(fields).alias("n_fields"))
    for i, field in enumerate(spec.schema.fields):
        raw = FX.field_at(fields, i)
        type_name = field.dataType.simpleString()
        cols.append(typed_field(raw, type_name).alias(field.name))
        if keep_raw and type_name != "string":
            cols.append(raw.alias(f"raw_{field.name}"))
    key_ok = key_present(fields, table)
    return lines.select(*cols, key_ok.alias("key_ok"), F.when(~key_ok, F.col("line")).alias("line"))


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines that an import accepts: every key field present."""
    return parsed.filter("key_ok").drop("key_ok", "n_fields", "line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Landing rows of parsed lines that an import rejects because a key field is missing or empty."""
    return parsed.filter("not key_ok").select(*UPLOAD_LINES.fieldNames())


def valid_table_lines(uploads: DataFrame, table: str) -> DataFrame:
    return valid_lines(parse_table_lines(uploads, table))


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeated copies collapse."""
    return uploads.dropDuplicates(["file_name", "line_no"])
