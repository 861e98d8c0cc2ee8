"""Saving the stored tables as CSV files that the import reads back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.functions.fields import shortest_decimal
from registrar.schema import TABLES

#: Rows of a file on average, so that one task can write it.
ROWS_PER_FILE = 1_000_000


def csv_field(field: T.StructField) -> Column:
    """A value as the import reads it: NULL is empty, and text is quoted only where it must be."""
    value = F.col(field.name)
    if field.dataType == T.FloatType():
        return F.coalesce(shortest_decimal(value), F.lit(""))
    if field.dataType != T.StringType():
        return F.coalesce(value.cast("string"), F.lit(""))
    text = F.regexp_replace(value, r"\r\n|\r|\n", " ")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"]'), quoted).otherwise(text), F.lit(""))


def csv_lines(stored: DataFrame, table: str) -> DataFrame:
    """One CSV line per stored row, with the row's key: ``table_name, first_key, second_key, line``."""
    spec = TABLES[table]
    second = F.col(spec.key[1]) if len(spec.key) > 1 else F.lit(None).cast("string")
    return stored.select(
        F.lit(table).alias("table_name"), F.col(spec.key[0]).alias("first_key"), second.alias("second_key"),
        F.concat_ws(",", *[csv_field(f) for f in spec.schema.fields]).alias("line"))


def write_csv_files(lines: DataFrame, table: str, path: str) -> None:
    """Write lines to text files under ``path``, each in a folder ``file_name=<table>_<number>.csv`` and with a header."""
    spark = lines.sparkSession
    files = lines.count() // ROWS_PER_FILE + 1
    name = lambda number: F.format_string(f"{table}_%06d.csv", number).alias("file_name")
    rows = lines.select(name(F.pmod(F.xxhash64("line"), F.lit(files))), F.lit(1).alias("after"), "line")
    headers = spark.range(files).select(name(F.col("id")), F.lit(0).alias("after"), F.lit(",".join(TABLES[table].columns)).alias("line"))
    ordered = rows.union(headers).repartition("file_name").sortWithinPartitions("file_name", "after")
    ordered.select("file_name", "line").write.partitionBy("file_name").text(path)


def export_tables(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table's files to ``<out>/<table>`` and return all lines with their keys."""
    lines = {table: csv_lines(stored, table) for table, stored in tables.items()}
    for table, own in lines.items():
        write_csv_files(own, table, f"{out}/{table}")
    return reduce(DataFrame.union, lines.values())
