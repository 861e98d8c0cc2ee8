"""Reading CSV files of the stored tables directly from storage.

Files carry one header row and bind columns by position to the declared
schema; cells that do not fit their type become NULL (Spark's permissive
mode), and rows without a key can be rejected before they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.schema import LEGACY_GRADES, TABLES

# The older wide layouts copy parent names into child rows.
WIDE_LAYOUTS: dict[str, T.StructType] = {
    "classes": T.StructType([*TABLES["classes"].schema.fields,
                             T.StructField("namedepartment", T.StringType())]),
    "students": T.StructType([*TABLES["students"].schema.fields,
                              T.StructField("nameclass", T.StringType()),
                              T.StructField("iddepartment", T.StringType()),
                              T.StructField("namedepartment", T.StringType())]),
    "grades": LEGACY_GRADES,
}


def read_csv(spark: SparkSession, path: str, table: str, reject_null_keys: bool = True) -> DataFrame:
    """CSV files of ``table`` at ``path`` (a file, folder or glob), typed by the table's schema."""
    spec = TABLES[table]
    df = spark.read.csv(path, schema=spec.schema, header=True, enforceSchema=True, mode="PERMISSIVE")
    if reject_null_keys:
        for k in spec.key:
            df = df.filter(F.col(k).isNotNull())
    return df


def read_wide_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """CSV files in the older wide layout of ``table`` (names copied in)."""
    return spark.read.csv(path, schema=WIDE_LAYOUTS[table], header=True, enforceSchema=True)


def read_delimited_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Text files split at every comma (quotes are plain text), header line dropped.

    Extra fields are ignored; empty, missing and malformed cells become NULL.
    """
    spec = TABLES[table]
    return spark.read.csv(
        path, schema=spec.schema, header=True, enforceSchema=True, quote="", mode="PERMISSIVE"
    )
