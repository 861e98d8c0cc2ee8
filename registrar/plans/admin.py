"""Catalog and table maintenance: namespaces, schema changes, layouts, migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.schema import TABLES
from registrar.sources.tables import AcademicTables

DEFAULT_NAMESPACE = "academic"
_KEY_PROPERTY = "primary_key"


def _ddl(table: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in TABLES[table].schema.fields)


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create ``namespace`` (at ``location`` when new) and its five empty keyed tables.

    Tables are external Parquet tables under the namespace folder, and their
    key is recorded as a table property.  Existing tables keep their rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    db_location = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
    for table, spec in TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({_ddl(table)}) USING parquet "
            f"LOCATION '{db_location}/{table}' "
            f"TBLPROPERTIES ('{_KEY_PROPERTY}' = '{','.join(spec.key)}')"
        )


def catalog_columns(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per column of the five tables: order, type and key position."""
    rows = []
    for table in TABLES:
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{table}`").collect()}
        key = [k for k in props.get(_KEY_PROPERTY, "").split(",") if k]
        for pos, col in enumerate(spark.catalog.listColumns(table, namespace), start=1):
            key_pos = key.index(col.name) + 1 if col.name in key else None
            rows.append((table, col.name, pos, col.dataType.upper(), key_pos))
    schema = "table_name string, column_name string, position int, data_type string, key_position int"
    return spark.createDataFrame(rows, schema)


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop the namespace with its tables (their Parquet folders are external)."""
    spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")


def load_table(spark: SparkSession, namespace: str, table: str, df: DataFrame) -> None:
    """Replace the rows of ``namespace.table`` with ``df``."""
    cols = TABLES[table].columns
    df.select(*cols).write.insertInto(f"`{namespace}`.`{table}`", overwrite=True)


def row_counts(spark: SparkSession, namespace: str) -> DataFrame:
    parts = [
        spark.table(f"`{namespace}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_column(db: AcademicTables, table: str, column: str) -> DataFrame:
    """``table`` without ``column``; refuses key columns and unknown names."""
    spec = TABLES[table]
    df = db.table(table)
    if column in spec.key:
        raise ValueError(f"{column} is a key column of {table} and cannot be removed")
    if column not in df.columns:
        raise ValueError(f"{table} has no column {column}")
    return df.drop(column)


def add_column(db: AcademicTables, table: str, column: str, data_type: str = "string",
               default=None) -> DataFrame:
    """``table`` with a new last column holding ``default`` cast to ``data_type``."""
    df = db.table(table)
    if column in df.columns:
        raise ValueError(f"{table} already has a column {column}")
    return df.withColumn(column, F.lit(default).cast(data_type))


def denormalize_classes(db: AcademicTables) -> DataFrame:
    """Classes with the department name copied in (left join)."""
    return db.classes.join(db.departments, "iddepartment", "left").select(
        "idclass", "nameclass", "iddepartment", "namedepartment"
    )


def denormalize_students(db: AcademicTables) -> DataFrame:
    """Students with class and department names copied in (left joins)."""
    return (
        db.students.join(db.classes, "idclass", "left")
        .join(db.departments, "iddepartment", "left")
        .select("idstudent", "namestudent", "phonenumber", "address", "idclass",
                "nameclass", "iddepartment", "namedepartment")
    )


def denormalize_grades(db: AcademicTables) -> DataFrame:
    """Grades without term, with student and subject names copied in (left joins)."""
    return (
        db.grades.join(db.students.select("idstudent", "namestudent"), "idstudent", "left")
        .join(db.subjects.select("idsubject", "namesubject"), "idsubject", "left")
        .select("idstudent", "namestudent", "idsubject", "namesubject", "grade")
    )


def migrate_legacy_grades(db: AcademicTables, legacy: DataFrame) -> DataFrame:
    """Stored grades plus legacy-only keys (term NULL); a stored row always wins."""
    old = legacy.select(
        "idstudent", "idsubject", F.lit(None).cast("int").alias("term"), "grade"
    ).join(db.grades.select("idstudent", "idsubject"), ["idstudent", "idsubject"], "left_anti")
    return db.grades.unionByName(old)
