"""Tables of a catalog database that jobs replace whole.

Every save writes the rows to a folder of its own and then moves the catalog's
entry there.  So a job can replace a table that it reads, a reader sees the
old rows or the new ones, and a failed job changes nothing.  Folders of
earlier saves stay until a retention job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.sources.tables import new_output_folder, write_table


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it doesn't exist; without ``location`` under the session's shared folder."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location or new_output_folder(spark, database)}'")


def has_table(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{database}`.`{table}`")


def save_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Make ``df`` the rows of ``database.table``, new or not, and return the table read by name."""
    spark = df.sparkSession
    name = f"`{database}`.`{table}`"
    path = new_output_folder(spark, table, spark.catalog.getDatabase(database).locationUri)
    write_table(df, path)
    if has_table(spark, database, table) and _columns(spark.table(name)) == _columns(df):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # its files stay, as they aren't the catalog's own
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
