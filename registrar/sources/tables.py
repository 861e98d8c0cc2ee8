"""Scanning the stored tables and writing job results.

Tables are read by declared schema: columns bind by name and are cast to the
declared type, so a snapshot written by another tool with wider numeric types
still reads the same.  Tables come from the files of a folder, from a catalog
database, or from any connector that finds them by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar import schema as S


#: Gives the rows of a table by its name.
Reader = Callable[[str], DataFrame]


def as_declared(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Exactly the declared columns, in their order and of their types, whatever the source stored."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def scan_table(
    spark: SparkSession,
    folder: str,
    name: str,
    declared: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` stored under ``folder`` as ``<folder>/<name>.<fmt>``."""
    df = spark.read.format(fmt).options(**(options or {})).load(f"{folder}/{name}.{fmt}")
    return df if declared is None else as_declared(df, declared)


@dataclass(frozen=True)
class AcademicTables:
    """The five stored tables plus the landing tables, as lazy DataFrames."""

    departments: DataFrame
    classes: DataFrame
    students: DataFrame
    subjects: DataFrame
    grades: DataFrame
    read: Reader | None = None

    @classmethod
    def of(cls, read: Reader) -> AcademicTables:
        """The tables that ``read`` gives by their names."""
        return cls(read=read, **{name: as_declared(read(name), spec.schema) for name, spec in S.TABLES.items()})

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> AcademicTables:
        """Tables stored as files of one folder."""
        return cls.of(lambda name: scan_table(spark, folder, name, fmt=fmt))

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> AcademicTables:
        """Tables of a catalog database."""
        return cls.of(lambda name: spark.table(f"`{database}`.`{name}`"))

    @classmethod
    def connect(cls, spark: SparkSession, fmt: str, options: dict[str, str], table_option: str = "table") -> AcademicTables:
        """Tables that a connector finds by name, such as those of an external database.

        ``options`` are the connector's own, such as its address and keyspace;
        ``table_option`` is the one that takes the table's name.
        """
        return cls.of(lambda name: spark.read.format(fmt).options(**options, **{table_option: name}).load())

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def uploads(self) -> DataFrame:
        """The landing table of uploaded lines."""
        return self.landing("upload_lines")

    def deletions(self) -> DataFrame:
        return self.landing("deletions")

    def legacy_grades(self) -> DataFrame:
        return self.landing("legacy_grades")

    def landing(self, name: str) -> DataFrame:
        """A table that lies beside the stored ones."""
        if self.read is None:
            raise ValueError("these tables were not loaded from a source")
        return as_declared(self.read(name), S.LANDING_TABLES[name])


def workspace(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to storage every executor can reach.
    Only a local-mode session without one gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster") from None
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if context.master.startswith("local"):
        import tempfile

        context.setCheckpointDir(tempfile.mkdtemp(prefix="registrar-"))
        return context.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_output_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job``; never the folder of an input."""
    base = (root or workspace(spark)).rstrip("/")
    return f"{base}/registrar/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Persist ``df`` at ``path`` with any Spark data source."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return it read back, which also cuts its lineage."""
    write_table(df, path, fmt)
    spark = df.sparkSession
    return spark.read.format(fmt).schema(df.schema).load(path)
