"""Structured Streaming over the upload landing table.

Each micro-batch adds what it has to say to plain Parquet folders, one
subfolder per batch, inside ``foreachBatch``: its newest line per key, or the
rows of a report that it changes.  Readers pick the newest entry of each key.
Nothing is rewritten, so a batch costs what it touches; a batch that is
replayed after a failure adds copies of the same rows, which readers ignore.
Lines are compared by (received_at, file_name, line_no), so a file that lands
late never overrides a newer line, and the result equals the batch import
whatever the order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.functions.grading import failed, rate_percent
from registrar.operators.keyed import keys_to_meet, latest_per_key, upsert
from registrar.plans.imports import parsed_once
from registrar.plans.reports import academic_warning_all_departments
from registrar.schema import TABLES, UPLOAD_LINES
from registrar.sources import uploads as U
from registrar.sources.tables import AcademicTables, new_output_folder, write_and_reload

BATCH = "batch"


def upload_stream(spark: SparkSession, path: str, base_path: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of landing rows from Parquet files at ``path`` (globs allowed)."""
    reader = spark.readStream.schema(UPLOAD_LINES)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landing_source(folder: str) -> tuple[str, str]:
    """(path, base path) of the landing table stored in a snapshot folder."""
    return f"{folder.rstrip('/')}/upload_lines*.parquet", folder


def add_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("append").parquet(f"{path}/{BATCH}={batch_id}")


def added(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything added at ``path``, with its ``batch``; no rows before the first batch."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class LandedLines:
    """The valid lines of ``table`` that a stream has seen, and what they make of the stored rows."""

    def __init__(self, stored: DataFrame, table: str, out: str):
        spec = TABLES[table]
        self.stored = stored.select(*spec.columns)
        self.table, self.out, self.key, self.values = table, out, list(spec.key), spec.value_columns
        order = [f for f in UPLOAD_LINES.fields if f.name in U.LINE_ORDER]
        self.schema = T.StructType([*spec.schema.fields, *order])

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the newest valid line per key of a batch, and the lines that it rejects."""
        parsed = parsed_once(batch, self.table)
        add_batch(U.rejected_lines(parsed), f"{self.out}/rejected", batch_id)
        newest = latest_per_key(U.valid_lines(parsed), self.key, U.LINE_ORDER, self.values)
        add_batch(newest.select(*self.schema.fieldNames()), f"{self.out}/lines", batch_id)

    def lines(self) -> DataFrame:
        return added(self.stored.sparkSession, f"{self.out}/lines", self.schema)

    def touched(self, batch_id: int, columns: list[str]) -> DataFrame:
        """The different values that the lines of a batch have in ``columns``, written as they are met several times."""
        values = self.lines().filter(F.col(BATCH) == batch_id).select(*columns).distinct()
        return keys_to_meet(write_and_reload(values, new_output_folder(self.stored.sparkSession, "touched_keys")))

    def table_after(self, batch_id: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The table after a batch, or all of them; with ``only``, just the rows that match its columns."""
        lines, stored = self.lines(), self.stored
        if batch_id is not None:
            lines = lines.filter(F.col(BATCH) <= batch_id)
        if only is not None:
            lines, stored = (df.join(only, only.columns, "left_semi") for df in (lines, stored))
        return upsert(stored, lines, self.key, U.LINE_ORDER)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_keyed_uploads(
    spark: SparkSession, folder: str, table: str, out: str | None = None,
    source: tuple[str, str] | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landing lines of ``table`` over its stored snapshot; return the final table.

    ``out`` holds the checkpoint, the lines and the rejected ones.  Calling
    again with the same ``out`` resumes from the checkpoint.
    """
    out = out or new_output_folder(spark, f"stream_{table}")
    landed = LandedLines(AcademicTables.load(spark, folder).table(table), table, out)
    stream = upload_stream(spark, *(source or landing_source(folder)), max_files_per_trigger)
    run_to_end(stream, landed.add, f"{out}/checkpoint", f"stream_{table}_uploads")
    return landed.table_after()


def stream_academic_warnings(
    spark: SparkSession, folder: str, out: str | None = None,
    source: tuple[str, str] | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The academic warning list, kept current as grade uploads stream in.

    A batch judges only the students it has lines of, by all their grades.  It
    adds their rows of the list, and for each of them one without a term, which
    takes a student off the list who has no other.  So students enter and leave
    the list with the batch that changes their grades.  Arguments are as in
    :func:`stream_keyed_uploads`.
    """
    out = out or new_output_folder(spark, "stream_academic_warnings")
    db = AcademicTables.load(spark, folder)
    landed = LandedLines(db.grades, "grades", out)
    path = f"{out}/warnings"
    size = db.grades.count()
    listed = academic_warning_all_departments(db, size, ordered=False)
    schema = listed.schema
    if added(spark, path, schema).filter(F.col(BATCH) == -1).isEmpty():
        add_batch(listed, path, -1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        landed.add(batch, batch_id)
        students = landed.touched(batch_id, ["idstudent"])
        judged = replace(db, students=db.students.join(students, "idstudent", "left_semi"), grades=landed.table_after(batch_id, students))
        now = academic_warning_all_departments(judged, size, ordered=False)
        add_batch(now.unionByName(students, allowMissingColumns=True), path, batch_id)

    stream = upload_stream(spark, *(source or landing_source(folder)), max_files_per_trigger)
    run_to_end(stream, sink, f"{out}/checkpoint", "stream_academic_warnings")
    return current_warnings(added(spark, path, schema))


def current_warnings(entries: DataFrame) -> DataFrame:
    """The list after all its entries: of each student the rows of the newest batch, if they have a term."""
    newest = F.max(BATCH).over(Window.partitionBy("idstudent"))
    return entries.withColumn("_newest", newest).filter(f"{BATCH} = _newest AND term IS NOT NULL").drop(BATCH, "_newest").distinct()


def _term_counts(grades: DataFrame, sign: int = 1) -> DataFrame:
    return grades.groupBy("term").agg(
        (F.count(F.lit(1)) * F.lit(sign)).alias("grade_rows"),
        (F.count_if(failed("grade")) * F.lit(sign)).alias("failed_rows"),
    )


def _sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(F.sum("grade_rows").alias("grade_rows"), F.sum("failed_rows").alias("failed_rows"))


def stream_failure_counts(
    spark: SparkSession, folder: str, out: str | None = None,
    source: tuple[str, str] | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-term grade and failure counts, kept current as grade uploads stream in.

    Each batch adds the difference it makes: the rows it replaced count
    negative, those that replaced them positive.  Only the keys of the batch
    are looked up.
    """
    out = out or new_output_folder(spark, "stream_failure_counts")
    landed = LandedLines(AcademicTables.load(spark, folder).grades, "grades", out)
    schema = _term_counts(landed.stored).schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        landed.add(batch, batch_id)
        keys = landed.touched(batch_id, landed.key)
        before, after = landed.table_after(batch_id - 1, keys), landed.table_after(batch_id, keys)
        add_batch(_sums(_term_counts(before, -1).unionByName(_term_counts(after))), f"{out}/counts", batch_id)

    stream = upload_stream(spark, *(source or landing_source(folder)), max_files_per_trigger)
    run_to_end(stream, sink, f"{out}/checkpoint", "stream_failure_counts")
    changes = added(spark, f"{out}/counts", schema).distinct()  # a replayed batch adds its rows again
    counts = _sums(_term_counts(landed.stored).unionByName(changes.drop(BATCH))).filter("grade_rows > 0")
    return counts.select(
        "term", "grade_rows", "failed_rows",
        rate_percent(F.col("failed_rows"), F.col("grade_rows")).alias("failure_rate"),
    )


_VOLUME_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("data_lines", T.LongType()),
])


def stream_upload_volume_hourly(
    spark: SparkSession, folder: str, out: str | None = None,
    source: tuple[str, str] | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Data lines and files per target table and arrival hour, however late files land.

    Copies of a line are dropped by a streaming deduplication on
    (file_name, line_no) with no watermark, since every late row must count;
    its state lives in the checkpoint and survives restarts.
    """
    out = out or new_output_folder(spark, "stream_upload_volume")

    def sink(batch: DataFrame, batch_id: int) -> None:
        target = F.coalesce(U.target_of(F.col("file_name")), F.lit("other"))
        hour = F.date_trunc("hour", F.col("received_at"))
        lines = batch.filter(U.is_data_line(F.col("line_no"), F.col("line")))
        counts = lines.groupBy(target.alias("target_table"), hour.alias("hour_start"), "file_name").agg(F.count(F.lit(1)).alias("data_lines"))
        add_batch(counts, f"{out}/per_file", batch_id)

    stream = upload_stream(spark, *(source or landing_source(folder)), max_files_per_trigger)
    run_to_end(stream.dropDuplicates(["file_name", "line_no"]), sink, f"{out}/checkpoint", "stream_upload_volume_hourly")
    per_batch = added(spark, f"{out}/per_file", _VOLUME_SCHEMA).distinct()
    per_file = per_batch.groupBy("target_table", "hour_start", "file_name").agg(F.sum("data_lines").alias("data_lines"))
    return per_file.groupBy("target_table", "hour_start").agg(
        F.sum("data_lines").cast("long").alias("data_lines"),
        F.count(F.lit(1)).alias("files"),
    )
