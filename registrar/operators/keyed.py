"""Keyed-table operations on plain files: upsert, latest row per key, delete.

Spark tables on Parquet have no primary keys, so keyed semantics are expressed
as aggregations and anti-joins that shuffle once on the key.  The winner of a
key is picked with ``max`` over a struct whose leading fields are the ordering
columns, so the choice is deterministic and the aggregation combines partially
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.sources.tables import new_output_folder, write_and_reload

_PACKED = "_latest"

#: Keys are broadcast only up to this many rows, checked before the hint.
BROADCAST_ROWS = 1_000_000

#: Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` rows: the session's number, or more where a task would get too many."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK + 1)


def dealt_out(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``key`` so that a task's share doesn't grow with the table.

    Joins and groups by ``key`` that follow need no further shuffle.  A small
    table is left as it is.
    """
    return df.repartition(tasks_for(df.sparkSession, rows), *key) if rows > ROWS_PER_TASK else df


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    Rows tied on ``order`` must be copies; among them the greatest values win.
    Output: key, order columns, value columns.
    """
    carried = [c for c in [*order, *values] if c not in key]
    packed = F.struct(*[F.col(c) for c in carried])
    agg = df.groupBy(*key).agg(F.max(packed).alias(_PACKED))
    return agg.select(*key, *[F.col(f"{_PACKED}.{c}").alias(c) for c in carried])


def keys_to_meet(keys: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Different keys with a hint to meet a large table without sorting it.

    Few keys are broadcast, so the table isn't shuffled either; more are hashed
    partition by partition.  ``keys`` are counted first, so they should be
    cheap to read.
    """
    return F.broadcast(keys) if keys.limit(most + 1).count() <= most else keys.hint("shuffle_hash")


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    keep_order: bool = False,
) -> DataFrame:
    """Insert ``incoming`` into ``stored``; an incoming row replaces the whole row.

    Among incoming rows of one key the greatest ``order`` wins; any incoming
    row beats the stored one.  The result has the stored columns (plus the
    order columns, NULL for untouched stored rows, with ``keep_order``).  Keys
    of ``stored`` must be unique.  The winning rows are written first; then the
    stored table is read once and only filtered.
    """
    values = [c for c in stored.columns if c not in key]
    newest = latest_per_key(incoming, key, order, values)
    newest = write_and_reload(newest, new_output_folder(stored.sparkSession, "newest_rows"))
    untouched = delete_keys(stored, keys_to_meet(newest.select(*key)), key)
    cols = [*key, *(order if keep_order else ()), *values]
    return newest.select(*cols).unionByName(untouched, allowMissingColumns=True)


def delete_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns match no row of ``keys``."""
    return df.join(keys, list(on), "left_anti")
