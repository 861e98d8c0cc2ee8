"""Per-group ranking: top-k rows and rows tied on a group's extreme value."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.operators.keyed import BROADCAST_ROWS, keys_to_meet
from registrar.sources.tables import new_output_folder, workspace, write_and_reload

#: Rows per key are counted by so many hashes.
KEY_HASHES = 100_000


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str | None = None
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so even a group holding a large share of the rows sends at
    most ``k`` rows per input partition across the network.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def extreme_rows(df: DataFrame, group: Sequence[str], value: str, side: str = "max") -> DataFrame:
    """Rows equal to their group's maximum (or minimum) non-NULL ``value``.

    The extremes are a partial aggregation, written and, while they are few,
    broadcast; so the rows are not shuffled by a skewed group.  Ties are all kept.
    """
    if side not in ("max", "min"):
        raise ValueError("side must be 'max' or 'min'")
    agg = F.max(value) if side == "max" else F.min(value)
    best = df.groupBy(*group).agg(agg.alias(value)).filter(F.col(value).isNotNull())
    best = write_and_reload(best, new_output_folder(df.sparkSession, "extremes"))
    return df.join(keys_to_meet(best), [*group, value], "left_semi")


def group_mean(df: DataFrame, group: Sequence[str], value: str, alias: str,
               groups_bound: DataFrame | None = None) -> DataFrame:
    """Attach each group's mean of non-NULL ``value`` to its rows.

    Aggregate then join back instead of a window over the group, so a hot
    group is combined map-side rather than sorted in one task.  When
    ``groups_bound`` is a table with at least one row per possible group
    (such as the subject catalogue for rows inner-joined to it) and it has at
    most ``BROADCAST_ROWS`` rows, the means are broadcast, so the rows are
    never shuffled by a hot group; otherwise Spark's size checks and
    adaptive skew handling choose the join.
    """
    means = df.groupBy(*group).agg(F.avg(value).alias(alias))
    if groups_bound is not None and groups_bound.count() <= BROADCAST_ROWS:
        means = F.broadcast(means)
    return df.join(means, list(group), "inner")


def rank_within_groups(
    df: DataFrame, group: str, value: str, rank_col: str = "rank", size_col: str = "group_size",
    partitions: int | None = None,
) -> DataFrame:
    """``rank()`` of ``value`` descending within ``group``, plus the group's size.

    Safe when one group holds a large share of the rows.  Rows are
    range-partitioned by (group, value descending), so a big group is spread
    over many partitions while equal (group, value) keys always share one.
    Within a partition, a row's rank counts the strictly higher values there;
    adding the group's row counts from earlier partitions (a small table of
    one row per partition and group) gives the exact rank.  Assumes ``value``
    is not NULL.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the spread rows are checkpointed once:
    # both branches below must see the same partition ids.
    workspace(spark)
    spread = (
        df.repartitionByRange(n, F.col(group).asc(), F.col(value).desc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy("_part", group).orderBy(F.col(value).desc())
    ranked = spread.withColumn("_local", F.rank().over(local))
    counts = spread.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias(size_col),
    )
    return ranked.join(offsets, ["_part", group]).select(
        *df.columns,
        (F.col("_local") + F.col("_offset")).cast("int").alias(rank_col),
        F.col(size_col).cast("long").alias(size_col),
    )


def collapse_repeats(
    df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str],
    time_col: str, partitions: int | None = None, most: int = 1_000_000,
) -> DataFrame:
    """Versions of each key: rows whose ``values`` differ from the previous row's.

    Rows of a key are taken in ``order``; a row equal to its predecessor in
    every value (NULL equal to NULL) is merged into it.  Output: the input
    columns plus ``version`` (1-based), ``valid_to`` (``time_col`` of the next
    version) and ``is_current``.  Rows without a key have no version.

    Rows are shuffled once, by key.  Only where a key may hold more than
    ``most`` rows are they spread over several tasks: rows are counted by a hash
    of the key, which takes next to no shuffle, and those of crowded hashes go
    through :func:`_collapse_long`.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, order, values = list(key), list(order), list(values)
    df = df.dropna(subset=key)
    hashed = F.pmod(F.hash(*key), F.lit(KEY_HASHES))
    crowded = [r[0] for r in df.groupBy(hashed).count().filter(F.col("count") > most).collect()]
    if not crowded:
        return _collapse_short(df, key, order, values, time_col, n)
    short = _collapse_short(df.filter(~hashed.isin(crowded)), key, order, values, time_col, n)
    return short.unionByName(_collapse_long(df.filter(hashed.isin(crowded)), key, order, values, time_col, n))


def _collapse_short(df: DataFrame, key: list[str], order: list[str], values: list[str], time_col: str, n: int) -> DataFrame:
    """Versions of keys whose rows fit one task each."""
    history = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    packed = F.struct(*[F.col(c) for c in values])
    with_prev = df.repartition(n, *key).withColumn("_prev", F.lag(packed).over(history))
    equal = reduce(and_, [F.col(c).eqNullSafe(F.col("_prev")[c]) for c in values], F.lit(True))
    changed = with_prev.filter(F.col("_prev").isNull() | ~equal)
    return changed.select(
        *df.columns,
        F.row_number().over(history).alias("version"),
        F.lead(time_col).over(history).alias("valid_to"),
        F.lead(F.lit(1)).over(history).isNull().alias("is_current"),
    )


def _collapse_long(df: DataFrame, key: list[str], order: list[str], values: list[str], time_col: str, n: int) -> DataFrame:
    """Versions of keys with any number of rows.

    Rows are range-partitioned by (key, order), so a big key spans many
    partitions; comparisons across a partition boundary and version offsets
    come from small per-(partition, key) summaries.
    """
    spark = df.sparkSession
    workspace(spark)
    spread = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in key + order])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    ordered = [F.col(c).asc_nulls_first() for c in order]
    local = Window.partitionBy("_part", *key).orderBy(*ordered)
    packed = F.struct(*[F.col(c) for c in values])
    with_prev = spread.withColumn("_prev", F.lag(packed).over(local)).withColumn(
        "_pos", F.row_number().over(local)
    )
    # The last row of each key in each partition, and for each (partition, key)
    # the last row of the same key in the nearest earlier partition.
    tails = spread.groupBy("_part", *key).agg(
        F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_tail")
    )
    by_part = Window.partitionBy(*key).orderBy("_part")
    carried = tails.select("_part", *key, F.lag("_tail").over(by_part).alias("_carried"))
    joined = with_prev.join(carried, ["_part", *key], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carried")).otherwise(F.col("_prev"))
    equal = F.lit(True)
    for c in values:
        equal = equal & F.col(c).eqNullSafe(prev[c])
    changed = joined.filter(prev.isNull() | ~equal).drop("_prev", "_carried", "_pos")
    # Version numbers and the next version's time, across partitions.
    local_changed = Window.partitionBy("_part", *key).orderBy(*ordered)
    numbered = changed.withColumn("_local", F.row_number().over(local_changed)).withColumn(
        "_next", F.lead(time_col).over(local_changed)
    ).withColumn("_has_next", F.lead(F.lit(1)).over(local_changed).isNotNull())
    heads = changed.groupBy("_part", *key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(time_col), F.struct(*[F.col(c) for c in order])).alias("_first_time"),
    )
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    after = by_part.rowsBetween(1, Window.unboundedFollowing)
    offsets = heads.select(
        "_part", *key,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.first("_first_time", ignorenulls=False).over(after).alias("_later_time"),
        F.count(F.lit(1)).over(after).alias("_later_parts"),
    )
    out = numbered.join(offsets, ["_part", *key])
    last_here = ~F.col("_has_next")
    return out.select(
        *df.columns,
        (F.col("_local") + F.col("_offset")).cast("int").alias("version"),
        F.when(last_here, F.col("_later_time")).otherwise(F.col("_next")).alias("valid_to"),
        (last_here & (F.col("_later_parts") == 0)).alias("is_current"),
    )
