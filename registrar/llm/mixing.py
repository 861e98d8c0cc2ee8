"""Mixing sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.common import WORDS, broadcast_if_small, text_of, unused
from registrar.llm.hashing import mix
from registrar.sources.tables import new_output_folder, write_and_reload

#: Documents of a source that one task balances at a time.
BLOCK = 20_000


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The choice among up to three documents that leaves the least change of their tokens."""
    options = (np.arange(1 << len(chances))[:, None] >> np.arange(len(chances))) & 1
    off = np.abs((options - chances) @ sizes)
    many = np.abs((options - chances).sum(axis=1))
    return options[np.lexsort((many, off))[0]].astype(float)


def make_up(chosen: np.ndarray, sizes: np.ndarray, over: float) -> np.ndarray:
    """Change a few choices, those of the longest documents first, while that brings ``over`` tokens too many nearer to 0."""
    chosen = chosen.copy()
    for i in np.argsort(-sizes, kind="stable").tolist():
        change = sizes[i] if chosen[i] == 0 else -sizes[i]
        if abs(over + change) < abs(over):
            chosen[i], over = 1 - chosen[i], over + change
    return chosen


def fly(chances: np.ndarray, sizes: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Move inclusion chances to 0 or 1 while the expected documents and tokens stay the same.

    Of any three documents, the chances can move along the line that keeps both
    totals: the null space of two constraints.  Going one way or the other
    until a chance reaches 0 or 1, with odds that keep every chance on average,
    settles at least one document at each step.  At most two stay open.
    """
    result = chances.copy()
    luck = (mix(seed.astype(np.uint64)) >> np.uint64(11)) / float(1 << 53)
    held: list[tuple[int, float, float]] = []
    for i, (p, size, draw) in enumerate(zip(chances.tolist(), sizes.tolist(), luck.tolist(), strict=True)):
        if 1e-9 < p < 1 - 1e-9:
            held.append((i, p, size))
        while len(held) == 3:
            (_, p0, a), (_, p1, b), (_, p2, c) = held
            way = (c - b, a - c, b - a)
            if way == (0, 0, 0):
                way = (1.0, -1.0, 0.0)
            most = [min(((1 - p) if u * sign > 0 else p) / abs(u) for p, u in zip((p0, p1, p2), way, strict=True) if u) for sign in (1, -1)]
            step = most[0] if draw * (most[0] + most[1]) < most[1] else -most[1]
            draw = draw * 7919 % 1
            moved = [(j, p + step * u, size) for (j, p, size), u in zip(held, way, strict=True)]
            held = [x for x in moved if 1e-9 < x[1] < 1 - 1e-9]
            for j, p, _ in moved:
                result[j] = p if 1e-9 < p < 1 - 1e-9 else round(p)
    return result


def source_targets(sizes: DataFrame, total: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """Targets of sources: ``source, source_size, target``, given ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn.  ``total``
    times all sizes is shared by weight; a target stops at ``most`` times the
    size of its source, and what is over is shared again among the others.
    """
    spark = sizes.sparkSession
    ordered = sizes.orderBy(F.col("source").asc_nulls_last())
    weighed = ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], x[0][1], float(weights[x[1] % len(weights)])))
    rows = write_and_reload(weighed.toDF("source string, source_size long, weight double"), new_output_folder(spark, "mix_sources"))
    all_sizes = rows.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = F.col("weight") * share > F.col("source_size") * most if share else F.lit(False)
        taken, open_weight = rows.agg(
            F.sum(F.when(full, F.col("source_size") * most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (all_sizes * total - (taken or 0.0)) / open_weight if open_weight else share
        if new <= share * (1 + 1e-12):
            break
        share = new
    return rows.select("source", "source_size", F.least(F.col("weight") * share, F.col("source_size") * most).alias("target"))


def mix_sources(docs: DataFrame, total: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0,
                text_col: str = "text", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    Sizes are numbers of words.  Every document of a source has the same
    expected number of copies, the source's target over its size.  The whole
    part is taken at once; the cube method settles the fraction so that
    documents and words of each source keep their expected totals.  The draws
    depend on the documents only, so a rerun gives the same mix.

    Null texts have no words.  Rows that repeat a document are drawn each by
    itself.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text_of(text_col), F.lit(WORDS)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), text_of(text_col)).alias("seed"))
    sized = write_and_reload(sized, new_output_folder(spark, "mix_sizes"))
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(by_source.select("source", "source_size"), total, weights, most)
    stats = targets.join(by_source.select(F.col("source").alias("same"), "n"), F.col("source").eqNullSafe(F.col("same"))).drop("same")
    stats = write_and_reload(stats, new_output_folder(spark, "mix_targets"))
    known = stats.withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = sized.join(broadcast_if_small(known), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "seed", "source_size", "target", F.floor(rate + 1e-12).cast("double").alias("sure"),
        (rate - F.floor(rate + 1e-12)).alias("chance"), F.pmod("seed", blocks).alias("block"), blocks.alias("blocks"))
    schema = rows.schema

    def settle(last: bool):
        def of_block(block: pd.DataFrame) -> pd.DataFrame:
            # The longest first: short ones then balance what long ones leave.
            block = block.sort_values(["size", "seed"], ascending=False, kind="stable").reset_index(drop=True)
            sizes = block["size"].to_numpy(float)
            before = block["chance"].to_numpy(float).clip(0, 1)
            chances = fly(before, sizes, block["seed"].to_numpy(np.int64))
            still = (chances > 0) & (chances < 1)
            if last and still.any():
                # A long document may be open to the end; others make up for rounding it.
                landed = land(chances[still], sizes[still])
                over = float((landed - chances[still]) @ sizes[still])
                chances[still] = landed
                drawn = (before > 0) & (before < 1) & ~still
                chances[drawn] = make_up(chances[drawn], sizes[drawn], over)
            return block.assign(chance=chances)
        return of_block

    open_rows = (F.col("chance") > 0) & (F.col("chance") < 1)
    most_blocks = stats.agg(F.max(F.ceil(F.col("n") / BLOCK))).first()[0] or 1
    settled: list[DataFrame] = []
    while True:
        done = rows.groupBy("source", "block").applyInPandas(settle(most_blocks <= 1), schema)
        if most_blocks > 1:
            done = write_and_reload(done, new_output_folder(spark, "mix_rounds"))
        settled.append(done if most_blocks <= 1 else done.filter(~open_rows))
        if most_blocks <= 1:
            break
        # Each block leaves two open documents at most, which meet in far fewer blocks.
        most_blocks = -(-most_blocks * 2 // BLOCK)
        fewer = F.ceil(F.col("blocks") * 2 / BLOCK)
        rows = done.filter(open_rows).withColumn("blocks", fewer).withColumn("block", F.pmod("seed", "blocks")).select(schema.names)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "seed", "size", "source_size", "target", (F.col("sure") + F.col("chance")).cast("long").alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them; those taken twice come twice."""
    spark = docs.sparkSession
    key, copies, copy = (unused(docs, name) for name in ("key", "copies", "copy"))
    drawn = mix_sources(docs, **options).groupBy(F.col("seed").alias(key)).agg(F.sum("copies").alias(copies), F.count(F.lit(1)).alias("n"))
    drawn = write_and_reload(drawn, new_output_folder(spark, "mix_copies"))
    keyed = docs.withColumn(key, F.xxhash64(F.col(options.get("id_col", "doc_id")), text_of(options.get("text_col", "text"))))
    if not drawn.filter("n > 1").isEmpty():
        keyed = keyed.dropDuplicates([key])  # their copies are summed
    taken = keyed.join(drawn.filter(F.col(copies) > 0).drop("n"), key)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)
