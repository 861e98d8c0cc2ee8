"""Groups of similar texts: MinHash signatures, banding, exact checks, and union-find.

An item is anything with a set of shingles, such as a document or a line.
Shingles are 64-bit hashes.  The steps work on different items only; callers
join copies by their key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.common import broadcast_if_small
from registrar.llm.encoding import blocks
from registrar.llm.hashing import mix
from registrar.sources.tables import new_output_folder, write_and_reload

#: Items and bytes of text in a part of a band, about; two parts are compared at a time.
PART_ITEMS = 256
PART_BYTES = 1 << 21
#: Shingles in one step of counting what sets share.
COLUMNS = 1 << 14

def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` values with which pairs this similar share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def signatures(shingles: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """MinHash signatures of sets that lie one after the other, ``counts`` long; none may be empty.

    One hash deals a set's shingles to ``size`` bins, and each bin keeps its
    least value.  Two sets agree in a bin with the probability of their
    Jaccard similarity.  A bin without shingles takes the value of another
    one, in an order of its own, which keeps that probability.
    """
    top = np.uint32(0xFFFFFFFF)
    out = np.full(len(counts) * size, top, np.uint32)
    place = np.repeat(np.arange(len(counts)) * size, counts) + (shingles % np.uint64(size)).astype(np.int64)
    np.minimum.at(out, place, np.minimum((shingles >> np.uint64(32)).astype(np.uint32), top - np.uint32(1)))
    out = out.reshape(-1, size)
    empty = out == top
    result, attempt = out.copy(), 0
    while (rows := np.flatnonzero(empty.any(axis=1))).size:
        order = (mix(np.arange(size, dtype=np.uint64) + np.uint64(attempt * size + 1)) % np.uint64(size)).astype(np.int64)
        taken = out[rows][:, order]
        fill = empty[rows] & (taken != top)
        part, left = result[rows], empty[rows]
        part[fill], left[fill] = taken[fill], False
        result[rows], empty[rows] = part, left
        attempt += 1
    return result


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit hash for each band of each signature."""
    values = signature.reshape(len(signature), -1, rows).astype(np.uint64)
    found = np.broadcast_to(np.arange(1, values.shape[1] + 1, dtype=np.uint64), values.shape[:2])
    for i in range(rows):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
    return found.view(np.int64)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``a, b``: every item of a link with the least item of its component, ``item, root``.

    Alternates two steps until nothing changes: every item passes its least
    neighbour to its larger neighbours, then to its smaller ones.  Links turn
    into stars around the roots within a few rounds, and no task needs a whole
    component.
    """
    spark = links.sparkSession

    def written(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = write_and_reload(rows.distinct(), new_output_folder(spark, "components"))
        return rows, tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b"))
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now, after = written(small.unionByName(least.select("a", F.col("low").alias("b"))))
        if after == state:
            break
        state = after
    return now.select(F.col("a").alias("item"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("item"), F.col("b").alias("root")).distinct())


def similar_items(bands: DataFrame, texts_of: Callable[[DataFrame], DataFrame],
                  shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], similarity: float) -> DataFrame:
    """The components that links between items at least this similar form: ``item, root``.

    ``bands`` has ``item, band``, one row per band of each item; repeats do no
    harm.  Items are hashes, so that the least one is no particular item.  ``texts_of``
    adds the ``text`` of each ``item`` to the rows of a table, and ``shingles``
    gives the hashed shingles of texts, one after the other, and their number.

    A group of n near copies has about n * n links, too many to list.  First
    each item is compared with the one that leads most of its bands, which
    joins large groups with one comparison per item.  Then items that share a
    band but no component yet are compared with each other, in tiles of
    bounded size.  So every two items with a band in common end up in one
    component, or were compared.  ``link_counts`` counts all links.
    """
    spark = bands.sparkSession
    leaders = bands.groupBy("band").agg(F.min("item").alias("leader"), F.max("item").alias("last"))
    leaders = write_and_reload(leaders.filter("leader <> last").select("band", "leader"), new_output_folder(spark, "bands"))
    shared = write_and_reload(bands.join(broadcast_if_small(leaders), "band").distinct(), new_output_folder(spark, "bands"))
    texts = write_and_reload(texts_of(shared.select("item").distinct()), new_output_folder(spark, "texts"))
    texts_of = lambda rows: texts.join(broadcast_if_small(rows), "item")
    first = shared.filter("item <> leader").groupBy("item", "leader").agg(F.count(F.lit(1)).alias("n")).groupBy("item").agg(
        F.max_by("leader", F.struct("n", "leader")).alias("b")).withColumnRenamed("item", "a")
    found = components(compared(first, texts_of, shingles, similarity))

    rooted = shared.join(broadcast_if_small(found), "item", "left").select("band", "item", F.coalesce("root", "item").alias("root"))
    mixed = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"),
                                       F.bit_xor(F.xxhash64("item")).alias("members")).filter("low <> high")
    once = mixed.groupBy("n", "members").agg(F.min("band").alias("band")).select("band")  # of bands with the same items
    rooted = write_and_reload(rooted.join(broadcast_if_small(once), "band", "left_semi"), new_output_folder(spark, "bands"))
    more = compared_in_tiles(rooted, texts_of, shingles, similarity)
    if more.isEmpty():
        return found
    joined = components(more)
    items = found.unionByName(joined.select("item", F.col("item").alias("root"))).distinct()
    joined = joined.select(F.col("item").alias("root"), F.col("root").alias("least"))
    found = items.join(broadcast_if_small(joined), "root", "left").select("item", F.coalesce("least", "root").alias("root"))
    return write_and_reload(found, new_output_folder(spark, "components"))


def distinct_shingles(texts: pa.Array, shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """The sorted set of shingles of each text."""
    for block in blocks(texts):
        hashes, counts = shingles(block)
        at = np.append(0, np.cumsum(counts)).tolist()
        for a, b in pairwise(at):
            hashes[a:b].sort()
        new = np.append(True, hashes[1:] != hashes[:-1])
        new[at[:-1]] = True
        hashes, at = hashes[new], np.append(0, np.cumsum(new))[at].tolist()
        yield from (hashes[a:b] for a, b in pairwise(at))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members every two sets have in common, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    owner, members = owner[order], members[order]
    new = np.concatenate([[True], members[1:] != members[:-1]])
    often = ~(new & np.append(new[1:], True))  # members of one set alone are in no pair
    owner, column = owner[often], np.cumsum(new[often]) - 1
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        counts += has @ has.T
    return counts


def in_tiles(rows: DataFrame, group: str, texts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with the ``text`` of each ``item``, in runs of equal ``tile``.

    The items of a group are dealt to parts of bounded number and size, and
    every two parts meet in a tile.  A tile is one task's work at a time; a
    crowded group has many, which spread over the cluster.  ``part`` tells an
    item's part, and ``alone`` whether the tile is that of one part with itself.
    """
    spark = rows.sparkSession
    texts = texts_of(rows.select("item").distinct()).select("item", "text", F.octet_length("text").alias("size"))
    texts = write_and_reload(texts, new_output_folder(spark, "texts"))
    parts = rows.join(texts.select("item", "size"), "item").groupBy(group).agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / PART_ITEMS, F.sum("size") / PART_BYTES, F.lit(1))).alias("parts"))
    parts = write_and_reload(parts, new_output_folder(spark, "parts"))
    own = F.pmod("item", "parts")
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64(group, F.least(own, other), F.greatest(own, other)).alias("tile"), own.alias("part"), (own == other).alias("alone")))
    placed = rows.join(broadcast_if_small(parts), group).select(*rows.columns, F.inline(tiles))
    return placed.join(texts.select("item", "text"), "item").repartition("tile").sortWithinPartitions("tile")


def alike(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets are at least this similar to which, as a square matrix."""
    sizes, common = np.array([len(x) for x in sets]), shared_counts(sets)
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-9


def spanning_forest(linked: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The component of each node, named by its first node, and links that just connect the components."""
    component = np.full(len(linked), -1)
    forest = []
    for first in range(len(linked)):
        if component[first] < 0:
            component[first], todo = first, [first]
            while todo:
                node = todo.pop()
                near = np.flatnonzero(linked[node] & (component < 0)).tolist()
                component[near] = first
                forest += [(node, other) for other in near]
                todo += near
    return component, forest


def joining_links(linked: np.ndarray, roots: np.ndarray, part: np.ndarray, alone: bool) -> list[tuple[int, int]]:
    """Pairs of roots that a tile joins, fewer than it has roots.

    A tile of two parts leaves out what the tile of either part joins.
    """
    names, node = np.unique(roots, return_inverse=True)
    own, other = np.nonzero(linked & (node[:, None] != node))
    if not len(own):
        return []
    same = part[own] == part[other]
    inside = np.zeros((len(names), len(names)), bool)
    inside[node[own[same]], node[other[same]]] = True
    component, forest = spanning_forest(inside)
    if not alone:
        across = np.zeros_like(inside)
        across[component[node[own]], component[node[other]]] = True
        np.fill_diagonal(across, False)
        _, forest = spanning_forest(across)
    return [(int(names[a]), int(names[b])) for a, b in forest]


def compared_in_tiles(rooted: DataFrame, texts_of: Callable[[DataFrame], DataFrame],
                      shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], similarity: float) -> DataFrame:
    """Links ``a, b`` between roots that join all those with similar items in a band, from ``band, item, root``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in tiles_of(batches, shingles):
            links = joining_links(alike(sets, similarity), rows["root"].to_numpy(), rows["part"].to_numpy(), rows["alone"][0].as_py())
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*links, strict=True)], ["a", "b"])

    return write_and_reload(in_tiles(rooted, "band", texts_of).mapInArrow(check, "a long, b long").distinct(), new_output_folder(rooted.sparkSession, "links"))


def link_counts(items: DataFrame, texts_of: Callable[[DataFrame], DataFrame],
                shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], similarity: float) -> DataFrame:
    """How many copies of other items each is similar to, ``item, links``, from ``item, root, copies``.

    Similar items are in one component, so every two items of a component are
    compared, once, and only their number leaves a tile.  Two items that are a
    component by themselves are known to be similar.  Items without links are
    left out.
    """
    sizes = items.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("all")).filter("n > 1")
    grouped = write_and_reload(items.select("item", "root", "copies").join(broadcast_if_small(sizes), "root"), new_output_folder(items.sparkSession, "groups"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in tiles_of(batches, shingles):
            part, alone = rows["part"].to_numpy(), rows["alone"][0].as_py()
            linked = alike(sets, similarity) & ((part[:, None] == part) == alone)
            np.fill_diagonal(linked, False)
            yield pa.RecordBatch.from_arrays([rows["item"], pa.array(linked @ rows["copies"].to_numpy())], ["item", "links"])

    tiles = in_tiles(grouped.filter("n > 2").select("item", "root", "copies"), "root", texts_of)
    counted = tiles.mapInArrow(count, "item long, links long").groupBy("item").agg(F.sum("links").alias("links"))
    return counted.unionByName(grouped.filter("n = 2").select("item", (F.col("all") - F.col("copies")).alias("links")))


def tiles_of(batches: Iterator[pa.RecordBatch], shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
             ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The rows of each ``tile`` with the sets of shingles of their texts, from batches in order of tiles."""
    rest = None
    for batch in chain(batches, [None]):  # the last tile ends with the input
        rows = batch if rest is None else rest if batch is None else pa.concat_batches([rest, batch])
        if rows is None or not len(rows):
            continue
        values = rows["tile"].to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
        if batch is None:
            cuts.append(len(rows))
        sets = distinct_shingles(rows["text"].slice(0, cuts[-1]), shingles)
        for a, b in pairwise(cuts):
            yield rows.slice(a, b - a), list(islice(sets, b - a))
        rest = rows.slice(cuts[-1])


def compared(pairs: DataFrame, texts_of: Callable[[DataFrame], DataFrame],
             shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], similarity: float) -> DataFrame:
    """Those of ``a, b`` whose sets of shingles have at least this Jaccard similarity.

    The text of ``a`` goes straight to that of ``b``: texts are smaller than their sets.
    """
    spark = pairs.sparkSession
    pairs = write_and_reload(pairs.select("a", "b"), new_output_folder(spark, "pairs"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep: list[bool] = []
            for block in blocks(batch["x"]):
                rows = batch.slice(len(keep), len(block))
                _, some, which = np.unique(rows["b"].to_numpy(), return_index=True, return_inverse=True)
                others = list(distinct_shingles(rows["y"].take(pa.array(some)), shingles))
                for x, y in zip(distinct_shingles(block, shingles), (others[i] for i in which), strict=True):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    common = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = texts_of(pairs.withColumnRenamed("a", "item")).select(F.col("item").alias("a"), "b", F.col("text").alias("x"))
    y = texts_of(pairs.select(F.col("b").alias("item")).distinct()).select(F.col("item").alias("b"), F.col("text").alias("y"))
    return write_and_reload(x.join(y, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long"), new_output_folder(spark, "links"))
