"""Document fingerprints that tell how much two versions of a text differ.

A fingerprint is an invertible Bloom lookup table of a text's stretches of a
few words.  Each stretch's key is added by XOR to one cell in each of three
rows.  Subtracting the tables of two texts cancels what they share.  A cell
with one key left gives it away, which its checksum shows; taking it out of its
other cells frees more, until all differing stretches are known.  If that gets
stuck, it starts again with a larger table.

Stretches are found and hashed by DataFrame expressions.  Tables are filled and
peeled for many texts at once, in tasks that see keys only.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.common import let, text_of
from registrar.sources.tables import new_output_folder, write_and_reload

#: Low bits of a key that are a stretch's digest; those above are a checksum of these.
DIGEST_BITS = 44
#: The place of a key in each further row comes from digest bits this much higher.
ROW_BITS = 14
#: The least number of cells in a row.
LEAST_WIDTH = 8
#: Passes over a table after which peeling counts as stuck.
PASSES = 200
#: Keys whose tables are held in memory at once, unless one text has more.
BLOCK_KEYS = 1 << 20
#: Where words end: at white space, and after each character of scripts that put none between words.
WORD_ENDS = r"[\x20\x09-\x0D]+|(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF\uFF00-\uFFEF])"


def stretch_digests(text: Column) -> Column:
    """A 64-bit digest of each different stretch of a text.

    A stretch ends after a word whose hash is the least among its neighbours,
    two on either side, which is every fifth on average.  So an edit changes
    only the stretches around it, however long the text or its lines are.  The
    first, second, fourth and eighth word end one too: texts of a few words
    then have several.
    """
    def marked(words: Column) -> Column:
        def ends(hashes: Column, i: Column) -> Column:
            around = F.least(*[F.get(hashes, i + j) for j in (-2, -1, 1, 2)])
            return i.isin(0, 1, 3, 7) | (F.get(hashes, i) <= around)

        return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
            words, lambda w, i: F.when(ends(hashes, i), F.concat(w, F.lit("\n"))).otherwise(w)))

    words = F.filter(F.split(text, WORD_ENDS), lambda w: w != "")
    stretches = F.transform(F.split(F.array_join(let(words, marked), " "), "\n"), lambda p: F.trim(p))
    return F.array_distinct(F.transform(F.filter(stretches, lambda p: p != ""), lambda p: F.xxhash64(p)))


def keys_of(digests: np.ndarray) -> np.ndarray:
    """The low bits of each digest with a checksum of them; a key's own key is itself."""
    low = digests.astype(np.uint64) & np.uint64((1 << DIGEST_BITS) - 1)
    mixed = (low ^ (low >> np.uint64(23))) * np.uint64(0x9E3779B97F4A7C15)
    return low | (mixed ^ (mixed >> np.uint64(29))) << np.uint64(DIGEST_BITS)


class Tables:
    """The lookup tables of many texts, one after the other; each has three rows of ``width`` cells."""

    def __init__(self, width: np.ndarray) -> None:
        self.width = width
        self.ends = np.cumsum(3 * width)
        self.starts = self.ends - 3 * width
        self.cells = np.zeros(self.ends[-1] if len(width) else 0, np.uint64)

    def places(self, keys: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
        """The cells of each key in the table of its text, by row."""
        width, start = self.width[text], self.starts[text]
        bits = keys.astype(np.int64) & ((1 << DIGEST_BITS) - 1)
        return [start + row * width + (bits >> ROW_BITS * row & width - 1) for row in range(3)]

    def toggle(self, keys: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
        """Add keys, or take out those that are there; returns the cells that change."""
        places = self.places(keys, text)
        for place in places:
            np.bitwise_xor.at(self.cells, place, keys)
        return places

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Empty the tables: the keys that they held, the text of each, and which texts got stuck."""
        keys, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        look = np.flatnonzero(self.cells)
        for _ in range(PASSES):
            look = look[self.cells[look] == keys_of(self.cells[look])]
            key, text = self.cells[look], np.searchsorted(self.ends, look, "right")
            places = self.places(key, text)
            # A key that is alone in several rows is taken from the first of them.
            first = np.select([self.cells[place] == key for place in places], places, -1)
            key, text = key[first == look], text[first == look]
            if not len(key):
                break
            keys.append(key)
            texts.append(text)
            look = np.unique(np.concatenate(self.toggle(key, text)))
            look = look[self.cells[look] != 0]
        stuck = np.zeros(len(self.width), bool)
        stuck[np.searchsorted(self.ends, np.flatnonzero(self.cells), "right")] = True
        return np.concatenate(keys), np.concatenate(texts), stuck


def width_for(n: np.ndarray) -> np.ndarray:
    """Cells in each row for ``n`` keys: the least power of two that gives each key one and a half cells."""
    return np.maximum(LEAST_WIDTH, 2 ** np.ceil(np.log2(np.maximum(n, 2) / 2)).astype(np.int64))


Keys = tuple[np.ndarray, np.ndarray]


def peeled(sides: list[Keys], width: np.ndarray) -> tuple[np.ndarray, Keys]:
    """What is left of each text after subtracting the tables of all ``sides``, which hold keys and their texts.

    Texts whose tables get stuck are done again with tables twice as wide.
    Returns the width that did for each text, and the keys left with their texts.
    """
    width = width.copy()
    found: list[Keys] = []
    texts = np.arange(len(width))
    while len(texts):
        tables = Tables(width[texts])
        for keys, text in sides:
            tables.toggle(keys, text)
        keys, text, stuck = tables.peel()
        done = ~stuck[text]
        found.append((keys[done], texts[text[done]]))
        place = np.cumsum(stuck) - 1
        sides = [(k[stuck[t]], place[t[stuck[t]]]) for k, t in sides]
        texts = texts[stuck]
        width[texts] *= 2
    keys, text = zip(*found, strict=True) if found else ([np.zeros(0, np.uint64)], [np.zeros(0, np.int64)])
    return width, (np.concatenate(keys), np.concatenate(text))


def fingerprints(side: Keys, n: int) -> tuple[np.ndarray, list[str]]:
    """Width and text form of the smallest table of each of ``n`` texts that gives all its keys back."""
    width, _ = peeled([side], width_for(np.bincount(side[1], minlength=n)))
    tables = Tables(width)
    tables.toggle(*side)
    return width, [b64encode(tables.cells[a:b].astype("<u8").tobytes()).decode() for a, b in zip(tables.starts, tables.ends, strict=True)]


def held_keys(made: list[str]) -> tuple[np.ndarray, Keys]:
    """The widths of fingerprints in text form, and the keys that they hold."""
    cells = [np.frombuffer(b64decode(text), "<u8") for text in made]
    tables = Tables(np.array([len(c) // 3 for c in cells], np.int64))
    tables.cells = np.concatenate([np.zeros(0, np.uint64), *cells])
    keys, text, stuck = tables.peel()
    if stuck.any():
        raise ValueError("not a fingerprint, or damaged")
    return tables.width, (keys, text)


def differing_stretches(pairs: DataFrame, a_col: str, b_col: str, id_col: str) -> DataFrame:
    """The stretches that only one of two fingerprinted texts has: ``pair, digest, in_first``.

    Needs nothing but the two fingerprints.  Pairs with a null fingerprint, and
    those that don't differ, give no rows.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (wide, a), (other, b) = held_keys(batch["a"].to_pylist()), held_keys(batch["b"].to_pylist())
            _, (keys, text) = peeled([a, b], np.maximum(wide, other))
            own = np.rec.fromarrays([text, keys])
            first = np.isin(own, np.rec.fromarrays([a[1], a[0]]))
            digests = (keys & np.uint64((1 << DIGEST_BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["pair"].take(pa.array(text)), pa.array(digests), pa.array(first)], ["pair", "digest", "in_first"])

    rows = pairs.select(F.col(id_col).alias("pair"), F.col(a_col).alias("a"), F.col(b_col).alias("b")).dropna(subset=["a", "b"])
    return rows.mapInArrow(compare, f"pair {rows.schema['pair'].dataType.simpleString()}, digest long, in_first boolean")


def _blocks(batch: pa.RecordBatch, columns: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose lists hold about a block of keys, or one text's."""
    sizes = sum(np.asarray(batch[c].value_lengths()).astype(np.int64) for c in columns)
    upto = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(upto, upto[start] + BLOCK_KEYS, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def compare_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint the texts whose digests are in ``a`` and ``b``, and compare ``a`` with ``b`` and ``c``."""
    for batch in batches:
        for rows in _blocks(batch, "abc"):
            n = rows.num_rows
            sides = {c: (keys_of(np.asarray(rows[c].flatten())), np.repeat(np.arange(n), np.asarray(rows[c].value_lengths()))) for c in "abc"}
            size = {c: np.bincount(text, minlength=n) for c, (_, text) in sides.items()}
            width, made = fingerprints(sides["a"], n)
            edited_width, edited = fingerprints(sides["b"], n)

            def like(other: str, at_least: np.ndarray) -> pa.Array:
                _, (_, text) = peeled([sides["a"], sides[other]], np.maximum(width, at_least))
                both = size["a"] + size[other]
                different = np.bincount(text, minlength=n)
                return pa.array(np.where(both == 0, 1.0, (both - different) / np.maximum(both + different, 1)))

            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["n_chars"], rows["edited_sha256"], pa.array(made, pa.string()), pa.array(edited, pa.string()),
                 like("b", edited_width), like("c", width_for(size["c"]))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def next_in_order(rows: DataFrame) -> DataFrame:
    """The next row of each in descending order of ``doc_id``: ``key, next_key``; after the last comes the first.

    Rows are dealt by ranges of ``doc_id``; only the first row of each range is looked at outside its task.
    """
    spark = rows.sparkSession
    order = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    parted = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    parted = write_and_reload(parted.select("doc_id", "key", "part"), new_output_folder(spark, "order"))
    inside = parted.withColumn("next_key", F.lead("key").over(Window.partitionBy("part").orderBy(*order)))
    heads = parted.groupBy("part").agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), -F.col("doc_id"), "key")).alias("head"))
    # One row per partition.
    parts = Window.orderBy("part")
    heads = heads.select("part", F.coalesce(F.lead("head").over(parts), F.first("head").over(parts)).alias("head"))
    return inside.join(F.broadcast(heads), "part").select("key", F.coalesce("next_key", "head").alias("next_key"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited version of it, and compare them.

    The edit replaces the last third of a text by the beginning of the next
    document's, in descending order of id.  Result: ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    Likeness is the Jaccard similarity of the two sets of stretches, 1 if both
    are empty; it follows from the two fingerprints alone.

    Null texts are empty.  Rows that repeat a whole document share one place in
    the order; null ids come last.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    sizes = write_and_reload(texts.select("doc_id", "key", F.length("text").alias("n_chars")), new_output_folder(spark, "sizes"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    following = next_in_order(sizes.select("doc_id", "key").distinct()).join(sizes.select("key", "doc_id", cut.alias("cut")), "key")
    # Both joins take the same columns of the texts, so that Spark shuffles them once.
    once = texts.select("key", "text")
    once = once.dropDuplicates(["key"]) if _repeats(sizes) else once
    given = once.join(following.select("doc_id", F.col("key").alias("taker"), F.col("next_key").alias("key"), "cut"), "key")
    given = given.select("doc_id", F.col("taker").alias("key"), "cut", F.expr("left(text, cut)").alias("beginning"), stretch_digests(F.col("text")).alias("c"))
    joined = once.join(given, "key")
    edited = F.concat(F.expr("left(text, length(text) - cut)"), F.col("beginning"))
    rows = joined.select("doc_id", "c", F.length("text").cast("long").alias("n_chars"), stretch_digests(F.col("text")).alias("a"), edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", "a", "c", stretch_digests(F.col("edited")).alias("b"), F.sha2("edited", 256).alias("edited_sha256"))
    return rows.mapInArrow(compare_versions, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                           "edited_fingerprint string, near_edited double, near_next double")


def _repeats(sizes: DataFrame) -> bool:
    return not sizes.groupBy("key").count().filter("count > 1").isEmpty()
