"""Embeddings turned to uncorrelated components of equal variance.

The covariance comes from exact whole-number sums.  Entries become integers,
and the bits of each dimension are packed across rows, 64 to a word.  The
number of rows in which two bits are both set, counted word by word and
weighted by what the bits stand for, gives the sum of products of two
dimensions.  Sums of tasks add up exactly in any order, so reruns agree, and
centring before the step to floating point loses no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.sources.tables import new_output_folder, write_and_reload

#: Entries are kept within this, so that they fit a long with room for the offset.
MOST = 2.0**60


def as_steps(vector: Column, scale: int, offset: int) -> Column:
    """Entries as whole numbers of steps of ``1 / scale``, raised by ``offset``."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(MOST)), F.lit(-MOST))) + F.lit(offset).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda c: bad(c.cast("double")))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def product_counts(rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Of every two columns and every weight 2**k, how often rows add it to the sum of their products.

    ``rows`` holds whole numbers from 0, ``bits`` how many bits each column has.
    Only pairs of a column with itself or a later one are filled in.
    """
    column = np.repeat(np.arange(len(bits)), bits)
    bit = np.arange(len(column)) - np.repeat(np.cumsum(bits) - bits, bits)
    counts = np.zeros((len(bits), len(bits), 2 * int(bits.max()) - 1), np.int64)
    planes = np.zeros((len(column), -(-len(rows) // 64)), np.uint64)
    packed = planes.view(np.uint8)
    for plane, (c, b) in enumerate(zip(column, bit, strict=True)):
        own = np.packbits((rows[:, c] >> b) & 1)
        packed[plane, : len(own)] = own
    for plane, (c, b) in enumerate(zip(column, bit, strict=True)):
        first = int(np.searchsorted(column, c))
        both = np.bitwise_count(planes[first:] & planes[plane]).sum(axis=1, dtype=np.int64)
        counts[c, column[first:], b + bit[first:]] += both
    return counts


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int  # different vectors
    sums: list[int]  # of each dimension
    values: np.ndarray  # variances of the components, falling
    vectors: np.ndarray  # a column for each component
    trace: float  # variance in all
    farthest: int  # the greatest |n * x - sum| of any entry

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly."""
        wide = len(self.sums) * self.farthest**2 >= 2**63
        return x.astype(object if wide else np.int64) * self.n - np.array(self.sums, object if wide else np.int64)

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened components; nan for those without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled = (centred.astype(np.float64) / self.n) @ self.vectors / np.sqrt(self.values)
        return np.where(self.values > 0, scaled, np.nan)


def fit_whitening(different: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the vectors ``x`` of whole numbers, each of equal weight; None if there are none.

    Only sums over dimensions reach the driver, whose number the rows don't change.
    """
    bounds = different.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("n")).orderBy("i").collect()
    if not bounds:
        return None
    if len({b.n for b in bounds}) > 1:
        raise ValueError("vectors differ in their number of dimensions")
    low = np.array([b.low for b in bounds], np.int64)
    # A last column of ones gives the sums and the number of rows.
    bits = np.array([max(1, (b.high - b.low).bit_length()) for b in bounds] + [1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = matrix(batch["x"]) - low
                found = product_counts(np.column_stack([rows, np.ones(len(rows), np.int64)]), bits)
                total = found if total is None else total + found
        if total is not None:
            at = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (*at, total[at])], ["i", "j", "bit", "times"])

    products = np.zeros((len(bits), len(bits)), object)
    for r in different.select("x").mapInArrow(count, "i long, j long, bit long, times long").groupBy("i", "j", "bit").agg(F.sum("times").alias("times")).collect():
        products[r.i, r.j] += r.times << r.bit
        if r.i != r.j:
            products[r.j, r.i] += r.times << r.bit
    n, sums = products[-1, -1], products[-1, :-1]
    centred = n * products[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / n**2).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    values = np.where(values > len(values) * np.finfo(float).eps * values[0], values, 0.0)[:components]
    far = max(max(n * (b.high - b.low) - s, s) for b, s in zip(bounds, sums.tolist(), strict=True))
    return Whitening(n, [s + n * b.low for s, b in zip(sums.tolist(), bounds, strict=True)], values,
                     vectors[:, :components], float(np.trace(covariance)), far)


def identity_error(different: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened fitted vectors is from the identity, at most."""
    live = fitted.values > 0
    if not live.any():
        return 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((int(live.sum()) + 1,) * 2)
        for batch in batches:
            z = fitted.project(fitted.centred(matrix(batch["x"])))[:, live] if len(batch) else np.zeros((0, len(total) - 1))
            z = np.column_stack([z, np.ones(len(z))])
            total += z.T @ z
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, total)], ["i", "j", "total"])

    size = int(live.sum())
    total = np.zeros((size + 1, size + 1))
    for r in different.select("x").mapInArrow(add, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r.i, r.j] = r.total
    mean = total[-1, :-1] / fitted.n
    return float(np.abs(total[:-1, :-1] / fitted.n - np.outer(mean, mean) - np.eye(size)).max())


def whiten(rows: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The whitened components of every vector: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Each entry is rounded down to a multiple of ``1 / scale``.  Components are
    the directions of greatest variance among the ``n`` different vectors,
    numbered from 1, ``components`` at most; each has variance 1 once
    whitened.  ``explained`` is the share of all variance that a component has.
    ``deviation`` is the squared distance of a vector from the mean in units
    of ``1 / (scale * n)``, exact; null if it exceeds a long.
    ``identity_error`` says how far the result is from uncorrelated.

    Vectors that are null or empty, or hold null or non-finite entries, are
    left out.  Null ids stay.  Repeated rows are fitted
    once and all returned.  Where nothing varies, ``whitened`` and
    ``explained`` are null.  Vectors of different lengths are an error.  An
    empty table gives an empty result.
    """
    spark = rows.sparkSession
    usable_rows = rows.filter(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("vec_id"), as_steps(F.col(vector_col), scale, offset).alias("x"))
    different = write_and_reload(usable_rows.select("x").distinct(), new_output_folder(spark, "vectors"))
    fitted = fit_whitening(different, components)
    schema = "vec_id long, deviation long, whitened array<double>"
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            centred = fitted.centred(matrix(batch["x"]))
            deviation = [d if d < 2**63 else None for d in (centred * centred).sum(axis=1).tolist()]
            z = fitted.project(centred)
            ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(z.ravel(), from_pandas=True))],
                ["vec_id", "deviation", "whitened"])

    shares = [float(v) / fitted.trace if v > 0 else None for v in fitted.values]
    error = identity_error(different, fitted)
    projected = usable_rows.mapInArrow(project, schema)
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(s).cast("double") for s in shares]), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
