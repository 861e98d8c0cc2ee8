"""Whitening, compared with the covariance that numpy computes."""

from __future__ import annotations

import numpy as np
import pytest

from registrar.llm.whitening import product_counts, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n int"


def test_products_are_exact():
    rows = np.random.default_rng(3).integers(0, [1, 2, 9, 2**20], (150, 4))
    counts = product_counts(rows, np.array([1, 1, 4, 20]))
    sums = (counts * 2.0 ** np.arange(counts.shape[2])).sum(axis=2)
    assert np.array_equal(sums, np.triu(rows.T @ rows))


@pytest.fixture(scope="module")
def vectors(spark):
    values = np.random.default_rng(5).normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.4, 0.3]) + [100, 0, 0, 0, 0, -7]
    rows = [(i, [float(c) for c in v], 1, "a", 2) for i, v in enumerate(values)]
    rows += rows[:40] + [(None, rows[3][1], None, None, None)]
    odd = [(900, None, 1, "a", 1), (901, [None, *rows[0][1][1:]], 1, "a", 1), (902, [float("nan"), *rows[0][1][1:]], 1, "a", 1),
           (903, [float("-inf"), *rows[0][1][1:]], 1, "a", 1), (904, [], 1, "a", 1)]
    return rows, spark.createDataFrame(rows + odd, SCHEMA).repartition(5)


def test_matches_the_covariance(vectors):
    rows, table = vectors
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions / np.sqrt(values)
    got = whiten(table, components=4).toPandas()
    assert len(got) == len(rows) * 4 and set(got.n) == {n}
    assert np.allclose(got.groupby("component").explained.first(), (values / values.sum())[:4])
    assert got.identity_error.max() < 1e-9
    far = ((n * x - sums) ** 2).sum(axis=1)
    assert sorted(got[got.component == 1].deviation) == sorted(far)
    own = got[got.vec_id == 7].sort_values("component").drop_duplicates("component").whitened
    assert np.allclose(np.abs(own), np.abs(expected[7][:4]))


def test_without_variance(spark):
    rows = whiten(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in sorted(rows)] == [
        (i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)]


def test_large_numbers_stay_exact(spark):
    rows = [(i, [float(2**40 * (i % 3)), float(i)]) for i in range(9)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).filter("component = 1").collect()
    assert all(r.deviation is None or r.deviation < 2**63 for r in got) and got[0].identity_error < 1e-4


def test_empty_and_mixed(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="dimensions"):
        whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>"))
