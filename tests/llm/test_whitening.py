"""Whitened embeddings against numpy's eigenvectors, on vectors made up here."""

import numpy as np
import pytest

from tidemark.llm import whitening

VECTORS = "vec_id long, embedding array<float>, whitened int"


def made(rows: int, size: int, seed: int = 1) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(rows, size)) * 2.0 ** -np.arange(size)) @ np.linalg.qr(draw.normal(size=(size, size)))[0]


@pytest.mark.parametrize("matrix", [
    np.triu(made(30, 30)), np.eye(6), np.diag([3.0, 3, 2, 2, 0, 0]), np.zeros((4, 4)), np.triu(np.ones((7, 7))), np.ones((1, 1)),
    np.triu(np.random.default_rng(5).normal(size=(50, 50))), np.diag([1.0, 1e-3, 1e-6, 1e-9]) + np.diag([1e-4] * 3, 1),
])
def test_singular_values_and_directions(matrix):
    values, directions = whitening.main_directions(matrix, 8)
    want = np.linalg.svd(matrix)[1][: len(values)]
    assert np.allclose(np.sqrt(values), want, rtol=1e-12, atol=1e-14)
    assert len(values) == min(8, np.linalg.matrix_rank(matrix, tol=1e-13))
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(np.linalg.norm(matrix @ directions, axis=0), want, rtol=1e-9)


def test_whitened_rows(spark):
    rows = made(700, 12).astype(np.float32)
    odd = [(None, rows[3].tolist(), 0), (900, None, 0), (901, [1.0, None] * 6, 0), (902, [float("nan")] * 12, 0), (903, [float("inf")] * 12, 0), (904, [1.0], 0), (905, [], 0), (1, rows[1].tolist(), 0)]
    table = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)] + odd, VECTORS).repartition(40)
    model = whitening.fit(table)
    found = whitening.whiten(table, model)
    got = found.collect()
    kept = np.concatenate([rows, rows[[3, 1]]]).astype(float)
    steps = np.floor(kept * 1024).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert len(got) == model.rows == len(kept)
    assert np.allclose(model.variances, values[::-1][:8], rtol=1e-9)
    assert model.total_variance == pytest.approx(values.sum())
    assert np.allclose(np.abs(vectors[:, ::-1][:, :8].T @ model.directions), np.eye(8), atol=1e-7)
    deviation = ((len(kept) * steps - steps.sum(0)) ** 2).sum(1)
    assert all(int(r.deviation) == deviation[r.vec_id] for r in got if r.vec_id is not None)
    assert whitening.identity_error(found, 8) < 1e-9


def test_large_deviations_are_exact():
    import pyarrow as pa

    vectors = np.array([[900.5, -3.25], [-1000.0, 77.125]])
    model = whitening.Whitening(10**9, np.array([5 * 10**11, -(10**9)]), np.eye(2)[:, :1], np.ones(1), 1.0)
    batch = pa.record_batch({"vec_id": pa.array([1, 2]), "vector": pa.array(vectors.tolist())})
    (got,) = whitening._apply(model)([batch])
    want = [sum((10**9 * int(x * 1024) - int(s)) ** 2 for x, s in zip(row, model.sums, strict=True)) for row in vectors]
    assert [int(x) for x in got["deviation"].to_pylist()] == want


def test_without_vectors_or_variance(spark):
    none = spark.createDataFrame([], VECTORS)
    assert whitening.fit(none) is None
    assert whitening.whiten(none, None).count() == 0
    same = spark.createDataFrame([(1, [0.5, 0.25], 0)] * 3, VECTORS)
    model = whitening.fit(same)
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[], [], []]
