import numpy as np
import pytest

from trafficlens.llm.whitening import bidiagonal, by_component, right_vectors, squared_singular_values, whiten

SCHEMA = "vec_id long, vector array<long>"


def solved(matrix):
    a, b, w = bidiagonal(matrix)
    squares = squared_singular_values(a, b)
    return squares, w @ right_vectors(a, b, squares[squares > 1e-26 * squares[0]])


@pytest.mark.parametrize("sizes", [[9, 7, 5, 3, 1], [5, 5, 5, 2, 2], [4, 4, 4, 4, 4], [1e3, 1, 1e-3, 1e-6, 1e-9], [3, 2, 0, 0, 0]])
def test_singular_values_and_vectors(sizes):
    draw = np.random.default_rng(3)
    turn, other = (np.linalg.qr(draw.normal(size=(5, 5)))[0] for _ in range(2))
    matrix = turn @ np.diag(np.array(sizes, float)) @ other
    squares, vectors = solved(matrix)
    assert np.allclose(np.sqrt(squares), np.linalg.svd(matrix, compute_uv=False), atol=1e-13 * sizes[0])
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-9)
    assert np.allclose(np.linalg.norm(matrix @ vectors, axis=0), np.sqrt(squares[:vectors.shape[1]]), atol=1e-12 * sizes[0])


def test_small_singular_values_keep_their_digits():
    a, b = 10.0 ** -np.arange(0, 40, 2), 10.0 ** -np.arange(1, 39, 2)
    # Of a bidiagonal matrix the product of all singular values is that of its diagonal.
    assert np.isclose(np.log10(squared_singular_values(a, b)).sum(), 2 * np.log10(a).sum(), rtol=1e-14)


def test_agrees_with_the_covariance_for_far_away_vectors(spark):
    draw = np.random.default_rng(0)
    x = draw.integers(-40, 40, (700, 6)) @ draw.integers(-3, 4, (6, 6)) + 10 ** 9
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], SCHEMA).repartition(20)
    found = whiten(table, 4).orderBy("vec_id").toPandas()
    centred = (x - 10 ** 9) - (x - 10 ** 9).mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    got = np.stack(found.whitened)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found.explained[0], values[:1:-1] / values.sum())
    off = len(x) * (x - 10 ** 9) - (x - 10 ** 9).sum(axis=0)
    assert [int(d) for d in found.deviation] == (off ** 2).sum(axis=1).tolist()
    assert found.identity_error.max() < 1e-10 and set(found.n) == {700}


def test_odd_rows(spark):
    rows = [(1, [1, 5, 3]), (1, [1, 5, 3]), (2, [4, 5, 9]), (None, [2, 5, 0]), (3, None), (4, []), (5, [7]), (6, [7])]
    table = spark.createDataFrame([(*r, "x") for r in rows], f"{SCHEMA}, length string")
    found = {(r.vec_id, len(r.whitened), r.n): r for r in whiten(table).collect()}
    assert set(found) == {(1, 3, 4), (2, 3, 4), (None, 3, 4), (5, 1, 2), (6, 1, 2)}
    assert found[2, 3, 4].whitened[2] is None  # the second dimension never varies
    assert None not in found[2, 3, 4].whitened[:2]
    assert found[5, 1, 2].whitened == [None] and found[5, 1, 2].deviation == 0
    assert by_component(whiten(table)).count() == 4 * 3 + 2


def test_empty_table(spark):
    assert by_component(whiten(spark.createDataFrame([], SCHEMA))).collect() == []
