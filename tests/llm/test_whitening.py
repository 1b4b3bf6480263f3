import numpy as np
import pytest

from shelfwise.llm import whitening


def test_inner_solver_solves_indefinite_systems():
    draw = np.random.default_rng(1)
    a = draw.standard_normal((40, 40))
    a, b = a + a.T, draw.standard_normal((40, 3))
    assert np.abs(a @ whitening.minres(lambda v: a @ v, b, 80, 1e-13) - b).max() < 1e-6


@pytest.mark.parametrize("size, block", [(300, 32), (120, 5)])
def test_eigenpairs_equal_a_dense_solver(size, block):
    draw = np.random.default_rng(2)
    rows = draw.standard_normal((900, size)) * np.linspace(2, 0.1, size)
    matrix = rows.T @ rows
    values, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, size, 20, block=block)
    all_values, all_vectors = np.linalg.eigh(matrix)
    assert np.allclose(values, all_values[::-1][:20], rtol=1e-12)
    assert np.allclose(np.abs((vectors * all_vectors[:, ::-1][:, :20]).sum(0)), 1, atol=1e-11)


def test_whitened_rows_equal_a_dense_computation(spark):
    """Drawn whole numbers around a large offset, with repeated rows and vectors that can't take part."""
    draw = np.random.default_rng(3)
    x = (draw.standard_normal((400, 40)) @ draw.standard_normal((40, 40)) * 9).astype(np.int64) + 1_000_000
    x[7] = x[8]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)]
    odd = [(900, None, 1.0), (901, [], 1.0), (902, [None] * 40, 1.0), (903, [5, 6], 1.0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, x array<long>, whitened double").repartition(5)
    got = whitening.whiten(frame).collect()
    assert len(got) == 400 * 32 and {(r.n, r.component) for r in got} == {(400, c) for c in range(1, 33)}
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    white = np.zeros((400, 32))
    exact = [sum((400 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(0))) for v in x]
    for r in got:
        white[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == exact[r.vec_id]
        assert abs(r.explained / (values[r.component - 1] / (centred ** 2).sum() * 400) - 1) < 1e-9 and r.identity_error < 1e-9
    own = centred @ vectors / np.sqrt(values)
    assert np.abs(np.abs((own * white).sum(0)) / 400 - 1).max() < 1e-9
    assert np.abs(white.T @ white / 400 - np.eye(32)).max() < 1e-9


def test_few_rows_and_none(spark):
    schema = "vec_id long, x array<long>"
    pair = whitening.whiten(spark.createDataFrame([(1, [0, 5, 5]), (None, [2, 5, 5])], schema)).collect()
    assert sorted(abs(r.whitened) for r in pair) == [1, 1] and {r.component for r in pair} == {1}
    assert whitening.whiten(spark.createDataFrame([(1, [3, 4])], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
