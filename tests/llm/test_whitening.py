import math

import numpy as np
import pytest

from blotter.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("values", [[9, 5, 4, 3, 2, 1, 0.5, 0.1], [7, 7, 7, 3, 3, 1, 1, 1], [5, 0, 0, 0, 0, 0, 0, 0], [1] * 8, [3], [4, 2]])
def test_eigenvectors_of_distinct_and_equal_eigenvalues(values):
    r = np.random.default_rng(2)
    turn = np.linalg.qr(r.normal(size=(len(values), len(values))))[0]
    for matrix in (turn @ np.diag(values) @ turn.T, np.diag(np.array(values, dtype=float))):
        matrix = (matrix + matrix.T) / 2
        count = min(4, len(values))
        found, vectors = leading_eigenvectors(matrix, count)
        assert np.allclose(found, np.sort(values)[::-1][:count], atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(count), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11)


def test_equals_a_dense_solution(spark):
    r = np.random.default_rng(3)
    vectors = (r.normal(0, 1, (700, 12)) * np.linspace(1, 0.1, 12) @ r.normal(0, 0.3, (12, 12))).astype(np.float32)
    vectors[100:330] = vectors[5]  # a third are one vector
    odd = [(9000, None), (9001, [1.0, None]), (9002, [math.nan] * 12), (9003, [math.inf] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, [0.5]), (None, vectors[7].tolist())]
    got = whiten(spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows) and got[0].identity_error < 1e-9 and got[0].n == len(rows)

    x = np.array([np.floor(1024 * np.pad(np.array(v, dtype=np.float32).astype(float), (0, 12 - len(v)))) + 100_000 for _, v in rows]).astype(np.int64)
    centred = x - x.mean(axis=0)
    spread = centred.T @ centred / len(x)
    values, basis = np.linalg.eigh(spread)
    white = centred @ basis[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    deviation = ((len(x) * x - x.sum(axis=0))**2).sum(axis=1)
    order = sorted(range(len(rows)), key=lambda i: (str(rows[i][0]), deviation[i]))
    got.sort(key=lambda r: (str(r.vec_id), r.deviation))
    assert [r.deviation for r in got] == deviation[order].tolist()
    assert np.allclose(got[0].explained, values[::-1][:8] / np.trace(spread), rtol=1e-10)
    mine = np.array([r.whitened for r in got])
    signs = np.sign((mine * white[order]).sum(axis=0))
    assert np.allclose(mine * signs, white[order], atol=1e-7)


def test_few_equal_and_no_rows(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.identity_error) for r in same] == [(0, [], 0.0)] * 2
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [2.0, 4.0], "x")], SCHEMA)).collect()
    assert sorted(abs(r.whitened[0]) for r in line) == pytest.approx([1.0, 1.0]) and line[0].explained == pytest.approx([1.0])
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
