"""Principal components equal a library's, and whitened vectors have the stated moments."""

import numpy as np
import pytest

from ledgerlake.llm.whitening import principal_components, whitened_components

SCHEMA = "vec_id long, embedding array<double>, n string, component string"


def spectra():
    make = np.random.default_rng(5)
    turn, _ = np.linalg.qr(make.standard_normal((40, 40)))
    for values in (make.random(40), [5.0] * 10 + [3.0] * 20 + [1.0] * 10, 10.0 ** -np.arange(40), 1 + 1e-9 * np.arange(40), [1.0] + [0.0] * 39):
        yield turn @ np.diag(values) @ turn.T
    yield np.eye(5)
    yield np.ones((6, 6))
    yield np.zeros((3, 3))
    yield np.array([[4.0]])


@pytest.mark.parametrize("symmetric", list(spectra()))
def test_components_are_the_leading_eigenvectors(symmetric):
    scale = np.linalg.norm(symmetric) or 1
    for wanted in {1, min(4, len(symmetric)), len(symmetric)}:
        values, vectors = principal_components(symmetric, wanted)
        assert np.allclose(values, np.linalg.eigvalsh(symmetric)[::-1][:wanted], atol=1e-13 * scale, rtol=0)
        assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-13
        assert np.abs(symmetric @ vectors - vectors * values).max() < 1e-13 * scale


def test_rows_are_whitened_over_distinct_vectors(spark):
    make = np.random.default_rng(6)
    vectors = make.standard_normal((300, 7)) * np.arange(1, 8)
    vectors[200:] = vectors[0]  # copies count once for mean and covariance
    rows = [(i, row.tolist(), "x", "x") for i, row in enumerate(vectors)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == 4 * 300
    steps = np.floor(256 * vectors).astype(int)
    distinct = np.unique(steps, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for component in range(1, 5):
        own = {row.vec_id: row for row in found if row.component == component}
        expected = (steps - sums / count) @ axes[:, -component] / np.sqrt(values[-component])
        whitened = np.array([own[i].whitened for i in range(300)])
        assert np.allclose(whitened * np.sign(whitened @ expected), expected, atol=1e-11)
        assert own[0].explained == pytest.approx(values[-component] / values.sum()) and own[0].identity_error < 1e-10
        assert [own[i].deviation for i in range(300)] == ((count * steps - sums) ** 2).sum(axis=1).tolist()
        assert {row.n for row in own.values()} == {count}


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [nan, 1.0]), (4, [None, 1.0]), (5, []), (None, [3.0, 1.0]), (6, [1.0, 2.0, 3.0]), (7, [1.0, 2.0]), (7, [-1.0, 1e30]), (8, [float("inf"), 0.0])]
    table = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)
    found = whitened_components(table).collect()
    assert sorted(str(row.vec_id) for row in found if row.component == 1) == ["1", "7", "7", "None"]
    assert {row.deviation for row in found} == {None}  # beyond 64 bits
    alone = whitened_components(table.where("vec_id = 1")).collect()
    assert [(row.n, row.deviation, row.whitened, row.explained) for row in alone] == [(1, 0, None, 0.0)] * 2
    assert whitened_components(table.where("vec_id = 2")).collect() == []
    assert whitened_components(table.where("false")).collect() == []
