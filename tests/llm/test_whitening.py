"""Whitening against dense eigenvectors of the same covariance. All vectors are made up."""

import math

import numpy as np
import pytest

from airtally.llm.whitening import largest_components, whiten

SCHEMA = "vec_id long, embedding array<double>, x string"


@pytest.mark.parametrize("dimension, components", [(1, 4), (6, 16), (64, 16), (300, 8)])
def test_components_are_those_of_the_dense_matrix(dimension, components):
    data = np.random.default_rng(dimension).standard_normal((3 * dimension + 2, dimension)) * np.linspace(1, 2, dimension)
    matrix = data.T @ data / len(data)
    values, axes = largest_components(lambda columns: matrix @ columns, dimension, components)
    expected, vectors = np.linalg.eigh(matrix)
    count = min(dimension, components)
    assert values == pytest.approx(expected[::-1][:count], rel=1e-13)
    assert np.abs(np.sum(axes * vectors[:, ::-1][:, :count], axis=0)) == pytest.approx(np.ones(count), abs=1e-13)


def test_repeated_eigenvalues_and_no_settling():
    matrix = np.diag([3.0] * 5 + [1.0] * 60)
    values, axes = largest_components(lambda columns: matrix @ columns, 65, 7)
    assert values == pytest.approx([3.0] * 5 + [1.0] * 2)
    assert axes.T @ axes == pytest.approx(np.eye(7), abs=1e-13)
    noise = np.random.default_rng(0)
    with pytest.raises(RuntimeError, match="did not settle"):
        largest_components(lambda columns: noise.standard_normal(columns.shape), 900, 2, rounds=5)


def dense(rows, components=16):
    """{vec_id: (deviation, |whitened values|)} and shares of the variance."""
    whole = {n: [math.floor(64 * c) + 1_000_000 for c in vector] for n, vector in rows}
    fit = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit, rowvar=False, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    out = {}
    for vec_id, x in whole.items():
        far = n * np.array(x) - sums
        out[vec_id] = int((far * far).sum()), np.abs(far / n @ axes / np.sqrt(values))
    return n, out, values / np.trace(covariance)


def test_rows_of_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(n, (rng.standard_normal(20) * np.linspace(1, 3, 20)).tolist()) for n in range(300)]
    rows += [(300 + n, rows[0][1]) for n in range(200)]  # many copies of one vector
    odd = [(900, None), (901, []), (902, [None] * 20), (903, [math.nan] * 20), (904, [math.inf] + [0.0] * 19)]
    frame = spark.createDataFrame([(*row, "y") for row in rows + odd], SCHEMA)
    got = whiten(frame).toPandas().sort_values(["vec_id", "component"])
    n, expected, explained = dense(rows)
    assert sorted(set(got["vec_id"])) == sorted(expected) and len(got) == 16 * len(expected)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    for vec_id, own in got.groupby("vec_id"):
        deviation, values = expected[vec_id]
        assert own["component"].tolist() == list(range(1, 17))
        assert set(own["deviation"]) == {deviation}
        assert own["whitened"].abs().tolist() == pytest.approx(values, abs=1e-10)
        assert own["explained"].tolist() == pytest.approx(explained)


def test_lengths_apart_without_variance_and_beyond_64_bits(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (2, [3.0, 2.0], ""), (3, [5.0], ""), (4, [5.0], "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    # One direction varies among the pairs; the two single entries are equal.
    assert sorted((row["vec_id"], row["component"], row["n"], row["deviation"]) for row in got) == [
        (1, 1, 2, 128**2), (1, 1, 2, 128**2), (2, 1, 2, 128**2)
    ]
    assert [abs(row["whitened"]) for row in got] == pytest.approx([1.0] * 3)
    far = whiten(spark.createDataFrame([(1, [2.0**30], ""), (2, [-(2.0**30)], "")], SCHEMA)).collect()
    assert [row["deviation"] for row in far] == [None, None]
