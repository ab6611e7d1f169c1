"""Whitened vectors against a dense eigendecomposition of made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from apura.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string"


def expected(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Exact deviations, whitened values without sign, eigenvalues and trace."""
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    return ((n * x - sums) ** 2).sum(1), np.abs(centred @ directions / np.sqrt(values)), values, float(np.trace(covariance))


@pytest.mark.parametrize("spread", [np.linspace(1, 2, 48), np.geomspace(1e-4, 40, 48)])
def test_equals_dense_eigenvectors(spark, spread):
    made_up = (np.random.default_rng(3).normal(size=(700, 48)) * spread + 5).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), None, "x") for i, v in enumerate(made_up)], SCHEMA)
    found = whiten(rows).toPandas().sort_values(["vec_id", "component"])
    deviation, whitened, values, trace = expected(made_up)
    assert len(found) == 700 * 8 and set(found["n"]) == {700}
    assert (found["deviation"].to_numpy().reshape(-1, 8) == deviation[:, None]).all()
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 8)), whitened, atol=1e-7)
    assert np.allclose(found["explained"].to_numpy()[:8], values / trace, rtol=1e-10)
    assert found["identity_error"].max() < 1e-10


def test_odd_vectors(spark):
    """Unusable vectors are left out, repeated rows and missing ids stay, flat directions are not listed."""
    usable = [(1, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [0.0, 2.0]), (None, [3.0, 1.0, 0.0]), (3, [1e9, 0.0, 0.0])]
    odd = [(4, None), (5, []), (6, [1.0, None, 0.0]), (7, [math.nan, 0.0, 0.0]), (8, [math.inf, 0.0, 0.0])]
    found = whiten(spark.createDataFrame([(i, v, 0, None) for i, v in usable + odd], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found if r.component == 1) == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 1)]
    assert {r.component for r in found} <= {1, 2} and {r.n for r in found} == {5}
    equal = spark.createDataFrame([(i, [1.0, 2.0], 0, None) for i in range(3)], SCHEMA)
    assert whiten(equal).count() == 0
    assert whiten(equal.where("false")).count() == 0
    alone = whiten(spark.createDataFrame([(i, [float(i)], 0, None) for i in range(2)], SCHEMA)).collect()
    assert sorted(round(r.whitened, 9) in (-1, 1) for r in alone) == [True, True]
