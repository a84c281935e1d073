"""Whitened embeddings against the covariance that numpy computes from exact integers. All vectors are made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest

from rollcall.llm import whitening

NAN, INF = float("nan"), float("inf")


def whiten(spark, rows, kind="float", components=None):
    vectors = spark.createDataFrame(rows, f"id long, v array<{kind}>").repartition(3)
    model = whitening.fit_whitening(vectors.select("v"), components)
    return model, whitening.whiten(vectors, model).collect()


@pytest.mark.parametrize("kind, scale, shift", [("float", 1, 0), ("double", 1, 1000.3), ("double", 2.0**40, -(2.0**41))])
def test_whitening_equals_exact_covariance(spark, kind, scale, shift):
    r = np.random.default_rng(2)
    x = (r.standard_normal((300, 6)) @ r.standard_normal((6, 6)) * scale + shift).astype("f4" if kind == "float" else "f8")
    x[40:60] = x[0]  # repeated vectors count once in the fit
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist()), (None, x[3].tolist())]
    model, found = whiten(spark, rows + [(900, None), (901, [1.0, None] * 3), (902, [NAN] * 6), (903, [INF] * 6), (904, [])], kind)
    steps = [[int(np.floor(256 * float(c))) for c in v] for v in x]
    fit = sorted({tuple(s) for s in steps})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = [[n * a - s for a, s in zip(v, sums)] for v in fit]
    covariance = np.array([[float(Fraction(sum(v[i] * v[j] for v in centred), n**3)) for j in range(6)] for i in range(6)])
    values, vectors = np.linalg.eigh(covariance)
    assert (model.n, model.sums) == (n, sums) and model.identity_error < 1e-9
    assert model.variances == pytest.approx(values[::-1], rel=1e-6)
    assert len(found) == 6 * len(rows)
    deviation = lambda i: sum((n * a - s) ** 2 for a, s in zip(steps[i], sums))
    for row in found:
        i, k = 3 if row.vec_id is None else row.vec_id, row.component
        assert row.deviation == (deviation(i) if deviation(i) < 2**63 else None)
        want = (np.array([float(Fraction(n * a - s, n)) for a, s in zip(steps[i], sums)]) @ vectors[:, -k]) / np.sqrt(values[-k])
        assert abs(row.whitened) == pytest.approx(abs(want), abs=1e-6)
        assert row.explained == pytest.approx(values[-k] / values.sum(), rel=1e-6)


def test_vectors_without_variance(spark):
    model, found = whiten(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert model.n == 1 and {(r.deviation, r.whitened, r.explained) for r in found} == {(0, None, None)}
    _, found = whiten(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])
    assert sorted((r.component, abs(r.whitened) if r.whitened is not None else None, r.explained) for r in found) == [(1, 1, 1), (1, 1, 1), (2, None, 0), (2, None, 0)]


def test_empty_table_and_uneven_vectors(spark):
    assert whiten(spark, []) == (None, [])
    assert whiten(spark, [(1, None)]) == (None, [])
    with pytest.raises(Exception, match="different numbers"):
        whiten(spark, [(1, [1.0]), (2, [1.0, 2.0])])
