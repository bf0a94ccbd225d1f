from fractions import Fraction

import numpy as np
import pytest

from tidemark.llm.whitening import refine_eigenvectors, whiten


def test_refines_close_and_equal_eigenvalues():
    rng = np.random.default_rng(4)
    wanted = np.array([5, 3 + 1e-9, 3, 3 - 1e-9, 1, 1, 1, 0.5, 1e-3, 1e-7, 0, 0])
    q = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(3):  # to extended precision
        q = q + q @ (np.eye(12) - q.T @ q) / 2
    a = (q * wanted) @ q.T
    a = (a + a.T) / 2
    values, x = refine_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.abs(values - wanted).max() < 1e-17
    assert np.abs(x.T @ x - np.eye(12)).max() < 1e-17
    assert np.abs(a @ x - x * values).max() < 1e-17
    for i in (0, 1, 2, 3, 7, 8):  # single eigenvalues have one direction each
        assert abs(abs(x[:, i] @ q[:, i]) - 1) < 1e-15


def reference(rows):
    """Exact means and deviations, components by double-precision eigenvectors."""
    good = [(i, [int(np.floor(64.0 * c)) + 1_000_000 for c in v]) for i, v in rows
            if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    fit = sorted({tuple(x) for _, x in good})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(x, sums)] for x in fit])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    out = {}
    for i, x in good:
        y = np.array([float(Fraction(n * c - s, n)) for c, s in zip(x, sums)])
        out[i] = (sum((n * c - s) ** 2 for c, s in zip(x, sums)), (y @ vectors / np.sqrt(values))[::-1])
    return n, out, (values / values.sum())[::-1]


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_whitens_like_the_reference(spark, scale):
    rng = np.random.default_rng(8)
    data = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.7, 0.4] @ rng.normal(size=(6, 6)) * scale).astype(np.float32).tolist()
    rows = list(enumerate(data + data[:40] + [data[5]] * 200))
    rows += [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5),
             (905, [1.0, 2.0]), (906, [1e30] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, n int").repartition(7)
    got = whiten(df).collect()
    n, wanted, explained = reference(rows[:-1])
    assert {r.vec_id for r in got} == set(wanted) and len(got) == 6 * len(wanted)
    sign = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        deviation, z = wanted[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation if deviation < 1 << 63 else None)
        z = z[r.component - 1]
        assert abs(r.whitened * sign.setdefault(r.component, np.sign(r.whitened * z)) - z) < 1e-9
        assert abs(r.explained / explained[r.component - 1] - 1) < 1e-10
        assert r.identity_error < 1e-10


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)] + [(None, [0.0, 0.0])], schema)).collect()
    assert len(line) == 10 and {r.component for r in line} == {1}
