"""Figures of pairs and portfolios taken from whole return series equal those taken day by day."""

import datetime as dt

import numpy as np
import pytest
from tidemark.functions.pairs import map_pairs, pair_moments, rolling_correlation

START = dt.date(2021, 11, 1)


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(5)
    return {s: {START + dt.timedelta(days=int(d)): float(rng.normal(0, 0.02)) for d in rng.choice(120, 90, replace=False)}
            for s in ("A", "B", "C")}


@pytest.fixture(scope="module")
def returns(spark, series):
    return spark.createDataFrame([(s, d, r) for s, days in series.items() for d, r in days.items()],
                                 "symbol string, trade_date date, r double")


def test_pairs_use_shared_days_once(spark, series, returns):
    # The pair is listed twice, and one symbol has no returns.
    pairs = spark.createDataFrame([("A", "B"), ("A", "B"), ("C", "C"), ("A", "Z")], "symbol_a string, symbol_b string")
    got = {(r["symbol_a"], r["symbol_b"]): r for r in map_pairs(
        pairs, returns, pair_moments, "n long, corr double, covariance double, mean_a double, mean_b double", blocks=2).collect()}
    assert set(got) == {("A", "B"), ("C", "C")}
    shared = sorted(set(series["A"]) & set(series["B"]))
    a, b = ([series[s][d] for d in shared] for s in "AB")
    row = got["A", "B"]
    assert row["n"] == len(shared)
    assert row["covariance"] == pytest.approx(np.cov(a, b)[0, 1])
    assert row["corr"] == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert got["C", "C"]["corr"] == pytest.approx(1)


def test_rolling_correlation_of_calm_and_constant_stretches():
    rng = np.random.default_rng(6)
    a, b = rng.normal(0, 0.02, (2, 300))
    a[100:180] = 1e-9 * rng.normal(size=80) + 0.01
    b[200:230] = 0.01
    got = rolling_correlation(a, b, 20)
    assert np.isnan(got[:19]).all() and np.isnan(got[219:230]).all()
    for i in [*range(19, 219), *range(230, 300)]:
        assert got[i] == pytest.approx(np.corrcoef(a[i - 19:i + 1], b[i - 19:i + 1])[0, 1], abs=1e-7)
