"""Queries whose output is fixed by laws rather than exact values, checked on the given tables."""

import math
import os
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tidemark.operators.returns import log_returns
from tidemark.plans import portfolio_jobs, risk_jobs
from tidemark.plans.common import clean


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_var_within_rank_error(spark, data_dir):
    got = {r.symbol: r for r in risk_jobs.approx_var_historical(spark, data_dir).collect()}
    rets = log_returns(clean(spark, data_dir)).groupBy("symbol").agg(
        F.sort_array(F.collect_list("r")).alias("rs")).collect()
    assert set(got) == {r.symbol for r in rets}
    for row in rets:
        rs, n = row.rs, len(row.rs)
        g = got[row.symbol]
        assert g.n == n
        for p, v in ((0.05, g.var_95), (0.01, g.var_99)):
            lo = min(max(math.floor((p - 0.001) * n), 1), n)
            hi = min(max(math.ceil((p + 0.001) * n), 1), n)
            assert rs[lo - 1] <= v <= rs[hi - 1]


def test_forecast_bands_within_normal_quantiles(spark, data_dir):
    bands = portfolio_jobs.price_forecast_bands(spark, data_dir)
    rows = bands.collect()
    stats = {r.symbol: r for r in log_returns(clean(spark, data_dir)).groupBy("symbol").agg(
        F.count("r").alias("n"), F.avg("r").alias("m"), F.stddev_samp("r").alias("s")).collect()}
    last = {r.symbol: r.p0 for r in clean(spark, data_dir).groupBy("symbol").agg(
        F.max_by("close", "trade_date").alias("p0")).collect()}
    nd = NormalDist()
    q = {k: nd.inv_cdf(v) for k, v in
         {"005": 0.005, "10": 0.10, "39": 0.39, "61": 0.61, "90": 0.90, "995": 0.995}.items()}
    assert len(rows) == 60 * sum(1 for s in stats.values() if s.n >= 2)
    for r in rows:
        st, p0 = stats[r.symbol], last[r.symbol]
        if r.point == 0:
            assert r.p05 == pytest.approx(p0) and r.p50 == pytest.approx(p0) and r.p95 == pytest.approx(p0)
            continue
        L = math.log(p0) + r.point * (st.m - st.s ** 2 / 2)
        v = st.s * math.sqrt(r.point)
        tol = 1e-9
        assert math.exp(L + v * q["005"]) * (1 - tol) <= r.p05 <= math.exp(L + v * q["10"]) * (1 + tol)
        assert math.exp(L + v * q["39"]) * (1 - tol) <= r.p50 <= math.exp(L + v * q["61"]) * (1 + tol)
        assert math.exp(L + v * q["90"]) * (1 - tol) <= r.p95 <= math.exp(L + v * q["995"]) * (1 + tol)
    again = portfolio_jobs.price_forecast_bands(spark, data_dir)
    assert bands.repartition(5).exceptAll(again).count() == 0


def test_stress_pnl_near_its_expectation(spark, data_dir):
    out = portfolio_jobs.stress_test(spark, data_dir)
    rows = out.collect()
    assert rows
    for r in rows:
        assert abs(r.pnl - r.expected_pnl) <= 6 * r.pnl_sd + 1e-6 * max(1.0, abs(r.expected_pnl))
        if r.pnl_sd == 0:
            assert r.pnl == pytest.approx(r.expected_pnl)
    assert out.exceptAll(portfolio_jobs.stress_test(spark, data_dir)).count() == 0
