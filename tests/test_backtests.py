"""Backtests against plain recomputations, and the law that later prices change nothing earlier."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions.quantiles import preceding_quantiles
from tidemark.plans import portfolio_jobs
from tidemark.plans.common import instruments, raw, returns


def test_quantiles_of_the_values_before():
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=200), 1).tolist()  # rounded, so that values repeat
    got = preceding_quantiles(x, 40, [0.05, 0.5, 1.0])
    assert np.isnan(got[:40]).all()
    for i in range(40, 200):
        assert np.allclose(got[i], np.quantile(x[i - 40:i], [0.05, 0.5, 1.0]), rtol=0, atol=1e-12)
    assert np.isnan(preceding_quantiles([1.0, 2.0], 2, [0.5])).all()


@pytest.fixture(scope="module")
def tables(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return returns(spark, data_dir), raw(spark, data_dir, "holdings"), instruments(spark, data_dir), data_dir


def test_contributions_add_up_to_the_volatility(spark, tables):
    data_dir = tables[3]
    whole = {r.portfolio_id: r.volatility for r in portfolio_jobs.portfolio_performance(spark, data_dir).collect()}
    parts = portfolio_jobs.risk_contribution(spark, data_dir).groupBy("portfolio_id").agg(
        F.sum("contribution").alias("c"), F.sum("share").alias("s")).collect()
    assert {r.portfolio_id for r in parts} == set(whole)
    for r in parts:
        assert abs(r.c - whole[r.portfolio_id]) < 1e-9 and abs(r.s - 1) < 1e-9
