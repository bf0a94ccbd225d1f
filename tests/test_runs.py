"""Composite jobs agree with the single jobs they are built from."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import rolling_jobs, runs


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _same(a, b, cols, key=("symbol", "trade_date")):
    j = a.select(*key, *[F.col(c).alias(f"a_{c}") for c in cols]).join(
        b.select(*key, *[F.col(c).alias(f"b_{c}") for c in cols]), list(key))
    bad = j.where(" OR ".join(
        f"NOT (abs(a_{c} - b_{c}) <= 1e-9 * greatest(1.0, abs(b_{c})) OR (a_{c} IS NULL AND b_{c} IS NULL))"
        for c in cols))
    return j.count(), bad.count()


def test_analytics_run_writes_the_single_queries(spark, odd_dir):
    manifest = {r.step: r for r in runs.sql_analytics_run(spark, odd_dir).collect()}
    expected = {
        "monthly_summary": rolling_jobs.monthly_summary(spark, odd_dir),
        "rolling_sharpe": rolling_jobs.rolling_sharpe(spark, odd_dir),
        "daily_pnl": rolling_jobs.daily_pnl(spark, odd_dir),
        "pnl_attribution": rolling_jobs.pnl_attribution(spark, odd_dir),
        "outlier_dates": rolling_jobs.outlier_dates(spark, odd_dir),
    }
    for step, df in expected.items():
        assert manifest[step].rows == df.count(), step
    written = spark.read.schema(expected["pnl_attribution"].schema).option("header", True).csv(
        manifest["pnl_attribution"].path)
    assert written.exceptAll(expected["pnl_attribution"]).count() == 0
