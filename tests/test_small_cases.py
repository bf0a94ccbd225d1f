"""Small cases with results worked out by hand."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.pairs import map_pairs, pair_moments
from tidemark.operators import rolling
from tidemark.operators.indicators import anomaly_inputs, feature_matrix
from tidemark.plans import data_jobs
from tidemark.plans.common import clean, instruments, raw
from tidemark.session import run_dir
from tidemark.sources.ingest import ingest_bars, snapshot_key

DAY = dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_sharpe_ranks_share_ties(spark):
    rows = [(s, DAY, v) for s, v in [("A", 2.0), ("B", 3.0), ("C", 2.0), ("D", 1.0), ("E", None), ("^X", 9.0)]]
    sharpe = spark.createDataFrame(rows, "symbol string, trade_date date, sharpe30 double")
    master = spark.createDataFrame([(s, s == "^X") for s, _, _ in rows], "symbol string, is_benchmark boolean")
    got = {r.symbol: r["rank"] for r in rolling.sharpe_rank(sharpe, master).collect()}
    assert got == {"B": 1, "A": 2, "C": 2, "D": 4}


def test_anomaly_inputs_start_with_the_twentieth_session(spark):
    rng = np.random.default_rng(2)
    rows = [(s, DAY + dt.timedelta(days=i), float(rng.uniform(9, 11)), 100 + i) for s in ("A", "^X") for i in range(60)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, close double, volume long")
    got = anomaly_inputs(bars).dropna().groupBy("symbol").count().collect()
    assert {(r.symbol, r["count"]) for r in got} == {("A", 41), ("^X", 41)}


def test_ingest_counts_add_up_and_are_stored(spark, odd):
    out = run_dir(spark, "counts")
    report = ingest_bars(spark, raw(spark, odd, "bars"), instruments(spark, odd), out)
    stored = spark.read.json(f"{out}/counts").first()
    assert stored.read == raw(spark, odd, "bars").count() == stored.superseded + stored.rejected + stored.written
    assert stored.written == report.written == clean(spark, odd).count()


def test_price_matrix_has_typed_closes(spark, odd):
    wide = data_jobs.price_matrix(spark, odd)
    assert dict(wide.dtypes)["date"] == "date" and {t for c, t in wide.dtypes if c != "date"} == {"double"}
    bars = clean(spark, odd)
    symbol = bars.first().symbol
    closes = {r.date: r.c for r in wide.select("date", F.col(f"`{symbol}`").alias("c")).where("c is not null").collect()}
    assert closes == {r.trade_date: r.close for r in bars.where(F.col("symbol") == symbol).collect()}


def test_new_files_change_the_snapshot(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "a"))
    before = snapshot_key(spark, str(tmp_path))
    assert before == snapshot_key(spark, str(tmp_path))
    spark.range(3).write.parquet(str(tmp_path / "b"))
    assert before != snapshot_key(spark, str(tmp_path))


def test_features_are_worked_out_a_symbol_at_a_time(spark, odd):
    plan = feature_matrix(clean(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def test_ingest_makes_no_folder_per_symbol(spark, odd):
    report = ingest_bars(spark, raw(spark, odd, "bars"), instruments(spark, odd), run_dir(spark, "flat"))
    assert not [f for f in spark.read.parquet(report.clean_path).inputFiles() if "symbol=" in f]


def test_a_series_is_sent_to_few_tasks(spark):
    returns = spark.createDataFrame([("A", DAY, 0.1), ("B", DAY, 0.2)], "symbol string, trade_date date, r double")
    pairs = spark.createDataFrame([("A", "B")], "symbol_a string, symbol_b string")
    plan = map_pairs(pairs, returns, pair_moments, "n long, corr double, covariance double, mean_a double, mean_b double")
    assert ", 16)" in plan._jdf.queryExecution().optimizedPlan().toString()
