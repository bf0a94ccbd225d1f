"""Streaming ingest and alerts on a hand-built delivery feed, including a correction."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.schemas import BARS, INSTRUMENTS
from tidemark.sources.upsert import BarTable
from tidemark.streaming.alerts import BUCKETS, RAISE, RETRACT, AlertTable, run_outlier_alerts
from tidemark.streaming.ingest import run_stream_ingest


def _sessions(n):
    d, out = dt.date(2021, 3, 1), []
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def _deliveries(spark, closes, dates, published_hour=18, day_offset=0):
    rows = [("AAA", d, c, c * 1.01, c * 0.99, c, 1000,
             dt.datetime.combine(d + dt.timedelta(days=day_offset), dt.time(published_hour)))
            for d, c in zip(dates, closes)]
    return spark.createDataFrame(rows, BARS)


def test_correction_retracts_alert_after_restart(spark):
    # Made-up prices: a quiet series with one planted jump, later corrected.
    rng = np.random.default_rng(9)
    dates = _sessions(40)
    closes = [float(c) for c in 100 * np.exp(np.cumsum(rng.normal(0, 0.002, len(dates))))]
    jump = 30
    closes[jump] = closes[jump - 1] * 1.25
    instruments = spark.createDataFrame(
        [("AAA", "A Co", "Tech", "XNYS", "USD", dates[0], None, False)], INSTRUMENTS)
    root = run_dir(spark, "alert-test")
    feed = f"{root}/feed"
    _deliveries(spark, closes, dates).write.mode("append").parquet(feed)

    alerts = run_outlier_alerts(spark, feed, instruments, f"{root}/state")
    first = {r.trade_date for r in alerts.alerts().collect()}
    assert dates[jump] in first

    fixed = list(closes)
    fixed[jump] = closes[jump - 1] * 1.001
    correction = _deliveries(spark, [fixed[jump]], [dates[jump]], day_offset=20)
    correction.write.mode("append").parquet(feed)
    alerts = run_outlier_alerts(spark, feed, instruments, f"{root}/state")
    after = {r.trade_date for r in alerts.alerts().collect()}
    assert dates[jump] not in after
    events = alerts.events().where(F.col("trade_date") == F.lit(dates[jump]))
    actions = [r.action for r in events.orderBy("batch").collect()]
    assert actions == [RAISE, RETRACT]

    table = run_stream_ingest(spark, feed, instruments, f"{root}/state/bars")
    stored = {r.trade_date: r.close for r in table.clean().collect()}
    assert stored[dates[jump]] == fixed[jump]
    assert len(stored) == len(dates)


def test_many_symbols_share_few_files_and_keep_their_alerts(spark):
    # Made-up prices: 150 symbols that alternate by a fifth of a percent and jump once.
    dates, names = _sessions(30), [f"S{i:03d}" for i in range(150)]
    closes = [100 + 0.2 * (i % 2) for i in range(29)] + [130.0]
    days = spark.createDataFrame([(d, c) for d, c in zip(dates, closes)], "trade_date date, close double")
    bars = days.crossJoin(spark.createDataFrame([(n,) for n in names], "symbol string")).select(
        "symbol", "trade_date", *(F.col("close").alias(c) for c in ("open", "high", "low", "close")),
        F.lit(1000).cast("long").alias("volume"), F.col("trade_date").cast("timestamp").alias("published_at"))
    instruments = spark.createDataFrame([(n, n, None, "XNYS", "USD", dates[0], None, False) for n in names], INSTRUMENTS)
    root = run_dir(spark, "alert-files")
    table, alerts = BarTable(spark, f"{root}/bars", instruments), AlertTable(spark, f"{root}/alerts")
    # The second batch corrects one symbol's jump; the others in its bucket must stay.
    fixed = bars.where((F.col("symbol") == "S007") & (F.col("trade_date") == F.lit(dates[-1]))).withColumn(
        "close", F.lit(100.2)).withColumn("published_at", F.expr("published_at + interval 1 day"))
    for label, batch in (("1", bars), ("2", fixed)):
        table.merge(batch, label)
        alerts.refresh(table, batch, label)
    assert sorted(r.symbol for r in alerts.alerts().collect()) == [n for n in names if n != "S007"]
    assert [(r.symbol, r.action) for r in alerts.events().where("batch = '2'").collect()] == [("S007", RETRACT)]
    assert len(spark.read.parquet(alerts.state_path).inputFiles()) <= BUCKETS
