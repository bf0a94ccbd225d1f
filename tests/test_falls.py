"""Falls of the market and losses in them, on small tables made up for the test."""

import datetime as dt

import pytest

from tidemark.operators import falls


def test_losses_in_falls(spark):
    day = lambda n: dt.date(2020, 1, n)
    bars = [("IX", day(i + 1), c) for i, c in enumerate([100.0, 90.0, 90.0, 101.0, 101.0, 50.5, 60.0, 102.0, 103.0])]
    bars += [("OLD", day(1), 10.0), ("OLD", day(4), 5.0), ("NEW", day(4), 8.0), ("NEW", day(7), 4.0)]
    bars = spark.createDataFrame(bars, "symbol string, trade_date date, close double")
    master = spark.createDataFrame([("IX", True), ("OLD", False), ("NEW", False)], "symbol string, is_benchmark boolean")
    found = falls.deepest_falls(bars, master).collect()
    assert [(r.peak_date.day, r.trough_date.day, round(r.benchmark_return, 9)) for r in found] == [(4, 6, -0.5), (1, 2, -0.1)]
    at = dt.datetime(2020, 1, 1)
    holdings = spark.createDataFrame([(1, "IX", 1.0, at), (2, "OLD", 0.4, at), (2, "NEW", 0.6, at), (3, "NEW", 1.0, at)],
                                     "portfolio_id long, symbol string, weight double, added_at timestamp")
    portfolios = spark.createDataFrame([(1, 1000.0), (2, None), (3, 10.0)], "portfolio_id long, notional double")
    rows = {(r.portfolio_id, r.peak_date.day): (r.covered_weight, r.pnl)
            for r in falls.historical_stress(bars, master, holdings, portfolios).collect()}
    assert rows[1, 4] == pytest.approx((1, -500)) and rows[1, 1] == pytest.approx((1, -100))  # the benchmark's own falls
    assert rows[2, 4] == pytest.approx((0.6, 0.0))  # OLD ends before the trough; NEW's last price by then is its first
    assert rows[2, 1] == pytest.approx((0.4, 0.0)) and rows[3, 1] == (0.0, None)
    assert len(rows) == 6
