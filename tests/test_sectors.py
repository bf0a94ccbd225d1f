"""Sector risk on small tables made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import sectors


def test_sector_series_and_drawdown(spark):
    day = lambda n: dt.date(2020, 1, n)
    master = spark.createDataFrame(
        [("A", "tech", False), ("B", "tech", False), ("C", None, False), ("D", "short", False), ("IX", None, True)],
        "symbol string, sector string, is_benchmark boolean")
    rets = spark.createDataFrame(
        [("A", day(1), -0.5), ("A", day(2), 0.1), ("B", day(2), 0.3), ("A", day(3), 0.1),
         ("C", day(1), 0.0), ("C", day(2), 0.0), ("C", day(3), 0.0), ("D", day(1), 0.1), ("IX", day(1), 9.0)],
        "symbol string, trade_date date, r double")
    series = sectors.sector_returns(rets, master)
    assert {(r.sector, r.trade_date.day): round(r.s, 9) for r in series.where("sector = 'tech'").collect()} == {
        ("tech", 1): -0.5, ("tech", 2): 0.2, ("tech", 3): 0.1}
    benchmark = rets.where("symbol = 'IX'").select("trade_date", F.col("r").alias("b"))
    rows = {r.sector: r for r in sectors.sector_risk(series, sectors.sector_sizes(rets, master), benchmark).collect()}
    assert set(rows) == {"tech", None}  # one return is too few for a report
    assert (rows["tech"].n_symbols, rows["tech"].n_days, rows[None].n_symbols) == (2, 3, 1)
    assert rows["tech"].max_drawdown == pytest.approx(-0.5)  # the first day's fall counts
    assert rows[None].sharpe is None and rows[None].sortino is None and rows["tech"].beta is None
