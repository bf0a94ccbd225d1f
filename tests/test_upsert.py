"""Merging delivery batches into the stored bar table, on made-up prices."""

import datetime as dt
import glob
import os

import pytest

from tidemark.session import run_dir
from tidemark.sources.ingest import BAD_CLOSE
from tidemark.sources.schemas import BARS, INSTRUMENTS
from tidemark.sources.upsert import BarTable

SYMBOLS = ["AAA", "BBB", "CCC"]


def deliveries(spark, closes, hour=18):
    """One delivery for each ((symbol, date), close), published on its date at ``hour``."""
    return spark.createDataFrame([(s, d, c, c, c, c, 10, dt.datetime.combine(d, dt.time(hour)))
                                  for (s, d), c in closes.items()], BARS)


def closes_of(table):
    return {(r.symbol, r.trade_date): r.close for r in table.clean().collect()}


@pytest.fixture
def history(spark):
    instruments = spark.createDataFrame(
        [(s, s, "Tech", "XNYS", "USD", dt.date(2024, 1, 2), None, False) for s in SYMBOLS], INSTRUMENTS)
    table = BarTable(spark, f"{run_dir(spark, 'upsert-test')}/table", instruments)
    closes = {(s, dt.date(2024, m, d)): 100.0 + m + d for s in SYMBOLS for m in (1, 2, 3) for d in (4, 5)
              if dt.date(2024, m, d).weekday() < 5}
    table.merge(deliveries(spark, closes), "first")
    return table, closes


def files(table, month):
    return sorted(glob.glob(f"{table.decided_path}/month={month}/*.parquet"))


def test_day_of_all_symbols_leaves_older_months(spark, history):
    table, closes = history
    before = {month: files(table, month) for month in (202401, 202402, 202403)}
    assert all(before.values())
    day = {(s, dt.date(2024, 3, 6)): 120.0 for s in SYMBOLS}
    day[("BBB", dt.date(2024, 3, 6))] = -1.0
    table.merge(deliveries(spark, day), "second")
    assert files(table, 202401) == before[202401]
    assert files(table, 202402) == before[202402]
    assert files(table, 202403) != before[202403]
    del day[("BBB", dt.date(2024, 3, 6))]
    assert closes_of(table) == closes | day
    assert not os.listdir(f"{table.root}/staging")
    assert [(r.symbol, r.reason, r.batch) for r in table.rejections().collect()] == [("BBB", BAD_CLOSE, "second")]
    assert [r.symbol for r in table.quarantine().collect()] == ["BBB"]


def test_later_publication_decides_in_any_order(spark, history):
    table, closes = history
    key = ("AAA", dt.date(2024, 1, 4))
    table.merge(deliveries(spark, {key: 7.0}, hour=20), "correction")
    table.merge(deliveries(spark, {key: 5.0}, hour=19), "late")
    table.merge(deliveries(spark, {key: 9.0}, hour=21), "late")  # a committed batch is not applied again
    assert closes_of(table) == closes | {key: 7.0}


def test_stopped_merge_resumes(spark, history, monkeypatch):
    table, closes = history
    key = ("CCC", dt.date(2024, 2, 5))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(table, "_replace_months", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(deliveries(spark, {key: 8.0}, hour=20), "stopped")
    assert closes_of(table) == closes
    again = BarTable(spark, table.root, table.instruments)
    again.merge(deliveries(spark, {key: 8.0}, hour=20), "stopped")
    assert closes_of(again) == closes | {key: 8.0}


def test_empty_table_and_batch(spark, history):
    table, closes = history
    table.merge(spark.createDataFrame([], BARS), "nothing")
    assert closes_of(table) == closes
    empty = BarTable(spark, f"{table.root}-empty", table.instruments)
    assert empty.clean().count() == empty.quarantine().count() == empty.rejections().count() == 0
