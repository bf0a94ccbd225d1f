"""Ingest stays exact when one symbol carries a third of all deliveries."""

import datetime as dt

import numpy as np

from tests.helpers import assert_same_rows, duck_frame
from tidemark.plans.common import clean, returns
from tidemark.plans.data_jobs import BARS_INGEST_SQL
from tidemark.sources.schemas import BARS, INSTRUMENTS


def test_hot_symbol_deliveries(spark, tmp_path):
    # Made-up feed: "HOT" is re-delivered and snapshotted many times a session.
    rng = np.random.default_rng(21)
    start = dt.date(2022, 1, 3)
    days = [start + dt.timedelta(days=i) for i in range(60) if (start + dt.timedelta(days=i)).weekday() < 5]
    rows = []
    for sym in ["AAA", "BBB", "CCC", "DDD"]:
        for d in days:
            c = float(50 + rng.normal())
            rows.append((sym, d, c, c + 1, c - 1, c, 100, dt.datetime.combine(d, dt.time(18))))
    for d in days:
        for k in range(20):
            c = float(100 + rng.normal())
            t = dt.datetime.combine(d, dt.time(9)) + dt.timedelta(minutes=15 * k)
            rows.append(("HOT", d, c, c + 1, c - 1, c, 10 * k, t))
        rows.append(rows[-1])  # an exact re-delivery of the last snapshot
    hot = sum(r[0] == "HOT" for r in rows)
    assert hot * 3 >= len(rows)
    data = tmp_path / "data"
    spark.createDataFrame(rows, BARS).repartition(7).write.parquet(str(data / "bars.parquet"))
    spark.createDataFrame([(s, s, None, "X", "USD", days[0], None, s == "HOT")
                           for s in ["AAA", "BBB", "CCC", "DDD", "HOT"]], INSTRUMENTS) \
        .write.parquet(str(data / "instruments.parquet"))
    got = clean(spark, str(data))
    assert_same_rows(got, duck_frame(str(data), BARS_INGEST_SQL))
    assert got.where("symbol = 'HOT'").count() == len(days)
    assert returns(spark, str(data)).where("symbol = 'HOT'").count() == len(days) - 1
