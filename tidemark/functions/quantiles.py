"""Exact quantiles of a sliding window.

Spark evaluates a percentile over a sliding frame anew for every row, sorting
the whole frame each time. Here the window's values stay sorted: each step drops
the oldest value and puts in the next one, so a row costs two look-ups.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def preceding_quantiles(values: Sequence[float], window: int, probabilities: Sequence[float]) -> np.ndarray:
    """Per value, the linearly interpolated quantiles of the ``window`` values before it; NaN without as many."""
    out = np.full((len(values), len(probabilities)), np.nan)
    places = [divmod(p * (window - 1), 1) for p in probabilities]
    ordered = sorted(values[:window])
    for i in range(window, len(values)):
        for k, (low, part) in enumerate(places):
            a = ordered[int(low)]
            out[i, k] = a + part * (ordered[int(low) + 1] - a) if part else a
        del ordered[bisect_left(ordered, values[i - window])]
        insort(ordered, values[i])
    return out


def with_preceding_quantiles(df: DataFrame, x: str, window: int, quantiles: dict[str, float], key: str = "symbol",
                             order: str = "trade_date") -> DataFrame:
    """Add a column per entry of ``quantiles`` with that quantile of ``x`` over the ``window`` rows before each one.

    ``x`` must not be null or NaN. A task holds one series, which is as long as its
    history; the new columns are null where fewer than ``window`` rows precede.
    """
    def add(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(order, kind="stable")
        found = preceding_quantiles(series[x].tolist(), window, list(quantiles.values()))
        return series.assign(**{name: pd.array(found[:, i]) for i, name in enumerate(quantiles)})

    schema = StructType([*df.schema.fields, *(StructField(name, DoubleType()) for name in quantiles)])
    return df.groupBy(key).applyInPandas(add, schema)
