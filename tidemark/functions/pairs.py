"""Figures of pairs of return series without a row for every pair and day.

Joining two series day by day makes as many rows as there are pairs times
sessions. Here a symbol's series travels as one row of arrays. Symbols are dealt
into ``blocks`` groups, and one task works on all pairs between two groups, so a
series is sent to at most ``blocks`` tasks however many pairs it is in. A task
holds two groups of series over the fixed date span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import cpu_partitions


def symbol_series(returns: DataFrame, *keys: str) -> DataFrame:
    """One row per symbol (and ``keys``): ``dates`` and ``r``, arrays of equal length."""
    days = F.collect_list(F.struct("trade_date", "r")).alias("_s")
    return (returns.where(F.col("r").isNotNull()).groupBy("symbol", *keys).agg(days)
            .select("symbol", *keys, F.col("_s.trade_date").alias("dates"), F.col("_s.r").alias("r")))


def dense(dates: pa.ChunkedArray, values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All days in a column of date arrays, and a row of values per series, NaN on days that it lacks."""
    days = [d.values.cast(pa.int32()).to_numpy() for d in dates]
    every = np.unique(np.concatenate(days))
    rows = np.full((len(days), len(every)), np.nan)
    for row, d, v in zip(rows, days, values):
        row[np.searchsorted(every, d)] = v.values.to_numpy()
    return every, rows


def map_pairs(pairs: DataFrame, returns: DataFrame, figures: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple],
              schema: str, blocks: int = 16) -> DataFrame:
    """``figures(days, a, b)`` of the returns on the days that both symbols of a pair share, once per distinct pair.

    ``days`` are day numbers since 1970; ``schema`` names what ``figures`` returns.
    Pairs of which a symbol has no returns give no row.
    """
    distinct = pairs.select("symbol_a", "symbol_b").distinct()
    a, b = (F.pmod(F.xxhash64(c), F.lit(blocks)) for c in ("symbol_a", "symbol_b"))
    ends = F.array(F.struct(F.col("symbol_a").alias("symbol"), F.col("symbol_b").alias("partner")),
                   F.struct(F.col("symbol_b").alias("symbol"), F.lit(None).cast("string").alias("partner")))
    roles = (distinct.select((F.least(a, b) * blocks + F.greatest(a, b)).alias("cell"), F.inline(ends))
             .groupBy("cell", "symbol").agg(F.collect_list("partner").alias("partners")))
    held = returns.join(roles.select("symbol").distinct(), "symbol", "left_semi")
    placed = roles.join(symbol_series(held), "symbol").repartition(cpu_partitions(returns.sparkSession), "cell")
    out = StructType.fromDDL(f"symbol_a string, symbol_b string, {schema}")
    arrow = to_arrow_schema(out)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        names = cell["symbol"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        days, rows = dense(cell["dates"], cell["r"])
        present = ~np.isnan(rows)
        for i, partners in enumerate(cell["partners"].to_pylist()):
            found = []
            for j in (place[p] for p in partners if p in place):
                both = present[i] & present[j]
                found.append((names[i], names[j], *figures(days[both], rows[i][both], rows[j][both])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    return placed.groupBy("cell").applyInArrow(solve, out)


def pair_moments(days: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple:
    """``(n, corr, covariance, mean_a, mean_b)``; no correlation when a side is constant."""
    n = len(days)
    if n == 0:
        return 0, None, None, None, None
    # Measured from its first value, a constant series is exactly 0 throughout.
    x, y = a - a[0], b - b[0]
    mean_x, mean_y = x.mean(), y.mean()
    x, y = x - mean_x, y - mean_y
    spread = np.sqrt(x @ x) * np.sqrt(y @ y)
    return (n, float(x @ y / spread) if spread > 0 else None, float(x @ y / (n - 1)) if n > 1 else None,
            float(a[0] + mean_x), float(b[0] + mean_y))


def rolling_correlation(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Correlation over the last ``n`` values up to each one; NaN before there are ``n`` or when a side is constant."""
    out = np.full(len(a), np.nan)
    if len(a) < n or n < 2:
        return out
    x, y = a - a.mean(), b - b.mean()

    def sums(v: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(v)])
        return total[n:] - total[:-n]

    def varies(v: np.ndarray) -> np.ndarray:
        changes = np.concatenate([[0], np.cumsum(v[1:] != v[:-1])])
        return changes[n - 1:] > changes[:len(v) - n + 1]

    sx, sy = sums(x), sums(y)
    xx, yy = sums(x * x) - sx * sx / n, sums(y * y) - sy * sy / n
    good = varies(a) & varies(b)
    # Differences of running sums lose digits where a window is calm beside the rest: those are summed afresh.
    calm = np.flatnonzero(good & ((xx < 1e-4 * (x @ x)) | (yy < 1e-4 * (y @ y))))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = (sums(x * y) - sx * sy / n) / (np.sqrt(xx) * np.sqrt(yy))
    for part in np.array_split(calm, len(calm) // 1000 + 1):
        wx, wy = (np.lib.stride_tricks.sliding_window_view(v, n)[part] for v in (a, b))
        wx, wy = (w - w[:, :1] for w in (wx, wy))
        wx, wy = (w - w.mean(axis=1, keepdims=True) for w in (wx, wy))
        with np.errstate(divide="ignore", invalid="ignore"):
            corr[part] = (wx * wy).sum(axis=1) / (np.sqrt((wx * wx).sum(axis=1)) * np.sqrt((wy * wy).sum(axis=1)))
    out[n - 1:] = np.where(good, corr, np.nan)
    return out
