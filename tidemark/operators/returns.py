"""Returns and price-path series per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.windows import by_key, running


def with_log_returns(bars: DataFrame) -> DataFrame:
    """Adds ``r = ln(close / previous close)``; null on a symbol's first bar.

    The previous bar is the symbol's previous row by ``trade_date``, however
    many calendar days back, so a return bridges missing sessions.
    """
    prev = F.lag("close").over(by_key())
    return bars.withColumn("r", F.ln(F.col("close") / prev))


def log_returns(bars: DataFrame) -> DataFrame:
    """``(symbol, trade_date, r)`` for every bar that has a previous bar."""
    return (with_log_returns(bars).where(F.col("r").isNotNull())
            .select("symbol", "trade_date", "r"))


def benchmark_symbols(instruments: DataFrame) -> DataFrame:
    """The benchmark's symbol(s), flagged in the security master."""
    return instruments.where(F.col("is_benchmark")).select("symbol").distinct()


def without_benchmark(df: DataFrame, instruments: DataFrame) -> DataFrame:
    return df.join(benchmark_symbols(instruments), "symbol", "left_anti")


def only_benchmark(df: DataFrame, instruments: DataFrame) -> DataFrame:
    return df.join(benchmark_symbols(instruments), "symbol", "left_semi")


def benchmark_returns(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """``(trade_date, b)``: the benchmark's return series.

    At most one row per session of the fixed date span, so it is small enough
    to broadcast to every task that aligns a symbol with it.
    """
    return F.broadcast(only_benchmark(returns, instruments)
                       .select("trade_date", F.col("r").alias("b")))


def cumulative_returns(bars: DataFrame) -> DataFrame:
    """Running ``Π(1 + r) − 1`` over rows with r, compounding log returns as if simple."""
    rets = log_returns(bars)
    return rets.select("symbol", "trade_date",
                       (F.product(1 + F.col("r")).over(running()) - 1).alias("cumulative_return"))


def normalized_prices(bars: DataFrame) -> DataFrame:
    """Close over the symbol's first close."""
    first = F.first("close").over(running())
    return bars.select("symbol", "trade_date", (F.col("close") / first).alias("normalized"))


def drawdown_series(bars: DataFrame) -> DataFrame:
    """``(close − running max) / running max``; 0 on a new or equal high."""
    peak = F.max("close").over(running())
    return bars.select("symbol", "trade_date", ((F.col("close") - peak) / peak).alias("drawdown"))


def total_return(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Percent return from first to last bar, with the benchmark's over the same sessions."""
    ends = bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"))
    bench = F.broadcast(only_benchmark(bars, instruments).select("trade_date", "close"))
    b0 = bench.select(F.col("trade_date").alias("first_date"), F.col("close").alias("b_first"))
    b1 = bench.select(F.col("trade_date").alias("last_date"), F.col("close").alias("b_last"))
    return (ends.join(b0, "first_date", "left").join(b1, "last_date", "left")
            .select("symbol",
                    (100 * (F.col("last_close") / F.col("first_close") - 1)).alias("total_return_pct"),
                    (100 * (F.col("b_last") / F.col("b_first") - 1)).alias("benchmark_return_pct")))
