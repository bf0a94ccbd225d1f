"""Trailing-window statistics, regimes, outliers, monthly aggregates and P&L.

Windows are partitioned by symbol and ordered by session. Frames with the same
partitioning and order share one exchange and one sort, so a chain of rolling
columns costs a single shuffle of the (already deduplicated) bar table. A
symbol's series is bounded by the fixed date span, so one series per task is
small even when one symbol carries a large share of the raw deliveries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.prefix import running_sums
from tidemark.functions.stats import RISK_FREE_RATE, TRADING_DAYS, safe_corr_over
from tidemark.functions.windows import by_key, rolling, running, trailing, whole
from tidemark.operators.returns import benchmark_returns, with_log_returns, without_benchmark

HIGH_VOL, LOW_VOL, NORMAL = "HIGH_VOL", "LOW_VOL", "NORMAL"
TRENDING_UP, TRENDING_DOWN, SIDEWAYS = "TRENDING_UP", "TRENDING_DOWN", "SIDEWAYS"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def rolling_volatility(returns: DataFrame, n: int = 21, periods: int = TRADING_DAYS) -> DataFrame:
    """Annualised sample sd of the last ``n`` returns; null during warm-up."""
    return returns.withColumn("vol21" if n == 21 else f"vol{n}",
                              rolling(F.stddev_samp, "r", n) * math.sqrt(periods))


def rolling_sharpe(returns: DataFrame, n: int = 30, periods: int = TRADING_DAYS,
                   rf: float = RISK_FREE_RATE) -> DataFrame:
    """``(mean·D − rf) / (sd·√D)`` over the last ``n`` returns; warm-up rows kept as null."""
    m = rolling(F.avg, "r", n)
    s = rolling(F.stddev_samp, "r", n)
    return returns.select("symbol", "trade_date",
                          F.try_divide(m * periods - rf, s * math.sqrt(periods)).alias(f"sharpe{n}"))


def sharpe_rank(sharpe: DataFrame, instruments: DataFrame, col: str = "sharpe30") -> DataFrame:
    """Rank of each non-benchmark symbol by rolling Sharpe on each session, highest first.

    A symbol's rank is one more than the number of symbols above it. That is a
    running sum over the session's distinct values, taken in ranges of values,
    so no task holds all symbols of a session.
    """
    df = without_benchmark(sharpe, instruments).where(F.col(col).isNotNull())
    above = running_sums(df.groupBy("trade_date", col).agg(F.count("*").alias("n")), ["trade_date"], col, ["n"],
                         descending=True, inclusive=False)
    return df.join(above, ["trade_date", col]).select(
        "trade_date", "symbol", col, (F.col("n_run") + 1).cast("int").alias("rank"))


def with_volatility_quartiles(returns: DataFrame, n: int = 21) -> DataFrame:
    """Adds ``vol21`` and the symbol's whole-history 25% and 75% quantiles of it."""
    df = rolling_volatility(returns, n)
    q = F.percentile("vol21", [0.25, 0.75]).over(whole())
    return df.withColumn("_q", q).withColumn("q25", F.col("_q")[0]).withColumn(
        "q75", F.col("_q")[1]).drop("_q")


def high_volatility_flag(returns: DataFrame) -> DataFrame:
    """Sessions whose 21-session volatility is above the symbol's 75th percentile of it."""
    df = with_volatility_quartiles(returns)
    return df.select("symbol", "trade_date", "vol21", "q75",
                     F.coalesce(F.col("vol21") > F.col("q75"), F.lit(False)).alias("high_vol"))


def volatility_regime(returns: DataFrame) -> DataFrame:
    """HIGH_VOL above q75, LOW_VOL below q25, else NORMAL (warm-up too); keeps r."""
    df = with_volatility_quartiles(returns)
    regime = (F.when(F.col("vol21") > F.col("q75"), F.lit(HIGH_VOL))
              .when(F.col("vol21") < F.col("q25"), F.lit(LOW_VOL))
              .otherwise(F.lit(NORMAL)))
    return df.select("symbol", "trade_date", "r", "vol21", regime.alias("regime"))


def trend_regime(returns: DataFrame, n: int = 5, band: float = 0.02) -> DataFrame:
    """TRENDING_UP / TRENDING_DOWN / SIDEWAYS from the sum of the last ``n`` returns."""
    s = rolling(F.sum, "r", n)
    df = returns.select("symbol", "trade_date", s.alias("sum5"))
    trend = (F.when(F.col("sum5") > band, F.lit(TRENDING_UP))
             .when(F.col("sum5") < -band, F.lit(TRENDING_DOWN))
             .otherwise(F.lit(SIDEWAYS)))
    return df.withColumn("trend", trend)


def regime_stats(regimes: DataFrame) -> DataFrame:
    """Mean, sample sd and count of returns per symbol and volatility regime."""
    return regimes.groupBy("symbol", "regime").agg(
        F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("volatility"),
        F.count("r").alias("days"))


def regime_distribution(regimes: DataFrame) -> DataFrame:
    """Sessions and share of sessions per symbol and volatility regime."""
    g = regimes.groupBy("symbol", "regime").agg(F.count("*").alias("days"))
    return g.withColumn("share", F.col("days") / F.sum("days").over(whole()))


def rolling_benchmark_corr(returns: DataFrame, instruments: DataFrame, n: int = 60) -> DataFrame:
    """Correlation with the benchmark over the last ``n`` dates both have a return."""
    aligned = without_benchmark(returns, instruments).join(
        benchmark_returns(returns, instruments), "trade_date")
    w = trailing(n)
    corr = F.when(F.count("r").over(w) == n, safe_corr_over("r", "b", w))
    return aligned.select("symbol", "trade_date", corr.alias(f"corr{n}"))


def rolling_zscore(returns: DataFrame, n: int = 20) -> DataFrame:
    """``(r − mean) / sd`` over the last ``n`` returns, the current one included.

    Only rows with a full window are kept; z is null when the window is constant.
    """
    w = trailing(n)
    df = returns.select("symbol", "trade_date", "r",
                        F.count("r").over(w).alias("_n"),
                        F.avg("r").over(w).alias("_m"), F.stddev_samp("r").over(w).alias("_s"))
    return (df.where(F.col("_n") == n)
            .select("symbol", "trade_date", "r",
                    F.try_divide(F.col("r") - F.col("_m"), F.col("_s")).alias("z")))


def outlier_dates(zscores: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Every symbol's z on the sessions where any symbol's |z| exceeds ``threshold``.

    The outlier sessions are found by a distinct over the few flagged rows (at
    most one row per session) and matched back with a semi-join, so the
    z-scores stay where they are instead of being shuffled by date.
    """
    z = zscores.where(F.col("z").isNotNull())
    flag = F.abs("z") > threshold
    dates = z.where(flag).select("trade_date").distinct()
    return (z.join(dates, "trade_date", "left_semi")
            .select("trade_date", "symbol", "z", flag.alias("is_outlier")))


def top_outlier_events(zscores: DataFrame, k: int = 20, threshold: float = 3.0) -> DataFrame:
    """The ``k`` largest return outliers by rounded |z|, ties by date then symbol."""
    ev = zscores.where(F.abs("z") > threshold).select(
        "trade_date", "symbol", F.round("z", 3).alias("z3"),
        F.round(100 * F.col("r"), 3).alias("return_pct"))
    top = ev.orderBy(F.desc(F.abs("z3")), "trade_date", "symbol").limit(k)
    pos = F.row_number().over(Window.orderBy(F.desc(F.abs("z3")), "trade_date", "symbol"))
    return top.select(pos.cast("int").alias("position"), "trade_date", "symbol", "z3", "return_pct")


def monthly_summary(bars: DataFrame) -> DataFrame:
    """Per symbol and calendar month (labelled by its last day): return stats, low and high close."""
    df = with_log_returns(bars)
    return df.groupBy("symbol", F.last_day("trade_date").alias("month_end")).agg(
        F.avg("r").alias("avg_return"), F.sum("r").alias("total_return"),
        F.stddev_samp("r").alias("volatility"), F.count("r").alias("trading_days"),
        F.min("close").alias("period_low"), F.max("close").alias("period_high"))


def monthly_pivot(returns: DataFrame) -> DataFrame:
    """Year × month grid of ``100 · Σ r`` per symbol; null for months without returns."""
    g = (returns.withColumn("year", F.year("trade_date")).withColumn("m", F.month("trade_date"))
         .groupBy("symbol", "year").pivot("m", list(range(1, 13))).agg(F.sum("r") * 100))
    return g.select("symbol", F.col("year").cast("int").alias("year"),
                    *[F.col(str(i + 1)).alias(name) for i, name in enumerate(MONTHS)])


def daily_pnl(bars: DataFrame, instruments: DataFrame, notional: float = 100_000.0) -> DataFrame:
    """P&L of ``notional`` invested at each non-benchmark symbol's first close."""
    df = without_benchmark(bars, instruments)
    shares = notional / F.first("close").over(running())
    daily = F.col("shares") * (F.col("close") - F.lag("close").over(by_key()))
    return (df.withColumn("shares", shares).withColumn("daily_pnl", daily)
            .withColumn("cum_pnl", F.sum("daily_pnl").over(running()))
            .select("symbol", "trade_date", "shares", "daily_pnl", "cum_pnl"))


def pnl_attribution(pnl: DataFrame) -> DataFrame:
    """Total, peak and worst cumulative P&L, win and loss days, best and worst day."""
    return pnl.groupBy("symbol").agg(
        F.max_by("cum_pnl", "trade_date").alias("total_pnl"),
        F.max("cum_pnl").alias("peak_pnl"), F.min("cum_pnl").alias("worst_pnl"),
        F.count_if(F.col("daily_pnl") > 0).alias("win_days"),
        F.count_if(F.col("daily_pnl") < 0).alias("loss_days"),
        F.max("daily_pnl").alias("best_day"), F.min("daily_pnl").alias("worst_day"))
