"""Risk of industry sectors, each taken as one equal-weight investment."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import RISK_FREE_RATE, TRADING_DAYS
from tidemark.operators.returns import without_benchmark


def sector_returns(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """``(sector, trade_date, s)``: the mean return of a sector's symbols on each date.

    Sectors are taken as written; symbols without one form a group whose sector
    is null, and the benchmark is left out. Means are formed before the shuffle,
    so a sector with most of the symbols sends no more rows than a small one.
    """
    sectors = instruments.select("symbol", "sector")
    return (without_benchmark(returns, instruments).join(sectors, "symbol", "left")
            .groupBy("sector", "trade_date").agg(F.avg("r").alias("s")))


def sector_sizes(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """``(sector, n_symbols)``: how many symbols with a return each sector has."""
    symbols = without_benchmark(returns.select("symbol").distinct(), instruments)
    return (symbols.join(instruments.select("symbol", "sector"), "symbol", "left")
            .groupBy("sector").agg(F.count("*").alias("n_symbols")))


def sector_risk(series: DataFrame, sizes: DataFrame, benchmark: DataFrame, periods: int = TRADING_DAYS,
                rf: float = RISK_FREE_RATE, min_returns: int = 3) -> DataFrame:
    """The risk report's metrics per sector with at least ``min_returns`` daily returns.

    ``series`` and ``sizes`` come from the functions above and ``benchmark`` is
    ``(trade_date, b)``. Drawdowns are those of one unit invested before the
    first date. A sector's series has one row per session, so its windows are small.
    """
    whole = Window.partitionBy("sector")
    so_far = whole.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (series.join(benchmark, "trade_date", "left")
            .withColumn("value", F.product(1 + F.col("s")).over(so_far))
            .withColumn("peak", F.greatest(F.lit(1.0), F.max("value").over(so_far)))
            .withColumn("var_95", F.percentile("s", 0.05).over(whole)))
    yearly, daily_rf = math.sqrt(periods), rf / periods
    shared = F.when(F.col("b").isNotNull(), F.col("s"))
    metrics = days.groupBy("sector").agg(
        F.count("s").alias("n_days"),
        (F.avg("s") * periods).alias("annual_return"),
        (F.stddev_samp("s") * yearly).alias("volatility"),
        (F.stddev_samp(F.when(F.col("s") < 0, F.col("s"))) * yearly).alias("down"),
        F.first("var_95").alias("var_95"),
        F.percentile("s", 0.01).alias("var_99"),
        F.avg(F.when(F.col("s") <= F.col("var_95"), F.col("s"))).alias("cvar_95"),
        F.min(F.col("value") / F.col("peak") - 1).alias("max_drawdown"),
        F.try_divide(F.covar_samp(shared, "b"), F.var_samp("b")).alias("beta"),
        (F.avg(shared) - daily_rf).alias("excess_s"), (F.avg("b") - daily_rf).alias("excess_b"),
        F.skewness("s").alias("skewness"), F.kurtosis("s").alias("kurtosis"),
    ).where(F.col("n_days") >= min_returns)
    excess = F.col("annual_return") - rf
    return (metrics.join(sizes.withColumnRenamed("sector", "of"), F.col("sector").eqNullSafe(F.col("of")))
            .select("sector", "n_symbols", "n_days", "annual_return", "volatility",
                    F.try_divide(excess, F.col("volatility")).alias("sharpe"),
                    F.when(F.col("down") > 0, F.try_divide(excess, F.col("down"))).alias("sortino"),
                    "var_95", "var_99", "cvar_95", "max_drawdown", "beta",
                    ((F.col("excess_s") - F.col("beta") * F.col("excess_b")) * periods).alias("alpha"),
                    "skewness", "kurtosis"))
