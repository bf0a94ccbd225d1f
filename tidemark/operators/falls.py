"""Deepest falls of the market, and what portfolios would have lost in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.returns import only_benchmark
from tidemark.sources.holdings import member_weights


def deepest_falls(bars: DataFrame, instruments: DataFrame, n: int = 5) -> DataFrame:
    """The benchmark's ``n`` deepest falls: ``(peak_date, trough_date, benchmark_return)``.

    A fall leads from a close above all earlier ones to the lowest close before
    the next such peak. Of equal troughs the earliest counts, and of equally deep
    falls that with the earlier peak. The benchmark has one row per session.
    """
    history = Window.partitionBy("symbol").orderBy("trade_date")
    before = F.max("close").over(history.rowsBetween(Window.unboundedPreceding, -1))
    closes = only_benchmark(bars, instruments).select(
        "symbol", "trade_date", "close", F.coalesce(F.col("close") > before, F.lit(True)).cast("int").alias("is_peak"))
    since = closes.withColumn("peak_number", F.sum("is_peak").over(history))
    falls = since.groupBy("symbol", "peak_number").agg(
        F.min(F.struct("trade_date", "close")).alias("peak"), F.min(F.struct("close", "trade_date")).alias("trough"))
    return (falls.where(F.col("trough.close") < F.col("peak.close"))
            .select(F.col("peak.trade_date").alias("peak_date"), F.col("trough.trade_date").alias("trough_date"),
                    (F.col("trough.close") / F.col("peak.close") - 1).alias("benchmark_return"))
            .orderBy("benchmark_return", "peak_date").limit(n))


def moves_in(bars: DataFrame, falls: DataFrame) -> DataFrame:
    """``(symbol, fall, move)``: each symbol's price change over each of a few falls.

    The move is null where the symbol's history doesn't reach from the peak to the trough.
    """
    listed = falls.select(F.collect_list(F.struct("peak_date", "trough_date", "benchmark_return"))).scalar()
    rows = bars.select("symbol", "trade_date", "close", F.explode(listed).alias("fall"))
    last = lambda day: F.max(F.when(F.col("trade_date") <= F.col(f"fall.{day}"), F.struct("trade_date", "close")))
    ends = rows.groupBy("symbol", "fall").agg(
        last("peak_date").alias("start"), last("trough_date").alias("end"), F.max("trade_date").alias("last_date"))
    return ends.select("symbol", "fall", F.when(F.col("last_date") >= F.col("fall.trough_date"),
                                                F.col("end.close") / F.col("start.close") - 1).alias("move"))


def historical_stress(bars: DataFrame, instruments: DataFrame, holdings: DataFrame, portfolios: DataFrame,
                      n: int = 5, default_notional: float = 1_000_000.0) -> DataFrame:
    """Profit or loss of today's portfolios over the market's ``n`` deepest falls.

    ``covered_weight`` is the weight of members with prices from peak to trough;
    ``pnl`` counts only these, and is null if there are none.
    """
    moves = moves_in(bars, deepest_falls(bars, instruments, n))
    total = member_weights(holdings, bars).join(moves, "symbol").groupBy("portfolio_id", "fall").agg(
        F.coalesce(F.sum(F.when(F.col("move").isNotNull(), F.col("weight"))), F.lit(0.0)).alias("covered_weight"),
        F.sum(F.col("weight") * F.col("move")).alias("result"))
    notional = F.coalesce("notional", F.lit(default_notional))
    return total.join(portfolios.select("portfolio_id", "notional"), "portfolio_id", "left").select(
        "portfolio_id", "fall.*", "covered_weight", (notional * F.col("result")).alias("pnl"))
