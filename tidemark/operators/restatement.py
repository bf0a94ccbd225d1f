"""How late deliveries and corrections changed what was known on each session's own evening."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import TRADING_DAYS
from tidemark.sources.ingest import delivery_record, rejection_reason

STATES = ("first", "final")


def closes_by_state(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Accepted closes of every ``(symbol, trade_date)``: ``first``, known that evening, and ``final``.

    Both records are decided in one grouping of the deliveries: the latest one of
    all, and the latest published on the session's own day or before.
    """
    record = delivery_record()
    in_time = F.to_date("published_at") <= F.col("trade_date")
    decided = bars.groupBy("symbol", "trade_date").agg(F.max(F.when(in_time, record)).alias("first"), F.max(record).alias("final"))
    known = instruments.select("symbol").distinct()

    def accepted(state: str) -> Column:
        reason = rejection_reason(F.lit(True), *(F.col(f"{state}.{c}") for c in ("close", "high", "low")))
        return F.when(F.col(state).isNotNull() & reason.isNull(), F.col(f"{state}.close")).alias(state)

    closes = decided.join(known, "symbol", "left_semi").select("symbol", "trade_date", *(accepted(s) for s in STATES))
    return closes.where(F.coalesce("first", "final").isNotNull())


def risk_restatement(bars: DataFrame, instruments: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """Per symbol: restated, late and withdrawn sessions, and volatility and VaR before and after.

    Returns of each state run from one close known in it to the next, over the
    sessions that it lacks.
    """
    closes = closes_by_state(bars, instruments)
    before = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    rows = closes.select("*", *(F.ln(F.col(s) / F.last(s, ignorenulls=True).over(before)).alias(f"r_{s}") for s in STATES))
    first, final = F.col("first"), F.col("final")
    return rows.groupBy("symbol").agg(
        F.count_if(first != final).alias("restated"), F.count_if(first.isNull()).alias("late"),
        F.count_if(final.isNull()).alias("withdrawn"), F.max(F.abs(final / first - 1)).alias("max_change"),
        *((F.stddev_samp(f"r_{s}") * math.sqrt(periods)).alias(f"{s}_volatility") for s in STATES),
        *(F.percentile(f"r_{s}", 0.05).alias(f"{s}_var_95") for s in STATES))
