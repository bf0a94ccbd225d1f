"""Explicit schemas of the raw tables, so no job depends on inference."""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

BARS = StructType([
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", LongType()),
    StructField("published_at", TimestampType()),
])

INSTRUMENTS = StructType([
    StructField("symbol", StringType()),
    StructField("name", StringType()),
    StructField("sector", StringType()),
    StructField("exchange", StringType()),
    StructField("currency", StringType()),
    StructField("listed_on", DateType()),
    StructField("delisted_on", DateType()),
    StructField("is_benchmark", BooleanType()),
])

PORTFOLIOS = StructType([
    StructField("portfolio_id", LongType()),
    StructField("name", StringType()),
    StructField("notional", DoubleType()),
    StructField("created_at", TimestampType()),
])

HOLDINGS = StructType([
    StructField("portfolio_id", LongType()),
    StructField("symbol", StringType()),
    StructField("weight", DoubleType()),
    StructField("added_at", TimestampType()),
])

SCENARIOS = StructType([
    StructField("scenario", StringType()),
    StructField("shock", DoubleType()),
    StructField("dispersion", DoubleType()),
])

SIGNAL_SCORES = StructType([
    StructField("model", StringType()),
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
    StructField("probability", DoubleType()),
    StructField("published_at", TimestampType()),
])

TABLES = {
    "bars": BARS,
    "instruments": INSTRUMENTS,
    "portfolios": PORTFOLIOS,
    "holdings": HOLDINGS,
    "past_holdings": HOLDINGS,
    "scenarios": SCENARIOS,
    "signal_scores": SIGNAL_SCORES,
}

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
