"""Inputs shared by the jobs: raw tables and the clean bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.ingest import stored_clean_bars, stored_returns
from tidemark.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated bars: one per symbol and session, as stored for the current raw snapshot."""
    return stored_clean_bars(spark, data_dir)


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log returns of the clean bars: ``(symbol, trade_date, r)``, read from the stored table."""
    return stored_returns(spark, data_dir)


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "instruments")


def sql_with(*ctes: str, body: str, recursive: bool = False) -> str:
    """Join common table expressions and a final SELECT into one DuckDB statement."""
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n" + body
