"""Data management jobs: ingest, reference checks, holdings, panel views, file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import panel
from tidemark.operators import risk
from tidemark.operators.report import REPORT_COLUMNS, format_report as render_report
from tidemark.plans.common import clean, instruments, raw, sql_with
from tidemark.plans.risk_jobs import RISK_REPORT_SQL
from tidemark.session import run_dir
from tidemark.sources import files
from tidemark.sources.holdings import holdings_snapshot as snapshot
from tidemark.sources.holdings import holdings_quarantine
from tidemark.sources.ingest import CLEAN_BARS_CTE, ingest_bars, read_clean


def bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates raw deliveries into the clean table; writes it (by symbol) and the quarantine.

    Counts of deliveries read, superseded, rejected and written are stored
    beside them. Returns the written clean table, read back.
    """
    report = ingest_bars(spark, raw(spark, data_dir, "bars"), instruments(spark, data_dir),
                         run_dir(spark, "ingest"))
    return read_clean(spark, report.clean_path)


BARS_INGEST_SQL = sql_with(CLEAN_BARS_CTE, body="SELECT * FROM clean")


def bars_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw symbols missing from the security master and clean bars outside listing dates."""
    return panel.reference_check(raw(spark, data_dir, "bars"), clean(spark, data_dir),
                                 instruments(spark, data_dir))


BARS_REFERENCE_CHECK_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT symbol, 'unknown_symbol' AS issue, CAST(count(*) AS BIGINT) AS rows FROM bars
WHERE symbol NOT IN (SELECT symbol FROM instruments) GROUP BY symbol
UNION ALL
SELECT c.symbol, 'outside_listing', CAST(count(*) AS BIGINT) FROM clean c JOIN instruments i USING (symbol)
WHERE c.trade_date < i.listed_on OR c.trade_date >= i.delisted_on GROUP BY c.symbol
""")


def holdings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current holdings per portfolio and symbol, checked against the security master.

    Lines with unknown symbols or portfolios are written to a quarantine; the
    snapshot is written and returned, read back.
    """
    h, i, p = raw(spark, data_dir, "holdings"), instruments(spark, data_dir), raw(spark, data_dir,
                                                                                   "portfolios")
    out = run_dir(spark, "holdings")
    holdings_quarantine(h, i, p).write.mode("overwrite").parquet(f"{out}/quarantine")
    snapshot(h, i, p).write.mode("overwrite").parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


LATEST_HOLDINGS_CTE = """
lh AS (SELECT portfolio_id, symbol, weight, added_at FROM (
  SELECT portfolio_id, symbol, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, added_at,
         row_number() OVER (PARTITION BY portfolio_id, symbol ORDER BY added_at DESC,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END DESC NULLS LAST) AS rn
  FROM holdings) WHERE rn = 1)"""

HOLDINGS_SNAPSHOT_SQL = sql_with(LATEST_HOLDINGS_CTE, body="""
SELECT portfolio_id, symbol, weight, added_at, symbol IN (SELECT symbol FROM instruments) AS known_symbol,
       sum(weight) OVER (PARTITION BY portfolio_id) AS weight_sum,
       CAST(count(*) OVER (PARTITION BY portfolio_id) AS BIGINT) AS n_members
FROM lh WHERE portfolio_id IN (SELECT portfolio_id FROM portfolios)
""")


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and superseded deliveries, sessions, symbols, date range and missing cells."""
    return panel.panel_profile(raw(spark, data_dir, "bars"), clean(spark, data_dir))


PANEL_PROFILE_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT CAST((SELECT count(*) FROM bars) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM bars) - (SELECT count(*) FROM (SELECT DISTINCT symbol, trade_date FROM bars))
            AS BIGINT) AS duplicate_key_rows,
       CAST(count(DISTINCT trade_date) AS BIGINT) AS n_dates, CAST(count(DISTINCT symbol) AS BIGINT) AS n_symbols,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(count(DISTINCT trade_date) * count(DISTINCT symbol) - count(*) AS BIGINT) AS missing_cells
FROM clean
""")


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of held symbols plus the benchmark."""
    return panel.select_universe(clean(spark, data_dir), raw(spark, data_dir, "holdings"),
                                 instruments(spark, data_dir))


SELECT_UNIVERSE_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT * FROM clean WHERE symbol IN (SELECT symbol FROM holdings UNION SELECT symbol FROM benchmark)
""")


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio, the sessions on which every member with history has a clean bar."""
    return panel.complete_dates(clean(spark, data_dir), raw(spark, data_dir, "holdings"))


COMPLETE_DATES_SQL = sql_with(CLEAN_BARS_CTE, """
m AS (SELECT DISTINCT portfolio_id, symbol FROM holdings WHERE symbol IN (SELECT symbol FROM clean))""", """
sz AS (SELECT portfolio_id, count(*) AS n_members FROM m GROUP BY portfolio_id)""", body="""
SELECT portfolio_id, trade_date, CAST(any_value(n_members) AS BIGINT) AS n_members
FROM m JOIN clean USING (symbol) JOIN sz USING (portfolio_id)
GROUP BY portfolio_id, trade_date HAVING count(*) = any_value(n_members)
""")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday–Friday date spine over the clean bars with the number of bars per date."""
    return panel.trading_calendar(clean(spark, data_dir))


TRADING_CALENDAR_SQL = sql_with(CLEAN_BARS_CTE, """
days AS (SELECT CAST(d AS DATE) AS trade_date FROM
         range((SELECT min(trade_date) FROM clean), (SELECT max(trade_date) FROM clean) + INTERVAL 1 DAY,
               INTERVAL 1 DAY) t(d))""", body="""
SELECT trade_date, CAST(count(c.symbol) AS BIGINT) AS n_symbols
FROM days LEFT JOIN clean c USING (trade_date) WHERE isodow(trade_date) < 6 GROUP BY trade_date
""")


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean closes as a wide table, one column per symbol, exported as CSV.

    Returns the exported file, read back.
    """
    out = f"{run_dir(spark, 'price-matrix')}/closes"
    files.write_csv(files.price_matrix(clean(spark, data_dir)), out)
    return files.read_wide_matrix(spark, out)


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars written as JSON lines and read back with the explicit bar schema."""
    out = f"{run_dir(spark, 'json')}/bars"
    files.write_json_lines(clean(spark, data_dir), out)
    return files.read_bars_json(spark, out)


JSON_ROUNDTRIP_SQL = BARS_INGEST_SQL


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk report rendered as display strings."""
    return render_report(risk.risk_report(clean(spark, data_dir), instruments(spark, data_dir)))


def _pct(c: str, d: int) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'nan%' ELSE printf('%.{d}f%%', 100 * {c}) END AS {c}"


def _ratio(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'nan' ELSE printf('%.3f', {c}) END AS {c}"


FORMAT_REPORT_SQL = ("WITH rr AS (" + RISK_REPORT_SQL + ")\nSELECT symbol, " + ", ".join(
    _pct(c, 2) if c in ("annual_return", "volatility", "max_drawdown", "alpha") else
    _pct(c, 3) if c in ("var_95", "var_99", "cvar_95") else _ratio(c) for c in REPORT_COLUMNS)
    + " FROM rr")


def symbol_files_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean OHLCV bars written as one CSV folder per symbol and read back, symbol from the folder."""
    out = f"{run_dir(spark, 'by-symbol')}/bars"
    files.write_by_symbol(clean(spark, data_dir).select("symbol", *[f.name for f in files.OHLCV.fields]),
                          out)
    return files.read_by_symbol(spark, out)


SYMBOL_FILES_ROUNDTRIP_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT symbol, trade_date, open, high, low, close, volume FROM clean
""")


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a clean bar against the sessions between each symbol's listing and delisting."""
    return panel.listing_coverage(clean(spark, data_dir), instruments(spark, data_dir))


LISTING_COVERAGE_SQL = sql_with(CLEAN_BARS_CTE, """
days AS (SELECT CAST(d AS DATE) AS trade_date FROM
         range((SELECT min(trade_date) FROM clean), (SELECT max(trade_date) FROM clean) + INTERVAL 1 DAY,
               INTERVAL 1 DAY) t(d) WHERE isodow(d) < 6)""", body="""
SELECT i.symbol, CAST(count(d.trade_date) AS BIGINT) AS expected, CAST(count(c.symbol) AS BIGINT) AS covered,
       CAST(count(d.trade_date) - count(c.symbol) AS BIGINT) AS missing,
       CASE WHEN count(d.trade_date) > 0 THEN count(c.symbol) / count(d.trade_date) END AS coverage
FROM instruments i
LEFT JOIN days d ON d.trade_date >= i.listed_on AND (i.delisted_on IS NULL OR d.trade_date < i.delisted_on)
LEFT JOIN clean c ON c.symbol = i.symbol AND c.trade_date = d.trade_date
GROUP BY i.symbol
""")
