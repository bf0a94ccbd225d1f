"""Rolling-window, regime, outlier, monthly and P&L jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import rolling as ro
from tidemark.operators.report import pnl_report as render_pnl
from tidemark.plans.common import clean, instruments, returns, sql_with
from tidemark.session import run_dir
from tidemark.sources.files import write_csv
from tidemark.sources.ingest import CLEAN_BARS_CTE


def _returns(spark, data_dir):
    return returns(spark, data_dir)


# DuckDB expressions shared by the oracles below.
R_ONLY = "r1 AS (SELECT symbol, trade_date, r FROM rets WHERE r IS NOT NULL)"


def _win(n: int, part: str = "symbol") -> str:
    return f"(PARTITION BY {part} ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


VOL21_CTE = f"""
v AS (SELECT symbol, trade_date, r,
             CASE WHEN count(r) OVER {_win(21)} = 21 THEN stddev_samp(r) OVER {_win(21)} * sqrt(252) END
               AS vol21 FROM r1)""" + """,
vq AS (SELECT *, quantile_cont(vol21, 0.25) OVER (PARTITION BY symbol) AS q25,
              quantile_cont(vol21, 0.75) OVER (PARTITION BY symbol) AS q75 FROM v),
reg AS (SELECT *, CASE WHEN vol21 > q75 THEN 'HIGH_VOL' WHEN vol21 < q25 THEN 'LOW_VOL'
                       ELSE 'NORMAL' END AS regime FROM vq)"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-session annualised rolling volatility of daily returns."""
    return ro.rolling_volatility(_returns(spark, data_dir)).select("symbol", "trade_date", "vol21")


ROLLING_VOLATILITY_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, VOL21_CTE,
                                  body="SELECT symbol, trade_date, vol21 FROM v")


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-session rolling annualised Sharpe ratio."""
    return ro.rolling_sharpe(_returns(spark, data_dir))


SHARPE30_CTE = f"""
s AS (SELECT symbol, trade_date, count(r) OVER {_win(30)} AS n,
             avg(r) OVER {_win(30)} AS m, stddev_samp(r) OVER {_win(30)} AS sd FROM r1),
s30 AS (SELECT symbol, trade_date,
               CASE WHEN n = 30 AND sd > 0 THEN (m * 252 - 0.053) / (sd * sqrt(252)) END AS sharpe30
        FROM s)"""

ROLLING_SHARPE_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, SHARPE30_CTE,
                              body="SELECT symbol, trade_date, sharpe30 FROM s30")


def sharpe_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols ranked by 30-session rolling Sharpe on each session."""
    return ro.sharpe_rank(ro.rolling_sharpe(_returns(spark, data_dir)), instruments(spark, data_dir))


SHARPE_RANK_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, SHARPE30_CTE, body="""
SELECT trade_date, symbol, sharpe30,
       CAST(rank() OVER (PARTITION BY trade_date ORDER BY sharpe30 DESC) AS INTEGER) AS rank
FROM s30 WHERE sharpe30 IS NOT NULL AND symbol NOT IN (SELECT symbol FROM benchmark)
""")


def high_volatility_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions above the symbol's own 75th percentile of 21-session volatility."""
    return ro.high_volatility_flag(_returns(spark, data_dir))


HIGH_VOLATILITY_FLAG_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, VOL21_CTE, body="""
SELECT symbol, trade_date, vol21, q75, coalesce(vol21 > q75, false) AS high_vol FROM vq
""")


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH_VOL / LOW_VOL / NORMAL per session from rolling volatility quartiles."""
    return ro.volatility_regime(_returns(spark, data_dir)).select(
        "symbol", "trade_date", "vol21", "regime")


VOLATILITY_REGIME_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, VOL21_CTE,
                                 body="SELECT symbol, trade_date, vol21, regime FROM reg")


def regime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, sd and count per symbol and volatility regime."""
    return ro.regime_stats(ro.volatility_regime(_returns(spark, data_dir)))


REGIME_STATS_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, VOL21_CTE, body="""
SELECT symbol, regime, avg(r) AS mean_return, stddev_samp(r) AS volatility,
       CAST(count(r) AS BIGINT) AS days FROM reg GROUP BY symbol, regime
""")


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and share per symbol and volatility regime."""
    return ro.regime_distribution(ro.volatility_regime(_returns(spark, data_dir)))


REGIME_DISTRIBUTION_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, VOL21_CTE, body="""
SELECT symbol, regime, days, days / sum(days) OVER (PARTITION BY symbol) AS share FROM (
  SELECT symbol, regime, CAST(count(*) AS BIGINT) AS days FROM reg GROUP BY symbol, regime)
""")


def trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRENDING_UP / TRENDING_DOWN / SIDEWAYS from the 5-session return sum."""
    return ro.trend_regime(_returns(spark, data_dir))


TREND_REGIME_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, f"""
t AS (SELECT symbol, trade_date,
             CASE WHEN count(r) OVER {_win(5)} = 5 THEN sum(r) OVER {_win(5)} END AS sum5 FROM r1)""",
                            body="""
SELECT symbol, trade_date, sum5,
       CASE WHEN sum5 > 0.02 THEN 'TRENDING_UP' WHEN sum5 < -0.02 THEN 'TRENDING_DOWN'
            ELSE 'SIDEWAYS' END AS trend FROM t
""")


def rolling_benchmark_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-session rolling correlation of each symbol's returns with the benchmark's."""
    return ro.rolling_benchmark_corr(_returns(spark, data_dir), instruments(spark, data_dir))


ROLLING_BENCHMARK_CORR_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, """
b AS (SELECT trade_date, r AS b FROM r1 WHERE symbol IN (SELECT symbol FROM benchmark))""", f"""
a AS (SELECT symbol, trade_date, r, b FROM r1 JOIN b USING (trade_date)
      WHERE symbol NOT IN (SELECT symbol FROM benchmark))""", f"""
w AS (SELECT symbol, trade_date, count(*) OVER {_win(60)} AS n,
             covar_samp(r, b) OVER {_win(60)} AS c, stddev_samp(r) OVER {_win(60)} AS sr,
             stddev_samp(b) OVER {_win(60)} AS sb FROM a)""", body="""
SELECT symbol, trade_date, CASE WHEN n = 60 AND sr * sb > 0 THEN c / (sr * sb) END AS corr60 FROM w
""")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-session z-score of each return against its own trailing window."""
    return ro.rolling_zscore(_returns(spark, data_dir))


Z_CTE = f"""
zw AS (SELECT symbol, trade_date, r, count(r) OVER {_win(20)} AS n, avg(r) OVER {_win(20)} AS m,
              stddev_samp(r) OVER {_win(20)} AS sd FROM r1),
z AS (SELECT symbol, trade_date, r, CASE WHEN sd > 0 THEN (r - m) / sd END AS z FROM zw WHERE n = 20)"""

ROLLING_ZSCORE_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, Z_CTE, body="SELECT symbol, trade_date, r, z FROM z")


def outlier_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All symbols' z-scores on sessions where any symbol is a 3-sigma outlier."""
    return ro.outlier_dates(ro.rolling_zscore(_returns(spark, data_dir)))


OUTLIER_DATES_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, Z_CTE, body="""
SELECT trade_date, symbol, z, abs(z) > 3 AS is_outlier FROM z
WHERE z IS NOT NULL AND trade_date IN (SELECT trade_date FROM z WHERE abs(z) > 3)
""")


def top_outlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest 3-sigma return outliers."""
    return ro.top_outlier_events(ro.rolling_zscore(_returns(spark, data_dir)))


TOP_OUTLIER_EVENTS_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, Z_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY abs(z3) DESC, trade_date, symbol) AS INTEGER) AS position,
       trade_date, symbol, z3, return_pct FROM (
  SELECT trade_date, symbol, round(z, 3) AS z3, round(100 * r, 3) AS return_pct FROM z
  WHERE abs(z) > 3) ORDER BY abs(z3) DESC, trade_date, symbol LIMIT 20
""")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month: return mean, sum, sd, count; lowest and highest close."""
    return ro.monthly_summary(clean(spark, data_dir))


MONTHLY_SUMMARY_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT symbol, last_day(trade_date) AS month_end, avg(r) AS avg_return, sum(r) AS total_return,
       stddev_samp(r) AS volatility, CAST(count(r) AS BIGINT) AS trading_days,
       min(close) AS period_low, max(close) AS period_high
FROM rets GROUP BY symbol, last_day(trade_date)
""")


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year × month grid of summed daily log returns in percent."""
    return ro.monthly_pivot(_returns(spark, data_dir))


MONTHLY_PIVOT_SQL = sql_with(CLEAN_BARS_CTE, R_ONLY, body="SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, " + ", ".join(
    f"100 * sum(CASE WHEN month(trade_date) = {i + 1} THEN r END) AS {m}" for i, m in enumerate(ro.MONTHS))
    + " FROM r1 GROUP BY symbol, year(trade_date)")


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and cumulative P&L of 100,000 bought at each symbol's first close."""
    return ro.daily_pnl(clean(spark, data_dir), instruments(spark, data_dir))


PNL_CTE = """
p0 AS (SELECT symbol, trade_date, close,
              100000 / first_value(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS shares,
              lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev
       FROM clean WHERE symbol NOT IN (SELECT symbol FROM benchmark)),
pnl AS (SELECT symbol, trade_date, shares, shares * (close - prev) AS daily_pnl,
               sum(shares * (close - prev)) OVER (PARTITION BY symbol ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl FROM p0)"""

DAILY_PNL_SQL = sql_with(CLEAN_BARS_CTE, PNL_CTE, body="SELECT * FROM pnl")


def pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: total, peak and worst P&L, win and loss days, best and worst day."""
    return ro.pnl_attribution(ro.daily_pnl(clean(spark, data_dir), instruments(spark, data_dir)))


PNL_ATTRIBUTION_SQL = sql_with(CLEAN_BARS_CTE, PNL_CTE, body="""
SELECT symbol, arg_max(cum_pnl, trade_date) AS total_pnl, max(cum_pnl) AS peak_pnl,
       min(cum_pnl) AS worst_pnl, CAST(count_if(daily_pnl > 0) AS BIGINT) AS win_days,
       CAST(count_if(daily_pnl < 0) AS BIGINT) AS loss_days, max(daily_pnl) AS best_day,
       min(daily_pnl) AS worst_day
FROM pnl GROUP BY symbol
""")


def pnl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The P&L attribution for people, in signed whole dollars, written as CSV and read back."""
    report = render_pnl(pnl_attribution(spark, data_dir))
    path = f"{run_dir(spark, 'pnl-report')}/report"
    write_csv(report, path)
    return spark.read.schema(report.schema).option("header", True).csv(path)


def _dollars(c: str) -> str:
    return f"""CASE WHEN {c} IS NULL THEN '$+nan' ELSE '$' || CASE WHEN round({c}, 6) < 0 THEN '-' ELSE '+' END
       || format('{{:,}}', CAST(round_even(abs(round({c}, 6)), 0) AS BIGINT)) END AS {c}"""


PNL_REPORT_SQL = f"""
WITH p AS ({PNL_ATTRIBUTION_SQL})
SELECT symbol, {_dollars("total_pnl")}, {_dollars("peak_pnl")}, {_dollars("worst_pnl")}, CAST(win_days AS VARCHAR) AS win_days,
       CAST(loss_days AS VARCHAR) AS loss_days, {_dollars("best_day")}, {_dollars("worst_day")}
FROM p
"""
