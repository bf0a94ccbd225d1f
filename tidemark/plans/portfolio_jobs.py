"""Portfolio, pair-statistics, stress and forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import allocation, falls
from tidemark.operators import portfolio as pf
from tidemark.plans.common import clean, instruments, raw, returns, sql_with
from tidemark.plans.data_jobs import LATEST_HOLDINGS_CTE
from tidemark.sources.ingest import CLEAN_BARS_CTE


def _inputs(spark, data_dir):
    bars = clean(spark, data_dir)
    return bars, returns(spark, data_dir), raw(spark, data_dir, "holdings")


def _weights_sql(members_from: str) -> str:
    return f"""
mw0 AS (SELECT * FROM (SELECT portfolio_id, symbol, weight, count(weight) OVER (PARTITION BY portfolio_id) AS given
                       FROM lh) WHERE symbol IN (SELECT symbol FROM {members_from})),
mw AS (SELECT portfolio_id, symbol,
              CASE WHEN given = 0
                   THEN 1.0 / count(*) OVER (PARTITION BY portfolio_id) ELSE coalesce(weight, 0) END AS weight
       FROM mw0),
pd AS (SELECT portfolio_id, trade_date, sum(weight * r) AS ret, count(*) AS k FROM mw
       JOIN (SELECT symbol, trade_date, r FROM rets WHERE r IS NOT NULL) USING (symbol) GROUP BY ALL),
daily AS (SELECT portfolio_id, trade_date, ret FROM pd
          JOIN (SELECT portfolio_id, count(*) AS m FROM mw GROUP BY ALL) USING (portfolio_id) WHERE k = m)"""


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual return, volatility and Sharpe of each portfolio under its target weights."""
    bars, rets, holdings = _inputs(spark, data_dir)
    return pf.portfolio_performance(bars, rets, holdings)


PORTFOLIO_PERFORMANCE_SQL = sql_with(CLEAN_BARS_CTE, LATEST_HOLDINGS_CTE, _weights_sql("clean"), body="""
SELECT portfolio_id, CAST(count(*) AS BIGINT) AS n_days, avg(ret) * 252 AS exp_return,
       stddev_samp(ret) * sqrt(252) AS volatility,
       CASE WHEN stddev_samp(ret) <> 0 THEN (avg(ret) * 252 - 0.053) / (stddev_samp(ret) * sqrt(252)) END AS sharpe
FROM daily GROUP BY portfolio_id HAVING count(*) >= 2
""")


def portfolio_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical one-day VaR and CVaR of each portfolio's weighted daily return."""
    _, rets, holdings = _inputs(spark, data_dir)
    return pf.portfolio_var(rets, holdings)


PORTFOLIO_VAR_SQL = sql_with(CLEAN_BARS_CTE, LATEST_HOLDINGS_CTE,
                             _weights_sql("(SELECT symbol FROM rets WHERE r IS NOT NULL)"), """
dq AS (SELECT *, quantile_cont(ret, 0.05) OVER (PARTITION BY portfolio_id) AS v FROM daily)""", body="""
SELECT portfolio_id, CAST(count(*) AS BIGINT) AS n_days, any_value(v) AS var_95,
       quantile_cont(ret, 0.01) AS var_99, avg(CASE WHEN ret <= v THEN ret END) AS cvar_95
FROM dq GROUP BY portfolio_id
""")

PAIRS_CTE = """
r1 AS (SELECT symbol, trade_date, r FROM rets WHERE r IS NOT NULL),
mem AS (SELECT DISTINCT portfolio_id, symbol FROM holdings WHERE symbol IN (SELECT symbol FROM r1)),
pairs AS (SELECT a.portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b FROM mem a JOIN mem b
          ON a.portfolio_id = b.portfolio_id AND a.symbol <= b.symbol),
ps AS (SELECT symbol_a, symbol_b, count(*) AS n,
              CASE WHEN stddev_samp(x.r) * stddev_samp(y.r) > 0
                   THEN covar_samp(x.r, y.r) / (stddev_samp(x.r) * stddev_samp(y.r)) END AS corr,
              covar_samp(x.r, y.r) AS covariance, avg(x.r) AS mean_a, avg(y.r) AS mean_b
       FROM (SELECT DISTINCT symbol_a, symbol_b FROM pairs) p
       JOIN r1 x ON x.symbol = p.symbol_a JOIN r1 y ON y.symbol = p.symbol_b AND y.trade_date = x.trade_date
       GROUP BY symbol_a, symbol_b)"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every member pair within each portfolio, diagonal included."""
    _, rets, holdings = _inputs(spark, data_dir)
    return pf.correlation_matrix(rets, holdings)


CORRELATION_MATRIX_SQL = sql_with(CLEAN_BARS_CTE, PAIRS_CTE, body="""
SELECT portfolio_id, symbol_a, symbol_b, corr, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM pairs LEFT JOIN ps USING (symbol_a, symbol_b)
""")


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means and sample covariance of every member pair within each portfolio."""
    _, rets, holdings = _inputs(spark, data_dir)
    return pf.covariance_matrix(rets, holdings)


COVARIANCE_MATRIX_SQL = sql_with(CLEAN_BARS_CTE, PAIRS_CTE, body="""
SELECT portfolio_id, symbol_a, symbol_b, covariance, mean_a, mean_b, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM pairs LEFT JOIN ps USING (symbol_a, symbol_b)
""")

ROLL_PAIRS_CTE = """
r1 AS (SELECT symbol, trade_date, r FROM rets WHERE r IS NOT NULL),
mem AS (SELECT DISTINCT portfolio_id, symbol FROM holdings WHERE symbol IN (SELECT symbol FROM r1)),
up AS (SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b FROM mem a JOIN mem b
       ON a.portfolio_id = b.portfolio_id AND a.symbol < b.symbol),
s AS (SELECT symbol_a, symbol_b, x.trade_date, x.r AS ra, y.r AS rb FROM up
      JOIN r1 x ON x.symbol = up.symbol_a JOIN r1 y ON y.symbol = up.symbol_b AND y.trade_date = x.trade_date),
w AS (SELECT symbol_a, symbol_b, trade_date, count(*) OVER win AS n, covar_samp(ra, rb) OVER win AS c,
             stddev_samp(ra) OVER win AS sa, stddev_samp(rb) OVER win AS sb FROM s
      WINDOW win AS (PARTITION BY symbol_a, symbol_b ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)),
rc AS (SELECT symbol_a, symbol_b, trade_date, CASE WHEN n = 60 AND sa * sb > 0 THEN c / (sa * sb) END AS corr60
       FROM w)"""


def rolling_pair_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-session rolling correlation of every pair held together in a portfolio."""
    _, rets, holdings = _inputs(spark, data_dir)
    return pf.rolling_pair_corr(rets, holdings)


ROLLING_PAIR_CORR_SQL = sql_with(CLEAN_BARS_CTE, ROLL_PAIRS_CTE, body="SELECT * FROM rc")


def high_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair sessions whose 60-session rolling correlation exceeds 0.8 in absolute value."""
    _, rets, holdings = _inputs(spark, data_dir)
    return pf.high_corr_pairs(pf.rolling_pair_corr(rets, holdings, above=0.8))


HIGH_CORR_PAIRS_SQL = sql_with(CLEAN_BARS_CTE, ROLL_PAIRS_CTE, body="""
SELECT * FROM rc WHERE abs(corr60) > 0.8 ORDER BY trade_date DESC, symbol_a, symbol_b
""")


def stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L of each portfolio under each stress scenario with random asset moves."""
    bars, _, holdings = _inputs(spark, data_dir)
    return pf.stress_test(bars, holdings, raw(spark, data_dir, "portfolios"),
                          raw(spark, data_dir, "scenarios"))


def historical_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """What today's portfolios would have lost in the market's five deepest falls."""
    return falls.historical_stress(clean(spark, data_dir), instruments(spark, data_dir), raw(spark, data_dir, "holdings"),
                                   raw(spark, data_dir, "portfolios"))


HISTORICAL_STRESS_SQL = sql_with(CLEAN_BARS_CTE, LATEST_HOLDINGS_CTE, _weights_sql("clean"), """
bm AS (SELECT trade_date, close, max(close) OVER (ORDER BY trade_date) AS top
       FROM clean WHERE symbol IN (SELECT symbol FROM benchmark))""", """
fall AS (SELECT min(trade_date) AS peak_date, arg_min(trade_date, (close, trade_date)) AS trough_date,
                min(close) / top - 1 AS benchmark_return
         FROM bm GROUP BY top HAVING min(close) < top ORDER BY benchmark_return, peak_date LIMIT 5)""", """
mv AS (SELECT symbol, fall.*, min(trade_date) <= peak_date AND max(trade_date) >= trough_date AS covered,
              arg_max(close, trade_date) FILTER (trade_date <= trough_date)
              / arg_max(close, trade_date) FILTER (trade_date <= peak_date) - 1 AS move
       FROM clean CROSS JOIN fall GROUP BY symbol, peak_date, trough_date, benchmark_return)""", body="""
SELECT portfolio_id, peak_date, trough_date, benchmark_return,
       coalesce(sum(weight) FILTER (covered), 0) AS covered_weight,
       coalesce(any_value(notional), 1000000) * sum(weight * move) FILTER (covered) AS pnl
FROM mw JOIN mv USING (symbol) LEFT JOIN portfolios USING (portfolio_id)
GROUP BY portfolio_id, peak_date, trough_date, benchmark_return
""")


def price_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """5th, 50th and 95th percentile bands of 500 simulated 60-point price paths per symbol."""
    bars, rets, _ = _inputs(spark, data_dir)
    return pf.price_forecast_bands(bars)


def min_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio, the long-only weights within 2–40% with the least volatility."""
    bars, rets, holdings = _inputs(spark, data_dir)
    return allocation.min_variance_portfolio(rets, holdings, bars)


def max_sharpe_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio, the long-only weights within 2–40% with the greatest Sharpe ratio."""
    bars, rets, holdings = _inputs(spark, data_dir)
    return allocation.max_sharpe_portfolio(rets, holdings, bars)


def efficient_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio, the least volatility at 60 target returns between its members' extremes."""
    bars, rets, holdings = _inputs(spark, data_dir)
    return allocation.efficient_frontier(rets, holdings, bars)


def risk_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's volatility, split into what its members add to it."""
    bars, rets, holdings = _inputs(spark, data_dir)
    return pf.risk_contribution(bars, rets, holdings)


RISK_CONTRIBUTION_SQL = sql_with(CLEAN_BARS_CTE, LATEST_HOLDINGS_CTE, _weights_sql("clean"), """
m AS (SELECT portfolio_id, symbol, any_value(weight) AS weight, stddev_samp(r) * sqrt(252) AS volatility,
             any_value(weight) * covar_samp(r, ret) * sqrt(252) AS c, stddev_samp(ret) AS s
      FROM mw JOIN daily USING (portfolio_id) JOIN rets USING (symbol, trade_date)
      GROUP BY portfolio_id, symbol HAVING count(*) >= 2)""", body="""
SELECT portfolio_id, symbol, weight, volatility, CASE WHEN s <> 0 THEN c / s END AS contribution,
       CASE WHEN s <> 0 THEN c / s / (s * sqrt(252)) END AS share FROM m
""")


def portfolio_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown series and deepest drawdown of each portfolio under its target weights."""
    _, rets, holdings = _inputs(spark, data_dir)
    return pf.portfolio_drawdown(rets, holdings)


PORTFOLIO_DRAWDOWN_SQL = sql_with(CLEAN_BARS_CTE, LATEST_HOLDINGS_CTE,
                                  _weights_sql("(SELECT symbol FROM rets WHERE r IS NOT NULL)"), """
v AS (SELECT *, product(1 + ret) OVER (PARTITION BY portfolio_id ORDER BY trade_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM daily)""", """
d AS (SELECT *, value / greatest(1, max(value) OVER (PARTITION BY portfolio_id ORDER BY trade_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown FROM v)""", body="""
SELECT portfolio_id, trade_date, ret AS daily_return, value, drawdown,
       min(drawdown) OVER (PARTITION BY portfolio_id) AS max_drawdown FROM d
""")


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each portfolio's weights moved between successive holding lines, past ones included."""
    return pf.portfolio_turnover(raw(spark, data_dir, "holdings").unionByName(raw(spark, data_dir, "past_holdings")))


PORTFOLIO_TURNOVER_SQL = """
WITH l AS (SELECT portfolio_id, symbol, weight, added_at FROM holdings
           UNION ALL SELECT portfolio_id, symbol, weight, added_at FROM past_holdings),
w AS (SELECT portfolio_id, symbol, added_at, max(weight) AS weight FROM l WHERE weight IS NOT NULL AND NOT isnan(weight) GROUP BY ALL),
m AS (SELECT portfolio_id, added_at, abs(weight - lag(weight) OVER (PARTITION BY portfolio_id, symbol ORDER BY added_at)) AS move FROM w),
g AS (SELECT portfolio_id, count(*) AS n, sum(move) AS t, max(move) AS x, max(added_at) AS moved_at FROM m WHERE move > 0 GROUP BY portfolio_id)
SELECT portfolio_id, CAST(coalesce(n, 0) AS BIGINT) AS n_moves, coalesce(t, 0) AS turnover, coalesce(x, 0) AS largest_move, moved_at AS last_moved_at
FROM (SELECT DISTINCT portfolio_id FROM l) LEFT JOIN g USING (portfolio_id)
"""
