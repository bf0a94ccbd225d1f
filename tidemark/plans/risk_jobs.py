"""Return and risk jobs over the clean bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import returns as ret
from tidemark.operators import risk, sectors
from tidemark.plans.common import clean, instruments, returns, sql_with
from tidemark.session import run_dir
from tidemark.sources.files import write_csv
from tidemark.sources.ingest import CLEAN_BARS_CTE


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log return per symbol and session."""
    return returns(spark, data_dir)


LOG_RETURNS_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT symbol, trade_date, r FROM rets WHERE r IS NOT NULL
""")


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve risk metrics per non-benchmark symbol against the benchmark, written as CSV.

    The report is written with a header (overwriting) and returned, read back
    with its own schema.
    """
    report = risk.risk_report(clean(spark, data_dir), instruments(spark, data_dir))
    path = f"{run_dir(spark, 'risk-report')}/report"
    write_csv(report, path)
    return spark.read.schema(report.schema).option("header", True).csv(path)


RISK_REPORT_SQL = sql_with(CLEAN_BARS_CTE, """
dd AS (
  SELECT symbol, min(close / peak - 1) AS max_drawdown FROM (
    SELECT symbol, close, max(close) OVER (PARTITION BY symbol ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM clean) GROUP BY symbol)""", """
r AS (SELECT * FROM rets WHERE r IS NOT NULL AND symbol NOT IN (SELECT symbol FROM benchmark))""", """
q AS (SELECT symbol, quantile_cont(r, 0.05) AS var_95, quantile_cont(r, 0.01) AS var_99
      FROM r GROUP BY symbol)""", """
b AS (SELECT trade_date, r AS b FROM rets WHERE r IS NOT NULL AND symbol IN (SELECT symbol FROM benchmark))""", """
ba AS (
  SELECT symbol, CASE WHEN var_samp(b) > 0 THEN covar_samp(r, b) / var_samp(b) END AS beta,
         avg(r) AS mr, avg(b) AS mb
  FROM r JOIN b USING (trade_date) GROUP BY symbol)""", """
m AS (
  SELECT r.symbol, count(*) AS n, avg(r) * 252 AS annual_return,
         stddev_samp(r) * sqrt(252) AS volatility,
         stddev_samp(CASE WHEN r < 0 THEN r END) * sqrt(252) AS down,
         any_value(q.var_95) AS var_95, any_value(q.var_99) AS var_99,
         avg(CASE WHEN r <= q.var_95 THEN r END) AS cvar_95,
         skewness(r) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) AS skewness,
         kurtosis_pop(r) AS kurtosis
  FROM r JOIN q USING (symbol) GROUP BY r.symbol)""", body="""
SELECT m.symbol, annual_return, volatility,
       CASE WHEN volatility <> 0 THEN (annual_return - 0.053) / volatility END AS sharpe,
       CASE WHEN down > 0 THEN (annual_return - 0.053) / down END AS sortino,
       var_95, var_99, cvar_95, dd.max_drawdown, ba.beta,
       (ba.mr - 0.053 / 252 - ba.beta * (ba.mb - 0.053 / 252)) * 252 AS alpha,
       skewness, kurtosis
FROM m JOIN dd USING (symbol) LEFT JOIN ba USING (symbol)
WHERE n >= 3
""")


def sector_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk report per industry sector, each an equal-weight investment in its symbols.

    Every sector's daily return series is written in date order, and the report computed from it.
    """
    rets, master = returns(spark, data_dir), instruments(spark, data_dir)
    series = sectors.sector_returns(rets, master)
    path = f"{run_dir(spark, 'sector-returns')}/series"
    series.repartitionByRange("trade_date").sortWithinPartitions("trade_date", "sector").write.parquet(path)
    return sectors.sector_risk(spark.read.schema(series.schema).parquet(path), sectors.sector_sizes(rets, master),
                               ret.benchmark_returns(rets, master))


SECTOR_RISK_SQL = sql_with(CLEAN_BARS_CTE, """
r AS (SELECT sector, symbol, trade_date, r FROM rets LEFT JOIN instruments USING (symbol)
      WHERE r IS NOT NULL AND symbol NOT IN (SELECT symbol FROM benchmark))""", """
b AS (SELECT trade_date, r AS b FROM rets WHERE r IS NOT NULL AND symbol IN (SELECT symbol FROM benchmark))""", """
s AS (SELECT sector, trade_date, avg(r) AS s FROM r GROUP BY sector, trade_date)""", """
v AS (SELECT s.*, b, quantile_cont(s, 0.05) OVER (PARTITION BY sector) AS q,
             product(1 + s) OVER (PARTITION BY sector ORDER BY trade_date) AS v
      FROM s LEFT JOIN b USING (trade_date))""", """
d AS (SELECT *, v / greatest(1, max(v) OVER (PARTITION BY sector ORDER BY trade_date)) - 1 AS dd FROM v)""", """
m AS (
  SELECT sector, count(*) AS n_days, avg(s) * 252 AS annual_return, stddev_samp(s) * sqrt(252) AS volatility,
         stddev_samp(s) FILTER (s < 0) * sqrt(252) AS down, any_value(q) AS var_95, quantile_cont(s, 0.01) AS var_99,
         avg(s) FILTER (s <= q) AS cvar_95, min(dd) AS max_drawdown,
         CASE WHEN var_samp(b) > 0 THEN covar_samp(s, b) / var_samp(b) END AS beta,
         avg(s) FILTER (b IS NOT NULL) AS ms, avg(b) AS mb,
         skewness(s) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) AS skewness, kurtosis_pop(s) AS kurtosis
  FROM d GROUP BY sector HAVING count(*) >= 3)""", """
n AS (SELECT sector, count(DISTINCT symbol) AS n_symbols FROM r GROUP BY sector)""", body="""
SELECT m.sector, n_symbols, n_days, annual_return, volatility,
       CASE WHEN volatility <> 0 THEN (annual_return - 0.053) / volatility END AS sharpe,
       CASE WHEN down > 0 THEN (annual_return - 0.053) / down END AS sortino,
       var_95, var_99, cvar_95, max_drawdown, beta,
       (ms - 0.053 / 252 - beta * (mb - 0.053 / 252)) * 252 AS alpha, skewness, kurtosis
FROM m JOIN n ON m.sector IS NOT DISTINCT FROM n.sector
""")


DD_CTE = """
ddr AS (SELECT symbol, trade_date, close, r,
               close / max(close) OVER (PARTITION BY symbol ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd FROM rets)"""


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per symbol against the benchmark's total return."""
    return risk.kpi_snapshot(clean(spark, data_dir), instruments(spark, data_dir))


KPI_SNAPSHOT_SQL = sql_with(CLEAN_BARS_CTE, DD_CTE, """
bt AS (SELECT 100 * (arg_max(close, trade_date) / arg_min(close, trade_date) - 1) AS benchmark_return_pct
       FROM clean WHERE symbol IN (SELECT symbol FROM benchmark))""", """
k AS (SELECT symbol, count(r) AS n,
             100 * (arg_max(close, trade_date) / arg_min(close, trade_date) - 1) AS total_return_pct,
             avg(r) * 252 AS annual_return, stddev_samp(r) * sqrt(252) AS volatility,
             quantile_cont(r, 0.05) AS var, min(dd) AS max_drawdown
      FROM ddr WHERE symbol NOT IN (SELECT symbol FROM benchmark) GROUP BY symbol)""", body="""
SELECT symbol, total_return_pct, benchmark_return_pct, annual_return, volatility,
       CASE WHEN volatility <> 0 THEN (annual_return - 0.053) / volatility END AS sharpe, var, max_drawdown
FROM k CROSS JOIN bt WHERE n >= 3
""")


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total percent return per symbol, with the benchmark's over the same sessions."""
    return ret.total_return(clean(spark, data_dir), instruments(spark, data_dir))


TOTAL_RETURN_SQL = sql_with(CLEAN_BARS_CTE, """
e AS (SELECT symbol, min(trade_date) AS d0, max(trade_date) AS d1,
             arg_min(close, trade_date) AS c0, arg_max(close, trade_date) AS c1 FROM clean GROUP BY symbol)""",
                            """
bc AS (SELECT trade_date, close FROM clean WHERE symbol IN (SELECT symbol FROM benchmark))""", body="""
SELECT e.symbol, 100 * (c1 / c0 - 1) AS total_return_pct, 100 * (b1.close / b0.close - 1) AS benchmark_return_pct
FROM e LEFT JOIN bc b0 ON b0.trade_date = e.d0 LEFT JOIN bc b1 ON b1.trade_date = e.d1
""")


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drawdown from the running peak close."""
    return ret.drawdown_series(clean(spark, data_dir))


DRAWDOWN_SERIES_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT symbol, trade_date, (close - peak) / peak AS drawdown FROM (
  SELECT symbol, trade_date, close, max(close) OVER (PARTITION BY symbol ORDER BY trade_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM clean)
""")


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running compounded return, log returns compounded as if simple."""
    return ret.cumulative_returns(clean(spark, data_dir))


CUMULATIVE_RETURNS_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT symbol, trade_date, product(1 + r) OVER (PARTITION BY symbol ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cumulative_return
FROM rets WHERE r IS NOT NULL
""")


def normalized_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each close over the symbol's first clean close."""
    return ret.normalized_prices(clean(spark, data_dir))


NORMALIZED_PRICES_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT symbol, trade_date, close / first_value(close) OVER (PARTITION BY symbol ORDER BY trade_date)
       AS normalized FROM clean
""")


def calmar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calmar ratio: annualised mean log return over the absolute maximum drawdown."""
    return risk.calmar(clean(spark, data_dir))


CALMAR_SQL = sql_with(CLEAN_BARS_CTE, DD_CTE, body="""
SELECT symbol, CASE WHEN min(dd) <> 0 THEN avg(r) * 252 / abs(min(dd)) END AS calmar, min(dd) AS max_drawdown
FROM ddr GROUP BY symbol HAVING count(r) >= 1
""")


def var_parametric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal one-day VaR at 95% and 99%."""
    return risk.var_parametric(returns(spark, data_dir))


VAR_PARAMETRIC_SQL = sql_with(CLEAN_BARS_CTE, body="""
SELECT symbol, avg(r) - 1.6448536269514729 * stddev_samp(r) AS var_95,
       avg(r) - 2.3263478740408408 * stddev_samp(r) AS var_99
FROM rets WHERE r IS NOT NULL GROUP BY symbol HAVING count(r) >= 2
""")


def tail_risk_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute historical VaR 95, VaR 99 and CVaR 95 per non-benchmark symbol."""
    return risk.tail_risk_comparison(returns(spark, data_dir),
                                     instruments(spark, data_dir))


TAIL_RISK_COMPARISON_SQL = sql_with(CLEAN_BARS_CTE, """
r1 AS (SELECT symbol, r, quantile_cont(r, 0.05) OVER (PARTITION BY symbol) AS q5 FROM rets
       WHERE r IS NOT NULL AND symbol NOT IN (SELECT symbol FROM benchmark))""", body="""
SELECT symbol, abs(any_value(q5)) AS var_95, abs(quantile_cont(r, 0.01)) AS var_99,
       abs(avg(CASE WHEN r <= q5 THEN r END)) AS cvar_95 FROM r1 GROUP BY symbol
""")


def approx_var_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical VaR 95 and 99 from a bounded-memory quantile sketch."""
    return risk.approx_var_historical(returns(spark, data_dir))


def universe_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line summary of the universe: best, worst, most volatile, mean Sharpe and correlation."""
    return risk.universe_insights(returns(spark, data_dir), instruments(spark, data_dir))


UNIVERSE_INSIGHTS_SQL = sql_with(CLEAN_BARS_CTE, """
b AS (SELECT trade_date, r AS b FROM rets WHERE r IS NOT NULL AND symbol IN (SELECT symbol FROM benchmark))""",
                                 """
per AS (SELECT symbol, count(r) AS n, avg(r) AS m, stddev_samp(r) AS s,
               CASE WHEN stddev_samp(CASE WHEN b IS NOT NULL THEN r END) * stddev_samp(b) > 0
                    THEN covar_samp(r, b) / (stddev_samp(CASE WHEN b IS NOT NULL THEN r END) * stddev_samp(b))
               END AS corr
        FROM rets LEFT JOIN b USING (trade_date)
        WHERE r IS NOT NULL AND symbol NOT IN (SELECT symbol FROM benchmark) GROUP BY symbol
        HAVING count(r) >= 2)""", body="""
SELECT (SELECT symbol FROM per ORDER BY m DESC, symbol LIMIT 1) AS best_symbol,
       max(m) * 252 AS best_return,
       (SELECT symbol FROM per ORDER BY m ASC, symbol LIMIT 1) AS worst_symbol,
       min(m) * 252 AS worst_return,
       (SELECT symbol FROM per ORDER BY s DESC, symbol LIMIT 1) AS most_volatile_symbol,
       max(s) * sqrt(252) AS top_volatility,
       avg(CASE WHEN s > 0 THEN (m * 252 - 0.053) / (s * sqrt(252)) END) AS mean_sharpe,
       avg(corr) AS mean_benchmark_corr
FROM per
""")


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty-bin density histogram of each symbol's daily returns."""
    return risk.return_histogram(returns(spark, data_dir))


RETURN_HISTOGRAM_SQL = sql_with(CLEAN_BARS_CTE, """
r1 AS (SELECT symbol, r FROM rets WHERE r IS NOT NULL)""", """
st AS (SELECT symbol, min(r) AS lo, max(r) AS hi, count(*) AS n, (max(r) - min(r)) / 60 AS width
       FROM r1 GROUP BY symbol HAVING min(r) < max(r))""", """
cnt AS (SELECT symbol, least(floor((r - lo) / width) + 1, 60) AS bin, count(*) AS c
        FROM r1 JOIN st USING (symbol) GROUP BY ALL)""", body="""
SELECT st.symbol, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * width AS bin_lo,
       lo + b.bin * width AS bin_hi, CAST(coalesce(c, 0) AS BIGINT) AS count,
       coalesce(c, 0) / (n * width) AS density
FROM st CROSS JOIN range(1, 61) b(bin) LEFT JOIN cnt ON cnt.symbol = st.symbol AND cnt.bin = b.bin
""")


def normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal density fitted to each symbol's returns at 200 even points."""
    return risk.normal_fit(returns(spark, data_dir))


NORMAL_FIT_SQL = sql_with(CLEAN_BARS_CTE, """
st AS (SELECT symbol, avg(r) AS m, stddev_samp(r) AS s, min(r) AS lo, max(r) AS hi FROM rets
       WHERE r IS NOT NULL GROUP BY symbol HAVING count(r) >= 2 AND stddev_samp(r) > 0)""", body="""
SELECT symbol, CAST(p.point AS INTEGER) AS point, lo + p.point * (hi - lo) / 199 AS x,
       exp(-pow(lo + p.point * (hi - lo) / 199 - m, 2) / (2 * s * s)) / (s * sqrt(2 * pi())) AS density
FROM st CROSS JOIN range(0, 200) p(point)
""")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum drawdown per symbol with the dates of its peak and trough."""
    return risk.max_drawdown(clean(spark, data_dir))


MAX_DRAWDOWN_SQL = sql_with(CLEAN_BARS_CTE, """
x AS (SELECT symbol, trade_date, close,
             close / max(close) OVER (PARTITION BY symbol ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd,
             max(close) OVER (PARTITION BY symbol ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM clean)""", """
t AS (SELECT symbol, min(dd) AS mdd FROM x GROUP BY symbol)""", """
tr AS (SELECT x.symbol, min(x.trade_date) AS trough_date, any_value(t.mdd) AS mdd
       FROM x JOIN t ON x.symbol = t.symbol AND x.dd = t.mdd GROUP BY x.symbol)""", """
pk AS (SELECT tr.symbol, tr.mdd, tr.trough_date, x.peak FROM tr
       JOIN x ON x.symbol = tr.symbol AND x.trade_date = tr.trough_date)""", body="""
SELECT pk.symbol, any_value(pk.mdd) AS max_drawdown, min(c.trade_date) AS peak_date,
       any_value(pk.trough_date) AS trough_date
FROM pk JOIN clean c ON c.symbol = pk.symbol AND c.trade_date <= pk.trough_date AND c.close = pk.peak
GROUP BY pk.symbol
""")


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each symbol's daily returns are normally distributed, as parametric VaR assumes."""
    return risk.normality_test(returns(spark, data_dir))


NORMALITY_TEST_SQL = sql_with(CLEAN_BARS_CTE, """
m AS (SELECT symbol, avg(r) AS m, count(r) AS n, min(r) < max(r) AS varies FROM rets GROUP BY symbol HAVING count(r) >= 3)""", """
c AS (SELECT symbol, any_value(n) AS n, any_value(varies) AS varies, avg(pow(r - m, 2)) AS m2, avg(pow(r - m, 3)) AS m3,
             avg(pow(r - m, 4)) AS m4 FROM rets JOIN m USING (symbol) GROUP BY symbol)""", """
jb AS (SELECT symbol, n, CASE WHEN varies THEN n / 6 * (m3 * m3 / pow(m2, 3) + pow(m4 / (m2 * m2) - 3, 2) / 4) END AS jb
       FROM c)""", body="""
SELECT symbol, CAST(n AS BIGINT) AS n, jb AS jarque_bera, CASE WHEN exp(-jb / 2) < 1e-300 THEN 0 ELSE exp(-jb / 2) END AS p_value
FROM jb
""")
