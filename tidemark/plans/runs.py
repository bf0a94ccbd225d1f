"""End-to-end runs: the nightly batch, the six analytic queries and a dashboard refresh.

A run ingests the raw deliveries once, writes the clean table and reads it
back, so every later step starts from a stored table instead of recomputing
the deduplication. Each step's result is written under one run folder and
the run returns a manifest: one row per output with its path, format and the
number of rows written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.stats import RISK_FREE_RATE
from tidemark.operators import allocation, anomaly, model, portfolio, risk, rolling, signals
from tidemark.operators import returns as ret
from tidemark.operators.indicators import DASHBOARD_FEATURES, anomaly_inputs, feature_matrix, latest_indicators
from tidemark.operators.report import format_report
from tidemark.operators.returns import without_benchmark
from tidemark.plans.common import instruments, raw
from tidemark.session import run_dir
from tidemark.sources.ingest import ingest_bars, read_clean
from tidemark.sources.files import write_csv
from tidemark.sources.scores import latest_scores

MANIFEST_SCHEMA = "step string, path string, format string, rows bigint"


@dataclass
class Run:
    """Writes step outputs under one folder and records them."""
    spark: SparkSession
    root: str
    written: list = field(default_factory=list)

    def write(self, step: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Write ``df`` (CSV with a header, or Parquet) and return it read back."""
        path = f"{self.root}/{step}"
        # Rows are counted as they are written, not by reading everything again.
        seen = Observation()
        df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if fmt == "csv":
            write_csv(df, path)
            back = self.spark.read.schema(df.schema).option("header", True).csv(path)
        else:
            df.write.mode("overwrite").parquet(path)
            back = self.spark.read.parquet(path)
        self.written.append((step, path, fmt, seen.get.get("rows", 0)))
        return back

    def manifest(self) -> DataFrame:
        return self.spark.createDataFrame(self.written, MANIFEST_SCHEMA)


def _ingest(run: Run, data_dir: str):
    inst = instruments(run.spark, data_dir)
    report = ingest_bars(run.spark, raw(run.spark, data_dir, "bars"), inst, f"{run.root}/ingest")
    run.written.append(("clean_bars", report.clean_path, "parquet", report.written))
    run.written.append(("quarantine", report.quarantine_path, "parquet", report.rejected))
    return read_clean(run.spark, report.clean_path), inst


def analytic_queries(run: Run, bars: DataFrame, inst: DataFrame, holdings: DataFrame) -> None:
    """The six fixed analytic queries, each written as CSV."""
    rets = ret.log_returns(bars)
    run.write("monthly_summary", rolling.monthly_summary(bars), "csv")
    run.write("rolling_sharpe", rolling.rolling_sharpe(rets), "csv")
    regimes = rolling.volatility_regime(rets).join(
        rolling.trend_regime(rets).select("symbol", "trade_date", "sum5", "trend"),
        ["symbol", "trade_date"])
    run.write("regimes", regimes, "csv")
    run.write("rolling_pair_corr", portfolio.rolling_pair_corr(rets, holdings), "csv")
    pnl = rolling.daily_pnl(bars, inst)
    run.write("daily_pnl", pnl, "csv")
    run.write("pnl_attribution", rolling.pnl_attribution(pnl), "csv")
    run.write("outlier_dates", rolling.outlier_dates(rolling.rolling_zscore(rets)), "csv")


def sql_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the six analytic queries over the clean bars and writes each result as CSV."""
    run = Run(spark, run_dir(spark, "analytics"))
    bars, inst = _ingest(run, data_dir)
    analytic_queries(run, bars, inst, raw(spark, data_dir, "holdings"))
    return run.manifest()


def batch_risk_run(spark: SparkSession, data_dir: str, params: model.ForestParams = model.ForestParams(),
                   rf: float = RISK_FREE_RATE) -> DataFrame:
    """The nightly batch: clean bars, returns, risk report, allocation, analytics, model, backtest.

    The backtest trades on the walk-forward (out-of-fold) probabilities, so no
    score comes from a model that saw that session's outcome.
    """
    run = Run(spark, run_dir(spark, "nightly"))
    bars, inst = _ingest(run, data_dir)
    holdings = raw(spark, data_dir, "holdings")
    rets = run.write("returns", ret.log_returns(bars))
    report = run.write("risk_report", risk.risk_report(bars, inst, rf=rf), "csv")
    run.write("risk_report_display", format_report(report), "csv")
    run.write("max_sharpe_portfolio", allocation.max_sharpe_portfolio(rets, holdings, bars, rf=rf))
    run.write("min_variance_portfolio", allocation.min_variance_portfolio(rets, holdings, bars, rf=rf))
    run.write("efficient_frontier", allocation.efficient_frontier(rets, holdings, bars, rf=rf))
    run.write("stress_test", portfolio.stress_test(bars, holdings, raw(spark, data_dir, "portfolios"),
                                                   raw(spark, data_dir, "scenarios")))
    run.write("price_forecast_bands", portfolio.price_forecast_bands(bars))
    analytic_queries(run, bars, inst, holdings)
    feats = run.write("features", without_benchmark(feature_matrix(bars), inst))
    result = model.walk_forward(feats, signals.walk_forward_splits(bars, gap=5), params)
    preds = run.write("oof_predictions", result.predictions)
    run.write("fold_metrics", result.fold_metrics)
    model.save_model(result.model, result.stats, f"{run.root}/direction_model")
    scores = preds.select(F.lit("direction_forest").alias("model"), "symbol", "trade_date",
                          "probability")
    run.write("backtest", signals.strategy_backtest(scores, bars))
    return run.manifest()


def dashboard_refresh(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                      notional: float | None = None, confidence: float = 0.95, paths: int = 500,
                      horizon: int = 60, rf: float = RISK_FREE_RATE,
                      params: model.ForestParams = model.ForestParams()) -> DataFrame:
    """Recomputes every dashboard tab's figures for the chosen symbols (all when None).

    Tabs: overview (KPIs), performance (normalised prices, drawdowns, return
    histogram and a population-sd normal fit, correlations, rolling Sharpe),
    risk (tail risk, forecast bands, stress test, rolling volatility),
    portfolio (frontier and optimal weights), analytics (monthly grid,
    regimes, P&L, top outliers) and signals (latest RSI and MACD with
    centre-of-mass smoothing, anomaly counts), model (feature importance, ROC
    curves and equity curves of the published scores) and the universe's
    insights. A chosen ``notional`` replaces that of every portfolio. The
    benchmark is always kept for comparison.
    """
    run = Run(spark, run_dir(spark, "dashboard"))
    bars, inst = _ingest(run, data_dir)
    holdings = raw(spark, data_dir, "holdings")
    if symbols is not None:
        chosen = spark.createDataFrame([(s,) for s in symbols], "symbol string")
        keep = chosen.unionByName(ret.benchmark_symbols(inst))
        bars = bars.join(F.broadcast(keep), "symbol", "left_semi")
        holdings = holdings.join(F.broadcast(chosen), "symbol", "left_semi")
    rets = run.write("returns", ret.log_returns(bars))
    run.write("kpi", risk.kpi_snapshot(bars, inst, rf=rf, confidence=confidence))
    run.write("normalized_prices", ret.normalized_prices(bars))
    run.write("drawdown", ret.drawdown_series(bars))
    run.write("return_histogram", risk.return_histogram(rets))
    run.write("normal_fit", risk.normal_fit(rets, sd="population"))
    run.write("correlation_matrix", portfolio.correlation_matrix(rets, holdings))
    run.write("rolling_sharpe", rolling.rolling_sharpe(rets, rf=rf))
    run.write("tail_risk", risk.tail_risk_comparison(rets, inst))
    run.write("forecast_bands", portfolio.price_forecast_bands(bars, paths=paths, points=horizon))
    run.write("stress_test", portfolio.stress_test(bars, holdings, raw(spark, data_dir, "portfolios"),
                                                   raw(spark, data_dir, "scenarios"),
                                                   notional_for_all=notional))
    run.write("high_volatility", rolling.high_volatility_flag(rets))
    run.write("efficient_frontier", allocation.efficient_frontier(rets, holdings, bars, rf=rf))
    run.write("max_sharpe_portfolio", allocation.max_sharpe_portfolio(rets, holdings, bars, rf=rf))
    run.write("min_variance_portfolio", allocation.min_variance_portfolio(rets, holdings, bars, rf=rf))
    run.write("monthly_pivot", rolling.monthly_pivot(rets))
    run.write("regime_distribution", rolling.regime_distribution(rolling.volatility_regime(rets)))
    run.write("pnl_attribution", rolling.pnl_attribution(rolling.daily_pnl(bars, inst, notional or 1_000_000.0)))
    run.write("top_outlier_events", rolling.top_outlier_events(rolling.rolling_zscore(rets)))
    run.write("latest_indicators", latest_indicators(bars, smoothing="com"))
    run.write("universe_insights", risk.universe_insights(rets, inst))
    run.write("features", without_benchmark(feature_matrix(bars, features=DASHBOARD_FEATURES), inst))
    run.write("anomalies", anomaly.anomaly_summary(anomaly.isolation_forest(anomaly_inputs(bars))))
    forest, _ = model.fit_final(run.write("model_features", without_benchmark(feature_matrix(bars), inst)), params)
    run.write("feature_importance", model.feature_importance(forest, spark))
    scores = latest_scores(raw(spark, data_dir, "signal_scores"))
    run.write("roc_curve", signals.roc_curve(signals.used_scores(scores, bars)))
    run.write("equity_curves", signals.equity_curves(scores, bars))
    return run.manifest()
