"""Jobs over published direction scores, and walk-forward fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import signals as sg
from tidemark.plans.common import clean, instruments, raw, sql_with
from tidemark.sources.ingest import CLEAN_BARS_CTE
from tidemark.sources.scores import latest_scores


def _latest(spark, data_dir):
    return latest_scores(raw(spark, data_dir, "signal_scores"))


def _used(spark, data_dir):
    return sg.used_scores(_latest(spark, data_dir), clean(spark, data_dir))


LATEST_SCORES_CTE = """
sc AS (SELECT model, symbol, trade_date, probability FROM (
  SELECT model, symbol, trade_date,
         CASE WHEN isnan(probability) THEN NULL ELSE probability END AS probability,
         row_number() OVER (PARTITION BY model, symbol, trade_date ORDER BY published_at DESC,
           CASE WHEN isnan(probability) THEN NULL ELSE probability END DESC NULLS LAST) AS rn
  FROM signal_scores) WHERE rn = 1)"""

USED_CTE = """
lab AS (SELECT symbol, trade_date,
               CASE WHEN lead(close, 5) OVER w > close THEN 1 ELSE 0 END AS y,
               lead(close, 5) OVER w IS NOT NULL AS known
        FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
used AS (SELECT model, symbol, trade_date, probability, y FROM sc JOIN lab USING (symbol, trade_date)
         WHERE known AND probability >= 0 AND probability <= 1)"""

SPLITS_CTE = """
dts AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS p,
               count(*) OVER () AS n FROM (SELECT DISTINCT trade_date FROM clean)),
fs AS (SELECT trade_date, p, n, n // 6 AS t, f.fold FROM dts, range(1, 6) f(fold)),
splits AS (
  SELECT CAST(fold AS INTEGER) AS fold, trade_date,
         CASE WHEN p >= n - (5 - fold + 1) * t AND p < n - (5 - fold + 1) * t + t THEN 'test'
              WHEN p < n - (5 - fold + 1) * t THEN 'train' END AS role
  FROM fs)"""


def trading_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-or-flat signal from each model's decided score."""
    return sg.trading_signal(_latest(spark, data_dir))


TRADING_SIGNAL_SQL = sql_with(LATEST_SCORES_CTE, body="""
SELECT model, symbol, trade_date, probability,
       CAST(CASE WHEN probability > 0.6 AND probability <= 1 THEN 1 ELSE 0 END AS INTEGER) AS signal
FROM sc
""")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled ROC AUC of each model's scores against the realised direction."""
    return sg.auc(_used(spark, data_dir), ["model"])


AUC_CTE = """
g AS (SELECT model, probability, sum(y) AS pos, sum(1 - y) AS neg FROM used GROUP BY model, probability),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY probability
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)"""

ROC_AUC_SQL = sql_with(CLEAN_BARS_CTE, LATEST_SCORES_CTE, USED_CTE, AUC_CTE, body="""
SELECT model, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                   THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM c GROUP BY model
""")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of each model's scores."""
    return sg.roc_curve(_used(spark, data_dir))


ROC_CURVE_SQL = sql_with(CLEAN_BARS_CTE, LATEST_SCORES_CTE, USED_CTE, """
g AS (SELECT model, probability, sum(y) AS pos, sum(1 - y) AS neg FROM used GROUP BY model, probability),
t AS (SELECT model, sum(pos) AS p, sum(neg) AS n FROM g GROUP BY model HAVING sum(pos) > 0 AND sum(neg) > 0),
pts AS (
  SELECT model, CAST(row_number() OVER w AS INTEGER) AS point, probability AS threshold,
         sum(neg) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / t.n AS fpr,
         sum(pos) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / t.p AS tpr
  FROM g JOIN t USING (model) WINDOW w AS (PARTITION BY model ORDER BY probability DESC))""", body="""
SELECT * FROM pts
UNION ALL SELECT model, 0, NULL, 0.0, 0.0 FROM t
""")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised up-rate per tenth of predicted probability."""
    return sg.score_calibration(_used(spark, data_dir))


SCORE_CALIBRATION_SQL = sql_with(CLEAN_BARS_CTE, LATEST_SCORES_CTE, USED_CTE, body="""
SELECT model, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS n,
       avg(probability) AS mean_probability, avg(y) AS up_rate
FROM used GROUP BY model, least(floor(probability * 10), 9)
""")


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin density of scores per model and realised class."""
    return sg.probability_histogram(_used(spark, data_dir))


PROBABILITY_HISTOGRAM_SQL = sql_with(CLEAN_BARS_CTE, LATEST_SCORES_CTE, USED_CTE, """
st AS (SELECT model, y, min(probability) AS lo, max(probability) AS hi, count(*) AS n,
              (max(probability) - min(probability)) / 30 AS width
       FROM used GROUP BY model, y HAVING min(probability) < max(probability))""", """
cnt AS (SELECT model, y, least(floor((probability - lo) / width) + 1, 30) AS bin, count(*) AS c
        FROM used JOIN st USING (model, y) GROUP BY ALL)""", body="""
SELECT st.model, CAST(st.y AS INTEGER) AS y, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * width AS bin_lo,
       lo + b.bin * width AS bin_hi, CAST(coalesce(c, 0) AS BIGINT) AS count,
       coalesce(c, 0) / (n * width) AS density
FROM st CROSS JOIN range(1, 31) b(bin)
LEFT JOIN cnt ON cnt.model = st.model AND cnt.y = st.y AND cnt.bin = b.bin
""")


def walk_forward_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions assigned to five expanding-window folds as train or test."""
    return sg.walk_forward_splits(clean(spark, data_dir))


WALK_FORWARD_SPLITS_SQL = sql_with(CLEAN_BARS_CTE, SPLITS_CTE,
                                   body="SELECT * FROM splits WHERE role IS NOT NULL")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights per walk-forward fold."""
    bars = clean(spark, data_dir)
    return sg.class_weights(bars, instruments(spark, data_dir), sg.walk_forward_splits(bars))


CLASS_WEIGHTS_SQL = sql_with(CLEAN_BARS_CTE, SPLITS_CTE, """
lab AS (SELECT symbol, trade_date, CAST(coalesce(lead(close, 5) OVER (PARTITION BY symbol ORDER BY trade_date)
               > close, false) AS INTEGER) AS target FROM clean
        WHERE symbol NOT IN (SELECT symbol FROM benchmark))""", """
g AS (SELECT fold, target, count(*) AS n FROM lab JOIN splits USING (trade_date)
      WHERE role = 'train' GROUP BY fold, target)""", body="""
SELECT fold, target, CAST(n AS BIGINT) AS n, sum(n) OVER (PARTITION BY fold) / (2.0 * n) AS weight FROM g
""")


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy and size of each model's scores per walk-forward test fold."""
    bars = clean(spark, data_dir)
    return sg.fold_metrics(sg.used_scores(_latest(spark, data_dir), bars), sg.walk_forward_splits(bars))


FOLD_METRICS_SQL = sql_with(CLEAN_BARS_CTE, LATEST_SCORES_CTE, USED_CTE, SPLITS_CTE, """
tu AS (SELECT u.*, s.fold FROM used u JOIN splits s USING (trade_date) WHERE s.role = 'test')""", """
g AS (SELECT model, fold, probability, sum(y) AS pos, sum(1 - y) AS neg FROM tu GROUP BY ALL)""", """
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, fold ORDER BY probability
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)""", """
a AS (SELECT model, fold, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
      FROM c GROUP BY model, fold)""", body="""
SELECT model, fold, a.auc, avg(CASE WHEN (probability > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       CAST(count(*) AS BIGINT) AS n_test, coalesce(any_value(a.auc) > 0.55, false) AS beats_055
FROM tu JOIN a USING (model, fold) GROUP BY model, fold, a.auc
""")


SCORED_CTE = """
rr AS (SELECT symbol, trade_date, coalesce(r, 0) AS r FROM rets),
sb AS (SELECT model, symbol, trade_date,
              CASE WHEN probability > 0.6 AND probability <= 1 THEN 1 ELSE 0 END AS s, r
       FROM sc JOIN rr USING (symbol, trade_date)),
sx AS (SELECT *, lag(s) OVER (PARTITION BY model, symbol ORDER BY trade_date) AS prev_s,
              lag(s) OVER (PARTITION BY model, symbol ORDER BY trade_date) * r AS x FROM sb)"""


def equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily strategy and buy-and-hold equity for each model's long-or-flat rule."""
    return sg.equity_curves(_latest(spark, data_dir), clean(spark, data_dir))


EQUITY_CURVES_SQL = sql_with(CLEAN_BARS_CTE, LATEST_SCORES_CTE, SCORED_CTE, body="""
SELECT model, symbol, trade_date, CAST(s AS INTEGER) AS signal,
       product(1 + coalesce(x, 0)) OVER w AS strategy_equity, product(1 + r) OVER w AS buy_hold_equity
FROM sx WINDOW w AS (PARTITION BY model, symbol ORDER BY trade_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, win rate, Sharpe and final equity of each model's rule per symbol."""
    return sg.strategy_backtest(_latest(spark, data_dir), clean(spark, data_dir))


STRATEGY_BACKTEST_SQL = sql_with(CLEAN_BARS_CTE, LATEST_SCORES_CTE, SCORED_CTE, body="""
SELECT model, symbol, coalesce(sum(abs(s - prev_s)) / 2.0, 0.0) AS trades,
       count_if(x > 0) / count(*) AS win_rate,
       CASE WHEN stddev_samp(x) <> 0 THEN avg(x) / stddev_samp(x) * sqrt(252) END AS sharpe,
       product(1 + coalesce(x, 0)) AS strategy_equity, product(1 + r) AS buy_hold_equity
FROM sx GROUP BY model, symbol
""")
