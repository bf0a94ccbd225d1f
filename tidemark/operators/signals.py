"""Evaluation and backtests of published direction scores, and walk-forward folds.

Scores are judged against the realised label: whether the clean close five
bars later is higher. Ranking metrics group by ``(model, probability)`` first,
so the ordered window per model runs over distinct score values rather than
over every scored row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.prefix import running_sums
from tidemark.functions.windows import running
from tidemark.operators.indicators import direction_label
from tidemark.operators.returns import with_log_returns, without_benchmark
from tidemark.operators.risk import equal_width_histogram
from tidemark.sources.scores import valid_probability


def trading_signal(latest: DataFrame, threshold: float = 0.60) -> DataFrame:
    """Long (1) when the decided probability is a valid score above ``threshold``, else flat."""
    sig = F.when(valid_probability() & (F.col("probability") > threshold), 1).otherwise(0)
    return latest.select("model", "symbol", "trade_date", "probability", sig.cast("int").alias("signal"))


def used_scores(latest: DataFrame, bars: DataFrame, horizon: int = 5) -> DataFrame:
    """Valid scores on clean bars whose label is realised: ``(model, symbol, trade_date, probability, y)``."""
    labels = direction_label(bars, horizon).where("known").select(
        "symbol", "trade_date", F.col("target").alias("y"))
    return latest.where(valid_probability()).join(labels, ["symbol", "trade_date"]).select(
        "model", "symbol", "trade_date", "probability", "y")


def _auc_parts(used: DataFrame, keys: list[str]) -> DataFrame:
    g = used.groupBy(*keys, "probability").agg(F.sum("y").alias("pos"),
                                               F.sum(1 - F.col("y")).alias("neg"))
    parts = running_sums(g, keys, "probability", ["neg"], inclusive=False)
    return parts.withColumnRenamed("neg_run", "below")


def auc(used: DataFrame, keys: list[str]) -> DataFrame:
    """ROC AUC per key with ties counted one half; null unless both classes occur.

    Scores are grouped by value first, so the running count of lower-scored
    negatives runs over distinct values, computed in bounded buckets.
    """
    parts = _auc_parts(used, keys)
    g = parts.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)).alias("_u"),
        F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"))
    value = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                   F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return g.select(*keys, value.alias("auc"), "n_pos", "n_neg")


def roc_curve(used: DataFrame) -> DataFrame:
    """ROC points per model by falling threshold, from (0, 0); collinear points kept."""
    g = used.groupBy("model", "probability").agg(F.sum("y").alias("pos"),
                                                 F.sum(1 - F.col("y")).alias("neg"),
                                                 F.lit(1).alias("one"))
    tot = g.groupBy("model").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    tot = tot.where((F.col("_p") > 0) & (F.col("_n") > 0))
    run = running_sums(g, ["model"], "probability", ["pos", "neg", "one"], descending=True)
    pts = run.join(tot, "model").select(
        "model", F.col("one_run").cast("int").alias("point"), F.col("probability").alias("threshold"),
        (F.col("neg_run") / F.col("_n")).alias("fpr"), (F.col("pos_run") / F.col("_p")).alias("tpr"))
    origin = tot.select("model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(origin)


def score_calibration(used: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Realised up-rate per tenth of predicted probability (1.0 falls in the top bucket)."""
    bucket = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return used.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count("*").alias("n"), F.avg("probability").alias("mean_probability"),
        F.avg("y").alias("up_rate"))


def probability_histogram(used: DataFrame, bins: int = 30) -> DataFrame:
    """Density of scores per model and realised class, over that class's own range."""
    stats = used.groupBy("model", "y").agg(F.min("probability").alias("lo"),
                                           F.max("probability").alias("hi"),
                                           F.count("*").alias("n"))
    return equal_width_histogram(used, stats, ["model", "y"], "probability", bins)


def walk_forward_splits(bars: DataFrame, k: int = 5, gap: int = 0) -> DataFrame:
    """Expanding-window folds over the distinct sessions: ``(fold, trade_date, role)``.

    With ``gap > 0`` the last ``gap`` sessions before each test block are left
    out of training, so labels that look ahead past the block start cannot
    leak test-period prices into the model.

    The sessions are a calendar, bounded by the date span, so numbering them in
    one ordered window is cheap however many symbols trade on each.
    """
    dates = bars.select("trade_date").distinct()
    pos = dates.select("trade_date", (F.row_number().over(Window.orderBy("trade_date")) - 1)
                       .alias("p"), F.count("*").over(Window.partitionBy()).alias("n"))
    pos = pos.withColumn("t", F.floor(F.col("n") / (k + 1)))
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    start = F.col("n") - (k - F.col("fold") + 1) * F.col("t")
    role = (F.when((F.col("p") >= start) & (F.col("p") < start + F.col("t")), F.lit("test"))
            .when(F.col("p") < start - gap, F.lit("train")))
    return (folds.withColumn("role", role).where(F.col("role").isNotNull())
            .select(F.col("fold").cast("int").alias("fold"), "trade_date", "role"))


def class_weights(bars: DataFrame, instruments: DataFrame, splits: DataFrame) -> DataFrame:
    """Balanced weights ``rows / (2 · class rows)`` per fold from its training labels."""
    labels = without_benchmark(direction_label(bars), instruments)
    train = labels.join(F.broadcast(splits.where(F.col("role") == "train")), "trade_date")
    g = train.groupBy("fold", "target").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("fold"))
    return g.select("fold", "target", "n", (total / (2 * F.col("n"))).alias("weight"))


def fold_metrics(used: DataFrame, splits: DataFrame, threshold: float = 0.5,
                 mark: float = 0.55) -> DataFrame:
    """AUC, accuracy and size of each model's scores on each walk-forward test block."""
    test = used.join(F.broadcast(splits.where(F.col("role") == "test").select("trade_date", "fold")),
                     "trade_date")
    acc = test.groupBy("model", "fold").agg(
        F.avg(((F.col("probability") > threshold).cast("int") == F.col("y")).cast("double"))
        .alias("accuracy"), F.count("*").alias("n_test"))
    a = auc(test, ["model", "fold"]).select("model", "fold", "auc")
    return (acc.join(a, ["model", "fold"])
            .select("model", "fold", "auc", "accuracy", "n_test",
                    F.coalesce(F.col("auc") > mark, F.lit(False)).alias("beats_055")))


def scored_returns(latest: DataFrame, bars: DataFrame, threshold: float = 0.60) -> DataFrame:
    """Each model's scored clean bars with signal ``s``, return ``r`` and strategy return ``x``."""
    r = with_log_returns(bars).select("symbol", "trade_date", "r")
    sig = F.when(valid_probability() & (F.col("probability") > threshold), 1).otherwise(0)
    df = latest.join(r, ["symbol", "trade_date"]).select(
        "model", "symbol", "trade_date", sig.alias("s"), F.coalesce("r", F.lit(0.0)).alias("r"))
    w = Window.partitionBy("model", "symbol").orderBy("trade_date")
    return (df.withColumn("prev_s", F.lag("s").over(w))
            .withColumn("x", F.col("prev_s") * F.col("r")))


def _growth(x, w, compounding: str):
    """Running growth of 1 over the frame: ``Π(1 + x)``, or ``exp(Σx)`` for log returns."""
    if compounding == "log":
        return F.exp(F.sum(x).over(w))
    return F.product(1 + x).over(w)


def equity_curves(latest: DataFrame, bars: DataFrame, threshold: float = 0.60,
                  compounding: str = "simple") -> DataFrame:
    """Running strategy and buy-and-hold equity per model, symbol and scored bar.

    Daily log returns are compounded as if simple by default;
    ``compounding="log"`` gives the exact growth ``exp(Σr)`` instead.
    """
    df = scored_returns(latest, bars, threshold)
    w = running(["model", "symbol"])
    return df.select("model", "symbol", "trade_date", F.col("s").cast("int").alias("signal"),
                     _growth(F.coalesce("x", F.lit(0.0)), w, compounding).alias("strategy_equity"),
                     _growth(F.col("r"), w, compounding).alias("buy_hold_equity"))


def strategy_backtest(latest: DataFrame, bars: DataFrame, threshold: float = 0.60,
                      periods: int = 252) -> DataFrame:
    """Trades, win rate, Sharpe (no risk-free rate) and final equities per model and symbol."""
    df = scored_returns(latest, bars, threshold)
    g = df.groupBy("model", "symbol").agg(
        (F.sum(F.abs(F.col("s") - F.col("prev_s"))) / 2).cast("double").alias("trades"),
        (F.count_if(F.col("x") > 0) / F.count("*")).alias("win_rate"),
        F.avg("x").alias("_m"), F.stddev_samp("x").alias("_sd"),
        F.product(1 + F.coalesce("x", F.lit(0.0))).alias("strategy_equity"),
        F.product(1 + F.col("r")).alias("buy_hold_equity"))
    return g.select("model", "symbol", F.coalesce("trades", F.lit(0.0)).alias("trades"), "win_rate",
                    F.when(F.col("_sd") != 0, F.col("_m") / F.col("_sd") * math.sqrt(periods))
                    .alias("sharpe"), "strategy_equity", "buy_hold_equity")


def calibration_error(used: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """How far realised up-rates are from predicted ones, averaged over the scores by tenths."""
    apart = F.sum(F.col("n") * F.abs(F.col("mean_probability") - F.col("up_rate")))
    return score_calibration(used, keys).groupBy(*keys).agg(F.sum("n").alias("n"), (apart / F.sum("n")).alias("calibration_error"))


def compare_with_forest(used: DataFrame, forest: DataFrame) -> DataFrame:
    """Each model's AUC and calibration error next to those of ``forest`` on exactly the same bars.

    ``forest`` has one probability per ``(symbol, trade_date)``; scores on other
    bars are left out, so both sides are judged on the same outcomes.
    """
    shared = used.join(forest.select("symbol", "trade_date", F.col("probability").alias("_forest")), ["symbol", "trade_date"])
    sides = {"": "probability", "forest_": "_forest"}
    both = shared.select("model", "y", F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(c).alias("probability")) for side, c in sides.items()))).alias("s"))
    keys = ["model", "side"]
    both = both.select("model", "s.side", "s.probability", "y")
    measures = auc(both, keys).join(calibration_error(both, keys), keys)
    of = lambda side, c: F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}{c}")
    return measures.groupBy("model").agg(F.max("n").alias("n"), *(of(side, c) for c in ("auc", "calibration_error") for side in sides))
