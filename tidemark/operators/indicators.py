"""Technical indicators and the model's feature matrix.

All trailing frames count the symbol's own bars, not calendar days, and a value
that needs k bars is null until k exist. Indicators over the same symbol
ordering are evaluated in one window stage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.ewma import macd_lines, with_ewma
from tidemark.functions.windows import by_key, rolling
from tidemark.session import cpu_partitions

HORIZONS = (1, 3, 5, 10, 20)

# The 29 model features, in the order the feature matrix lists them.
FEATURES = [
    "ret_1d", "ret_3d", "ret_5d", "ret_10d", "ret_20d", "rsi_14", "rsi_7",
    "macd", "macd_sig", "macd_hist", "roc_5", "roc_10", "ma_5", "ma_20", "ma_50",
    "ma5_20", "ma20_50", "price_ma20", "bb_pct", "bb_width", "vol_5d", "vol_20d",
    "vol_ratio", "atr_14", "atr_pct", "vol_rel", "vol_roc", "day_of_week", "month",
]


# The smaller feature set of the interactive dashboard: no moving-average levels, price-to-MA20,
# ATR level or volume rate of change.
DASHBOARD_FEATURES = [f for f in FEATURES
                      if f not in ("ma_5", "ma_20", "ma_50", "price_ma20", "atr_14", "vol_roc")]


def _lag(c: str, k: int = 1) -> Column:
    return F.lag(c, k).over(by_key())


def horizon_return(k: int) -> Column:
    return F.ln(F.col("close") / _lag("close", k))


def rate_of_change(k: int) -> Column:
    return F.col("close") / _lag("close", k) - 1


def moving_average(k: int) -> Column:
    return rolling(F.avg, "close", k)


def rsi(p: int) -> Column:
    """RSI with simple means of gains and losses; null when there is no loss in the window."""
    d = F.col("close") - _lag("close")
    gain = F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))
    loss = F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))
    avg_gain = rolling(F.avg, gain, p)
    avg_loss = rolling(F.avg, loss, p)
    return F.when(avg_loss != 0, 100 - 100 / (1 + avg_gain / avg_loss))


def true_range() -> Column:
    prev = _lag("close")
    return F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev),
                      F.abs(F.col("low") - prev))


def horizon_returns(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "trade_date",
                       *[horizon_return(k).alias(f"ret_{k}d") for k in HORIZONS])


def rates_of_change(bars: DataFrame, ks=(5, 10)) -> DataFrame:
    return bars.select("symbol", "trade_date", *[rate_of_change(k).alias(f"roc_{k}") for k in ks])


def moving_averages(bars: DataFrame) -> DataFrame:
    df = bars.select("symbol", "trade_date", "close", *[moving_average(k).alias(f"ma_{k}")
                                                         for k in (5, 20, 50)])
    return df.select("symbol", "trade_date", "ma_5", "ma_20", "ma_50",
                     (F.col("ma_5") / F.col("ma_20") - 1).alias("ma5_20"),
                     (F.col("ma_20") / F.col("ma_50") - 1).alias("ma20_50"),
                     (F.col("close") / F.col("ma_20") - 1).alias("price_ma20"))


def rsi_table(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "trade_date", rsi(14).alias("rsi_14"), rsi(7).alias("rsi_7"))


def ewma_table(bars: DataFrame, spans=(12, 26)) -> DataFrame:
    df = bars.select("symbol", "trade_date", "close")
    return with_ewma(df, "close", spans).select("symbol", "trade_date",
                                                *[f"ewma_{s}" for s in spans])


def macd_table(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    df = bars.select("symbol", "trade_date", "close")
    return with_ewma(df, "close", (), macd=(fast, slow, signal)).select(
        "symbol", "trade_date", "macd", "signal", "histogram")


def bollinger(bars: DataFrame, period: int = 20, k: float = 2.0) -> DataFrame:
    mid = rolling(F.avg, "close", period)
    sd = rolling(F.stddev_samp, "close", period)
    df = bars.select("symbol", "trade_date", "close", mid.alias("middle"), sd.alias("_sd"))
    df = df.withColumn("upper", F.col("middle") + k * F.col("_sd")).withColumn(
        "lower", F.col("middle") - k * F.col("_sd"))
    return df.select("symbol", "trade_date", "middle", "upper", "lower",
                     F.try_divide(F.col("upper") - F.col("lower"), F.col("middle")).alias("bb_width"),
                     F.when(F.col("_sd") != 0, F.try_divide(F.col("close") - F.col("lower"),
                                                            F.col("upper") - F.col("lower")))
                     .alias("bb_pct"))


def atr(bars: DataFrame, period: int = 14) -> DataFrame:
    df = bars.select("symbol", "trade_date", "close", true_range().alias("tr"))
    df = df.withColumn("atr_14", rolling(F.avg, "tr", period))
    return df.select("symbol", "trade_date", "tr", "atr_14",
                     F.try_divide(F.col("atr_14"), F.col("close")).alias("atr_pct"))


def volatility_features(bars: DataFrame) -> DataFrame:
    df = bars.select("symbol", "trade_date", horizon_return(1).alias("ret_1d"))
    df = df.select("symbol", "trade_date", rolling(F.stddev_samp, "ret_1d", 5).alias("vol_5d"),
                   rolling(F.stddev_samp, "ret_1d", 20).alias("vol_20d"))
    return df.withColumn("vol_ratio", F.try_divide(F.col("vol_5d"), F.col("vol_20d")))


def volume_features(bars: DataFrame) -> DataFrame:
    vol = F.col("volume").cast("double")
    return bars.select("symbol", "trade_date",
                       F.try_divide(vol, rolling(F.avg, vol, 20)).alias("vol_rel"),
                       (F.try_divide(vol, _lag("volume", 5).cast("double")) - 1).alias("vol_roc"))


def calendar_features(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "trade_date",
                       F.weekday("trade_date").cast("int").alias("day_of_week"),
                       F.month("trade_date").cast("int").alias("month"))


def direction_label(bars: DataFrame, horizon: int = 5) -> DataFrame:
    """``target`` = close ``horizon`` bars ahead is higher; ``known`` = such a bar exists."""
    ahead = F.lead("close", horizon).over(by_key())
    return bars.select("symbol", "trade_date",
                       F.coalesce((ahead > F.col("close")).cast("int"), F.lit(0)).alias("target"),
                       ahead.isNotNull().alias("known"))


def latest_indicators(bars: DataFrame, n: int = 120, smoothing: str = "span") -> DataFrame:
    """RSI 14 and MACD over the full history, kept for each symbol's latest ``n`` bars."""
    df = bars.select("symbol", "trade_date", "close", rsi(14).alias("rsi_14"))
    df = with_ewma(df, "close", (), macd=(12, 26, 9), smoothing=smoothing)
    latest = F.row_number().over(by_key().orderBy(F.desc("trade_date")))
    zone = (F.when(F.col("rsi_14") > 70, F.lit("OVERBOUGHT"))
            .when(F.col("rsi_14") < 30, F.lit("OVERSOLD"))
            .when(F.col("rsi_14").isNotNull(), F.lit("NEUTRAL")))
    return (df.withColumn("_k", latest).where(F.col("_k") <= n)
            .select("symbol", "trade_date", "rsi_14", "macd", "signal", "histogram", zone.alias("zone")))


def anomaly_inputs(bars: DataFrame) -> DataFrame:
    """Return, five-session volatility, RSI 14 and relative volume of every symbol's sessions."""
    vol = F.col("volume").cast("double")
    df = bars.select("symbol", "trade_date", horizon_return(1).alias("ret_1d"), rsi(14).alias("rsi_14"),
                     F.try_divide(vol, rolling(F.avg, vol, 20)).alias("vol_rel"))
    return df.withColumn("vol_5d", rolling(F.stddev_samp, "ret_1d", 5))


def _past(x: np.ndarray, k: int) -> np.ndarray:
    """The value ``k`` bars earlier, NaN where there is none."""
    out = np.full(len(x), np.nan)
    out[k:] = x[:len(x) - k]
    return out


def _mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean of the last ``n`` values, NaN unless all are present."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        out[n - 1:] = sum(x[i:len(x) - n + 1 + i] for i in range(n)) / n
    return out


def _sd(x: np.ndarray, n: int) -> np.ndarray:
    """Sample standard deviation of the last ``n`` values, NaN unless all are present."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        # Measured from its first value, a constant window is exactly 0 throughout.
        off = [x[i:len(x) - n + 1 + i] - x[:len(x) - n + 1] for i in range(n)]
        mean = sum(off) / n
        out[n - 1:] = np.sqrt(sum((o - mean) ** 2 for o in off) / (n - 1))
    return out


def _over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, NaN where ``b`` is 0."""
    return a / np.where(b == 0, np.nan, b)


def _rsi(move: np.ndarray, p: int) -> np.ndarray:
    gain, loss = np.where(move < 0, 0.0, move), np.where(move > 0, 0.0, -move)
    return 100 - 100 / (1 + _over(_mean(gain, p), _mean(loss, p)))


def _series_features(days: np.ndarray, high: np.ndarray, low: np.ndarray, close: np.ndarray, volume: np.ndarray) -> dict:
    """Every feature of one symbol's bars in order of their sessions; ``days`` are day numbers since 1970."""
    f = {f"ret_{k}d": np.log(_over(close, _past(close, k))) for k in HORIZONS}
    f |= {f"roc_{k}": _over(close, _past(close, k)) - 1 for k in (5, 10)}
    f |= {f"ma_{k}": _mean(close, k) for k in (5, 20, 50)}
    move, prev = close - _past(close, 1), _past(close, 1)
    f |= {f"rsi_{p}": _rsi(move, p) for p in (14, 7)}
    f |= {f"vol_{n}d": _sd(f["ret_1d"], n) for n in (5, 20)}
    sd = _sd(close, 20)
    f["ma5_20"], f["ma20_50"] = f["ma_5"] / f["ma_20"] - 1, f["ma_20"] / f["ma_50"] - 1
    f["price_ma20"] = close / f["ma_20"] - 1
    f["bb_pct"] = _over(close - (f["ma_20"] - 2 * sd), 4 * sd)
    f["bb_width"] = _over(4 * sd, f["ma_20"])
    f["vol_ratio"] = _over(f["vol_5d"], f["vol_20d"])
    # fmax leaves out what is missing: the first bar has no previous close.
    f["atr_14"] = _mean(np.fmax(high - low, np.fmax(np.abs(high - prev), np.abs(low - prev))), 14)
    f["atr_pct"] = _over(f["atr_14"], close)
    f["vol_rel"], f["vol_roc"] = _over(volume, _mean(volume, 20)), _over(volume, _past(volume, 5)) - 1
    f["macd"], f["macd_sig"], f["macd_hist"] = (line.to_numpy() for line in macd_lines(close))
    f["day_of_week"] = (days + 3) % 7
    f["month"] = days.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12 + 1
    return f


def feature_matrix(bars: DataFrame, horizon: int = 5, features: list[str] = FEATURES) -> DataFrame:
    """The 29 features (or the ``features`` subset) and the direction label per symbol and session.

    Rows with any null feature are dropped (warm-up, and later rows where RSI
    is undefined). The last ``horizon`` rows of a symbol have no future close and
    keep a null label; training leaves them out.

    A symbol's bars are bounded by the date span, so each symbol is worked out at
    once, as arrays, instead of in a window per feature.
    """
    whole = ("day_of_week", "month")
    columns = ", ".join(f"{c} {'int' if c in whole else 'double'}" for c in features)
    schema = StructType.fromDDL(f"symbol string, trade_date date, {columns}, target int")
    arrow = to_arrow_schema(schema)

    def work_out(part: pa.Table) -> pa.Table:
        part = part.sort_by("trade_date")
        days = part["trade_date"].cast(pa.int32()).to_numpy()
        high, low, close, volume = (part[c].to_numpy().astype(float) for c in ("high", "low", "close", "volume"))
        with np.errstate(all="ignore"):
            found = _series_features(days, high, low, close, volume)
        ahead = np.full(len(close), np.nan)
        ahead[:max(len(close) - horizon, 0)] = close[horizon:]
        kept = np.flatnonzero(np.all([np.isfinite(found[c]) for c in features], axis=0))
        target = pa.array((ahead > close)[kept], mask=np.isnan(ahead[kept])).cast(pa.int32())
        rows = part.select(["symbol", "trade_date"]).take(pa.array(kept))
        return pa.table([*rows.columns, *(pa.array(found[c][kept]) for c in features), target],
                        names=arrow.names).cast(arrow)

    # An explicit count: adaptive execution would put many symbols' work, which is little data, into few tasks.
    series = bars.select("symbol", "trade_date", *(F.col(c).cast("double").alias(c) for c in ("high", "low", "close", "volume")))
    return series.repartition(cpu_partitions(bars.sparkSession), "symbol").groupBy("symbol").applyInArrow(work_out, schema)
