"""Null-safe arithmetic and statistical column expressions.

Under ANSI mode a division by zero raises, and ``corr`` raises on a constant
series, so every ratio here goes through ``try_divide`` and correlation is
built from covariance and standard deviations.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods per year and the annual risk-free rate used by default throughout.
TRADING_DAYS = 252
RISK_FREE_RATE = 0.053


def col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``, null when ``den`` is 0 or null."""
    return F.try_divide(col(num), col(den))


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes null, so that comparisons and aggregates skip it."""
    x = col(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation over rows where both sides are present.

    Null with fewer than two pairs or when either side is constant. Usable as
    an aggregate or, with ``.over`` applied by the caller, per part.
    """
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def safe_corr_over(x: Column | str, y: Column | str, window) -> Column:
    """``safe_corr`` evaluated over a window."""
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sd = F.stddev_samp(xs).over(window) * F.stddev_samp(ys).over(window)
    return F.when(sd > 0, F.try_divide(F.covar_samp(xs, ys).over(window), sd))


def normal_quantile(p: float) -> float:
    """Standard normal quantile, computed once on the driver as a literal."""
    return NormalDist().inv_cdf(p)
