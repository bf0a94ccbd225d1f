"""Window specifications and rolling-statistic helpers.

"N sessions" always means N rows of the symbol's own series, so frames are
row-based, never range-based. Rolling statistics are null until the frame holds
N non-null inputs, which is how a trailing-window library treats warm-up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_key(keys: Sequence[str] | str = "symbol", order: str = "trade_date") -> WindowSpec:
    """Ordered window over one series (one symbol, pair or portfolio)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, keys: Sequence[str] | str = "symbol", order: str = "trade_date") -> WindowSpec:
    """The last ``n`` rows up to and including the current one."""
    return by_key(keys, order).rowsBetween(-(n - 1), 0)


def running(keys: Sequence[str] | str = "symbol", order: str = "trade_date") -> WindowSpec:
    """All rows from the start of the series up to and including the current one."""
    return by_key(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(keys: Sequence[str] | str = "symbol") -> WindowSpec:
    """The whole series, unordered."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return Window.partitionBy(*keys)


def rolling(agg: Callable[[Column], Column], x: Column | str, n: int,
            keys: Sequence[str] | str = "symbol", order: str = "trade_date") -> Column:
    """``agg(x)`` over the last ``n`` rows, null unless all ``n`` values are present."""
    x = F.col(x) if isinstance(x, str) else x
    w = trailing(n, keys, order)
    return F.when(F.count(x).over(w) == n, agg(x).over(w))
