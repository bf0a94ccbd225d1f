"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["bars", "instruments", "portfolios", "holdings", "past_holdings", "scenarios", "signal_scores"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return pd.DataFrame(rel.fetchall(), columns=cols)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same row count, and equal values (doubles within tolerance)."""
    got_rows = [r.asDict() for r in spark_df.collect()]
    cols = list(spark_df.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    exp_rows = [{c: _norm(v) for c, v in zip(cols, row)}
                for row in expected.itertuples(index=False, name=None)]
    got_rows = [{c: _norm(r[c]) for c in cols} for r in got_rows]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    key = key or cols

    def sort_key(row):
        return tuple((row[c] is None, str(row[c])) for c in key)

    got_rows.sort(key=sort_key)
    exp_rows.sort(key=sort_key)
    for g, e in zip(got_rows, exp_rows):
        for c in cols:
            a, b = g[c], e[c]
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, a, b, g)
            else:
                assert a == b, (c, a, b, g)
