"""File sources and sinks: per-symbol OHLCV CSV files, by-symbol folders, wide close files."""

import pandas as pd

from tidemark.sources import files


def test_ohlcv_files_take_symbol_from_name(spark, tmp_path):
    # Made-up symbols with characters that file systems and URIs treat specially.
    for sym in ["^BRD", "LXVV.B", "A B", "X+Y"]:
        (tmp_path / f"{sym}.csv").write_text(
            "trade_date,open,high,low,close,volume\n2020-01-02,1.5,2,1,1.75,100\n2020-01-03,,2,1,1.8,\n")
    df = files.read_ohlcv(spark, str(tmp_path))
    rows = df.collect()
    assert sorted({r.symbol for r in rows}) == sorted(["^BRD", "LXVV.B", "A B", "X+Y"])
    assert len(rows) == 8
    assert sum(r.open is None for r in rows) == 4 and sum(r.volume is None for r in rows) == 4
    out = str(tmp_path / "by_symbol")
    files.write_by_symbol(df, out)
    back = files.read_by_symbol(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))


def test_one_file_per_symbol_keeps_names_and_values(spark, tmp_path):
    # Made-up symbols that file systems, URIs or Spark's readers treat specially.
    symbols = ["^BRD", "LXVV.B", "lxvv.b", "A B", "X+Y", "50%25", "a/b:c", ".hidden", "_hidden", "Ünï"]
    day = pd.Timestamp("2020-01-02").date()
    rows = [(s, day, 0.1 + i, 1e-300, None, 1 / 3, i * 10 ** 15) for i, s in enumerate(symbols)]
    rows.append(("^BRD", pd.Timestamp("2020-01-03").date(), None, None, None, 2.5, None))
    df = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, volume long")
    files.write_ohlcv(spark, df, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == len(symbols)
    assert sorted(map(tuple, files.read_ohlcv(spark, str(tmp_path / "out")).collect()), key=str) == sorted(rows, key=str)


def test_wide_close_file_round_trip(spark, tmp_path):
    long = spark.createDataFrame(pd.DataFrame({
        "symbol": ["^BRD", "^BRD", "LXVV.B"], "trade_date": pd.to_datetime(
            ["2020-01-02", "2020-01-03", "2020-01-03"]).date, "close": [10.25, 10.5, 3.0]}))
    path = str(tmp_path / "wide")
    files.write_csv(files.price_matrix(long), path)
    back = files.read_price_matrix(spark, path)
    got = {(r.symbol, r.trade_date): r.close for r in back.collect()}
    assert len(got) == 4
    assert got[("LXVV.B", pd.Timestamp("2020-01-02").date())] is None
    assert got[("^BRD", pd.Timestamp("2020-01-03").date())] == 10.5
