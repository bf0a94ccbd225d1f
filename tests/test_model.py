"""Direction model and isolation forest on small planted inputs."""

import datetime as dt

import numpy as np
from tidemark.operators.indicators import FEATURES
from tidemark.operators.signals import compare_with_forest, walk_forward_splits


def _features(spark, n_days=300, symbols=("A", "B", "C")):
    rng = np.random.default_rng(11)
    start = dt.date(2021, 1, 4)
    rows = []
    for s in symbols:
        for i in range(n_days):
            vals = rng.normal(size=len(FEATURES))
            target = int(vals[0] + 0.3 * rng.normal() > 0)  # planted: ret_1d drives the label
            rows.append((s, start + dt.timedelta(days=i), *map(float, vals), target))
    schema = "symbol string, trade_date date, " + ", ".join(f"{c} double" for c in FEATURES) \
        + ", target int"
    return spark.createDataFrame(rows, schema)


def test_models_are_compared_on_the_same_bars(spark):
    rng = np.random.default_rng(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    used = [(m, "A", d, float(np.round(rng.uniform(), 2)), int(rng.integers(0, 2))) for m in ("one", "other") for d in days]
    used += [("alone", "B", days[0], 0.5, 1)]
    forest = {d: float(np.round(rng.uniform(), 2)) for d in days[30:]}
    got = {r.model: r for r in compare_with_forest(
        spark.createDataFrame(used, "model string, symbol string, trade_date date, probability double, y int"),
        spark.createDataFrame([("A", d, p) for d, p in forest.items()], "symbol string, trade_date date, probability double")).collect()}
    assert set(got) == {"one", "other"}

    def measures(pairs):
        ups, downs = [p for p, y in pairs if y], [p for p, y in pairs if not y]
        auc = np.mean([(a > b) + (a == b) / 2 for a in ups for b in downs])
        tenths = {}
        for p, y in pairs:
            tenths.setdefault(min(int(np.floor(p * 10)), 9), []).append((p, y))
        return auc, sum(abs(sum(p - y for p, y in t)) for t in tenths.values()) / len(pairs)

    for m, r in got.items():
        rows = [(p, forest[d], y) for name, _, d, p, y in used if name == m and d in forest]
        assert r.n == len(rows)
        assert np.allclose([r.auc, r.calibration_error], measures([(p, y) for p, _, y in rows]))
        assert np.allclose([r.forest_auc, r.forest_calibration_error], measures([(f, y) for _, f, y in rows]))
